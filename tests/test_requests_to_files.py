"""Search within named files, and answers to requests that are sent again. All requests are made up."""

import datetime as dt

import pytest

from passage_engine.backends.encoder import HashingEncoder
from passage_engine.operators.embedding import embed
from passage_engine.operators.file_search import search_in_files
from passage_engine.operators.search import embed_questions

TEXTS = [(-1, "a.pdf", "the mast is forty metres high"), (2, "a.pdf", "paint the mast red"), (3, "b.pdf", "the mast is forty metres high"), (4, "A.pdf", "masts need permits")]
REQUEST = "log_id bigint, request_id bigint, query string, sources array<string>, received_at timestamp"


@pytest.fixture(scope="module")
def index(spark):
    rows = [(f"c{i}", i, source, 1, n, text) for n, (i, source, text) in enumerate(TEXTS)]
    metadata = spark.createDataFrame(rows, "chunk_id string, chunk_int_id bigint, source string, page_num int, chunk_index int, content string")
    vectors = embed(metadata, "content", HashingEncoder(64)).select("chunk_int_id", "embedding").persist()
    return vectors, metadata


def test_only_named_files_are_searched(spark, index):
    asked = [None, ["a.pdf", None, "a.pdf"], ["b.pdf", "gone.pdf"], [], [None], ["a.pdf", "b.pdf", "A.pdf"]]
    rows = [(n, "how high is the mast", sources, 3) for n, sources in enumerate(asked)]
    requests = embed_questions(spark.createDataFrame(rows, "query_id bigint, query string, sources array<string>, top_k int"), HashingEncoder(64))
    hits = {}
    for r in search_in_files(requests, *index).orderBy("query_id", "rank").collect():
        hits.setdefault(r.query_id, []).append((r["rank"], r.chunk_int_id))
    assert hits[0][:2] == [(1, -1), (2, 3)] and len(hits[0]) == 3
    assert hits[5] == hits[0]
    assert hits[1] == [(1, -1), (2, 2)] and hits[2] == [(1, 3)]
    assert not hits.keys() & {3, 4}
