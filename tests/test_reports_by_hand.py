"""Reports and searches over a few hand-made rows, with the results worked out by hand."""

import datetime as dt

import pytest

from passage_engine.plans import index_jobs, search_jobs, store_jobs


def day(n):
    return dt.datetime(2026, 1, n)


def axis(n):
    """A unit vector of 64 values. An empty question has the zero vector, at distance 1 from each of them."""
    return [float(k == n) for k in range(64)]


CHUNKS = [
    ("a1", 11, "a.pdf", 1, 0, "Alpha text", axis(0), day(1)),
    ("a1", 11, "a.pdf", 1, 0, "Alpha text", axis(0), day(1)),  # a batch written twice
    ("a2", 12, "a.pdf", 1, 1, "shared", axis(1), day(1)),
    ("a9", 19, "a.pdf", 1, 0, "Alpha text", axis(0), day(4)),  # the first chunk, ingested again
    ("b1", -13, "b.pdf", 2, 0, "shared", axis(1), day(2)),
    ("b2", 14, "b.pdf", 2, 1, "lost", [], day(2)),
    ("b3", 15, "b.pdf", 3, 0, "lost too", None, day(3)),
    ("c1", 16, "c.pdf", 1, 0, "short", [1.0], day(1)),
]
VECTORS = [(11, axis(0)), (11, axis(0)), (-13, axis(1)), (20, axis(2)), (20, axis(3)), (12, axis(1))]
METADATA = [c[:6] for c in (CHUNKS[0], CHUNKS[2], CHUNKS[4])] + [("m5", 50, "z.pdf", 1, 0, "gone")]
QUESTIONS = [(1, "search", "", 4, day(5)), (2, "search", None, 4, day(5)), (3, "search", " Hello \t World", 0, day(7)), (4, "answer", "hello world", None, day(6)), (5, "search", "", 10, day(5))]

ROW = "chunk_id string, chunk_int_id bigint, source string, page_num int, chunk_index int, content string"
TABLES = {
    "chunk_vectors": (CHUNKS, ROW + ", embedding array<float>, ingested_at timestamp"),
    "index_vectors": (VECTORS, "chunk_int_id bigint, embedding array<float>"),
    "index_metadata": (METADATA, ROW),
    "questions": (QUESTIONS, "query_id bigint, endpoint string, query string, top_k int, asked_at timestamp"),
}
HITS = [(2, 1.0, "Alpha text", "a.pdf", 11, 1, 0), (3, 1.0, "Alpha text", "a.pdf", 11, 1, 0), (4, 1.0, "shared", "a.pdf", 12, 1, 1)]

EXPECTED = {
    store_jobs.vector_dimensions: {(64, 5, 4, 2), (0, 1, 1, 1), (None, 1, 1, 1), (1, 1, 1, 1)},
    store_jobs.embedding_failures: {("b.pdf", 3, 1, day(2))},
    store_jobs.source_ingest_summary: {
        ("a.pdf", 4, 3, 2, 1, 1, day(1), day(4), 0), ("b.pdf", 3, 3, 3, 2, 3, day(2), day(3), 2), ("c.pdf", 1, 1, 1, 1, 1, day(1), day(1), 1)},
    store_jobs.exact_duplicate_chunks: {("a4d26868017c0ccffe2efe50944ef4211834660cca834c6e9f86dec6a88246fa", 2, 2, 2)},
    store_jobs.stale_index_entries: {("a1", 11, "a.pdf", 1, 0, "a9")},
    store_jobs.nearest_other_chunk: {("a1", "a9", 0.0, True), ("a9", "a1", 0.0, True), ("a2", "b1", 0.0, True), ("b1", "a2", 0.0, True)},
    store_jobs.nearest_index_vectors: {
        (chunk, rank, *hit)
        for chunks, hits in ((("a1", "a9"), [(11, 0.0), (-13, 2.0), (12, 2.0), (20, 2.0), (20, 2.0)]), (("a2", "b1"), [(-13, 0.0), (12, 0.0), (11, 2.0), (20, 2.0), (20, 2.0)]))
        for chunk in chunks for rank, hit in enumerate(hits, 1)},
    index_jobs.index_stats: {(6, 4, 2, 1, 1, 4, 1, 64)},
    index_jobs.orphan_vectors: {(20, 2)},
    index_jobs.metadata_without_vectors: {("m5", 50, "z.pdf")},
    index_jobs.duplicate_index_ids: {(11, 2, 1), (20, 2, 2)},
    search_jobs.lost_hit_slots: {(1, 4, 4, 1, 0, 3), (5, 10, 6, 1, 2, 3)},
    search_jobs.source_retrieval_counts: {("a.pdf", 6, 2, 2), ("b.pdf", 0, 0, None), ("z.pdf", 0, 0, None)},
    search_jobs.question_groups: {("hello world", 2, 3, 1, 1, day(6))},
    search_jobs.search_nested: {(1, None, tuple(HITS)), (2, "missing_query", None), (3, "bad_top_k", None), (5, None, tuple(HITS))},
}


@pytest.fixture(scope="module")
def service(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("service"))
    for name, (rows, schema) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def plain(value):
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report(spark, service, job):
    rows = [plain(r) for r in job(spark, service).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == EXPECTED[job]
