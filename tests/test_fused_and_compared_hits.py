"""Fusing two lists of hits, and comparing the hits of two searches, on rows made up here."""

import os

import pytest

from passage_engine.operators.search import compare_hits, fuse_hits, with_passage_digest
from passage_engine.plans import search_jobs

RANKED = "query_id bigint, rank int, chunk_id string"
HITS = "query_id bigint, rank int, source string, page_num int, chunk_index int, content string"


def test_being_in_both_lists_beats_a_better_rank_in_one(spark):
    requests = spark.createDataFrame([(1, 3), (2, 1), (3, 5)], "query_id bigint, top_k int")
    keyword = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 4, "a"), (2, 1, "z")], RANKED)
    vector = spark.createDataFrame([(1, 2, "c"), (1, 3, "a"), (1, 5, "d"), (2, 1, "y")], RANKED)
    got = sorted(tuple(r) for r in fuse_hits(requests, keyword, vector).collect())
    assert got == [(1, 1, 1 / 61 + 1 / 63, "a", 1, 3), (1, 2, 1 / 62, "b", 2, None), (1, 3, 1 / 62, "c", None, 2), (2, 1, 1 / 61, "y", None, 1)]


def test_changes_are_counted_by_place_and_text(spark):
    def hits(rows):
        return spark.createDataFrame([(q, rank, "f.pdf", 1, at, text) for q, rank, at, text in rows], HITS)

    requests = spark.createDataFrame([(q,) for q in range(1, 6)], "query_id bigint")
    before = hits([(1, 1, 0, "a"), (1, 2, 1, "b"), (2, 1, 0, "a"), (2, 3, 0, "a"), (3, 1, 0, "a"), (5, 2, 0, "a")])
    after = hits([(1, 1, 0, "a"), (1, 2, 1, "B"), (2, 1, 0, "a"), (2, 3, 0, "a"), (3, 1, 0, "a"), (3, 4, 2, "c"), (5, 1, 0, "a")])
    assert sorted(tuple(r) for r in compare_hits(requests, before, after).collect()) == [
        (1, 2, 2, 1, 2), (2, 1, 1, 1, None), (3, 1, 2, 1, 4), (4, 0, 0, 0, None), (5, 1, 1, 1, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hybrid_hits_come_from_both_searches(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    words = {(r.query_id, r.chunk_id): r.rank for r in search_jobs.keyword_search(spark, data).collect()}
    vectors = {(r.query_id, r.rank): r.content for r in search_jobs.search_questions_signed(spark, data).collect()}
    rows = search_jobs.hybrid_search(spark, data).collect()
    assert rows and all(r.keyword_rank == words.get((r.query_id, r.chunk_id)) for r in rows)
    assert all(r.vector_rank is None or vectors[r.query_id, r.vector_rank] == r.content for r in rows)
    ranks = {}
    for r in rows:
        ranks.setdefault(r.query_id, set()).add(r.rank)
    assert all(found == set(range(1, len(found) + 1)) for found in ranks.values())
    assert {q for q, _ in words} | {q for q, _ in vectors} == set(ranks)


def test_preview_counts_every_request(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    before = search_jobs.search_questions_signed(spark, data).collect()
    rows = {r.query_id: r for r in search_jobs.preview_index_change(spark, data).collect()}
    assert {r.query_id for r in before} <= set(rows)
    assert all(r.n_common <= min(r.n_before, r.n_after) and (r.first_change is None) <= (r.n_before == r.n_after == r.n_common) for r in rows.values())
    found = {(r.query_id, r.source, r.page_num, r.chunk_index, r.content) for r in before}
    assert sum(r.n_before for r in rows.values()) == len(found)


def test_digests_tell_passages_apart_by_place_and_text(spark):
    rows = [(1, "f.pdf", 1, 0, "a"), (2, "f.pdf", 1, 0, "a"), (3, "f.pdf", 10, 0, "a"), (4, "f.pdf", 1, 0, "b"), (5, None, 1, 0, "a"), (6, "f.pdf", 1, 0, None)]
    metadata = spark.createDataFrame(rows, "chunk_int_id bigint, source string, page_num int, chunk_index int, content string")
    digest = {r.chunk_int_id: bytes(r.passage) for r in with_passage_digest(metadata).collect()}
    assert digest[1] == digest[2] and len(set(digest.values())) == 5


def test_a_preview_compares_without_the_texts_of_hits(spark):
    hits = spark.createDataFrame([(1, 1, b"a"), (1, 2, b"b")], "query_id bigint, rank int, passage binary")
    requests = spark.createDataFrame([(1,)], "query_id bigint")
    assert [tuple(r) for r in compare_hits(requests, hits, hits.where("rank = 1"), ["passage"]).collect()] == [(1, 2, 1, 1, 2)]


def test_fused_lists_are_shuffled_once(spark):
    ranked = spark.range(1000).selectExpr("id % 10 AS query_id", "CAST(id AS INT) AS rank", "CAST(id AS STRING) AS chunk_id")
    requests = spark.createDataFrame([(1, 3)], "query_id bigint, top_k int")
    plan = fuse_hits(requests, ranked, ranked)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") <= 2, plan  # the lists, and the requests
