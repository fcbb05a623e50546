"""Searches that ask for very many hits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from passage_engine.operators import knn
from passage_engine.operators.knn import LONG_LIST, _broadcast_queries, _prepare, knn_join


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    x, q = rng.normal(size=(3000, 8)).astype(np.float32), rng.normal(size=(3, 8)).astype(np.float32)
    entries = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "chunk_int_id bigint, embedding array<float>").repartition(8)
    ks = [3, LONG_LIST + 200, 5000]
    asked = spark.createDataFrame([(i, v.tolist(), k) for i, (v, k) in enumerate(zip(q, ks))], "query_id bigint, embedding array<float>, top_k int")
    scores = np.add.accumulate((q[:, None].astype(float) - x[None]) ** 2, axis=2)[:, :, -1]
    want = {(i, r + 1, int(e), float(scores[i, e])) for i, k in enumerate(ks) for r, e in enumerate(np.argsort(scores[i], kind="stable")[:k])}
    return asked, entries, want


@pytest.mark.parametrize("strategy", ["broadcast_entries", "broadcast_queries", "blocked"])
def test_long_lists_are_exact(vectors, strategy):
    asked, entries, want = vectors
    assert {tuple(row) for row in knn_join(asked, entries, "top_k", strategy=strategy, block_bytes=50_000).collect()} == want


def test_tasks_together_send_little_more_than_the_hits_of_a_long_list(vectors):
    asked, entries, _ = vectors
    sent = _broadcast_queries(_prepare(asked, "query_id", "embedding", "top_k"), _prepare(entries, "chunk_int_id", "embedding"), False, 8)
    assert LONG_LIST + 200 <= sent.where(F.col("query_id") == 1).count() <= 1.1 * (LONG_LIST + 200)


def test_long_lists_are_not_gathered_in_blocks(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vec = rng.normal(size=(900, 4)).astype(np.float32)
    entries = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vec)], "chunk_int_id bigint, embedding array<float>")
    ks = [3, 700, 5, 2000]
    asked = spark.createDataFrame([(i, k, vec[i].tolist()) for i, k in enumerate(ks)], "query_id bigint, top_k int, embedding array<float>")
    in_blocks = []
    plain = knn._blocked
    monkeypatch.setattr(knn, "_blocked", lambda q, *rest: in_blocks.extend(row.k for row in q.collect()) or plain(q, *rest))
    found = knn.knn_join(asked, entries, "top_k", strategy="blocked", block_bytes=8192).orderBy("query_id", "rank").collect()
    assert sorted(in_blocks) == [3, 5]
    for query, k in enumerate(ks):
        exact = np.add.accumulate((vec[query].astype(np.float64) - vec) ** 2, axis=1)[:, -1]
        assert [row.entry_id for row in found if row.query_id == query] == np.lexsort((np.arange(900), exact))[:k].tolist()
