"""k-means reaches a fixed point; the inverted-file search keeps recall and exact scores."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F
from passage_engine.operators.knn import knn_join
from passage_engine.operators.search import valid_requests
from passage_engine.plans.index_jobs import cluster_index_vectors
from passage_engine.plans.search_jobs import approximate_search, question_vectors, questions

VEC2 = "chunk_int_id bigint, embedding array<float>"


def test_kmeans_fixed_point(spark, sf001):
    rows = cluster_index_vectors(spark, sf001).collect()
    vec = {r.chunk_int_id: np.array(r.embedding, dtype=np.float64) for r in
           spark.read.parquet(f"{sf001}/index_vectors.parquet").groupBy("chunk_int_id")
           .agg(F.min("embedding").alias("embedding")).collect()}
    assert {r.chunk_int_id for r in rows} == set(vec)
    cents = {r.cluster: np.array(r.centroid) for r in rows}
    k = len(cents)
    assert k == min(64, len({tuple(v) for v in vec.values()})) and set(cents) == set(range(k))
    c = np.array([cents[i] for i in range(k)])
    members = {}
    for r in rows:
        v = vec[r.chunk_int_id]
        members.setdefault(r.cluster, []).append(v)
        d = ((v[None, :] - c) ** 2).sum(axis=1)
        assert d[r.cluster] <= d.min() + 1e-6
    for i in range(k):
        assert np.abs(np.mean(members[i], axis=0) - cents[i]).max() <= 1e-6


def _first_distinct(df, want):
    return [tuple(r.embedding) for r in
            df.select("embedding").distinct().orderBy(F.xxhash64("embedding"), "embedding").limit(want).collect()]


def test_approximate_search_recall(spark, sf001):
    approx = approximate_search(spark, sf001).collect()
    qv = question_vectors(valid_requests(questions(spark, sf001), "search"))
    entries = spark.read.parquet(f"{sf001}/index_vectors.parquet").groupBy("chunk_int_id").agg(
        F.min("embedding").alias("embedding"))
    exact = knn_join(qv, entries, "top_k").collect()
    want, got, scores = {}, {}, {}
    for r in exact:
        want.setdefault(r.query_id, set()).add(r.entry_id)
        scores[(r.query_id, r.entry_id)] = r.score
    for r in approx:
        got.setdefault(r.query_id, set()).add(r.chunk_int_id)
        if (r.query_id, r.chunk_int_id) in scores:
            assert abs(scores[(r.query_id, r.chunk_int_id)] - r.score) <= 1e-6 * max(1.0, r.score)
    assert all(len(got.get(q, ())) == len(w) for q, w in want.items())
    recall = np.mean([len(w & got.get(q, set())) / len(w) for q, w in want.items()])
    assert recall >= 0.9
