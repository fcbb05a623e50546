"""Exact search, rank gaps, index modes and vector checks on small hand-made rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from passage_engine.backends.encoder import HashingEncoder
from passage_engine.operators import index as I
from passage_engine.operators.embedding import embed
from passage_engine.operators.knn import knn_join
from passage_engine.operators.search import (
    attach_metadata,
    hit_bound,
    rank_entries,
    search_hits,
    validate_requests,
)
from passage_engine.operators.vectors import infer_dimension, split_valid
from passage_engine.session import scratch_path

VEC = "chunk_int_id bigint, embedding array<float>"
META = "chunk_id string, chunk_int_id bigint, source string, page_num int, chunk_index int, content string"


def fixture_index(spark):
    vectors = spark.createDataFrame(
        [(10, [0.0, 0.0]), (-7, [1.0, 0.0]), (30, [0.0, 1.0]), (40, [0.0, 2.0]), (50, [3.0, 4.0])], VEC
    )
    metadata = spark.createDataFrame(
        [(f"c{i}", i, f"s{i}", 1, 0, f"text {i}") for i in (10, -7, 40, 50)], META
    )
    q = spark.createDataFrame([(1, 4, [0.0, 0.0])], "query_id bigint, top_k int, embedding array<float>")
    return q, vectors, metadata


@pytest.mark.parametrize("strategy", ["broadcast_entries", "broadcast_queries", "blocked"])
def test_rank_gaps_are_kept(spark, strategy):
    q, vectors, metadata = fixture_index(spark)
    signed = search_hits(q, vectors, metadata, skip_negative_ids=False, strategy=strategy)
    assert sorted((r["rank"], r["chunk_int_id"]) for r in signed.collect()) == [(1, 10), (2, -7), (4, 40)]
    original = search_hits(q, vectors, metadata, skip_negative_ids=True, strategy=strategy)
    assert sorted(r["rank"] for r in original.collect()) == [1, 4]


def test_k_above_index_size_and_empty_index(spark):
    q, vectors, metadata = fixture_index(spark)
    big = q.withColumn("top_k", F.lit(100))
    assert rank_entries(big, vectors).count() == 5
    empty = spark.createDataFrame([], VEC)
    assert rank_entries(q, empty).count() == 0


def test_shared_metadata_id_takes_smallest_chunk_id(spark):
    ranked = spark.createDataFrame([(1, 1, 5, 0.5)], "query_id bigint, rank int, chunk_int_id bigint, score double")
    metadata = spark.createDataFrame([("b", 5, "s2", 1, 0, "two"), ("a", 5, "s1", 1, 0, "one")], META)
    assert attach_metadata(ranked, metadata).first()["source"] == "s1"


def brute_topk(qs, xs, k, exclude_self=False):
    out = set()
    for qid, qv in qs:
        scored = []
        for xid, xv in xs:
            if exclude_self and xid == qid:
                continue
            s = 0.0
            for a, b in zip(qv, xv):
                d = float(np.float32(a)) - float(np.float32(b))
                s += d * d
            scored.append((s, xid))
        scored.sort()
        out |= {(qid, r + 1, xid, s) for r, (s, xid) in enumerate(scored[:k])}
    return out


@pytest.mark.parametrize("strategy", ["broadcast_entries", "broadcast_queries", "blocked"])
def test_knn_join_matches_brute_force_with_ties(spark, strategy):
    rng = np.random.default_rng(7)
    xs = [(int(i), [float(v) for v in rng.integers(-2, 3, 4)]) for i in rng.choice(1000, 120, replace=False)]
    xs += [(xs[0][0], xs[0][1])]  # a repeated entry is ranked again
    qs = [(int(i), [float(v) for v in rng.integers(-2, 3, 4)]) for i in range(15)]
    qdf = spark.createDataFrame(qs, "query_id bigint, embedding array<float>")
    xdf = spark.createDataFrame(xs, VEC)
    got = knn_join(qdf, xdf, 7, strategy=strategy, block_bytes=512).collect()
    assert {(r.query_id, r.rank, r.entry_id, r.score) for r in got} == brute_topk(qs, xs, 7)


def test_knn_exclude_self(spark):
    xs = [(1, [0.0]), (2, [0.0]), (3, [1.0])]
    df = spark.createDataFrame(xs, "id bigint, v array<float>")
    got = knn_join(df, df, 5, query_id="id", query_vector="v", entry_id="id", entry_vector="v", exclude_self=True)
    assert {(r.query_id, r.entry_id) for r in got.collect()} == {(1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2)}


def test_vector_rejections(spark):
    rows = [("a", None), ("b", []), ("c", [1.0]), ("d", [1.0, None]), ("e", [math.nan, 0.0]), ("f", [1.0, 2.0]),
            ("g", [3.0, 4.0]), ("h", [math.inf, 1.0])]
    df = spark.createDataFrame(rows, "chunk_id string, embedding array<float>")
    assert infer_dimension(df) == 2
    ok, rejected = split_valid(df, 2)
    assert {r.chunk_id for r in ok.collect()} == {"f", "g"}
    assert {(r.chunk_id, r.reason) for r in rejected.collect()} == {
        ("a", "null"), ("b", "empty"), ("c", "wrong_length"), ("d", "non_finite"), ("e", "non_finite"),
        ("h", "non_finite")}


def chunks_with_ids(spark, ids):
    return spark.createDataFrame(
        [(f"c{i}", i, "s", 1, i, f"t{i}", [float(i), 1.0]) for i in ids],
        META + ", embedding array<float>",
    )


@pytest.mark.parametrize("mode,expected", [("append", [1, 2, 2, 3]), ("merge", [1, 2, 3]), ("overwrite", [2, 3])])
def test_index_modes(spark, mode, expected):
    paths = I.IndexPaths(scratch_path(spark, "test_index"))
    I.build_index(chunks_with_ids(spark, [1, 2]), paths)
    new = chunks_with_ids(spark, [2, 3])
    if mode == "append":
        I.append_index(new, paths)
    elif mode == "merge":
        I.merge_index(new, paths)
        I.merge_index(new, paths)  # a rerun adds nothing
    else:
        I.build_index(new, paths)
    vectors, metadata = I.load_index(spark, paths)
    assert sorted(r.chunk_int_id for r in vectors.collect()) == expected
    meta_ids = [r.chunk_int_id for r in metadata.collect()]
    assert len(meta_ids) == len(set(meta_ids))


def test_repair_keeps_one_vector_per_id_with_metadata(spark):
    paths = I.IndexPaths(scratch_path(spark, "test_repair"))
    spark.createDataFrame([(1, [2.0]), (1, [1.0]), (2, [5.0]), (9, [0.0])], VEC).write.parquet(paths.vectors)
    spark.createDataFrame([("a", 1, "s", 1, 0, "x"), ("b", 2, "s", 1, 1, "y"), ("c", 3, "s", 1, 2, "z")],
                          META).write.parquet(paths.metadata)
    I.repair_index(paths, spark)
    got = sorted((r.chunk_int_id, list(r.embedding), r.n_dropped) for r in
                 spark.read.parquet(f"{paths.root}/{I.current_record(spark, paths).vectors}").collect())
    assert got == [(1, [1.0], 1), (2, [5.0], 0)]


def test_failing_encoder_keeps_rows_with_empty_vectors(spark):
    class Failing:
        def __call__(self, texts):
            if any("boom" in t for t in texts):
                raise RuntimeError("encoder down")
            return np.ones((len(texts), 3), dtype=np.float32)

    df = spark.createDataFrame([("a",), ("boom",), ("c",), (None,)], "t string").coalesce(1)
    got = [r.embedding for r in embed(df, "t", Failing(), batch_size=1).collect()]
    assert got == [[1.0] * 3, [], [1.0] * 3, None]
    wrong = embed(df.where("t = 'a'"), "t", lambda ts: np.ones((len(ts) + 1, 3)), batch_size=4)
    assert wrong.first().embedding == []


def test_hashing_encoder_counts_and_norm():
    enc = HashingEncoder(64)
    v = enc(["Port port port", "", " \t "])
    assert v.dtype == np.float32 and v.shape == (3, 64)
    assert abs(float(np.linalg.norm(v[0].astype(np.float64))) - 1.0) < 1e-6
    assert not v[1].any() and not v[2].any()
    assert np.array_equal(enc(["a  b"]), enc(["a　b"]))


def test_request_validation(spark):
    q = spark.createDataFrame(
        [(1, "search", None, None), (2, "answer", "x", None), (3, "search", "", 0), (4, "search", "y", 10**6)],
        "query_id bigint, endpoint string, query string, top_k int",
    )
    got = {r.query_id: (r.top_k, r.error) for r in validate_requests(q).collect()}
    assert got == {1: (5, "missing_query"), 2: (3, None), 3: (0, "bad_top_k"), 4: (10**6, None)}


def test_search_plan_never_shuffles_index_vectors(spark, sf001):
    from passage_engine.operators.search import valid_requests
    from passage_engine.plans.common import saved_index
    from passage_engine.plans.search_jobs import question_vectors, questions

    vectors, _ = saved_index(spark, sf001)
    path = scratch_path(spark, "test_plan_index")
    vectors.repartition(16).write.parquet(path)  # an index saved as many files, as builds write it
    qv = question_vectors(valid_requests(questions(spark, sf001), "search"))
    ranked = rank_entries(qv, spark.read.parquet(path), strategy="broadcast_queries")
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    below_kernel = plan.split("MapInArrow", 1)[1].split("FileScan", 1)[0]
    assert "Exchange" not in below_kernel
    assert ranked.count() > 0


def test_large_index_planned_from_file_size_estimate(spark):
    rng = np.random.default_rng(3)
    xs = [(int(i), [float(v) for v in rng.integers(-3, 4, 8)]) for i in range(400)]
    qs = [(int(i), [float(v) for v in rng.integers(-3, 4, 8)]) for i in range(30)]
    path = scratch_path(spark, "test_large_index")
    spark.createDataFrame(xs, VEC).repartition(4).write.parquet(path)
    entries = spark.read.parquet(path)
    q = spark.createDataFrame(qs, "query_id bigint, embedding array<float>")
    want = brute_topk(qs, xs, 4)
    for budget in (2_000, 200):  # queries broadcast, then neither side broadcast (blocked)
        got = knn_join(q, entries, 4, broadcast_bytes=budget, block_bytes=3_000).collect()
        assert {(r.query_id, r.rank, r.entry_id, r.score) for r in got} == want


def test_spreading_runs_no_job(spark):
    from passage_engine.session import spread

    grouped = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    group = "spreading"
    spark.sparkContext.setJobGroup(group, "must stay empty")
    spread(grouped, 4)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    spark.sparkContext.setJobGroup("tests", "tests")
    assert list(jobs) == []


def test_merge_resumes_after_metadata_landed_without_vectors(spark):
    paths = I.IndexPaths(scratch_path(spark, "test_resume"))
    I.build_index(chunks_with_ids(spark, [1, 2]), paths)
    # a previous merge of {2, 3} stopped after its metadata append: id 3 has metadata, no vector
    chunks_with_ids(spark, [3]).drop("embedding").write.mode("append").parquet(f"{paths.root}/{I.current_record(spark, paths).metadata}")
    I.merge_index(chunks_with_ids(spark, [2, 3]), paths)
    vectors, metadata = I.load_index(spark, paths)
    assert sorted(r.chunk_int_id for r in vectors.collect()) == [1, 2, 3]
    assert sorted(r.chunk_int_id for r in metadata.collect()) == [1, 2, 3]


def test_chunk_log_batch_replayed_twice(spark):
    from passage_engine.streaming.chunk_log import ChunkLog

    # made-up uploads: the same micro-batch is applied twice, as after a restart
    rows = [(1, "a.pdf", b"x y z"), (2, "a.pdf", b"newer text"), (3, "b.txt", b"skipped")]
    df = spark.createDataFrame(rows, "seq bigint, filename string, content binary")
    log = ChunkLog(spark, scratch_path(spark, "test_replay"))
    log.apply(df, key=7)
    log.apply(df, key=7)
    assert [(r.source, r.content) for r in log.current().collect()] == [("a.pdf", "newer text")]
    assert log.files().count() == 2


def test_metadata_lookup_same_with_broadcast_hits(spark):
    ranked = spark.createDataFrame(
        [(1, 1, 5, 0.5), (1, 2, 6, 0.7), (2, 1, 5, 0.5), (2, 2, 9, 0.9)],
        "query_id bigint, rank int, chunk_int_id bigint, score double",
    )
    # id 5 has two metadata rows (the smaller chunk_id wins); id 9 has none and is dropped
    metadata = spark.createDataFrame(
        [("b", 5, "s5", 1, 0, "five"), ("a", 5, "s5x", 1, 1, "five again"), ("c", 6, "s6", 2, 0, "six")], META
    )
    shuffled = sorted(attach_metadata(ranked, metadata).collect())
    broadcast = sorted(attach_metadata(ranked, metadata, max_hits=4).collect())
    assert shuffled == broadcast
    assert [(r.query_id, r.rank, r.source) for r in shuffled] == [(1, 1, "s5x"), (1, 2, "s6"), (2, 1, "s5x")]


def test_hit_bound_counts_positive_k_only(spark):
    q = spark.createDataFrame([(1, 4), (2, 0), (3, -2), (4, 1)], "query_id bigint, top_k int")
    assert hit_bound(q) == 5
    assert hit_bound(q, 3) == 12
    assert hit_bound(q.where("query_id > 10")) == 0
