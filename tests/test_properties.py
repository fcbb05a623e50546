"""Property tests: window counts, kernel versus SQL form, partitioning and batch-size independence."""

import math
import os

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from passage_engine.backends.encoder import HashingEncoder
from passage_engine.functions.vectors import squared_l2
from passage_engine.operators.embedding import embed
from passage_engine.operators.knn import knn_join

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(seed=st.integers(0, 10_000), k=st.integers(1, 12), parts=st.integers(1, 7))
def test_kernel_equals_sql_form_and_ignores_partitioning(spark, seed, k, parts):
    rng = np.random.default_rng(seed)
    xs = [(int(i), [float(v) for v in rng.integers(-2, 3, 3)]) for i in rng.choice(500, 60, replace=False)]
    qs = [(int(i), [float(v) for v in rng.integers(-2, 3, 3)]) for i in range(6)]
    q = spark.createDataFrame(qs, "query_id bigint, embedding array<float>")
    x = spark.createDataFrame(xs, "chunk_int_id bigint, embedding array<float>").repartition(parts)
    fast = {tuple(r) for r in knn_join(q, x, k).collect()}
    w = Window.partitionBy("query_id").orderBy("score", "entry_id")
    # brute force in SQL: every (question, entry) pair, scored by the SQL form of the distance
    sql = (
        q.alias("q").join(x.alias("x"), how="cross")
        .select("q.query_id", F.col("x.chunk_int_id").alias("entry_id"),
                squared_l2("q.embedding", "x.embedding").alias("score"))
        .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        .select("query_id", "rank", "entry_id", "score")
    )
    assert fast == {tuple(r) for r in sql.collect()}


@SETTINGS
@given(batch=st.integers(1, 40))
def test_embedding_ignores_batch_size(spark, batch):
    texts = [(i, " ".join(f"t{(i * j) % 11}" for j in range(i % 9))) for i in range(50)]
    df = spark.createDataFrame(texts, "id int, t string").repartition(3)
    got = {r.id: list(r.embedding) for r in embed(df, "t", HashingEncoder(16), batch_size=batch).collect()}
    want = HashingEncoder(16)([t for _, t in texts])
    assert all(got[i] == [float(v) for v in want[i]] for i in range(50))


def test_deduplicated_search_equals_one_search_per_request(spark):
    from passage_engine.operators.search import valid_requests
    from passage_engine.plans.common import saved_index
    from passage_engine.plans.search_jobs import questions, search_requests

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    vectors, metadata = saved_index(spark, odd)
    reqs = valid_requests(questions(spark, odd), "search")
    once = {tuple(r) for r in search_requests(reqs, vectors, metadata, dedupe=True).collect()}
    each = {tuple(r) for r in search_requests(reqs, vectors, metadata, dedupe=False).collect()}
    assert once == each and once
