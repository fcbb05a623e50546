"""Lists of very many hits: what is sent between tasks, and how the lists are put together."""

import re

import pytest
from pyspark.sql import functions as F
from passage_engine.plans.search_jobs import search_nested


@pytest.fixture(scope="module")
def searched(spark):
    """Forty requests with all 50 passages, one without hits, and one without an id."""
    metadata = spark.range(50).select(F.col("id").alias("chunk_int_id"), F.col("id").cast("string").alias("chunk_id"), F.concat(F.lit("text "), "id").alias("content"))
    ranked = spark.range(40).crossJoin(spark.range(60).withColumnRenamed("id", "n")).select(
        F.col("id").alias("query_id"), (60 - F.col("n")).cast("int").alias("rank"), F.col("n").cast("double").alias("score"), F.col("n").alias("chunk_int_id"))
    requests = spark.createDataFrame([(i, f"q{i}") for i in range(41)] + [(None, "none")], "query_id bigint, query string")
    return requests, ranked, metadata


def shuffles_above_lists(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[:plan.index("FlatMapGroupsInArrow")].count("Exchange")


@pytest.mark.parametrize("query", [ search_nested])
def test_finished_lists_are_not_shuffled(spark, sf001, query):
    assert shuffles_above_lists(query(spark, sf001)) == 0
