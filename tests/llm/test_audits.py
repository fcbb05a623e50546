"""Filter interactions and source divergence: against SQL over the given tables, and hand-counted rows."""

import os

import numpy as np
import pytest

from compare import data_root, diff, duck, rows_of_duck, rows_of_spark
from passage_engine.llm import filter_audit, jobs, source_divergence


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.quality_filter_interactions, "filter_interactions"), (jobs.source_vocabularies, "source_divergence")])
def test_audits_equal_sql(spark, folder, job, sql):
    data_dir = os.path.join(data_root(), folder)
    con = duck(data_dir)
    con.execute(f"CREATE VIEW labels AS SELECT * FROM read_parquet('{data_dir}/labels.parquet')")
    df = job(spark, data_dir)
    got = rows_of_spark(df)
    want = rows_of_duck(con, jobs.reference_sql(sql), df.columns)
    assert got == want, diff(got, want)


DOCS = "doc_id bigint, text string, lang string, source string, hash string"


def test_failed_filters_by_hand(spark):
    long = " ".join(f"w{i}" for i in range(120))
    docs = spark.createDataFrame([
        (7, long, "en", "s", "x"), (3, long, "de", "s", "x"), (9, long, None, "s", None), (None, long, "en", "s", "x"),
        (1, None, "en", "s", "x"), (2, "", "en", "s", "x"), (2, "", "en", "s", "x"),
        (4, "SHOUT " * 100, "en", "s", "x"), (5, "a & b", None, None, None)], DOCS)
    rows = sorted(((r.doc_id or 0, r.part, r.failed) for r in filter_audit.failed_filters(docs).collect()))
    assert rows == [(0, "en", ""), (1, "en", "A"), (2, "en", "AE"), (2, "en", "AE"), (3, "de", ""), (4, "en", "BC"),
                    (5, "", "AD"), (7, "en", "E"), (9, "", "E")]


def test_a_crowded_sketch_changes_no_result(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "ROW_COUNTERS", 64)
    monkeypatch.setattr(filter_audit.repeat_sketch, "__defaults__", (16, 1))
    docs = spark.createDataFrame([(i, f"text {i % 900}", "en", "s", "x") for i in range(1000)], DOCS)
    repeated = filter_audit.failed_filters(docs).where("contains(failed, 'E')")
    assert sorted(r.doc_id for r in repeated.collect()) == list(range(900, 1000))


def test_the_sketch_clears_texts_that_occur_once(spark):
    hashes = spark.range(20_000).selectExpr("xxhash64(id % 19000) AS hash")
    sketch, rows = filter_audit.repeat_sketch(hashes)
    possible = filter_audit._possible_repeats(hashes, sketch, rows).where("possible").count()
    assert 2_000 <= possible <= 3_000


def test_audits_of_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.filter_interactions(filter_audit.failed_filters(docs), labels).count() == 0
    assert source_divergence.source_divergence(docs).count() == 0


def test_sources_without_kept_terms_still_pair(spark):
    docs = spark.createDataFrame([(1, None, "en", "a", "x"), (2, "one two", "en", None, "x"), (3, "1 2 3", "de", "a", "x")], DOCS)
    rows = {tuple(r) for r in source_divergence.source_divergence(docs).collect()}
    assert rows == {("en", "a", "pair", "", 0, 1), ("en", "", "pair", "a", 0, 1)}


def test_distances_don_t_depend_on_blocks(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(f"{'abcdefgh'[k % 8]}{'xyz' * (k // 8)}" for k in rng.zipf(1.4, 60) % 90), "en", f"s{rng.integers(9)}", "x") for i in range(300)]
    docs = spark.createDataFrame(rows, DOCS)
    want = rows_of_spark(source_divergence.source_divergence(docs))
    for name, size in (("BLOCK_TERMS", 7), ("TILE_SOURCES", 2), ("COLUMNS", 5), ("TASK_TERMS", 20)):
        monkeypatch.setattr(source_divergence, name, size)
    assert rows_of_spark(source_divergence.source_divergence(docs)) == want
