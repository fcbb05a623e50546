"""From raw documents to a training mix: five stages, each written as Parquet for the next.

Every stage takes (spark, docs, data_dir) and returns the rows of ``docs`` that it keeps, with
the columns of ``docs``; the last one repeats documents and adds their ``domain`` and ``epoch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passage_engine.llm import decontamination, exact_dedup, jobs, language_id, mixing, ngram_join
from passage_engine.llm.storage import stored
from passage_engine.session import scratch_path
from passage_engine.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the labelled languages; texts in others or without letters go."""
    labelled = docs.select("text", "lang")
    model = language_id.train_tagger(labelled)
    return language_id.keep_known_languages(docs, model, language_id.least_certainty(labelled, model))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_copies(docs, exact_dedup.DigestIndex(spark, scratch_path(spark, "digest-index")))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its runs of five words."""
    return ngram_join.drop_near_copies(docs)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no text of the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target weights of the languages ask for."""
    docs = jobs.by_domain(docs)
    return mixing.apply_mix(docs, mixing.mix_documents(docs, jobs.LANGUAGE_WEIGHTS))


STAGES = [
    ("known_languages", known_languages),
    ("without_exact_copies", without_exact_copies),
    ("without_near_copies", without_near_copies),
    ("without_benchmark_leaks", without_benchmark_leaks),
    ("mixed_to_weights", mixed_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
