"""The corpus operators as jobs over a folder of tables: ``documents``, ``benchmark``, ``labels``.

Each takes (spark, data_dir) and works on all rows and whole texts.
"""

from __future__ import annotations

from importlib import resources
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from passage_engine.llm import decontamination, exact_dedup, filter_audit, language_id, line_dedup, mixing, ngram_join, page_text, secret_scan, source_divergence, surrogates, toxicity
from passage_engine.session import scratch_path
from passage_engine.sources.tables import read_table

#: Target shares of the languages in a training mix; domains and sources keep their own sizes.
LANGUAGE_WEIGHTS = {"lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}}


def reference_sql(name: str) -> str:
    """What a job returns, as SQL for DuckDB over the tables registered as views."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a network trained on three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train_tagger(docs.where(~held_out).select("text", "lang"))
    return language_id.identify_language(docs, model, ["doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out")])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark text, with where and how much of it."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return decontamination.find_contamination(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by known kind, and all spans."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = secret_scan.scan_secrets(docs, secret_scan.train_secret_model(docs))
    known = F.filter("secrets", lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secret_scan.KINDS), F.sha2(secret_scan.span_list(known), 256).alias("base_sha256"), secret_scan.span_list(F.col("secrets")).alias("spans"))


def by_domain(docs: DataFrame) -> DataFrame:
    """``docs`` with ``domain``: notes, articles or books, by the length of the text."""
    return docs.withColumn("domain", F.when(F.length("text") < 1_000, "notes").when(F.length("text") < 20_000, "articles").otherwise("books"))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is used when languages are mixed to their target weights."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang", "source"])
    return mixing.mix_documents(by_domain(docs), LANGUAGE_WEIGHTS)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays for its text, from a fresh digest index."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    marks = exact_dedup.DigestIndex(spark, scratch_path(spark, "digest-index")).add(docs)
    return marks.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced.

    The key is the setting ``passage_engine.surrogate_key``. Without it a key is drawn for this run
    only, so that nobody can trace surrogates back, and another run gives other ones.
    """
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return surrogates.replace_personal_data(docs, spark.conf.get("passage_engine.surrogate_key", None) or token_hex())


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    return ngram_join.ngram_components(read_table(spark, data_dir, "documents", ["doc_id", "text"]), size=4, percent=85)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train_toxicity(docs, read_table(spark, data_dir, "labels", ["doc_id", "toxic"]).where(~held_out))
    scores = toxicity.score_toxicity(docs, model, ["doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out")])
    return scores.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that three or more documents repeat."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    index = line_dedup.LineIndex(spark, scratch_path(spark, "line-index"))
    index.insert(docs)
    return line_dedup.drop_repeated_lines(docs, index).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language in every order, with the labelled losses."""
    failed = filter_audit.failed_filters(read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"]))
    return filter_audit.filter_interactions(failed, read_table(spark, data_dir, "labels", ["doc_id", "quality", "toxic"]))


def source_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words mark each of them."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents", ["text", "lang", "source"]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_main_text(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]))
