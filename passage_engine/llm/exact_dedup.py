"""Exact duplicates against a persistent index of text digests."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from passage_engine.llm.storage import sent_if_small, stored
from passage_engine.sources.tables import read_written

_SCHEMA = "digest BINARY, keep_id BIGINT"


def text_digest(text: Column | str) -> Column:
    """SHA-256 of the text with each run of white space (space, 0x09-0x0D) as one space; NULL is empty."""
    plain = F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(plain, 256))


class DigestIndex:
    """Digests of all texts seen so far, in a Parquet table bucketed and sorted by digest.

    New texts are found by a sort-merge anti-join in which the index is read in place, without
    a shuffle, and appended. The folder outlives the session. ``buckets`` counts only for a new
    index, where it defaults to the session's shuffle partitions; the folder remembers it.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path = spark, path
        settings = f"{path}/_settings"  # not read as part of the table
        known = read_written(spark, settings, "buckets int").first()
        self.buckets = known["buckets"] if known else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if not known:
            spark.createDataFrame([(self.buckets,)], "buckets int").coalesce(1).write.parquet(settings)
        self.table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        location = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({_SCHEMA}) USING parquet CLUSTERED BY (digest) "
                  f"SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Index the texts of ``docs``; say for each row which document stands for its text.

        Returns doc_id, digest, keep_id, group_size, kept. ``keep_id`` is the smallest id that
        had the text when it was first indexed; ``group_size`` counts the rows of this call with
        the text. NULL texts are empty texts. Rows repeated with the same id are all marked
        kept; an id that is NULL is kept only when every copy's id is NULL.
        """
        rows = stored(docs.select(docs[id_column].alias("doc_id"), text_digest(docs[text_column]).alias("digest")), "digests")
        groups = rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        new = groups.hint("merge").join(self.read(), "digest", "left_anti").select("digest", "keep_id")
        (new.write.format("parquet").mode("append").option("path", self.path)
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))
        # written out, so that the last join shuffles both sides and a text copied very often can be split
        heads = stored(groups.drop("keep_id").join(self.read(), "digest"), "heads")
        return rows.join(heads, "digest").select(
            "doc_id", "digest", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"))


def drop_exact_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` whose text is new to the index, one row per text, columns unchanged.

    Of equal texts the row with the smallest doc_id stays; rows repeated with one id count once.
    """
    marks = stored(index.add(docs).select("doc_id", "digest", "kept"), "marks")
    dropped = marks.where("NOT kept").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")).distinct()
    dropped = sent_if_small(stored(dropped, "dropped"))
    keyed = docs.withColumn("_digest_of_row", text_digest(docs["text"]))
    same = keyed["doc_id"].eqNullSafe(dropped["_id"]) & (keyed["_digest_of_row"] == dropped["_digest"])
    left = keyed.join(dropped, same, "left_anti")
    if marks.where("kept").groupBy("doc_id", "digest").count().where("count > 1").limit(1).count():
        left = left.dropDuplicates(["doc_id", "_digest_of_row"])
    return left.select([left[c] for c in docs.columns])
