"""An append-only log of embedded chunks per file version, with a current-table view.

Layout under ``root``: ``files/key=K`` (file versions applied by batch K), ``chunks/key=K`` and
``errors/key=K``. The current chunk table keeps, for every file, only the chunks of its
latest version, and nothing for a file whose latest version the ``*.pdf`` scan skips; chunks
of replaced versions stay in the log but drop out of the view. Applying batch K twice writes
the same folders again, and the ``files`` record is written last as the batch's commit, so a
run stopped part-way leaves nothing the view reads: restarts never lose or repeat a file.

``compact`` copies the current chunks to a folder of their own and records up to which batch it
goes. From then on reads take that copy and later batches only. Errors of replaced versions stay.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passage_engine.plans.ingest_jobs import CHUNK_COLUMNS, embedded_chunks, version_errors
from passage_engine.sources import uploads as U
from passage_engine.sources.tables import read_written

FILES_SCHEMA = "filename string, seq bigint, scanned boolean, key bigint"
CHUNKS_SCHEMA = ("chunk_id string, chunk_int_id bigint, source string, page_num int, chunk_index int, content string, "
                 "embedding array<float>, seq bigint, key bigint")
ERRORS_SCHEMA = "source string, seq bigint, failed_page int, pages_kept int, error string, key bigint"
COPIES_SCHEMA = "up_to bigint, folder string"


class ChunkLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        """A table of the log: its part of the latest copy, and all later batches."""
        log = read_written(self.spark, f"{self.root}/{name}", schema)
        copy = read_written(self.spark, f"{self.root}/copies", COPIES_SCHEMA).orderBy(F.desc("up_to")).first()
        if copy is None:
            return log
        copied = self.spark.read.schema(schema).parquet(f"{self.root}/{copy['folder']}/{name}")
        return copied.unionByName(log.where(F.col("key") > copy["up_to"]))

    def files(self) -> DataFrame:
        return self._read("files", FILES_SCHEMA)

    def last_seq(self) -> int | None:
        row = self.files().agg(F.max("seq").alias("s")).first()
        return None if row is None or row["s"] is None else int(row["s"])

    def apply(self, uploads: DataFrame, key: int, encoder=None, parser=None, batch_size: int = 256) -> None:
        """Apply a batch of uploads (seq, filename, content) under batch number ``key``."""
        uploads = uploads.select("seq", "filename", "content")
        latest = U.upsert_uploads(uploads)
        prior = (
            self.files()
            .where(F.col("key") != F.lit(key))
            .groupBy("filename")
            .agg(F.max("seq").alias("prior_seq"))
        )
        changed = (
            latest.join(prior, "filename", "left")
            .where(F.col("prior_seq").isNull() | (F.col("seq") > F.col("prior_seq")))
            .drop("prior_seq")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        cached: list = [changed]
        chunks, errors = embedded_chunks(U.scan_documents(changed), encoder, parser, batch_size, cached=cached)
        versions = changed.select(F.col("filename").alias("source"), "seq")
        replaced = version_errors(uploads.join(versions.select("seq"), "seq", "left_anti"), parser)
        errors.join(versions, "source").unionByName(replaced).write.mode("overwrite").parquet(f"{self.root}/errors/key={key}")
        chunks.join(versions, "source").write.mode("overwrite").parquet(f"{self.root}/chunks/key={key}")
        # the file-version record is written last: it commits the batch. Chunks of a batch that
        # stopped before this point are never read, and its files count as unprocessed.
        scanned = U.is_scanned_pdf("filename") & (F.octet_length("content") > 0)
        changed.select("filename", "seq", scanned.alias("scanned")).write.mode("overwrite").parquet(
            f"{self.root}/files/key={key}"
        )
        for df in cached:
            df.unpersist()

    def _latest_files(self) -> DataFrame:
        latest = self.files().groupBy("filename").agg(F.max_by(F.struct("seq", "key", "scanned"), "seq").alias("v"))
        return latest.select("filename", "v.*")

    def current_versions(self) -> DataFrame:
        """The chunks of the latest committed version of every scanned file, with its ``seq``."""
        latest = self._latest_files().where("scanned").select(F.col("filename").alias("source"), "seq", "key")
        return self._read("chunks", CHUNKS_SCHEMA).join(latest, ["source", "seq", "key"], "left_semi").select(*CHUNK_COLUMNS, "seq", "key")

    def current(self) -> DataFrame:
        """The chunk table: chunks of the latest committed version of every scanned file."""
        return self.current_versions().select(*CHUNK_COLUMNS)

    def errors(self) -> DataFrame:
        """Every file version that could not be read to the end: source, seq, failed_page, pages_kept, error, is_latest.

        Later versions of a file remove no row, and a version that arrived several times has one.
        """
        errors = read_written(self.spark, f"{self.root}/errors", ERRORS_SCHEMA).drop("key").dropDuplicates(["seq"])
        latest = self.files().groupBy(F.col("filename").alias("source")).agg(F.max("seq").alias("latest"))
        return errors.join(latest, "source", "left").withColumn("is_latest", F.expr("coalesce(seq >= latest, true)")).drop("latest")

    def compact(self) -> None:
        """Copy the current chunks, so that reads no longer pass over replaced versions.

        Nothing is deleted. Run it between batches; a stop before the end leaves no trace for readers.
        """
        latest = self._latest_files()
        up_to = latest.agg(F.max("key").alias("k")).first()["k"]
        if up_to is None:
            return
        folder = f"copy-{uuid.uuid4().hex[:12]}"
        self.current_versions().write.parquet(f"{self.root}/{folder}/chunks")
        latest.write.parquet(f"{self.root}/{folder}/files")
        self.spark.createDataFrame([(up_to, folder)], COPIES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/copies")


def incremental_ingest(uploads: DataFrame, root: str, encoder=None, parser=None) -> DataFrame:
    """One incremental run: apply uploads newer than the last processed seq, return the table.

    The batch number is the run's highest new seq, so a rerun after a stop rewrites the same
    batch instead of adding a second copy.
    """
    log = ChunkLog(uploads.sparkSession, root)
    last = log.last_seq()
    fresh = uploads if last is None else uploads.where(F.col("seq") > F.lit(last))
    top = fresh.agg(F.max("seq").alias("s")).first()
    if top is not None and top["s"] is not None:
        log.apply(fresh, int(top["s"]), encoder, parser)
    return log.current()
