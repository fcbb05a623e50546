"""Ingestion jobs: uploads to folder state, documents, pages, words, windows and embedded chunks."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passage_engine.operators import pages as P
from passage_engine.operators.chunking import chunk_pages as window_pages
from passage_engine.operators.chunking import with_chunk_ids
from passage_engine.operators.embedding import embed
from passage_engine.plans.common import default_encoder, document_parser, model_encoder, write_side_table
from passage_engine.session import default_parallelism, scratch_path, spread
from passage_engine.sources import uploads as U
from passage_engine.sources.tables import read_table

CHUNK_COLUMNS = ["chunk_id", "chunk_int_id", "source", "page_num", "chunk_index", "content", "embedding"]


def folder_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.upsert_uploads(read_table(spark, data_dir, "uploads", ["seq", "filename", "content"]))


def upsert_uploads(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Apply every landed upload and write the folder state keyed by filename."""
    return write_side_table(folder_state(spark, data_dir), spark, "folder_state", target)


def upload_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.upload_versions(read_table(spark, data_dir, "uploads", ["seq", "filename", "content"]))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.scan_documents(folder_state(spark, data_dir))


def parsed_documents(docs: DataFrame, parser=None) -> DataFrame:
    """Parsed documents (source, n_bytes, parsed); parsing is spread over all cores."""
    spark = docs.sparkSession
    return P.parse_documents(spread(docs.select("source", "n_bytes", "content"), default_parallelism(spark)), parser or document_parser(spark))


def extract_pages(spark: SparkSession, data_dir: str, errors_target: str | None = None) -> DataFrame:
    """Page texts of every scanned document; one error row per failed document goes to a side table."""
    parsed = parsed_documents(scan_documents(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    write_side_table(P.parse_errors(parsed), spark, "parse_errors", errors_target)
    return P.pages_of(parsed)


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.parse_errors(parsed_documents(scan_documents(spark, data_dir)))


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pages_of(parsed_documents(scan_documents(spark, data_dir)))


def page_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.page_word_counts(_pages(spark, data_dir))


def chunk_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_pages(_pages(spark, data_dir)).select("source", "page_num", "chunk_index", "content", "n_words")


def document_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.document_stats(parsed_documents(scan_documents(spark, data_dir)))


def embedded_chunks(docs: DataFrame, encoder=None, parser=None, batch_size: int = 256,
                    id_mode: str = "stable", cached: list | None = None) -> tuple[DataFrame, DataFrame]:
    """(embedded chunks, parse errors) of scanned documents; parsing runs once (persisted).

    The persisted parse is appended to ``cached`` when given, for the caller to release.
    """
    parsed = parsed_documents(docs, parser).persist(StorageLevel.MEMORY_AND_DISK)
    if cached is not None:
        cached.append(parsed)
    chunks = with_chunk_ids(window_pages(P.pages_of(parsed)), id_mode)
    spark = docs.sparkSession
    chunks = spread(chunks, default_parallelism(spark))
    embedded = embed(chunks, "content", encoder or default_encoder(), batch_size=batch_size, on_error="empty")
    return embedded.select(*CHUNK_COLUMNS), P.parse_errors(parsed)


def version_errors(uploads: DataFrame, parser=None) -> DataFrame:
    """Uploads (seq, filename, content) that could not be read to the end: source, seq, failed_page,
    pages_kept, error. Files that the scan skips are left out; equal ``seq`` is one upload."""
    scanned = uploads.where(U.is_scanned_pdf("filename") & (F.octet_length("content") > 0))
    docs = spread(scanned.select(F.col("filename").alias("source"), "seq", "content"), default_parallelism(uploads.sparkSession))
    return P.parse_errors(P.parse_documents(docs, parser or document_parser(uploads.sparkSession)), ("source", "seq")).dropDuplicates(["seq"])


def ingest(uploads: DataFrame, chunk_table: str, errors_table: str, folder_table: str | None = None,
           encoder=None, parser=None, batch_size: int = 256) -> DataFrame:
    """Whole ingestion: upsert, scan, parse, chunk, id, embed, and overwrite the chunk table.

    Every run rewrites the chunk table from scratch, so a rerun after a stop is safe. Ids are
    stable hashes, so a rerun gives the same ids too. The errors table lists every upload that
    could not be read to the end; ``is_latest`` tells the files' current versions from replaced ones.
    """
    spark = uploads.sparkSession
    uploads = uploads.select("seq", "filename", "content")
    state = U.upsert_uploads(uploads)
    if folder_table:
        state.write.mode("overwrite").parquet(folder_table)
        state = spark.read.parquet(folder_table)
    cached: list = []
    chunks, errors = embedded_chunks(U.scan_documents(state), encoder, parser, batch_size, cached=cached)
    versions = state.select(F.col("filename").alias("source"), "seq")
    replaced = version_errors(uploads.join(versions.select("seq"), "seq", "left_anti"), parser)
    errors = errors.join(versions, "source").withColumn("is_latest", F.lit(True)).unionByName(replaced.withColumn("is_latest", F.lit(False)))
    try:
        errors.write.mode("overwrite").parquet(errors_table)
        chunks.write.mode("overwrite").parquet(chunk_table)
    finally:
        for df in cached:
            df.unpersist()
    return spark.read.parquet(chunk_table)


def ingest_folder(spark: SparkSession, folder: str, chunk_table: str, errors_table: str, encoder=None, parser=None,
                  batch_size: int = 256, glob: str = "*.pdf") -> DataFrame:
    """Ingest the top-level ``*.pdf`` files of a real folder (a ``binaryFile`` scan) and
    overwrite the chunk table; one error row per unreadable file goes to ``errors_table``."""
    docs = U.read_pdf_folder(spark, folder, glob)
    cached: list = []
    chunks, errors = embedded_chunks(docs, encoder, parser, batch_size, cached=cached)
    try:
        errors.write.mode("overwrite").parquet(errors_table)
        chunks.write.mode("overwrite").parquet(chunk_table)
    finally:
        for df in cached:
            df.unpersist()
    return spark.read.parquet(chunk_table)


def ingest_uploads(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    root = target or scratch_path(spark, "ingest")
    uploads = read_table(spark, data_dir, "uploads")
    return ingest(uploads, f"{root}/chunk_vectors", f"{root}/parse_errors", f"{root}/folder_state")


def ingest_errors(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ingest the log of file revisions and return its errors table, replaced versions included."""
    root = target or scratch_path(spark, "ingest_revisions")
    ingest(read_table(spark, data_dir, "file_revisions"), f"{root}/chunk_vectors", f"{root}/errors", f"{root}/folder_state")
    return spark.read.parquet(f"{root}/errors").select("source", "seq", "failed_page", "pages_kept", "error", "is_latest")


def embed_chunks_model(spark: SparkSession, data_dir: str, encoder=None, batch_size: int = 64) -> DataFrame:
    """Re-embed stored chunk texts with a sentence encoder in batches; a failed batch stores [].

    The model folder comes from the ``passage_engine.encoder.onnx_dir`` session setting; without
    it the offline hashing encoder stands in for the sentence model.
    """
    chunks = read_table(spark, data_dir, "chunk_vectors", ["chunk_id", "content"]).dropDuplicates(["chunk_id"])
    chunks = spread(chunks, default_parallelism(spark))
    return embed(chunks, "content", encoder or model_encoder(spark), batch_size=batch_size, on_error="empty")


__all__ = [
    "chunk_pages",
    "document_stats",
    "embed_chunks_model",
    "extract_pages",
    "ingest",
    "ingest_errors",
    "ingest_folder",
    "ingest_uploads",
    "page_word_counts",
    "parse_failures",
    "scan_documents",
    "upload_versions",
    "upsert_uploads",
    "version_errors",
]
