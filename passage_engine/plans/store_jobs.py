"""Jobs over the embedded-chunk store: validation, profiles, ids, duplicates and repairs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passage_engine.functions.ids import chunk_uuid, int64_id
from passage_engine.backends.encoder import HashingEncoder
from passage_engine.operators import diagnostics as D
from passage_engine.operators import index as I
from passage_engine.operators.chunking import chunk_pages as window_pages
from passage_engine.operators.chunking import reconstruct_pages as rebuild
from passage_engine.operators.embedding import embed
from passage_engine.operators.knn import knn_join
from passage_engine.operators.vectors import infer_dimension, length_profile, with_rejection
from passage_engine.plans.common import DIMENSION, chunk_store, default_encoder, write_side_table
from passage_engine.session import default_parallelism, scratch_path, spread
from passage_engine.sources.tables import read_table


def distinct_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per chunk_id (rows equal in chunk_id are exact copies)."""
    return chunk_store(spark, data_dir).dropDuplicates(["chunk_id"])


def rejected_chunks(chunks: DataFrame) -> DataFrame:
    """Rows the index cannot take, one per chunk_id, with reason, length and the inferred dim."""
    d = infer_dimension(chunks)
    # rows equal in chunk_id are copies: filter first, then collapse copies among the rejects only
    tagged = with_rejection(chunks, d).where(F.col("reason").isNotNull()).dropDuplicates(["chunk_id"])
    return tagged.select(
        "chunk_id",
        "chunk_int_id",
        "source",
        "reason",
        F.array_size("embedding").cast("int").alias("length"),
        F.lit(d).cast("int").alias("dim"),
        "page_num",
        "chunk_index",
        "content",
    )


def validate_vectors(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    rejects = rejected_chunks(chunk_store(spark, data_dir)).select(
        "chunk_id", "chunk_int_id", "source", "reason", "length", "dim"
    )
    return write_side_table(rejects, spark, "vector_rejects", target)


def vector_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return length_profile(chunk_store(spark, data_dir))


def embedding_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.embedding_failures(chunk_store(spark, data_dir))


def latest_chunks_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.latest_chunks_by_position(chunk_store(spark, data_dir))


def source_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    chunks = chunk_store(spark, data_dir)
    return D.source_ingest_summary(chunks, rejected_chunks(chunks))


def stable_chunk_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    chunks = distinct_chunks(spark, data_dir)
    return chunks.select(
        "chunk_id", chunk_uuid("source", "page_num", "chunk_index", "content").alias("stable_chunk_id")
    ).withColumn("stable_int_id", int64_id("stable_chunk_id"))


def hash_embed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    chunks = distinct_chunks(spark, data_dir).select("chunk_id", "content")
    chunks = spread(chunks, default_parallelism(spark))
    return embed(chunks, "content", default_encoder(), on_error="raise").select("chunk_id", "embedding")


def exact_duplicate_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.exact_duplicate_chunks(chunk_store(spark, data_dir))


def reconstruct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebuild(latest_chunks_by_position(spark, data_dir))


def rechunk_store(spark: SparkSession, data_dir: str, size: int = 200, overlap: int = 50) -> DataFrame:
    """Re-window the complete reconstructed pages at a new size and overlap."""
    pages = reconstruct_pages(spark, data_dir).where("complete").select("source", "page_num", "text")
    return window_pages(pages, size, overlap).select("source", "page_num", "chunk_index", "content", "n_words")


def stale_index_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    metadata = read_table(spark, data_dir, "index_metadata")
    return D.stale_index_entries(metadata, chunk_store(spark, data_dir))


def repaired_embeddings(chunks: DataFrame, encoder=None) -> DataFrame:
    """Rejected chunks re-embedded with the hashing encoder at the inferred index dimension."""
    rejected = rejected_chunks(chunks)
    d = rejected.select("dim").first()
    dim = int(d["dim"]) if d is not None and d["dim"] is not None else DIMENSION
    from passage_engine.backends.encoder import HashingEncoder

    spark = chunks.sparkSession
    base = spread(
        rejected.select("chunk_id", "chunk_int_id", "source", "page_num", "chunk_index", "content", "reason"),
        default_parallelism(spark),
    )
    return embed(base, "content", encoder or HashingEncoder(dim), on_error="raise")


def repair_failed_embeddings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Re-embedded rejected chunks, written to a repair table (merge it into the store by chunk_id)."""
    return write_side_table(repaired_embeddings(chunk_store(spark, data_dir)), spark, "repaired_embeddings", target)


def _valid_distinct(chunks: DataFrame) -> DataFrame:
    d = infer_dimension(chunks)
    tagged = with_rejection(chunks.dropDuplicates(["chunk_id"]), d)
    return tagged.where(F.col("reason").isNull()).drop("reason")


def _first_of_equal_vectors(entries: DataFrame, ids: int) -> DataFrame:
    """Entries without those whose vector ``ids`` smaller ids have too: ties go to the smaller id."""
    # the hash goes first because numbers sort faster than vectors
    order = Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("chunk_int_id")
    first = entries.withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= ids)
    return first.select("chunk_int_id", "embedding").persist(StorageLevel.MEMORY_AND_DISK)


def nearest_other_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most similar other chunk of every valid chunk (ties: smaller chunk_int_id)."""
    valid = _valid_distinct(chunk_store(spark, data_dir)).select("chunk_id", "chunk_int_id", "content", "embedding")
    vectors = valid.select("chunk_int_id", "embedding").persist(StorageLevel.MEMORY_AND_DISK)
    # of equal vectors a chunk needs the first id, or the second if the first is its own
    nn = knn_join(vectors, _first_of_equal_vectors(vectors, 2), 1, query_id="chunk_int_id", exclude_self=True)
    a = valid.select(F.col("chunk_int_id").alias("query_id"), "chunk_id", F.col("content").alias("c1"))
    b = valid.select(F.col("chunk_int_id").alias("entry_id"), F.col("chunk_id").alias("nearest_chunk_id"),
                     F.col("content").alias("c2"))
    return nn.join(a, "query_id").join(b, "entry_id").select(
        "chunk_id", "nearest_chunk_id", "score", (F.col("c1") == F.col("c2")).alias("same_content")
    )


def nearest_index_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five nearest distinct index entries of every valid stored chunk."""
    valid = _valid_distinct(chunk_store(spark, data_dir)).select("chunk_id", "chunk_int_id", "embedding")
    entries = read_table(spark, data_dir, "index_vectors", ["chunk_int_id", "embedding"]).dropDuplicates(
        ["chunk_int_id", "embedding"]
    )
    nn = knn_join(valid, _first_of_equal_vectors(entries, k), k, query_id="chunk_int_id")
    keys = valid.select(F.col("chunk_int_id").alias("query_id"), "chunk_id")
    return nn.join(keys, "query_id").select("chunk_id", "rank", F.col("entry_id").alias("index_int_id"), "score")


def reembed_store(spark: SparkSession, data_dir: str, target: str | None = None, encoder=None) -> DataFrame:
    """Encode the whole chunk store anew; texts that the encoder refuses lose their own vector only.

    The store at ``target`` changes as a whole: its record names the new table once that is
    complete. Refused chunks are also listed in ``refused``, with their source and position.
    """
    encoder = encoder or HashingEncoder(384, longest_word=999)
    chunks = chunk_store(spark, data_dir).drop("embedding").dropDuplicates(["chunk_id"])
    embedded = embed(spread(chunks, default_parallelism(spark)), "content", encoder, on_error="isolate")
    paths = I.IndexPaths(target or scratch_path(spark, "chunk_store"))
    name = I.write_new(embedded.withColumn("refused", F.coalesce(F.size("embedding") == 0, F.lit(False))), paths, "chunks")
    stored = spark.read.parquet(f"{paths.root}/{name}")
    stored.where("refused").select("chunk_id", "source", "page_num", "chunk_index").write.mode("overwrite").parquet(f"{paths.root}/refused")
    I.publish(spark, paths, I.IndexRecord(I.current_record(spark, paths).number + 1, name, name, encoder.name))
    return stored.select("chunk_id", "embedding", "refused")
