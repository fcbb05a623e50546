"""The exact vector index as two Parquet tables: vectors (id, embedding) and chunk metadata.

Nothing is trained or compressed; search scans every vector. A job that replaces a table writes
it to a new folder of the index, and then adds one small record that names both tables and the
encoder of the vectors. Readers follow the latest record, so they see both new tables or
neither, also after a stop; folders of earlier records stay for readers that still use them. An
index without a record has its tables in ``vectors/`` and ``metadata/``. Jobs that only add rows
append to the current tables, metadata before vectors, so a stop between the two never leaves
vectors that search can rank but not return.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passage_engine.operators.diagnostics import latest_chunks_by_position
from passage_engine.operators.vectors import infer_dimension, split_valid
from passage_engine.sources.tables import read_written

METADATA_COLUMNS = ["chunk_id", "chunk_int_id", "source", "page_num", "chunk_index", "content"]
VECTOR_COLUMNS = ["chunk_int_id", "embedding"]


@dataclass(frozen=True)
class IndexPaths:
    root: str

    @property
    def vectors(self) -> str:
        return f"{self.root}/vectors"

    @property
    def metadata(self) -> str:
        return f"{self.root}/metadata"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def records(self) -> str:
        return f"{self.root}/records"


@dataclass(frozen=True)
class IndexRecord:
    """The current tables of an index, and the encoder that made its vectors (None: not recorded)."""

    number: int
    vectors: str
    metadata: str
    encoder: str | None = None
    dimension: int | None = None


RECORD_SCHEMA = "number bigint, vectors string, metadata string, encoder string, dimension int"


def current_record(spark: SparkSession, paths: IndexPaths) -> IndexRecord:
    latest = read_written(spark, paths.records, RECORD_SCHEMA).orderBy(F.desc("number")).first()
    return IndexRecord(**latest.asDict()) if latest else IndexRecord(0, "vectors", "metadata")


def publish(spark: SparkSession, paths: IndexPaths, record: IndexRecord) -> None:
    """Make the tables of ``record`` the current ones."""
    row = (record.number, record.vectors, record.metadata, record.encoder, record.dimension)
    spark.createDataFrame([row], RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(paths.records)


def write_new(df: DataFrame, paths: IndexPaths, table: str) -> str:
    """Write ``df`` to a new folder of the index and return the folder's name."""
    name = f"{table}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{paths.root}/{name}")
    return name


def _replace_tables(chunks: DataFrame, paths: IndexPaths, encoder: str | None, dimension: int | None) -> None:
    """Make ``chunks``, one per id, the whole index. They are computed once for both tables."""
    spark = chunks.sparkSession
    chunks = chunks.select(*METADATA_COLUMNS, "embedding").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        metadata = write_new(chunks.select(*METADATA_COLUMNS), paths, "metadata")
        vectors = write_new(chunks.select(*VECTOR_COLUMNS), paths, "vectors")
    finally:
        chunks.unpersist()
    publish(spark, paths, IndexRecord(current_record(spark, paths).number + 1, vectors, metadata, encoder, dimension))


def load_index(spark: SparkSession, paths: IndexPaths) -> tuple[DataFrame, DataFrame]:
    """Read both current tables; fails at once (before any search) when either cannot be read."""
    record = current_record(spark, paths)
    vectors = spark.read.parquet(f"{paths.root}/{record.vectors}")
    metadata = spark.read.parquet(f"{paths.root}/{record.metadata}")
    for name, df, cols in (("vectors", vectors, VECTOR_COLUMNS), ("metadata", metadata, METADATA_COLUMNS)):
        missing = [c for c in cols if c not in df.columns]
        if missing:
            raise ValueError(f"index {name} table lacks columns {missing}")
    return vectors.select(*VECTOR_COLUMNS), metadata.select(*METADATA_COLUMNS)


def valid_chunks(chunks: DataFrame, dim: int | None = None) -> tuple[DataFrame, DataFrame, int | None]:
    """(rows the index accepts, rejected rows with reason, dimension)."""
    d = infer_dimension(chunks) if dim is None else dim
    ok, rejected = split_valid(chunks, d)
    return ok, rejected, d


def one_per_id(chunks: DataFrame) -> DataFrame:
    """One chunk per chunk_int_id (exact repeats collapse; a shared id keeps the smallest chunk_id).

    An aggregation rather than a window, so repeats are reduced inside each task before the
    shuffle: an append written twice costs one row per id and task, not two.
    """
    cols = [c for c in chunks.columns if c != "chunk_int_id"]
    best = chunks.groupBy("chunk_int_id").agg(F.min_by(F.struct(*cols), "chunk_id").alias("_c"))
    return best.select("chunk_int_id", *[F.col(f"_c.{c}").alias(c) for c in cols]).select(*chunks.columns)


def build_index(chunks: DataFrame, paths: IndexPaths, dim: int | None = None, encoder: str | None = None) -> None:
    """Replace the index at ``paths`` with one vector and one metadata row per valid chunk id.

    The one-row-per-id table is shuffled once and kept for both writes, so the chunk store
    is not shuffled a second time and both tables hold the same ids. ``encoder`` names what
    made the vectors.
    """
    ok, rejected, dim = valid_chunks(chunks, dim)
    rejected.select("chunk_id", "chunk_int_id", "source", "reason").write.mode("overwrite").parquet(paths.rejects)
    _replace_tables(one_per_id(ok.select(*METADATA_COLUMNS, "embedding")), paths, encoder, dim)


def latest_valid_chunks(chunks: DataFrame, dim: int | None = None) -> DataFrame:
    """What an index in line with the chunk store holds: the latest valid chunk of every position, one per id."""
    ok, _ = split_valid(latest_chunks_by_position(chunks), infer_dimension(chunks) if dim is None else dim)
    return one_per_id(ok.select(*METADATA_COLUMNS, "embedding"))


def sync_index(chunks: DataFrame, paths: IndexPaths, dim: int | None = None) -> DataFrame:
    """Make the index hold exactly the latest valid chunk of every position in the chunk store.

    Returns what was done, one row per id of the old index or the new one: chunk_int_id, action,
    embedding. 'add' and 'remove' are ids of only the new or only the old index; 'keep' is an id
    that had one vector, equal to the new one; 'replace' all others. A second run keeps every id.
    """
    spark = chunks.sparkSession
    before = current_record(spark, paths)
    old, _ = load_index(spark, paths)
    dim = infer_dimension(chunks) if dim is None else dim
    _replace_tables(latest_valid_chunks(chunks, dim), paths, before.encoder, dim)
    new, _ = load_index(spark, paths)
    old = old.groupBy("chunk_int_id").agg(F.count("*").alias("entries"), F.min("embedding").alias("old"))
    both = old.join(new, "chunk_int_id", "full")
    action = F.expr("""CASE WHEN entries IS NULL THEN 'add' WHEN embedding IS NULL THEN 'remove'
                            WHEN entries = 1 AND old = embedding THEN 'keep' ELSE 'replace' END""")
    return both.select("chunk_int_id", action.alias("action"), "embedding")


def append_index(chunks: DataFrame, paths: IndexPaths, dim: int | None = None) -> None:
    """Add every valid row (repeats included) without de-duplication; replace the metadata.

    This is the original builder's behaviour: a rerun adds every vector again, and vectors of
    earlier builds lose their metadata.
    """
    spark = chunks.sparkSession
    existing, _ = load_index(spark, paths)
    if dim is None:
        first = existing.select(F.size("embedding").alias("d")).first()
        dim = int(first["d"]) if first is not None else None
    ok, rejected, _ = valid_chunks(chunks, dim)
    rejected.select("chunk_id", "chunk_int_id", "source", "reason").write.mode("append").parquet(paths.rejects)
    metadata = write_new(one_per_id(ok.select(*METADATA_COLUMNS)), paths, "metadata")
    vectors = write_new(existing.unionByName(ok.select(*VECTOR_COLUMNS)), paths, "vectors")
    record = current_record(spark, paths)
    publish(spark, paths, replace(record, number=record.number + 1, vectors=vectors, metadata=metadata))


def merge_index(chunks: DataFrame, paths: IndexPaths, dim: int | None = None) -> None:
    """Add chunks whose id the index lacks; existing rows of both tables stay untouched.

    Metadata rows are appended first, then vectors. Each append anti-joins against the table
    it writes, so a rerun, or a restart after a stop between or during the two writes, adds
    no row twice. The new rows (validated, one per id, absent from the vectors) are computed
    once and kept for both writes, so the increment is read and shuffled once, and the two
    tables receive the same chunks.
    """
    spark = chunks.sparkSession
    record = current_record(spark, paths)
    vectors, metadata = load_index(spark, paths)
    if dim is None:
        first = vectors.select(F.size("embedding").alias("d")).first()
        dim = int(first["d"]) if first is not None else None
    ok, rejected, _ = valid_chunks(chunks, dim)
    rejected.select("chunk_id", "chunk_int_id", "source", "reason").dropDuplicates(["chunk_id"]).join(
        read_written(spark, paths.rejects, "chunk_id string"), "chunk_id", "left_anti"
    ).write.mode("append").parquet(paths.rejects)
    fresh = (
        one_per_id(ok.select(*METADATA_COLUMNS, "embedding"))
        .join(vectors.select("chunk_int_id"), "chunk_int_id", "left_anti")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        fresh.select(*METADATA_COLUMNS).join(metadata.select("chunk_int_id"), "chunk_int_id", "left_anti").write.mode(
            "append"
        ).parquet(f"{paths.root}/{record.metadata}")
        fresh.select(*VECTOR_COLUMNS).write.mode("append").parquet(f"{paths.root}/{record.vectors}")
    finally:
        fresh.unpersist()


def repaired_vectors(vectors: DataFrame, metadata: DataFrame) -> DataFrame:
    """One vector per id that has metadata (the smallest by position-wise comparison) and n_dropped."""
    with_meta = vectors.join(metadata.select("chunk_int_id").distinct(), "chunk_int_id", "left_semi")
    return with_meta.groupBy("chunk_int_id").agg(
        F.min("embedding").alias("embedding"), (F.count(F.lit(1)) - 1).alias("n_dropped")
    )


def repair_index(paths: IndexPaths, spark: SparkSession) -> None:
    """Replace the vector table by ``repaired_vectors`` (n_dropped kept); metadata stays as it is."""
    record = current_record(spark, paths)
    vectors = write_new(repaired_vectors(*load_index(spark, paths)), paths, "vectors")
    publish(spark, paths, replace(record, number=record.number + 1, vectors=vectors))
