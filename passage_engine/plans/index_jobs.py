"""Index jobs: build, append, merge and repair the saved index, and report on its health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passage_engine.operators import diagnostics as D
from passage_engine.operators import index as I
from passage_engine.plans.common import chunk_store, saved_index
from passage_engine.session import scratch_path


def _target(spark: SparkSession, target: str | None, name: str) -> I.IndexPaths:
    return I.IndexPaths(target or scratch_path(spark, name))


def build_index(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Fresh index from the chunk store (overwrite); returns the written vector table."""
    paths = _target(spark, target, "index")
    I.build_index(chunk_store(spark, data_dir), paths)
    return I.load_index(spark, paths)[0]


def build_index_metadata(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Metadata table of a fresh index; every row has a vector and every vector a row."""
    paths = _target(spark, target, "index")
    I.build_index(chunk_store(spark, data_dir), paths)
    return I.load_index(spark, paths)[1]


def append_index(spark: SparkSession, data_dir: str, index_root: str) -> DataFrame:
    """Append the chunk store to the index at ``index_root`` without de-duplication."""
    paths = I.IndexPaths(index_root)
    I.append_index(chunk_store(spark, data_dir), paths)
    return I.load_index(spark, paths)[0]


def merge_index(spark: SparkSession, data_dir: str, index_root: str) -> DataFrame:
    """Merge the chunk store into the index at ``index_root``, skipping ids it already holds."""
    paths = I.IndexPaths(index_root)
    I.merge_index(chunk_store(spark, data_dir), paths)
    return I.load_index(spark, paths)[0]


def sync_index(spark: SparkSession, data_dir: str, index_root: str) -> DataFrame:
    """Bring the index at ``index_root`` in line with the chunk store; returns the action for every id."""
    return I.sync_index(chunk_store(spark, data_dir), I.IndexPaths(index_root))


def repair_index(spark: SparkSession, index_root: str) -> DataFrame:
    """Replace the vector table at ``index_root`` with one vector per id that has metadata."""
    paths = I.IndexPaths(index_root)
    I.repair_index(paths, spark)
    return spark.read.parquet(f"{paths.root}/{I.current_record(spark, paths).vectors}")


def repaired_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors, metadata = saved_index(spark, data_dir)
    return I.repaired_vectors(vectors, metadata)


def index_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.index_stats(*saved_index(spark, data_dir))


def orphan_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.orphan_vectors(*saved_index(spark, data_dir))


def metadata_without_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors, metadata = saved_index(spark, data_dir)
    return D.metadata_without_vectors(metadata, vectors)


def duplicate_index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors, _ = saved_index(spark, data_dir)
    return D.duplicate_index_ids(vectors)


def cluster_index_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means of the index (one vector per id, the smallest when an id has several), k <= 64."""
    from pyspark.sql import functions as F

    from passage_engine.operators.clustering import centroid_table, kmeans

    vectors, _ = saved_index(spark, data_dir)
    one = vectors.groupBy("chunk_int_id").agg(F.min("embedding").alias("embedding"))
    labels, centroids = kmeans(one)
    return labels.join(F.broadcast(centroid_table(spark, centroids)), "cluster").select(
        "chunk_int_id", "cluster", "centroid"
    )
