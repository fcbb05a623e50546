"""Session helpers: shared scratch folders and parallelism checks."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Folder that every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage (HDFS, S3, ...). Only a local-mode
    session without the setting gets a fresh local folder, so tests can run anywhere.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="passage-ckpt-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
            )
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one job run."""
    return f"{shared_root(spark)}/passage_engine/{name}-{uuid.uuid4().hex[:12]}"


def default_parallelism(spark: SparkSession) -> int:
    return max(1, spark.sparkContext.defaultParallelism)


def input_bytes(df: DataFrame) -> int:
    """Size of the tables that ``df`` reads, as the optimizer estimates it; nothing is run."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(str(leaves.apply(k).stats().sizeInBytes())) for k in range(leaves.size()))


def spread(df: DataFrame, min_partitions: int) -> DataFrame:
    """Deal a DataFrame with a small input out over ``min_partitions`` tasks.

    Costly per-row stages (parsing, encoding, vector scoring) should not run in one task just
    because the input file has one row group. A scan that has enough splits is left alone, and
    so is a shuffled frame whose input would fill that many, so this adds no shuffle at scale.
    Only the plan is looked at: counting the partitions of a shuffled frame would run it.
    """
    if "Exchange" in df._jdf.queryExecution().executedPlan().toString():
        split = df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        few = input_bytes(df) < min_partitions * split
    else:
        few = df.rdd.getNumPartitions() < min_partitions
    return df.repartition(min_partitions) if few else df
