"""Dense 1-based position of each row within its key, safe for keys that hold most rows.

A window partitioned by the key would put every row of a hot key into one task. Here rows are
range-partitioned on (key, order), so a hot key spans many tasks; each task numbers its rows
per key in sorted order, and a small table of per-task counts gives every (task, key) the
number of that key's rows in earlier tasks, which is added to the local numbers. That offset
table has at most one row per task and key, so no step holds a whole key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType


def position_within_key(df: DataFrame, key: str, order: str, out: str = "position",
                        partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1 for the smallest ``order`` of each ``key``, then 2, 3, ...

    ``(key, order)`` pairs must be distinct. The result is persisted once, since it is read by
    both the count and the numbering step.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(n, key, order).sortWithinPartitions(key, order)
    schema = StructType(ranged.schema.fields + [StructField("_task", IntegerType()), StructField("_local", LongType())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        last_key, count = None, 0
        for b in batches:
            keys = b.column(key).to_pylist()
            local = np.empty(len(keys), dtype=np.int64)
            for i, k in enumerate(keys):
                count = count + 1 if k == last_key else 1
                last_key = k
                local[i] = count
            yield pa.RecordBatch.from_arrays(
                list(b.columns) + [pa.array(np.full(len(keys), task, np.int32)), pa.array(local)],
                schema=pa.schema(list(b.schema) + [pa.field("_task", pa.int32()), pa.field("_local", pa.int64())]),
            )

    numbered = ranged.mapInArrow(number, schema).persist(StorageLevel.MEMORY_AND_DISK)
    counts = numbered.groupBy(key, "_task").agg(F.max("_local").alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return (
        numbered.join(offsets, [key, "_task"])
        .withColumn(out, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_task", "_local", "_offset")
    )
