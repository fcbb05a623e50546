"""Intermediate tables in the shared folder."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from passage_engine.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage and computes the rows once, and any executor can be lost afterwards.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of at most some fifty bytes that are sent to all executors instead of shuffling texts to them.
SENT_ROWS = 2_000_000


def sent_if_small(table: DataFrame, rows: int = SENT_ROWS) -> DataFrame:
    """``table``, a stored one of narrow rows, marked for a broadcast join when it has few rows."""
    return F.broadcast(table) if table.count() <= rows else table


def free_memory() -> None:
    """Give what a finished task has freed back to the system.

    Python workers live on between tasks and would hold it beside the executor's own memory.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)
