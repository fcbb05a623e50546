"""Reading the service's Parquet tables by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``; a column list is pruned at the scan."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")
        df = df.select(*columns)
    return df


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parquet files that earlier runs wrote to ``path``, no rows if there are none yet.

    ``key=...`` folders under ``path`` fill a column ``key`` of the schema. Only a missing folder
    counts as empty; any other failure to read is an error.
    """
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
