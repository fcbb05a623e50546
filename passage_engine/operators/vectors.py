"""Vector checks: index dimension, rejection reasons and length profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passage_engine.functions.vectors import vector_is_finite


def infer_dimension(df: DataFrame, vector_col: str = "embedding", key: str | None = "chunk_id") -> int | None:
    """Most common length among non-NULL, non-empty vectors (counted once per ``key``).

    Ties go to the smaller length; None when no vector qualifies.
    """
    lengths = df.where(F.array_size(vector_col) > 0).select(F.array_size(vector_col).alias("length"), *([key] if key else []))
    counted = lengths.groupBy("length").agg(
        (F.count_distinct(key) if key else F.count(F.lit(1))).alias("n")
    )
    row = counted.orderBy(F.desc("n"), F.asc("length")).first()
    return None if row is None else int(row["length"])


def rejection_reason(vector: Column | str, dim: int | None) -> Column:
    """'null', 'empty', 'wrong_length' or 'non_finite' (first that applies), else NULL."""
    v = F.col(vector) if isinstance(vector, str) else vector
    d = F.lit(-1 if dim is None else int(dim))
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(F.array_size(v) == 0, F.lit("empty"))
        .when(F.array_size(v) != d, F.lit("wrong_length"))
        .when(~vector_is_finite(v), F.lit("non_finite"))
    )


def with_rejection(df: DataFrame, dim: int | None, vector_col: str = "embedding") -> DataFrame:
    return df.withColumn("reason", rejection_reason(vector_col, dim))


def split_valid(df: DataFrame, dim: int | None, vector_col: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """(rows an index of dimension ``dim`` accepts, rejected rows with ``reason``)."""
    tagged = with_rejection(df, dim, vector_col)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def length_profile(df: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """One row per vector length (NULL vectors form their own row): rows, chunks and sources."""
    return (
        df.select(F.array_size(vector_col).cast("int").alias("length"), "chunk_id", "source")
        .groupBy("length")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("chunk_id").alias("n_chunks"),
            F.count_distinct("source").alias("n_sources"),
        )
    )
