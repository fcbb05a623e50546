"""Batch text embedding inside Spark tasks (Arrow-batched; the encoder loads once per worker)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType


def _list_array(vectors: list) -> pa.Array:
    """float32 list array; ``None`` entries become NULL, failed rows are empty lists."""
    lengths = np.fromiter((0 if v is None else len(v) for v in vectors), dtype=np.int64, count=len(vectors))
    offsets = np.zeros(len(vectors) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    parts = [np.asarray(v, dtype=np.float32) for v in vectors if v is not None and len(v)]
    values = np.concatenate(parts) if parts else np.zeros(0, dtype=np.float32)
    mask = pa.array([v is None for v in vectors], pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.float32()), mask=mask)


def _encoded(texts: list[str], encoder, on_error: str) -> list[np.ndarray]:
    """One vector for each text; what becomes of a failed call is up to ``on_error``."""
    try:
        vectors = np.asarray(encoder(texts), dtype=np.float32)
        if vectors.ndim != 2 or vectors.shape[0] != len(texts):
            raise ValueError(f"encoder returned shape {vectors.shape} for {len(texts)} texts")
        return list(vectors)
    except Exception:
        if on_error == "raise":
            raise
        if on_error == "isolate" and len(texts) > 1:
            half = len(texts) // 2
            return _encoded(texts[:half], encoder, on_error) + _encoded(texts[half:], encoder, on_error)
        return [np.zeros(0, dtype=np.float32)] * len(texts)


def encode_texts(texts: list, encoder, batch_size: int, on_error: str) -> list:
    """Vectors for ``texts`` in order, NULL for a NULL text.

    An encoder call fails when it raises or returns a matrix whose row count differs from its
    input. With ``on_error="empty"`` all texts of the failed call get []; with "isolate" the call
    is made again for either half, until only the texts that fail alone get []; "raise" stops.
    """
    out: list = [None] * len(texts)
    present = [i for i, t in enumerate(texts) if t is not None]
    for s in range(0, len(present), batch_size):
        idx = present[s : s + batch_size]
        for i, vector in zip(idx, _encoded([texts[i] for i in idx], encoder, on_error)):
            out[i] = vector
    return out


def embedding_column(text: Column | str, encoder, batch_size: int = 256, on_error: str = "empty") -> Column:
    """``array<float>`` embedding of a text column, computed in encoder batches of ``batch_size``."""
    if on_error not in ("empty", "isolate", "raise"):
        raise ValueError("on_error must be 'empty', 'isolate' or 'raise'")
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arr in batches:
            yield _list_array(encode_texts(arr.to_pylist(), encoder, batch_size, on_error))

    udf = F.arrow_udf(encode, ArrayType(FloatType()))
    return udf(F.col(text) if isinstance(text, str) else text)


def embed(
    df: DataFrame,
    text_col: str,
    encoder,
    out_col: str = "embedding",
    batch_size: int = 256,
    on_error: str = "empty",
) -> DataFrame:
    """Add ``out_col`` with one vector per row; rows are never dropped."""
    return df.withColumn(out_col, embedding_column(text_col, encoder, batch_size, on_error))
