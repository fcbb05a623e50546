"""Vector column functions (SQL form; the fast search kernel lives in operators.knn)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_l2(a: Column | str, b: Column | str) -> Column:
    """Sum of (a_i - b_i)^2 in double, added left to right; NULL when the lengths differ."""
    a, b = _col(a), _col(b)
    diffs = F.zip_with(
        a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double"))
    )
    return F.when(F.size(a) == F.size(b), F.aggregate(diffs, F.lit(0.0).cast("double"), lambda s, v: s + v))


def vector_is_finite(v: Column | str) -> Column:
    """True when no element is NULL, NaN or infinite (an empty array counts as finite)."""
    v = _col(v)
    return F.forall(
        v,
        lambda x: x.isNotNull()
        & ~F.isnan(x)
        & (x.cast("double") != F.lit(float("inf")))
        & (x.cast("double") != F.lit(float("-inf"))),
    )
