"""Factor-vector arithmetic as native column expressions (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(u: Column, v: Column) -> Column:
    """Dot product of two float arrays, summed in DOUBLE, position by position."""
    prods = F.zip_with(u, v, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def norm(u: Column) -> Column:
    """Euclidean length of a float array, in DOUBLE."""
    return F.sqrt(dot(u, u))
