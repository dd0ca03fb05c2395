"""Popularity over the whole ratings history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_movie_raters(ratings: DataFrame, log_registers: int = 14) -> DataFrame:
    """movieId, raters: estimated number of distinct raters per movie.

    One HyperLogLog sketch per movie is built before the shuffle, so a
    blockbuster with millions of raters costs a fixed-size sketch. With 2^14
    registers the error stays near 1%; small counts are held exactly.
    """
    sketch = F.hll_sketch_agg("userId", log_registers)
    return ratings.groupBy("movieId").agg(F.hll_sketch_estimate(sketch).cast("double").alias("raters"))
