"""Top-k per group.

``row_number() <= k`` over a window is planned by Spark as a WindowGroupLimit
on both sides of the shuffle: each map task keeps only its k best rows per
group before rows move, so a hot group costs k rows per task, not its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of every group in a total order; add ``rank`` 1..k."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
