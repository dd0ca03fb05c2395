"""Equi-joins that stay balanced when one key holds a large share of the rows.

A sort-merge or hash join sends every row of a key to one task. When one key
is hot on both sides (a blockbuster liked by many requests and rated by many
users) that task receives both hot groups and emits their product alone.

``hot_keys`` finds the keys whose row count on the large side exceeds a
threshold and gives each a number of buckets. ``salted_join`` spreads each hot
key's large-side rows over its buckets by a hash of other columns and copies
the small side's rows of that key once per bucket; cold keys keep bucket 0 and
are joined as usual. The result is exactly the plain join.

The hot-key table is bounded: with ``n`` rows on the large side, at most
``n / threshold`` keys can exceed the threshold, and the threshold is raised
until that bound is below ``max_hot_keys``. Only then is it broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.storage import cut

BUCKETS = "_buckets"
SALT = "_salt"
# pass as ``hot`` to have an operator find the hot keys itself
AUTO = "auto"


def never_broadcast(df: DataFrame) -> DataFrame:
    """``df``, to be joined by sorting and shuffling even where its files look small.

    Spark judges a table by its files. Ids pack so well in Parquet that a few
    MB of them can fill the driver's memory once they are unpacked, and rows
    exploded from a table count as no more than the table itself.
    """
    return df.hint("merge")


def hot_keys(
    df: DataFrame,
    key: str,
    rows_per_bucket: int = 2_000_000,
    max_buckets: int = 4096,
    max_hot_keys: int = 200_000,
) -> DataFrame | None:
    """key, _buckets for every key of ``df`` with more than ``rows_per_bucket`` rows.

    The table is written to the shared folder (one pass over ``df``) and
    holds at most ``max_hot_keys`` rows, so it is safe to broadcast. None
    when no key is hot.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return hot_keys_from_counts(counts, key, "_n", rows_per_bucket, max_buckets, max_hot_keys)


def hot_keys_from_counts(
    counts: DataFrame,
    key: str,
    count_col: str,
    rows_per_bucket: int = 2_000_000,
    max_buckets: int = 4096,
    max_hot_keys: int = 200_000,
    total_rows: int | None = None,
) -> DataFrame | None:
    """As ``hot_keys`` from a table of (key, row count) already computed.

    With ``total_rows`` (the sum of the counts) at most ``rows_per_bucket``,
    no key can be hot and no job runs.
    """
    if total_rows is not None and total_rows <= rows_per_bucket:
        return None
    counts = counts.select(key, F.col(count_col).alias("_n"))
    threshold = rows_per_bucket
    while True:
        hot = counts.where(F.col("_n") > threshold).select(
            key,
            F.least(F.ceil(F.col("_n") / F.lit(threshold)), F.lit(max_buckets)).cast("int").alias(BUCKETS),
        )
        hot = cut(hot, "hot_keys")
        n_hot = hot.count()
        if n_hot == 0:
            return None
        if n_hot <= max_hot_keys:
            return hot
        threshold *= math.ceil(n_hot / max_hot_keys) + 1


def salted_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    spread_by: Sequence[str],
    hot: DataFrame | None,
    how: str = "inner",
    shuffle: bool = False,
) -> DataFrame:
    """``large.join(small, key, how)`` with hot keys split into buckets.

    ``spread_by`` names columns of ``large`` whose hash picks a row's bucket;
    they should vary within a hot key (for example the user of a rating).
    ``how`` may be ``inner`` or ``left`` (rows of ``large`` kept). Without
    hot keys (``hot`` None) it is the plain join. With ``shuffle`` no side is
    broadcast, which would leave a hot key's rows in the tasks that read them.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    if hot is None:
        return large.join(never_broadcast(small) if shuffle else small, key, how)
    hb = F.broadcast(hot)
    big = large.join(hb, key, "left").withColumn(
        SALT,
        F.when(F.col(BUCKETS).isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*spread_by), F.col(BUCKETS).cast("long")).cast("int")
        ),
    ).drop(BUCKETS)
    copies = small.join(hb, key, "left").withColumn(
        SALT,
        F.explode(
            F.when(F.col(BUCKETS).isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col(BUCKETS) - 1)
            )
        ),
    ).drop(BUCKETS)
    return big.join(never_broadcast(copies) if shuffle else copies, [key, SALT], how).drop(SALT)
