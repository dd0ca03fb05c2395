"""Ratings ingestion: validation, quarantine and the current-rating table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.topk import top_k

RATING_COLUMNS = ["userId", "movieId", "rating", "rated_at"]


def valid_rating(rating: Column) -> Column:
    """True for 0.5, 1.0, ..., 5.0; false for null and anything else."""
    ok = rating.between(0.5, 5.0) & (F.floor(rating * 2) == rating * 2)
    return F.coalesce(ok, F.lit(False))


def ingest_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine): distinct valid rows, and invalid rows with a reason.

    Exact repeats collapse; re-ratings at other times stay. Reasons are
    'null rating' and 'rating out of range'.
    """
    rows = ratings.select(*RATING_COLUMNS)
    valid = rows.where(valid_rating(F.col("rating"))).distinct()
    reason = F.when(F.col("rating").isNull(), F.lit("null rating")).otherwise(F.lit("rating out of range"))
    quarantine = rows.where(~valid_rating(F.col("rating"))).withColumn("reason", reason)
    return valid, quarantine


def latest_ratings(rows: DataFrame) -> DataFrame:
    """One row per (userId, movieId): latest rated_at, then the higher rating."""
    best = top_k(
        rows.select(*RATING_COLUMNS).where(valid_rating(F.col("rating"))),
        ["userId", "movieId"],
        [F.col("rated_at").desc(), F.col("rating").desc()],
        1,
        "_r",
    )
    return best.select(*RATING_COLUMNS)


def merge_latest_ratings(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current-rating table after merging ``batch`` into ``stored``.

    An older row never replaces a newer one, so merges commute and repeat
    harmlessly.
    """
    rows = batch.select(*RATING_COLUMNS)
    if stored is not None:
        rows = stored.select(*RATING_COLUMNS).unionByName(rows)
    return latest_ratings(rows)
