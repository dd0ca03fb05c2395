"""Movie ratings corrected for how generous or harsh their users are.

Every user and every movie has one offset from the mean rating. Together they
minimise the squared distance to all current ratings plus ``penalty`` times
the squared offsets, which keeps users and movies with few ratings near the
mean.

A user's offset follows from those of the movies they rated, so only the
movies' offsets are unknown. They solve a linear system whose matrix is never
built: multiplying by it sends a number per movie to its users and back, two
joins and two aggregates over the ratings. Conjugate gradients need a few
dozen such passes, however connected the tastes are. The matrix is at least
``penalty`` times the identity, so the length of the residual over ``penalty``
bounds the error of every single offset; that bound decides when to stop.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.ratings import latest_ratings
from marquee.storage import cut

PENALTY = 5.0
SCHEMA = "movieId bigint, ratings bigint, mean_rating double, fair_rating double"


def _through_users(pairs: DataFrame, value: Column, penalty: float) -> DataFrame:
    """movieId, back: the sum, over a movie's users, of each user's summed values, damped by the penalty."""
    users = pairs.groupBy("userId").agg((F.sum(value) / (F.count("*") + F.lit(penalty))).alias("share"))
    return pairs.select("userId", "movieId").join(users, "userId").groupBy("movieId").agg(F.sum("share").alias("back"))


def fair_ratings(ratings: DataFrame, penalty: float = PENALTY, tolerance: float = 1e-6, max_passes: int = 500) -> DataFrame:
    """movieId, ratings, mean_rating, fair_rating of every movie with a current rating.

    Each ``fair_rating`` is within ``tolerance`` stars of the exact solution;
    an error is raised if ``max_passes`` do not get there. Invalid, repeated
    and replaced ratings do not count. Without any current rating the result
    is empty.
    """
    current = cut(latest_ratings(ratings).select("userId", "movieId", "rating"), "current_ratings")
    mean = current.agg(F.avg("rating")).first()[0]
    if mean is None:
        return ratings.sparkSession.createDataFrame([], SCHEMA)
    above = F.col("rating") - F.lit(mean)
    movies = current.groupBy("movieId").agg(
        F.count("*").alias("ratings"), F.avg("rating").alias("mean_rating"), F.sum(above).alias("above")
    )
    weight = F.col("ratings") + F.lit(penalty)
    state = movies.join(_through_users(current, above, penalty), "movieId").select(
        "movieId", "ratings", "mean_rating", F.lit(0.0).alias("offset"), (F.col("above") - F.col("back")).alias("residual")
    )
    state = cut(state.withColumn("step", F.col("residual") / weight), "movie_offsets")

    for _ in range(max_passes):
        sent = current.select("userId", "movieId").join(state.select("movieId", "step"), "movieId")
        product = (weight * F.col("step") - F.col("back")).alias("product")
        state = cut(state.join(_through_users(sent, F.col("step"), penalty), "movieId").select(*state.columns, product), "movie_offsets")
        sums = state.agg(
            F.sum(F.col("step") * F.col("product")).alias("curvature"),
            *(
                F.sum(F.col(a) * F.col(b) / scale).alias(f"{a}_{b}_{name}")
                for name, scale in (("plain", F.lit(1.0)), ("scaled", weight))
                for a, b in (("residual", "residual"), ("residual", "product"), ("product", "product"))
            ),
        ).first()
        length = sums["residual_residual_scaled"] / sums["curvature"] if sums["curvature"] else 0.0

        def squared_residual(kind: str) -> float:
            """Of the residual after this step."""
            change = length * (length * sums[f"product_product_{kind}"] - 2 * sums[f"residual_product_{kind}"])
            return max(0.0, sums[f"residual_residual_{kind}"] + change)

        offset = F.col("offset") + F.lit(length) * F.col("step")
        if math.sqrt(squared_residual("plain")) <= tolerance * penalty:
            return state.select("movieId", "ratings", "mean_rating", (F.lit(mean) + offset).alias("fair_rating"))
        turn = squared_residual("scaled") / sums["residual_residual_scaled"]
        residual = F.col("residual") - F.lit(length) * F.col("product")
        state = state.select(
            "movieId", "ratings", "mean_rating", offset.alias("offset"), residual.alias("residual"),
            (residual / weight + F.lit(turn) * F.col("step")).alias("step"),
        )
    raise RuntimeError(f"offsets not within {tolerance} after {max_passes} passes")
