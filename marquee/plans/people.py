"""What the people in the landed casts are known for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.topk import top_k


def known_for(catalog: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """name, rank, movieId, title, billing, raters: the ``k`` movies of each person that most users rated.

    ``catalog`` holds movieId, title and cast_names, one row per movie. People
    are told apart by name alone. ``billing`` is the place of the name's first
    entry in the cast.
    """
    cast = catalog.select("movieId", "title", F.posexplode("cast_names").alias("place", "name"))
    roles = cast.groupBy("name", "movieId").agg(
        F.first("title").alias("title"), (F.min("place") + 1).cast("int").alias("billing")
    )
    # repeated ratings collapse before they are shuffled, so a blockbuster's raters do not meet in one task
    rated = ratings.join(catalog.where(F.size("cast_names") > 0).select("movieId"), "movieId", "left_semi")
    raters = rated.select("movieId", "userId").distinct().groupBy("movieId").agg(F.count("*").alias("raters"))
    counted = roles.join(raters, "movieId", "left").withColumn("raters", F.coalesce("raters", F.lit(0).cast("long")))
    best = top_k(counted, ["name"], [F.desc("raters"), F.asc("movieId")], k)
    return best.select("name", F.col("rank").cast("int"), "movieId", "title", "billing", "raters")
