"""Recommendation golden cases and laws: batches equal single requests, layout does not matter."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators.neighbors import liked_rating_counts, similar_users, user_overlap
from marquee.plans.details import recommendation_cards
from marquee.plans.explain import shared_likes

MOVIES = [(1, "Star Wars (1977)", "Action|Sci-Fi"), (2, "Star Trek (1979)", "Sci-Fi"), (3, "Lone Star (1996)", "Drama"),
          (4, "Stardust (2007)", "Fantasy"), (5, "Emma (1996)", "Romance"), (6, "Emma (1996)", "Drama|Romance"),
          (7, "Bug's Life, A (1998)", None)]
LINKS = [(1, 11), (2, 12), (3, None), (5, 15), (6, 16), (7, 17), (8, 18)]
ITEM = {1: [1, 1], 2: [1, 1], 3: [0.75, 0.25], 4: [0.625, 0], 5: [0, 0.125], 6: [1, 1], 7: [1, 1], 8: [1, 1]}
USER = {10: [1, 0], 20: [0.5, 0.5], 30: [0, 1], 40: [1, 1]}
RATED = {10: [1, 2, 3, 4], 20: [1, 1, 3, 8], 30: [2, 5], 40: [1, 6]}


def _tables(spark):
    movies = spark.createDataFrame(MOVIES, "movieId bigint, title string, genres string")
    links = spark.createDataFrame([(m, None, t) for m, t in LINKS], "movieId bigint, imdbId bigint, tmdbId bigint")
    ratings = spark.createDataFrame([(u, m) for u, ms in RATED.items() for m in ms], "userId bigint, movieId bigint")
    interactions = ratings.distinct().withColumn("rating_im", F.lit(1.0))
    uf = spark.createDataFrame([(u, [float(x) for x in v]) for u, v in USER.items()], "userId bigint, features array<float>")
    mf = spark.createDataFrame([(m, [float(x) for x in v]) for m, v in ITEM.items()], "movieId bigint, features array<float>")
    return movies, links, ratings, interactions, uf, mf


def test_only_movie_ids_are_broadcast_to_explain(spark):
    movies, _, ratings, *_ = _tables(spark)
    likes = spark.createDataFrame([(0, 0, 1), (0, 1, 2)], "request_id long, place int, movieId long")
    neighbors = ratings.where("movieId = 1").select(F.lit(0).cast("long").alias("request_id"), "userId").distinct()
    plan = shared_likes(likes, neighbors, ratings, movies)._jdf.queryExecution().executedPlan().toString()
    assert all("LeftSemi" in line for line in plan.splitlines() if "BroadcastHashJoin" in line)
