"""Why each recommendation was made: the similar user behind it and what that user shares with the visitor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.neighbors import liked_rating_counts
from marquee.operators.skew import never_broadcast
from marquee.plans.recommend import find_neighbors, recommend
from marquee.storage import cut


def shared_likes(likes: DataFrame, neighbors: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """request_id, userId, common_likes, shared_movies, shared_titles of every neighbour of every request.

    ``likes`` holds request_id, place, movieId; both lists are in order of
    ``place``. Movies without a title are missing from ``shared_titles`` only.
    """
    theirs = ratings.join(neighbors.select("userId").distinct(), "userId", "left_semi")
    shared = (
        never_broadcast(neighbors).join(never_broadcast(likes), "request_id")
        .join(never_broadcast(liked_rating_counts(theirs, likes)), ["userId", "movieId"])
        .join(never_broadcast(movies.select("movieId", "title")), "movieId", "left")
    )
    listed = F.array_sort(F.collect_list(F.struct("place", "movieId", "title")))
    grouped = shared.groupBy("request_id", "userId").agg(F.sum("n").alias("common_likes"), listed.alias("shared"))
    return grouped.select(
        "request_id", "userId", "common_likes",
        F.col("shared.movieId").alias("shared_movies"), F.array_compact("shared.title").alias("shared_titles"),
    )


def explain_recommendations(
    parsed: DataFrame,
    ratings: DataFrame,
    interactions: DataFrame,
    movies: DataFrame,
    user_factors: DataFrame,
    movie_factors: DataFrame,
) -> DataFrame:
    """request_id, rank, movieId, neighbor_id, common_likes, shared_movies, shared_titles per recommendation.

    ``parsed`` holds decoded request bodies. The rows are those of
    ``recommend`` for the same requests.
    """
    valid = parsed.where(F.col("error").isNull())
    likes = cut(
        valid.select("request_id", F.posexplode(F.array_distinct("liked_movies")).alias("place", "movieId")), "placed_likes"
    )
    neighbors = find_neighbors(likes.select("request_id", "movieId"), ratings)
    recommended = recommend(
        likes, ratings, interactions, movies, user_factors, movie_factors, neighbors=neighbors, with_neighbor=True
    )
    reasons = shared_likes(likes, neighbors, ratings, movies)
    return recommended.join(never_broadcast(reasons), ["request_id", "userId"]).select(
        "request_id", "rank", "movieId", F.col("userId").alias("neighbor_id"), "common_likes", "shared_movies", "shared_titles"
    )
