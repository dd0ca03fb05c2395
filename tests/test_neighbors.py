"""Neighbour search: the salted join and the pruned search equal the plain versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators import neighbors as nb
from marquee.operators.skew import hot_keys, salted_join
from marquee.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_salted_join_equals_plain_join(spark):
    # movie 1 is hot: many raters and many visitors
    ratings = spark.createDataFrame(
        [(u, 1) for u in range(40)] + [(u, 2) for u in range(5)] + [(7, 3), (7, 3), (8, None)],
        "userId bigint, movieId bigint",
    )
    likes = spark.createDataFrame(
        [(r, 1) for r in range(6)] + [(0, 2), (1, 3), (2, 4)], "request_id bigint, movieId bigint"
    )
    hot = hot_keys(ratings, "movieId", rows_per_bucket=7)
    assert {r["movieId"]: r["_buckets"] for r in hot.collect()} == {1: 6}
    salted = salted_join(ratings, likes, "movieId", ["userId"], hot)
    plain = ratings.join(likes, "movieId")
    assert _rows(salted.select("request_id", "userId", "movieId")) == _rows(plain.select("request_id", "userId", "movieId"))
    left = salted_join(ratings, likes, "movieId", ["userId"], hot, how="left")
    assert left.count() == ratings.join(likes, "movieId", "left").count()


def test_overlap_counts_repeated_ratings_and_ignores_repeated_likes(spark):
    ratings = spark.createDataFrame(
        [(10, 1), (10, 2), (10, 3), (10, 4), (20, 1), (20, 1), (20, 3), (20, 8), (30, 2), (30, 5), (40, 1), (40, 6)],
        "userId bigint, movieId bigint",
    )
    likes = spark.createDataFrame([(0, 1), (0, 2)], "request_id bigint, movieId bigint")
    overlap = nb.user_overlap(ratings, likes)
    assert _rows(overlap) == [(0, 10, 2), (0, 20, 2), (0, 30, 1), (0, 40, 1)]
    top = nb.similar_users(overlap)
    assert [r["userId"] for r in top.orderBy("rank").collect()] == [10, 20, 30]


def test_popular_movies_are_left_out_of_the_fan_out_join(spark):
    # everyone rated movies 1 and 2; movies 3 and 4 have few raters, and user 0 rated all four
    once = [(u, m) for u in range(50) for m in (1, 2)] + [(0, 3), (0, 4), (1, 3), (2, 4)]
    likes = spark.createDataFrame([(9, m) for m in (1, 2, 3, 4)], "request_id bigint, movieId bigint")
    least = spark.createDataFrame([(9, 3)], "request_id bigint, _nth bigint")
    # with repeated rows on movie 2, only movie 1 can be spared
    for rows, spared in ((once, {1, 2}), (once + [(5, 2)] * 2, {1})):
        ratings = spark.createDataFrame(rows, "userId bigint, movieId bigint")
        counts = nb.rating_counts(ratings)
        split = nb.without_spare_movies(likes, counts, least, "request_id")
        assert {r["movieId"] for r in split.where("_skip").collect()} == spared
        joined = nb.overlap_join_rows(split.where("not _skip").select("request_id", "movieId"), nb.movie_raters(counts))
        assert joined < nb.overlap_join_rows(likes, nb.movie_raters(counts))
        exact = nb.user_overlap(ratings, likes).where("common_likes >= 3")
        found = nb.overlap_of_at_least(counts, likes, least, "request_id").where("common_likes >= 3")
        assert _rows(found) == _rows(exact)


def test_pruned_search_excludes_self(spark, data_root):
    ratings = read_table(spark, str(data_root / "sf0.01"), "ratings")
    counts = nb.rating_counts(ratings)
    likes = counts.select(F.col("userId").alias("v"), "movieId").distinct()
    exact = nb.similar_users(
        nb.user_overlap(ratings, likes, key="v").where(F.col("v") != F.col("userId")), key="v"
    )
    pruned = nb.top_neighbors(counts, likes, key="v", heavy_sizes=(5, 40), exclude_self=True,
                              direct_rows=0, direct_factor=0)
    assert _rows(pruned) == _rows(exact)


def test_visitors_are_not_broadcast_to_find_their_neighbours(spark):
    ratings = spark.createDataFrame([(u, m) for u in range(9) for m in (1, 2)] + [(0, 3), (1, 3)], "userId bigint, movieId bigint")
    likes = spark.createDataFrame([(7, 1), (7, 2), (7, 3), (8, 3)], "request_id bigint, movieId bigint")
    least = spark.createDataFrame([(7, 2)], "request_id bigint, _nth bigint")
    found = nb.overlap_of_at_least(nb.rating_counts(ratings), likes, least, "request_id")
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(7, 0, 3), (7, 1, 3), (8, 0, 1), (8, 1, 1)} <= set(_rows(found))
    # of the movies that 2 visitors and up to 9 users share, those with more than 5 pairs are dealt over tasks
    raters = nb.movie_raters(nb.rating_counts(ratings))
    assert _rows(nb.shared_movies(likes, raters, pairs_per_bucket=5)) == [(1, 2), (2, 2)]
    assert nb.shared_movies(likes, raters, most_raters=2, pairs_per_bucket=5) is None
