"""Neighbour search: which existing users rated the movies a visitor likes.

A visitor (a request or a browsing session, named by ``key``) likes a set of
movies. Every existing user's *overlap* is the number of ratings rows that
user has on those movies: each stored row counts, repeated rows included, and
the rating value is ignored. The most-overlapping users are the neighbours
whose own interactions feed the recommender.

The join of liked movies with ratings is the fan-out of the whole
recommender: a blockbuster is liked by many visitors and rated by many users.
Ratings are first reduced to the movies somebody likes, then to one row per
(movie, user) with its row count, so repeated rows cost nothing downstream, and the join runs through
``salted_join`` so a hot movie is spread over many tasks. The tables of visitors and of
movies are never broadcast: they would pass through the driver whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.skew import AUTO, hot_keys, hot_keys_from_counts, never_broadcast, salted_join
from marquee.operators.topk import top_k
from marquee.storage import cut


def rating_counts(ratings: DataFrame) -> DataFrame:
    """movieId, userId, n: ratings rows per (movie, user), every row counted."""
    return ratings.groupBy("movieId", "userId").agg(F.count(F.lit(1)).alias("n"))


def liked_rating_counts(ratings: DataFrame, likes: DataFrame) -> DataFrame:
    """``rating_counts`` of the movies in ``likes`` only; the other ratings are dropped before any grouping."""
    return rating_counts(ratings.join(likes.select("movieId").distinct(), "movieId", "left_semi"))


def movie_raters(counts: DataFrame) -> DataFrame:
    """movieId, raters: distinct users per movie, from ``rating_counts``."""
    return counts.groupBy("movieId").agg(F.count(F.lit(1)).alias("raters"))


def movie_hot_keys(
    counts: DataFrame,
    rows_per_bucket: int = 2_000_000,
    raters: DataFrame | None = None,
    total_rows: int | None = None,
) -> DataFrame | None:
    """Movies rated by more users than ``rows_per_bucket``, with their bucket counts; None if none."""
    if raters is None:
        raters = movie_raters(counts)
    return hot_keys_from_counts(raters, "movieId", "raters", rows_per_bucket=rows_per_bucket, total_rows=total_rows)


def overlap_join_rows(likes: DataFrame, raters: DataFrame) -> int:
    """Rows the full overlap join would emit: the sum of raters over liked movies."""
    row = visitors_and_raters(likes, raters).agg(F.sum(F.col("_visitors") * F.col("raters"))).first()
    return int(row[0] or 0)


def visitors_and_raters(likes: DataFrame, raters: DataFrame) -> DataFrame:
    """movieId, _visitors, raters: how many like and how many rated each movie that somebody likes."""
    liked = likes.groupBy("movieId").agg(F.count(F.lit(1)).alias("_visitors"))
    return liked.join(never_broadcast(raters), "movieId")


def shared_movies(
    likes: DataFrame, raters: DataFrame, most_raters: int | None = None, pairs_per_bucket: int = 20_000_000
) -> DataFrame | None:
    """Movies whose visitors and raters make more than ``pairs_per_bucket`` pairs, with their bucket counts; None if none.

    ``most_raters`` is the number of users that take part, where not all do.
    """
    rated = F.col("raters") if most_raters is None else F.least("raters", F.lit(most_raters))
    pairs = visitors_and_raters(likes, raters).select("movieId", (F.col("_visitors") * rated).alias("_pairs"))
    return hot_keys_from_counts(pairs, "movieId", "_pairs", rows_per_bucket=pairs_per_bucket)


def ratings_of_liked(
    ratings: DataFrame, likes: DataFrame, key: str = "request_id", hot: DataFrame | None | str = AUTO
) -> DataFrame:
    """key, userId, movieId: one row per ratings row on a movie the visitor liked.

    ``likes`` holds (key, movieId) with distinct liked ids; a repeated ratings
    row gives one output row per stored copy.
    """
    rated = ratings.select("userId", "movieId")
    if hot is AUTO:
        hot = hot_keys(rated, "movieId")
    joined = salted_join(rated, likes.select(key, "movieId"), "movieId", ["userId"], hot)
    return joined.select(key, "userId", "movieId")


def user_overlap(
    ratings: DataFrame,
    likes: DataFrame,
    key: str = "request_id",
    counts: DataFrame | None = None,
    hot: DataFrame | None | str = AUTO,
) -> DataFrame:
    """key, userId, common_likes: ratings rows of every user on the liked movies.

    Users without such a row are absent. ``counts`` (from ``rating_counts``)
    and ``hot`` may be passed in when several batches reuse them.
    """
    if counts is None:
        # read by the hot-key pass and the join
        counts = cut(liked_rating_counts(ratings, likes), "rating_counts")
    if hot is AUTO:
        hot = movie_hot_keys(counts)
    joined = salted_join(counts, likes.select(key, "movieId"), "movieId", ["userId"], hot)
    return joined.groupBy(key, "userId").agg(F.sum("n").cast("long").alias("common_likes"))


def similar_users(overlap: DataFrame, key: str = "request_id", n_neighbors: int = 3) -> DataFrame:
    """key, rank, userId, common_likes: the ``n_neighbors`` users with most overlap.

    Order: common_likes descending, then userId ascending. Fewer rows when
    fewer users overlap.
    """
    ranked = top_k(
        overlap.where(F.col("common_likes") >= 1),
        [key],
        [F.col("common_likes").desc(), F.col("userId").asc()],
        n_neighbors,
    )
    return ranked.select(key, F.col("rank").cast("int"), "userId", "common_likes")


def without_spare_movies(likes: DataFrame, counts: DataFrame, least: DataFrame, key: str) -> DataFrame:
    """key, movieId, _skip, _least: ``likes`` with the popular movies marked that need no fan-out join.

    ``least`` gives the overlap (``_nth``) a neighbour of a visitor must reach.
    From the most rated movie on, movies are skipped while the largest counts
    any user has on them (``_most``) sum to less than that: whoever reaches it
    has also rated a movie that is not skipped, and has an overlap of ``_least``
    on those (null for visitors without skipped movies).
    """
    rated = counts.groupBy("movieId").agg(F.max("n").alias("_most"), F.count(F.lit(1)).alias("_raters"))
    popular_first = Window.partitionBy(key).orderBy(F.desc("_raters"), "movieId").rowsBetween(Window.unboundedPreceding, 0)
    marked = likes.join(never_broadcast(rated), "movieId").join(never_broadcast(least), key, "left").withColumn(
        "_skip", F.coalesce(F.sum("_most").over(popular_first) < F.col("_nth"), F.lit(False))
    )
    missing = F.sum(F.when(F.col("_skip"), F.col("_most"))).over(Window.partitionBy(key))
    return marked.select(key, "movieId", "_skip", (F.col("_nth") - missing).alias("_least"))


def overlap_of_at_least(
    counts: DataFrame, likes: DataFrame, least: DataFrame, key: str, raters: DataFrame | None = None
) -> DataFrame:
    """``user_overlap`` of the users who reach each visitor's ``least`` overlap, and of some who do not.

    Users are found through the less popular liked movies; only those who can
    still reach the overlap are then counted on the skipped ones.
    """
    split = cut(without_spare_movies(likes, counts, least, key), "split_likes")
    if raters is None:
        raters = movie_raters(counts)
    skipped, joined = split.where("_skip").select(key, "movieId"), split.where("not _skip").drop("_skip")
    pairs = salted_join(counts, joined, "movieId", ["userId"], shared_movies(joined, raters), shuffle=True)
    found = pairs.groupBy(key, "userId").agg(F.sum("n").cast("long").alias("common_likes"), F.max("_least").alias("_least"))
    hopeful = found.where(F.col("_least").isNull() | (F.col("common_likes") >= F.col("_least")))
    hopeful = cut(hopeful.select(key, "userId", "common_likes"), "hopeful_users")
    more = hopeful.select(key, "userId").join(never_broadcast(skipped), key).join(never_broadcast(counts), ["userId", "movieId"])
    both = hopeful.unionByName(more.select(key, "userId", F.col("n").alias("common_likes")))
    return both.groupBy(key, "userId").agg(F.sum("common_likes").cast("long").alias("common_likes"))


def top_neighbors(
    counts: DataFrame,
    likes: DataFrame,
    key: str = "request_id",
    n_neighbors: int = 3,
    heavy_sizes: tuple[int, ...] = (100, 1000, 10000),
    exclude_self: bool = False,
    hot: DataFrame | None | str = AUTO,
    raters: DataFrame | None = None,
    count_rows: int | None = None,
    direct_rows: int = 5_000_000,
    direct_factor: float = 4.0,
) -> DataFrame:
    """key, rank, userId, common_likes: exactly ``similar_users(user_overlap(...))``.

    The full overlap join pairs every visitor with every rater of every liked
    movie, and popular movies are rated by nearly everyone. Instead, each round
    scores visitors against the ``H`` users with most ratings rows only (a
    broadcast table of ``H`` rows). For any other user v, overlap(v) is at most
    both v's total row count, bounded by the largest total outside the ``H``,
    and the sum over liked movies of the largest count any user outside the
    ``H`` has on that movie. A visitor whose n-th best heavy overlap beats
    that bound (or whose bound is 0) is answered exactly by the heavy users;
    the rest go to the next, larger round and finally to the exact join,
    restricted to them and to users who can reach the overlap of their n-th
    best heavy user (``overlap_of_at_least``). ``exclude_self`` drops the pair of a user with itself
    (the visitor key then names an existing user).

    A round costs a pass over ``counts`` and a few small jobs, so one runs
    only while the full join for the visitors still pending would emit more
    than ``direct_rows`` rows and more than ``direct_factor`` times the rows
    of ``counts``; below that the exact join is cheaper.

    ``counts`` is ``rating_counts(ratings)``, which may leave out movies that
    nobody in ``likes`` likes; ``likes`` holds distinct
    (key, movieId) rows; ``raters`` is ``movie_raters(counts)``.
    """
    spark = counts.sparkSession
    pending = likes.select(key, "movieId")
    answered: list[DataFrame] = []

    def ranked(overlap: DataFrame) -> DataFrame:
        if exclude_self:
            overlap = overlap.where(F.col(key) != F.col("userId"))
        return similar_users(overlap, key, n_neighbors)

    if raters is None:
        raters = movie_raters(counts)
    if count_rows is None:
        count_rows = int(raters.agg(F.sum("raters")).first()[0] or 0)
    direct_limit = max(direct_rows, direct_factor * count_rows)
    totals = nth = None

    for size in heavy_sizes:
        if overlap_join_rows(pending, raters) <= direct_limit:
            break
        if totals is None:
            totals = cut(counts.groupBy("userId").agg(F.sum("n").alias("_total")), "user_totals")
        top = totals.orderBy(F.col("_total").desc(), F.col("userId").asc()).limit(size + 1).collect()
        heavy = spark.createDataFrame([(r["userId"],) for r in top[:size]], "userId bigint")
        rest_max = int(top[size]["_total"]) if len(top) > size else 0
        heavy_counts = counts.join(F.broadcast(heavy), "userId", "left_semi")
        # a blockbuster may be liked by millions of visitors
        hot_likes = shared_movies(pending, raters, size)
        heavy_pairs = salted_join(pending, heavy_counts, "movieId", [key], hot_likes, shuffle=True)
        heavy_overlap = heavy_pairs.groupBy(key, "userId").agg(F.sum("n").cast("long").alias("common_likes"))
        best = cut(ranked(heavy_overlap), "heavy_neighbors")
        nth = best.where(F.col("rank") == n_neighbors).select(key, F.col("common_likes").alias("_nth"))
        rest_cmax = counts.join(F.broadcast(heavy), "userId", "left_anti").groupBy("movieId").agg(
            F.max("n").alias("_cmax")
        )
        bound = pending.join(never_broadcast(rest_cmax), "movieId", "left").groupBy(key).agg(
            F.least(F.lit(rest_max).cast("long"), F.coalesce(F.sum("_cmax"), F.lit(0)).cast("long")).alias("_bound")
        )
        status = cut(
            bound.join(never_broadcast(nth), key, "left").select(
                key,
                ((F.col("_bound") == 0) | F.coalesce(F.col("_nth") > F.col("_bound"), F.lit(False))).alias("_done"),
            ),
            "neighbor_status",
        )
        status = never_broadcast(status)
        answered.append(best.join(status.where("_done").select(key), key, "left_semi"))
        pending = cut(pending.join(status.where(~F.col("_done")).select(key), key, "left_semi"), "pending_likes")
        if rest_max == 0:
            break

    if nth is None:
        overlap = user_overlap(None, pending, key, counts=counts, hot=hot)
    else:
        overlap = overlap_of_at_least(counts, pending, nth, key, raters)
    answered.append(ranked(overlap))
    out = answered[0]
    for part in answered[1:]:
        out = out.unionByName(part)
    return out
