"""Tables computed ahead from the stored factor model: best movies per user, similar movies, visitors' own factors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.vectors import norm
from marquee.operators.nearest import best_items


def recommend_for_all_users(
    user_factors: DataFrame, movie_factors: DataFrame, movies: DataFrame, interactions: DataFrame, k: int = 10
) -> DataFrame:
    """userId, rank, movieId, score: each user's ``k`` best catalog movies among those without an interaction."""
    catalog = movie_factors.join(movies.select("movieId"), "movieId", "left_semi")
    best = best_items(
        user_factors.select(F.col("userId").alias("query_id"), F.col("features").alias("vector")),
        catalog.select(F.col("movieId").alias("item_id"), F.col("features").alias("vector")),
        interactions.select(F.col("userId").alias("query_id"), F.col("movieId").alias("item_id")),
        k,
    )
    return best.select(F.col("query_id").alias("userId"), "rank", F.col("item_id").alias("movieId"), "score")


def similar_movies(movie_factors: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """movieId, rank, similar_movieId, cosine: the ``k`` catalog movies whose factors point the most alike.

    Movies whose factors are all zeros have no direction and are left out.
    """
    usable = movie_factors.join(movies.select("movieId"), "movieId", "left_semi").where(norm(F.col("features")) > 0)
    queries = usable.select(F.col("movieId").alias("query_id"), F.col("features").alias("vector"))
    items = usable.select(F.col("movieId").alias("item_id"), F.col("features").alias("vector"))
    itself = usable.select(F.col("movieId").alias("query_id"), F.col("movieId").alias("item_id"))
    return best_items(queries, items, itself, k, cosine=True).select(
        F.col("query_id").alias("movieId"), "rank", F.col("item_id").alias("similar_movieId"), F.col("score").alias("cosine")
    )


def _products(vector: str, size: int) -> list:
    """The upper triangle of a vector's outer product with itself, row by row."""
    part = [F.get(vector, F.lit(i)).cast("double") for i in range(size)]
    return [part[i] * part[j] for i in range(size) for j in range(i, size)]


def visitor_factors(liked: DataFrame, movie_factors: DataFrame, regularization: float = 0.1, key: str = "session_id") -> DataFrame:
    """key, features: the vector that explains a visitor's liked list best, given the movies' factors.

    It minimises the squared error over all movies of predicting 1 for liked
    ones and 0 for the others, where a movie that is ``r`` times in the list
    weighs ``1 + r``, plus ``regularization`` times its squared length.

    The movies' part of the normal equations is the same for everyone and
    summed once; each visitor adds the liked movies. What is left per visitor
    is one small linear system, solved for a batch of visitors at a time.
    """
    first = movie_factors.select(F.size("features").alias("n")).first()
    size = first["n"] if first else 0
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    names = [f"p{i}_{j}" for i, j in pairs]
    everyone = movie_factors.select(*(c.alias(n) for c, n in zip(_products("features", size), names, strict=True)))
    shared = everyone.agg(*(F.sum(n).alias(n) for n in names)).first() if size else []

    copies = liked.groupBy(key, "movieId").agg(F.count("*").alias("r"))
    rows = copies.join(movie_factors, "movieId")
    weighted = [F.sum(F.col("r") * c).alias(n) for c, n in zip(_products("features", size), names, strict=True)]
    wanted = [F.sum((1 + F.col("r")) * F.get("features", F.lit(i)).cast("double")).alias(f"w{i}") for i in range(size)]
    sums = rows.groupBy(key).agg(F.count("*").alias("liked"), *weighted, *wanted)

    def matrices(values: np.ndarray) -> np.ndarray:
        filled = np.zeros((len(values), size, size))
        for place, (i, j) in enumerate(pairs):
            filled[:, i, j] = filled[:, j, i] = values[:, place]
        return filled

    base = matrices(np.array([list(shared)], float).reshape(1, len(pairs)))[0] + regularization * np.eye(size)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([column.to_numpy() for column in batch.columns[1:]])
            found = np.linalg.solve(base + matrices(values[:, : len(pairs)]), values[:, len(pairs) :, None])[:, :, 0]
            features = pa.FixedSizeListArray.from_arrays(found.ravel(), size).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), features], [key, "features"])

    return sums.drop("liked").mapInArrow(solve, f"{key} long, features array<double>")
