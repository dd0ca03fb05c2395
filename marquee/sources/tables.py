"""Declared schemas of the input tables and the one way to read them.

Tables are read with an explicit schema, never inferred, so a writer that
drifts a type fails loudly at the scan instead of deep inside a join.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L = T.LongType()
D = T.DoubleType()
S = T.StringType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "movies": _schema(("movieId", L), ("title", S), ("genres", S)),
    "links": _schema(("movieId", L), ("imdbId", L), ("tmdbId", L)),
    "ratings": _schema(("userId", L), ("movieId", L), ("rating", D), ("rated_at", TS)),
    "interactions": _schema(("userId", L), ("movieId", L), ("rating_im", D)),
    "user_factors": _schema(("userId", L), ("features", T.ArrayType(T.FloatType()))),
    "movie_factors": _schema(("movieId", L), ("features", T.ArrayType(T.FloatType()))),
    "rec_requests": _schema(("request_id", L), ("received_at", TS), ("body", S)),
    "like_events": _schema(
        ("session_id", L), ("seq", L), ("ts", TS), ("received_at", TS), ("action", S), ("movieId", L)
    ),
    "search_queries": _schema(("request_id", L), ("issued_at", TS), ("q", S)),
    "detail_requests": _schema(("request_id", L), ("requested_at", TS), ("movie_ref", S)),
    "metadata_responses": _schema(
        ("tmdbId", L), ("endpoint", S), ("status", T.IntegerType()), ("body", S), ("fetched_at", TS)
    ),
    "documents": _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)),
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def scan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored ratings row, unchanged: userId, movieId, rating, rated_at."""
    return read_table(spark, tables_dir, "ratings").select("userId", "movieId", "rating", "rated_at")
