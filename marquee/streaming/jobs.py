"""Streaming jobs over landing folders, each runnable as ``(spark, tables_dir)``.

Each job reads one table as a stream (every Parquet file landing in its
folder is a new input), joins or aggregates it against static tables, and
writes each micro-batch to an idempotent sink under ``out_dir``. Progress is
checkpointed under ``out_dir/checkpoint``, so running the job again with the
same ``out_dir`` resumes where it stopped, without losing or repeating input.
The jobs run with ``availableNow``: they process what has landed and stop,
which suits scheduled runs; the same queries run continuously with another
trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.plans import search as srch
from marquee.plans.likes import LikedListStore
from marquee.plans.recommend import recommend
from marquee.plans.trending import add_likes, daily_likes, most_liked
from marquee.sources import metadata as meta
from marquee.sources.requests import liked_pairs, parse_like_requests
from marquee.sources.tables import SCHEMAS, read_table, table_path
from marquee.storage import cut, new_output_dir
from marquee.stored_table import StoredTable, hashed
from marquee.streaming.io import read_batches, read_stream, run_available, write_batch

RECS = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

LIST_SCHEMA = "session_id bigint, liked_movies array<bigint>, last_seq bigint"


def _key_schema(key: str, rest: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(key, T.LongType())] + list(rest.fields))


def _static(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


class _Recommender:
    """Recommends from the static tables, for the visitors of any micro-batch."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.tables = _static(spark, tables_dir, "ratings", "interactions", "movies", "user_factors", "movie_factors")

    def __call__(self, likes: DataFrame, key: str) -> DataFrame:
        return recommend(likes, *self.tables, key=key)


def fold_likes_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """session_id, liked_movies, last_seq, kept current as click events stream in.

    The clicks of every micro-batch are merged into the liked-list store under
    ``out_dir/lists``, which has one row per session. Merging a replayed batch
    again changes nothing.
    """
    out = out_dir or new_output_dir(spark, "liked_lists_stream")
    store = LikedListStore(spark, os.path.join(out, "lists"))
    events = read_stream(spark, table_path(tables_dir, "like_events"), SCHEMAS["like_events"], max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.merge(cut(batch, "clicks"))

    run_available(events.writeStream.foreachBatch(sink), os.path.join(out, "checkpoint"), "fold_likes_stream")
    lists = store.lists()
    return spark.createDataFrame([], LIST_SCHEMA) if lists is None else lists


def live_recommendations_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """session_id, rank, movieId, title, rating, recomputed for every session a batch touches.

    The recommendations of touched sessions replace their earlier ones in the
    table under ``out_dir/recommendations``.
    """
    out = out_dir or new_output_dir(spark, "live_recommendations")
    rec = _Recommender(spark, tables_dir)
    store = LikedListStore(spark, os.path.join(out, "lists"))
    current = StoredTable(spark, os.path.join(out, "recommendations"), hashed("session_id"))
    events = read_stream(spark, table_path(tables_dir, "like_events"), SCHEMAS["like_events"], max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        clicks = cut(batch, "clicks")
        touched = clicks.select("session_id").distinct()
        lists = store.merge(clicks).join(touched, "session_id", "left_semi")
        fresh = rec(lists.select("session_id", F.explode(F.array_distinct("liked_movies")).alias("movieId")), "session_id")

        def replaced(earlier: DataFrame | None, sessions: DataFrame) -> DataFrame:
            return fresh if earlier is None else earlier.join(sessions, "session_id", "left_anti").unionByName(fresh)

        current.merge(touched, replaced)

    run_available(events.writeStream.foreachBatch(sink), os.path.join(out, "checkpoint"), "live_recommendations_stream")
    recs = current.read()
    return spark.createDataFrame([], _key_schema("session_id", RECS)) if recs is None else recs


def recommend_requests_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """request_id, rank, movieId, title, rating for request bodies arriving on a stream.

    Rejected bodies are recorded under ``out_dir/rejected`` with their error.
    """
    out = out_dir or new_output_dir(spark, "recommend_stream")
    rec = _Recommender(spark, tables_dir)
    requests = read_stream(spark, table_path(tables_dir, "rec_requests"), SCHEMAS["rec_requests"], max_files_per_trigger)
    recs_root, rejected_root = os.path.join(out, "recommendations"), os.path.join(out, "rejected")

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_like_requests(batch).persist()
        write_batch(parsed.where(F.col("error").isNotNull()).select("request_id", "error"), rejected_root, batch_id)
        write_batch(rec(liked_pairs(parsed), "request_id"), recs_root, batch_id)
        parsed.unpersist()

    run_available(requests.writeStream.foreachBatch(sink), os.path.join(out, "checkpoint"), "recommend_requests_stream")
    return read_batches(spark, recs_root, _key_schema("request_id", RECS)).drop("batch")


def search_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """request_id, rank, movieId, title, genres for title searches arriving on a stream."""
    out = out_dir or new_output_dir(spark, "search_stream")
    (movies,) = _static(spark, tables_dir, "movies")
    index = srch.TextIndex.open(movies, "movieId", "title", os.path.join(out, "title_index"))
    queries = read_stream(spark, table_path(tables_dir, "search_queries"), SCHEMAS["search_queries"], max_files_per_trigger)
    hits_root = os.path.join(out, "hits")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(srch.search_titles(batch, index, movies), hits_root, batch_id)

    run_available(queries.writeStream.foreachBatch(sink), os.path.join(out, "checkpoint"), "search_stream")
    hits = T.StructType([
        T.StructField("request_id", T.LongType()), T.StructField("rank", T.IntegerType()),
        T.StructField("movieId", T.LongType()), T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ])
    return read_batches(spark, hits_root, hits).drop("batch")


def trending_movies_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """day, rank, movieId, title, sessions: each day's ten most liked movies, kept current as clicks stream in.

    A movie counts the sessions that liked it on the day, by the time of the
    click; unlikes take nothing back. The sessions are stored by day under
    ``out_dir/likes``, so a late click only has its own day counted again, and
    that day's rows under ``out_dir/trending`` replaced.
    """
    out = out_dir or new_output_dir(spark, "trending_movies")
    (movies,) = _static(spark, tables_dir, "movies")
    likes = StoredTable(spark, os.path.join(out, "likes"), F.col("day"))
    trending = StoredTable(spark, os.path.join(out, "trending"), F.col("day"))
    events = read_stream(spark, table_path(tables_dir, "like_events"), SCHEMAS["like_events"], max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        clicks = cut(daily_likes(batch), "daily_likes")
        days = likes.parts_of(clicks)
        likes.merge(clicks, add_likes)
        # counted from the store, so that a batch whose first half was done before a failure is finished
        top = most_liked(likes.rows(likes.latest(), days), movies) if days else None
        if top is not None:
            trending.replace(trending.latest(), top, days)

    run_available(events.writeStream.foreachBatch(sink), os.path.join(out, "checkpoint"), "trending_movies_stream")
    rows = trending.read()
    empty = "day date, rank int, movieId bigint, title string, sessions bigint"
    return spark.createDataFrame([], empty) if rows is None else rows


def land_metadata_stream(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landed table (latest fetch per tmdbId and endpoint), merged batch by batch."""
    out = out_dir or new_output_dir(spark, "landed_metadata_stream")
    table = StoredTable(spark, os.path.join(out, "landed"), hashed("tmdbId"))
    responses = read_stream(
        spark, table_path(tables_dir, "metadata_responses"), SCHEMAS["metadata_responses"], max_files_per_trigger
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.merge(cut(batch, "responses"), meta.merge_responses)

    run_available(responses.writeStream.foreachBatch(sink), os.path.join(out, "checkpoint"), "land_metadata_stream")
    landed = table.read()
    if landed is None:
        return spark.createDataFrame([], SCHEMAS["metadata_responses"])
    return landed
