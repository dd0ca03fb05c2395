"""The most liked movies of each day, from clicks that may arrive late, twice or in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.likes import normalize_action
from marquee.operators.topk import top_k


def daily_likes(events: DataFrame) -> DataFrame:
    """day, movieId, session_id: who liked what on which day, each once."""
    liked = events.where((normalize_action(F.col("action")) == "like") & F.col("movieId").isNotNull())
    return liked.select(F.to_date("ts").alias("day"), "movieId", "session_id").distinct()


def add_likes(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The stored likes of the batch's days and those of the batch, each once."""
    return batch if stored is None else stored.unionByName(batch).distinct()


def most_liked(likes: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """day, rank, movieId, title, sessions: the ``k`` catalog movies most sessions liked each day, ties by smaller id."""
    counts = likes.groupBy("day", "movieId").agg(F.count("*").alias("sessions")).join(movies.select("movieId", "title"), "movieId")
    best = top_k(counts, ["day"], [F.desc("sessions"), F.asc("movieId")], k)
    return best.select("day", "rank", "movieId", "title", "sessions")
