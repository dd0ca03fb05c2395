"""A stored table of liked lists, merged batch by batch from raw click events.

The store keeps two tables in parts by session: ``clicks`` (session_id, seq, action,
movieId), the cleaned click log in long form, and ``lists`` (session_id,
liked_movies, last_seq). Keeping the log is what lets a late click (one whose
seq is below clicks already merged) take its place by seq: the sessions a
batch touches are replayed from their full logs with the distributed fold. Only the
parts that hold those sessions are read and written. The log is never held
as one value per session, so a very long session is no harder than many
short ones.

Merging a batch twice changes nothing, because clicks are keyed by
(session_id, seq) and ``last_seq`` is a maximum.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import likes as lk
from marquee.stored_table import StoredTable, hashed

LIST_COLUMNS = ["session_id", "liked_movies", "last_seq"]
CLICK_COLUMNS = ["session_id", "seq", "action", "movieId"]


class LikedListStore:
    def __init__(self, spark: SparkSession, path: str):
        self.clicks = StoredTable(spark, os.path.join(path, "clicks"), hashed("session_id"))
        self.table = StoredTable(spark, os.path.join(path, "lists"), hashed("session_id"))

    def lists(self) -> DataFrame | None:
        """session_id, liked_movies, last_seq of the newest version."""
        t = self.table.read()
        return None if t is None else t.select(*LIST_COLUMNS)

    def merge(self, events: DataFrame) -> DataFrame:
        """Merge raw like events into the store; returns the new lists."""
        clicks, table = self.clicks.latest(), self.table.latest()
        parts = self.clicks.touched_parts(table, events)
        all_clicks, lists = merge_lists(self.clicks.rows(clicks, parts), self.table.rows(table, parts), events)
        self.clicks.replace(clicks, all_clicks, parts)
        self.table.replace(table, lists, parts)
        return self.lists()


def merge_lists(
    stored_clicks: DataFrame | None, stored_lists: DataFrame | None, events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(clicks, lists) after merging raw ``events`` into the stored tables."""
    batch_clicks, _ = lk.clean_like_events(events)
    batch_clicks = batch_clicks.select(*CLICK_COLUMNS)
    last_b = lk.session_last_seq(events)
    clicks = batch_clicks if stored_clicks is None else stored_clicks.select(*CLICK_COLUMNS).unionByName(batch_clicks)
    clicks = clicks.dropDuplicates(["session_id", "seq"])
    touched = last_b.select("session_id")
    if stored_lists is None:
        sessions, rest = last_b, None
    else:
        old = stored_lists.join(touched, "session_id", "left_semi")
        rest = stored_lists.join(touched, "session_id", "left_anti").select(*LIST_COLUMNS)
        sessions = last_b.join(old.select("session_id", F.col("last_seq").alias("_old")), "session_id", "left").select(
            "session_id", F.greatest("last_seq", "_old").alias("last_seq")
        )
    replayed = lk.fold_likes(clicks.join(touched, "session_id", "left_semi"))
    fresh = lk.liked_lists(replayed, sessions)
    return clicks, fresh if rest is None else rest.unionByName(fresh)
