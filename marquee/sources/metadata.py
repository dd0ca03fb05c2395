"""Landed answers of the movie metadata API.

Answers are fetched outside Spark and landed as rows
``(tmdbId, endpoint, status, body, fetched_at)``; a retried call lands several
rows. The *current* answer of an (id, endpoint) is its latest fetch. Older
fetches never win, whatever their status, so landing is order-independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.metadata import cast_names, has_field, response_doc, string_field
from marquee.operators.skew import never_broadcast
from marquee.operators.topk import top_k

RESPONSE_COLUMNS = ["tmdbId", "endpoint", "status", "body", "fetched_at"]


def current_responses(responses: DataFrame) -> DataFrame:
    """One row per (tmdbId, endpoint): the row with the latest fetched_at.

    Rows equal in (tmdbId, endpoint, fetched_at) are copies, so the choice
    among them does not matter.
    """
    latest = top_k(responses.select(*RESPONSE_COLUMNS), ["tmdbId", "endpoint"], [F.col("fetched_at").desc()], 1, "_r")
    return latest.select(*RESPONSE_COLUMNS)


def parse_metadata(current: DataFrame) -> DataFrame:
    """tmdbId, poster_path, has_overview, overview, cast_names: one row per tmdbId.

    ``current`` holds current responses (see ``current_responses``). Failed or
    undecodable answers count as ``{}``: poster_path null, has_overview false,
    overview null, cast_names null.
    """
    doc = response_doc(F.col("status"), F.col("body"))
    decoded = current.select("tmdbId", "endpoint", doc.alias("doc"))
    movie = decoded.where(F.col("endpoint") == "movie").select(
        "tmdbId",
        string_field(F.col("doc"), "poster_path").alias("poster_path"),
        has_field(F.col("doc"), "overview").alias("has_overview"),
        string_field(F.col("doc"), "overview").alias("overview"),
    )
    credits = decoded.where(F.col("endpoint") == "credits").select(
        "tmdbId", cast_names(F.col("doc")).alias("cast_names")
    )
    ids = current.select("tmdbId").distinct()
    return (
        ids.join(never_broadcast(movie), "tmdbId", "left")
        .join(never_broadcast(credits), "tmdbId", "left")
        .select(
            "tmdbId",
            "poster_path",
            F.coalesce(F.col("has_overview"), F.lit(False)).alias("has_overview"),
            "overview",
            "cast_names",
        )
    )


def merge_responses(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The landed table after merging ``batch`` into ``stored``: latest fetch per key.

    Idempotent and order-independent: merging the same rows again, or the
    batches in another order, gives the same table.
    """
    rows = batch.select(*RESPONSE_COLUMNS)
    if stored is not None:
        rows = stored.select(*RESPONSE_COLUMNS).unionByName(rows)
    return current_responses(rows)
