"""Movie details and display cards, from the catalog and landed metadata.

A details answer is the catalog row (chosen link), the genres split on the
pipe, the poster link, the plot and the first five cast names. A card is the
same information as display text: genres joined with ', ', and fallback
labels where poster, plot or cast is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import metadata as md
from marquee.functions.genres import genres_label, split_genres
from marquee.functions.ids import normalize_movie_id
from marquee.operators.catalog import attach_metadata, movie_lookup
from marquee.operators.skew import never_broadcast

DEFAULT_POSTER_BASE = "https://image.tmdb.org/t/p/w500"


def normalize_requests(requests: DataFrame, ref_col: str = "movie_ref") -> DataFrame:
    """request_id, movieId: the id typed into every details request, or null."""
    return requests.select("request_id", normalize_movie_id(F.col(ref_col)).alias("movieId"))


def movie_details(
    ids: DataFrame,
    movies: DataFrame,
    links: DataFrame,
    parsed: DataFrame,
    base_url: str = DEFAULT_POSTER_BASE,
    key: str = "request_id",
) -> DataFrame:
    """key, movieId, title, genres[], poster, plot, cast[] for every resolving id.

    ``parsed`` is decoded metadata (``marquee.sources.metadata.parse_metadata``).
    Ids that do not resolve to a linked catalog movie give no row.
    """
    found = movie_lookup(ids, movies, links, key)
    joined = found.join(parsed, "tmdbId", "left")
    return joined.select(
        key,
        "movieId",
        "title",
        split_genres(F.col("genres")).alias("genres"),
        md.poster_url(F.col("poster_path"), base_url).alias("poster"),
        md.plot_or_default(F.coalesce(F.col("has_overview"), F.lit(False)), F.col("overview")).alias("plot"),
        md.top_cast(F.col("cast_names")).alias("cast"),
    )


def display_labels(movies: DataFrame, links: DataFrame, parsed: DataFrame, base_url: str = DEFAULT_POSTER_BASE) -> DataFrame:
    """movieId, poster_label, plot_label, cast_label for every linked movie."""
    m = attach_metadata(movies, links, parsed)
    return m.select(
        "movieId",
        md.display_fallback(md.poster_url(F.col("poster_path"), base_url), md.NO_POSTER_LABEL).alias("poster_label"),
        md.display_fallback(md.plot_or_default(F.col("has_overview"), F.col("overview")), md.NO_PLOT_LABEL).alias(
            "plot_label"
        ),
        md.display_fallback(F.array_join(md.top_cast(F.col("cast_names")), ", "), md.NO_CAST_LABEL).alias("cast_label"),
    )


def movie_cards(movies: DataFrame, links: DataFrame, parsed: DataFrame, base_url: str = DEFAULT_POSTER_BASE) -> DataFrame:
    """movieId, genres, poster, plot, cast as display text for every linked movie."""
    # these files look small, but unpacked they would fill the driver's memory as a broadcast
    m = attach_metadata(never_broadcast(movies), links, never_broadcast(parsed))
    return m.select(
        "movieId",
        genres_label(F.col("genres")).alias("genres"),
        md.display_fallback(md.poster_url(F.col("poster_path"), base_url), md.NO_POSTER_LABEL).alias("poster"),
        md.display_fallback(md.plot_or_default(F.col("has_overview"), F.col("overview")), md.NO_PLOT_LABEL).alias(
            "plot"
        ),
        md.display_fallback(F.array_join(md.top_cast(F.col("cast_names")), ", "), md.NO_CAST_LABEL).alias("cast"),
    )


def recommendation_cards(
    recommendations: DataFrame,
    movies: DataFrame,
    links: DataFrame,
    parsed: DataFrame,
    base_url: str = DEFAULT_POSTER_BASE,
    key: str = "request_id",
) -> DataFrame:
    """Recommendations with display text; unlinked movies dropped, rank gaps kept."""
    cards = movie_cards(movies, links, parsed, base_url)
    return recommendations.join(never_broadcast(cards), "movieId").select(
        key, "rank", "movieId", "title", "rating", "genres", "poster", "plot", "cast"
    )
