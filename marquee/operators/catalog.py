"""The movie catalog: movies joined to their external ids, and its defects.

``links`` may lack a movie, hold two rows for one movie or name a movie that
``movies`` lacks. A movie is in the catalog when it has a movies row and at
least one links row. Where one metadata id must be chosen, the smallest
non-null tmdbId wins (null only when all are null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.topk import top_k

CATALOG_COLUMNS = ["movieId", "title", "genres", "imdbId", "tmdbId"]


def movie_catalog(movies: DataFrame, links: DataFrame) -> DataFrame:
    """movieId, title, genres, imdbId, tmdbId: one row per matching (movie, link) pair."""
    return movies.select("movieId", "title", "genres").join(
        links.select("movieId", "imdbId", "tmdbId"), "movieId", "inner"
    ).select(*CATALOG_COLUMNS)


def primary_links(links: DataFrame) -> DataFrame:
    """movieId, tmdbId: one row per linked movie with its smallest non-null tmdbId."""
    return links.groupBy("movieId").agg(F.min("tmdbId").alias("tmdbId"))


def linked_movies(movies: DataFrame, links: DataFrame) -> DataFrame:
    """movieId, tmdbId, title, genres for every movie with a movies row and a links row."""
    return primary_links(links).join(movies.select("movieId", "title", "genres"), "movieId").select(
        "movieId", "tmdbId", "title", "genres"
    )


def movie_lookup(ids: DataFrame, movies: DataFrame, links: DataFrame, key: str = "request_id") -> DataFrame:
    """key, movieId, tmdbId, title, genres for every (key, movieId) that resolves."""
    wanted = ids.where(F.col("movieId").isNotNull()).select(key, "movieId")
    return wanted.join(linked_movies(movies, links), "movieId").select(key, "movieId", "tmdbId", "title", "genres")


def attach_metadata(movies: DataFrame, links: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every linked movie with its decoded metadata; movies without metadata kept."""
    base = linked_movies(movies, links)
    return base.join(parsed, "tmdbId", "left").select(
        "movieId",
        "tmdbId",
        "title",
        "genres",
        "poster_path",
        F.coalesce(F.col("has_overview"), F.lit(False)).alias("has_overview"),
        "overview",
        "cast_names",
    )


def catalog_link_audit(movies: DataFrame, links: DataFrame) -> DataFrame:
    """movieId, issue, link_rows for every catalog defect.

    Issues: 'no link', 'several links', 'no tmdbId' (all links null) and
    'link without movie'.
    """
    per_movie = links.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("link_rows"), F.count("tmdbId").alias("_with_tmdb")
    )
    m = movies.select("movieId", F.lit(True).alias("_in_movies"))
    both = m.join(per_movie, "movieId", "full")
    in_movies = F.coalesce(F.col("_in_movies"), F.lit(False))
    rows = F.coalesce(F.col("link_rows"), F.lit(0)).cast("long")
    issues = F.array_compact(
        F.array(
            F.when(in_movies & (rows == 0), F.lit("no link")),
            F.when(in_movies & (rows >= 2), F.lit("several links")),
            F.when(in_movies & (rows >= 1) & (F.col("_with_tmdb") == 0), F.lit("no tmdbId")),
            F.when(~in_movies, F.lit("link without movie")),
        )
    )
    return both.select("movieId", F.explode(issues).alias("issue"), rows.alias("link_rows"))


def resolve_titles(movies: DataFrame, links: DataFrame) -> DataFrame:
    """title, movieId: the smallest catalog id bearing each exact non-null title."""
    catalog = movies.select("movieId", "title").join(links.select("movieId"), "movieId", "left_semi")
    return catalog.where(F.col("title").isNotNull()).groupBy("title").agg(F.min("movieId").alias("movieId"))


def fetch_manifest(links: DataFrame, current: DataFrame) -> DataFrame:
    """tmdbId, endpoint, url for every linked id whose current answer is missing or failed."""
    ids = links.where(F.col("tmdbId").isNotNull()).select("tmdbId").distinct()
    wanted = ids.select("tmdbId", F.explode(F.array(F.lit("movie"), F.lit("credits"))).alias("endpoint"))
    ok = current.where(F.col("status") == 200).select("tmdbId", "endpoint")
    todo = wanted.join(ok, ["tmdbId", "endpoint"], "left_anti")
    path = F.concat(F.lit("/movie/"), F.col("tmdbId").cast("string"))
    url = F.when(F.col("endpoint") == "movie", path).otherwise(F.concat(path, F.lit("/credits")))
    return todo.select("tmdbId", "endpoint", url.alias("url"))


def first_per_key(df: DataFrame, keys: list[str], order) -> DataFrame:
    """The first row of every key in ``order``."""
    return top_k(df, keys, order, 1, "_first").drop("_first")
