"""Runnable jobs: each reads the input tables from a folder and returns its result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
table per name (``movies.parquet``, ``ratings.parquet``, ...). Jobs that
publish tables write them under ``out_dir`` (default: a new folder under the
session's shared ``spark.checkpoint.dir``) and return the written table read
back, so the caller's actions never recompute the job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.genres import genres_label, split_genres as split_genres_col
from marquee.functions.metadata import metadata_url, plot_or_default, poster_url, top_cast
from marquee.operators import catalog as cat
from marquee.operators import likes as lk
from marquee.operators import neighbors as nb
from marquee.operators import scoring as sc
from marquee.operators.audiences import also_rated
from marquee.operators.fair_ratings import fair_ratings
from marquee.operators.minhash import approx_similar_users as _approx_similar_users
from marquee.operators.popularity import approx_movie_raters as _approx_movie_raters
from marquee.operators.skew import never_broadcast
from marquee.plans import details as dt
from marquee.plans import factors as fct
from marquee.plans import search as srch
from marquee.plans.explain import explain_recommendations as _explain_recommendations
from marquee.plans.people import known_for as _known_for
from marquee.plans.recommend import recommend
from marquee.sources import metadata as meta
from marquee.sources import ratings as rt
from marquee.sources.records import export_records, import_records, json_lines
from marquee.sources.requests import liked_pairs, parse_like_requests as _parse_like_requests
from marquee.sources.tables import SCHEMAS, read_table, scan_ratings as _scan_ratings
from marquee.storage import cut, exists, materialize, new_output_dir
from marquee.stored_table import StoredTable, hashed

POSTER_BASE = dt.DEFAULT_POSTER_BASE


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or new_output_dir(spark, name)


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


# --------------------------------------------------------------------------
# recommendation requests


def _valid_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    (requests,) = _t(spark, tables_dir, "rec_requests")
    return liked_pairs(_parse_like_requests(requests))


def parse_like_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """request_id, liked_movies, error for every raw request body."""
    (requests,) = _t(spark, tables_dir, "rec_requests")
    return _parse_like_requests(requests)


def ratings_of_liked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """request_id, userId, movieId: ratings rows on each valid request's liked movies."""
    (ratings,) = _t(spark, tables_dir, "ratings")
    return nb.ratings_of_liked(ratings, _valid_likes(spark, tables_dir))


def user_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """request_id, userId, common_likes per valid request."""
    (ratings,) = _t(spark, tables_dir, "ratings")
    return nb.user_overlap(ratings, _valid_likes(spark, tables_dir))


def _neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    (ratings,) = _t(spark, tables_dir, "ratings")
    likes = cut(_valid_likes(spark, tables_dir), "likes")
    return nb.top_neighbors(cut(nb.liked_rating_counts(ratings, likes), "rating_counts"), likes)


def similar_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """request_id, rank, userId, common_likes: the three most-overlapping users."""
    return _neighbors(spark, tables_dir)


def neighbor_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """request_id, userId, movieId, rating_im: every interactions row of the neighbours."""
    (interactions,) = _t(spark, tables_dir, "interactions")
    nbrs = cut(_neighbors(spark, tables_dir), "neighbors")
    return sc.neighbor_candidates(interactions, nbrs.select("request_id", "userId")).select(
        "request_id", "userId", "movieId", "rating_im"
    )


def score_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """userId, movieId, score for every distinct interactions pair with factors."""
    interactions, uf, mf = _t(spark, tables_dir, "interactions", "user_factors", "movie_factors")
    return sc.score_pairs(interactions, uf, mf)


def exclude_liked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """request_id, userId, movieId, title, score: all scorable unseen candidates."""
    interactions, movies, uf, mf = _t(spark, tables_dir, "interactions", "movies", "user_factors", "movie_factors")
    likes = _valid_likes(spark, tables_dir)
    nbrs = cut(_neighbors(spark, tables_dir), "neighbors")
    return sc.exclude_liked(interactions, nbrs, likes, movies, uf, mf)


def _recommend_requests(
    spark: SparkSession, requests: DataFrame, tables_dir: str, dedupe: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(recommendations, rejected, parsed) for a DataFrame of raw request bodies."""
    # parsed once: the rejects and the liked lists are both read from it
    parsed = cut(_parse_like_requests(requests), "parsed_requests")
    rejected = parsed.where(F.col("error").isNotNull()).select("request_id", "error")
    ratings, interactions, movies, uf, mf = _t(
        spark, tables_dir, "ratings", "interactions", "movies", "user_factors", "movie_factors"
    )
    recs = recommend(liked_pairs(parsed), ratings, interactions, movies, uf, mf, key="request_id", dedupe=dedupe)
    return recs, rejected, parsed


def recommend_for_requests(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, dedupe: bool = False
) -> DataFrame:
    """Ten best unseen movies for every valid request body; rejected bodies written aside.

    Writes ``recommendations`` and ``rejected`` (request_id, error) under
    ``out_dir`` and returns the recommendations.
    """
    out = _out(spark, out_dir, "recommendations")
    (requests,) = _t(spark, tables_dir, "rec_requests")
    recs, rejected, _ = _recommend_requests(spark, requests, tables_dir, dedupe=dedupe)
    materialize(rejected, os.path.join(out, "rejected"))
    return materialize(recs, os.path.join(out, "recommendations"))


def recommend_dedupe(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """As ``recommend_for_requests`` with each movie at most once per request."""
    return recommend_for_requests(spark, tables_dir, out_dir, dedupe=True)


def _parsed_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    (responses,) = _t(spark, tables_dir, "metadata_responses")
    return meta.parse_metadata(meta.current_responses(responses))


def recommendation_cards(
    spark: SparkSession, tables_dir: str, base_url: str = POSTER_BASE, out_dir: str | None = None
) -> DataFrame:
    """Recommendations with display-ready genres, poster, plot and cast."""
    out = _out(spark, out_dir, "recommendation_cards")
    (requests,) = _t(spark, tables_dir, "rec_requests")
    recs, _, _ = _recommend_requests(spark, requests, tables_dir)
    recs = materialize(recs, os.path.join(out, "recommendations"))
    movies, links = _t(spark, tables_dir, "movies", "links")
    return dt.recommendation_cards(recs, movies, links, _parsed_metadata(spark, tables_dir), base_url)


def export_recommendations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recommendations, also written as one JSON response record per request.

    Valid requests give ``{request_id, recommendations: [{movieId, title,
    rating}, ...]}`` in rank order (an empty list without candidates); rejected
    ones give ``{request_id, error}``. Written as JSON lines under
    ``out_dir/responses``.
    """
    out = _out(spark, out_dir, "export_recommendations")
    (requests,) = _t(spark, tables_dir, "rec_requests")
    recs, rejected, parsed = _recommend_requests(spark, requests, tables_dir)
    recs = materialize(recs, os.path.join(out, "recommendations"))
    per_request = recs.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "movieId", "title", "rating"))).alias("_r")
    )
    valid = parsed.where(F.col("error").isNull()).select("request_id")
    entries = F.transform(
        F.coalesce(F.col("_r"), F.array().cast(per_request.schema["_r"].dataType)),
        lambda e: F.struct(e["movieId"].alias("movieId"), e["title"].alias("title"), e["rating"].alias("rating")),
    )
    ok = json_lines(valid.join(never_broadcast(per_request), "request_id", "left").select("request_id", entries.alias("recommendations")))
    bad = json_lines(rejected.select("request_id", "error"))
    ok.unionByName(bad).write.text(os.path.join(out, "responses"))
    return recs


# --------------------------------------------------------------------------
# sessions and liked lists


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    (events,) = _t(spark, tables_dir, "like_events")
    clicks, _ = lk.clean_like_events(events)
    return clicks


def ingest_like_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned click events; quarantined rows written aside with their reason."""
    out = _out(spark, out_dir, "like_events")
    (events,) = _t(spark, tables_dir, "like_events")
    clicks, quarantine = lk.clean_like_events(events)
    materialize(quarantine, os.path.join(out, "quarantine"))
    return materialize(clicks, os.path.join(out, "clicks"))


def fold_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """session_id, pos, movieId: every session's final liked list."""
    return lk.fold_likes(_clicks(spark, tables_dir))


def liked_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """session_id, movieId, title for the distinct catalog movies of every final list."""
    movies, links = _t(spark, tables_dir, "movies", "links")
    folded = lk.fold_likes(_clicks(spark, tables_dir)).select("session_id", "movieId").distinct()
    catalog = movies.select("movieId", "title").join(links.select("movieId"), "movieId", "left_semi")
    return folded.join(catalog, "movieId").select("session_id", "movieId", "title")


def resolve_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """title, movieId: the smallest catalog id bearing each title."""
    movies, links = _t(spark, tables_dir, "movies", "links")
    return cat.resolve_titles(movies, links)


def unlike_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """session_id, pos, movieId: liked lists when an unlike goes through the title."""
    movies, links = _t(spark, tables_dir, "movies", "links")
    clicks = lk.retarget_unlikes(_clicks(spark, tables_dir), lk.title_targets(movies, links))
    return lk.fold_likes(clicks)


def merge_liked_lists(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored liked-list table at ``out_dir`` after merging the click events.

    Running it again with the same ``out_dir`` merges the events again, which
    changes nothing; new event files merge the same way.
    """
    from marquee.plans.likes import LikedListStore

    (events,) = _t(spark, tables_dir, "like_events")
    store = LikedListStore(spark, _out(spark, out_dir, "liked_lists"))
    store.merge(events)
    return store.lists()


def recommend_for_sessions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """session_id, rank, movieId, title, rating from every session's final liked list."""
    out = _out(spark, out_dir, "session_recommendations")
    ratings, interactions, movies, uf, mf = _t(
        spark, tables_dir, "ratings", "interactions", "movies", "user_factors", "movie_factors"
    )
    likes = lk.fold_likes(_clicks(spark, tables_dir)).select("session_id", "movieId").distinct()
    recs = recommend(likes, ratings, interactions, movies, uf, mf, key="session_id")
    return materialize(recs, os.path.join(out, "recommendations"))


def session_recommendation_cards(
    spark: SparkSession, tables_dir: str, base_url: str = POSTER_BASE, out_dir: str | None = None
) -> DataFrame:
    """Display cards for every session's recommendations."""
    recs = recommend_for_sessions(spark, tables_dir, out_dir)
    movies, links = _t(spark, tables_dir, "movies", "links")
    return dt.recommendation_cards(recs, movies, links, _parsed_metadata(spark, tables_dir), base_url, key="session_id")


# --------------------------------------------------------------------------
# catalog, ratings and metadata


def movie_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movie joined to its links rows."""
    movies, links = _t(spark, tables_dir, "movies", "links")
    return cat.movie_catalog(movies, links)


def export_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catalog, written as JSON records under ``out_dir/records``."""
    out = _out(spark, out_dir, "catalog_export")
    catalog = movie_catalog(spark, tables_dir)
    export_records(catalog, os.path.join(out, "records"))
    return catalog


CATALOG_SCHEMA = T.StructType(list(SCHEMAS["movies"].fields) + list(SCHEMAS["links"].fields[1:]))


def import_catalog_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The exported catalog read back with its declared schema.

    Records that do not fit it are written to ``out_dir/rejects`` as raw text.
    """
    out = _out(spark, out_dir, "catalog_export")
    export_catalog(spark, tables_dir, out)
    records, rejects = import_records(spark, os.path.join(out, "records"), CATALOG_SCHEMA)
    rejects.write.parquet(os.path.join(out, "rejects"))
    return records


def catalog_link_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """movieId, issue, link_rows for every catalog defect."""
    movies, links = _t(spark, tables_dir, "movies", "links")
    return cat.catalog_link_audit(movies, links)


def split_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """movieId, genre_list for every movie."""
    (movies,) = _t(spark, tables_dir, "movies")
    return movies.select("movieId", split_genres_col(F.col("genres")).alias("genre_list"))


def join_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """movieId, genres_label: genres joined with ', ' for display."""
    (movies,) = _t(spark, tables_dir, "movies")
    return movies.select("movieId", genres_label(F.col("genres")).alias("genres_label"))


def scan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ratings row unchanged, read with the declared schema."""
    return _scan_ratings(spark, tables_dir)


def ingest_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct valid ratings; invalid rows written to a quarantine with a reason."""
    out = _out(spark, out_dir, "ratings")
    (ratings,) = _t(spark, tables_dir, "ratings")
    valid, quarantine = rt.ingest_ratings(ratings)
    materialize(quarantine, os.path.join(out, "quarantine"))
    return materialize(valid, os.path.join(out, "ratings"))


def upsert_latest_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current rating of every (user, movie), merged into the stored table at ``out_dir``."""
    (ratings,) = _t(spark, tables_dir, "ratings")
    table = StoredTable(spark, _out(spark, out_dir, "latest_ratings"), hashed("userId"))
    return table.merge(ratings, rt.merge_latest_ratings)


def approx_movie_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """movieId, raters: estimated distinct raters per movie."""
    (ratings,) = _t(spark, tables_dir, "ratings")
    return _approx_movie_raters(ratings)


def land_metadata_responses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The landed table at ``out_dir``: current response per (tmdbId, endpoint)."""
    (responses,) = _t(spark, tables_dir, "metadata_responses")
    table = StoredTable(spark, _out(spark, out_dir, "landed_metadata"), hashed("tmdbId"))
    return table.merge(responses, meta.merge_responses)


def metadata_fetch_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tmdbId, endpoint, url still to fetch: missing or failed current answers."""
    links, responses = _t(spark, tables_dir, "links", "metadata_responses")
    return cat.fetch_manifest(links, meta.current_responses(responses))


def metadata_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """movieId, tmdbId, movie_url, credits_url for every links row."""
    (links,) = _t(spark, tables_dir, "links")
    return links.select(
        "movieId",
        "tmdbId",
        metadata_url(F.col("tmdbId"), "movie").alias("movie_url"),
        metadata_url(F.col("tmdbId"), "credits").alias("credits_url"),
    )


def parse_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One decoded metadata row per tmdbId."""
    return _parsed_metadata(spark, tables_dir)


def poster_url_job(spark: SparkSession, tables_dir: str, base_url: str = POSTER_BASE) -> DataFrame:
    """tmdbId, poster: full poster link from the current movie answer, or ''."""
    return _parsed_metadata(spark, tables_dir).select("tmdbId", poster_url(F.col("poster_path"), base_url).alias("poster"))


def plot_or_default_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tmdbId, plot: the overview when present, else the default text."""
    return _parsed_metadata(spark, tables_dir).select(
        "tmdbId", plot_or_default(F.col("has_overview"), F.col("overview")).alias("plot")
    )


def top_cast_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """tmdbId, cast: the first ``n`` billed names."""
    return _parsed_metadata(spark, tables_dir).select("tmdbId", top_cast(F.col("cast_names"), n).alias("cast"))


def attach_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every linked movie with its decoded metadata (nulls when none)."""
    movies, links = _t(spark, tables_dir, "movies", "links")
    return cat.attach_metadata(movies, links, _parsed_metadata(spark, tables_dir))


def display_fallback(spark: SparkSession, tables_dir: str, base_url: str = POSTER_BASE) -> DataFrame:
    """movieId, poster_label, plot_label, cast_label for every linked movie."""
    movies, links = _t(spark, tables_dir, "movies", "links")
    return dt.display_labels(movies, links, _parsed_metadata(spark, tables_dir), base_url)


def normalize_movie_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """request_id, movieId parsed from every details request."""
    (requests,) = _t(spark, tables_dir, "detail_requests")
    return dt.normalize_requests(requests)


def movie_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """request_id, movieId, tmdbId, title, genres for every resolving details request."""
    requests, movies, links = _t(spark, tables_dir, "detail_requests", "movies", "links")
    return cat.movie_lookup(dt.normalize_requests(requests), movies, links)


def movie_details(spark: SparkSession, tables_dir: str, base_url: str = POSTER_BASE) -> DataFrame:
    """request_id, movieId, title, genres[], poster, plot, cast[] per details request."""
    requests, movies, links = _t(spark, tables_dir, "detail_requests", "movies", "links")
    return dt.movie_details(
        dt.normalize_requests(requests), movies, links, _parsed_metadata(spark, tables_dir), base_url
    )


# --------------------------------------------------------------------------
# search


def _title_index(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> srch.TextIndex:
    """The title index at ``index_dir`` when one was written there, else a new one built there."""
    (movies,) = _t(spark, tables_dir, "movies")
    return srch.TextIndex.open(movies, "movieId", "title", index_dir or new_output_dir(spark, "title_index"))


def build_title_index(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """Postings (term, movieId, pos, dl) of all titles; vocabulary written beside them."""
    return _title_index(spark, tables_dir, index_dir).postings.select("term", "movieId", "pos", "dl")


def title_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """term, df over all titles."""
    (movies,) = _t(spark, tables_dir, "movies")
    from marquee.operators.search import build_index, vocabulary

    return vocabulary(build_index(movies, "movieId", "title"), "movieId")


def expand_prefix(
    spark: SparkSession, tables_dir: str, max_expansions: int = 10, index_dir: str | None = None
) -> DataFrame:
    """request_id, exp_rank, term: expansions of every query's last token."""
    (queries,) = _t(spark, tables_dir, "search_queries")
    return srch.expansions_for(queries, _title_index(spark, tables_dir, index_dir), max_expansions)


def match_phrase_prefix(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """request_id, movieId, tf: titles matching every query."""
    (queries,) = _t(spark, tables_dir, "search_queries")
    return srch.match_phrase_prefix(queries, _title_index(spark, tables_dir, index_dir))


def score_hits(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """request_id, movieId, score: BM25 of every matching title."""
    (queries,) = _t(spark, tables_dir, "search_queries")
    return srch.score_hits(queries, _title_index(spark, tables_dir, index_dir))


def search_titles(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """request_id, rank, movieId, title, genres: first page of hits per query.

    Loads the title index from ``index_dir`` when one was built there, else
    builds it first. Queries without tokens are skipped without error.
    """
    queries, movies = _t(spark, tables_dir, "search_queries", "movies")
    return srch.search_titles(queries, _title_index(spark, tables_dir, index_dir), movies)


def search_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """request_id, rank, doc_id, score: the same search over the documents corpus.

    The index stays under ``out_dir`` and later runs load it.
    """
    queries, docs = _t(spark, tables_dir, "search_queries", "documents")
    index = srch.TextIndex.open(docs, "doc_id", "text", os.path.join(_out(spark, out_dir, "document_index"), "index"))
    return srch.search(queries, index)


def existing_user_neighbors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """userId, rank, neighbor_id, common_likes: the 3 users closest to every rater.

    Every rater is treated as a visitor whose liked movies are the movies it
    rated; the pruned neighbour search keeps this from pairing every user with
    every co-rater of a blockbuster.
    """
    out = _out(spark, out_dir, "user_neighbors")
    (ratings,) = _t(spark, tables_dir, "ratings")
    counts = materialize(nb.rating_counts(ratings), os.path.join(out, "rating_counts"))
    likes = counts.select(F.col("userId").alias("_visitor"), "movieId").distinct()
    found = nb.top_neighbors(counts, likes, key="_visitor", exclude_self=True)
    result = found.select(
        F.col("_visitor").alias("userId"), "rank", F.col("userId").alias("neighbor_id"), "common_likes"
    )
    return materialize(result, os.path.join(out, "neighbors"))


# --------------------------------------------------------------------------
# factor model


def train_factors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """side, id, features: implicit ALS (rank 8, 5 iterations, seed 42) on all interactions.

    Writes ``user_factors`` and ``movie_factors`` under ``out_dir/factors``
    and returns them reloaded from there.
    """
    from marquee.operators import factors as fx

    out = _out(spark, out_dir, "factors")
    (interactions,) = _t(spark, tables_dir, "interactions")
    uf, mf = fx.train_factors(interactions)
    path = os.path.join(out, "factors")
    fx.save_factors(uf, mf, path)
    uf, mf = fx.load_factors(spark, path)
    return fx.factor_rows(uf, mf)


def train_and_recommend(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recommendations for every request body, scored by freshly trained and stored factors."""
    from marquee.operators import factors as fx

    out = _out(spark, out_dir, "trained_recommendations")
    interactions, requests, ratings, movies = _t(spark, tables_dir, "interactions", "rec_requests", "ratings", "movies")
    uf, mf = fx.train_factors(interactions)
    path = os.path.join(out, "factors")
    fx.save_factors(uf, mf, path)
    uf, mf = fx.load_factors(spark, path)
    parsed = _parse_like_requests(requests)
    recs = recommend(liked_pairs(parsed), ratings, interactions, movies, uf, mf, key="request_id")
    return materialize(recs, os.path.join(out, "recommendations"))


def tune_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """rank, reg_param, alpha, recall_at_10, chosen for a small grid of settings."""
    from marquee.plans.evaluation import tune_factors as _tune

    interactions, ratings = _t(spark, tables_dir, "interactions", "ratings")
    return _tune(interactions, ratings)


def evaluate_holdout_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """cutoff, users, positives, found, recall_at_10 of the recommender on the latest ratings."""
    from marquee.plans.evaluation import evaluate_recommender

    return evaluate_recommender(*_t(spark, tables_dir, "ratings", "interactions", "movies"))


def _keyed(table: DataFrame, key: str, path: str) -> DataFrame:
    """``table`` written in ranges of ``key``, so that a look-up of one key reads one part of one file."""
    return materialize(table.repartitionByRange(key).sortWithinPartitions(key), path)


def recommend_for_all_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """userId, rank, movieId, score: each user's ten best unseen catalog movies, stored by userId."""
    tables = _t(spark, tables_dir, "user_factors", "movie_factors", "movies", "interactions")
    return _keyed(fct.recommend_for_all_users(*tables), "userId", _out(spark, out_dir, "user_recommendations"))


def similar_movies_by_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """movieId, rank, similar_movieId, cosine: the ten movies with the most similar factors of each."""
    return fct.similar_movies(*_t(spark, tables_dir, "movie_factors", "movies"))


def visitor_factors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """session_id, features: factors of every session from its final liked list, stored by session_id."""
    (movie_factors,) = _t(spark, tables_dir, "movie_factors")
    liked = lk.fold_likes(_clicks(spark, tables_dir))
    return _keyed(fct.visitor_factors(liked, movie_factors), "session_id", _out(spark, out_dir, "visitor_factors"))


def also_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """movieId, rank, similar_movieId, common_raters, similarity: what each movie's viewers also rated."""
    return also_rated(*_t(spark, tables_dir, "ratings", "movies"))


def approx_similar_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """userId, rank, similar_userId, common_movies, similarity: about the three raters most like each other one."""
    return _approx_similar_users(*_t(spark, tables_dir, "ratings"))


def unanswered_searches(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """query, searches, last_issued_at, hidden_by_limit: title searches that found nothing."""
    (queries,) = _t(spark, tables_dir, "search_queries")
    return srch.unanswered_searches(queries, _title_index(spark, tables_dir, index_dir))


def title_index_stats(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """texts, tokens, mean_length, terms, hot_terms, hot_df of the title index, to watch its builds."""
    return srch.index_stats(_title_index(spark, tables_dir, index_dir))


def explain_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """request_id, rank, movieId, neighbor_id, common_likes, shared_movies, shared_titles: why each movie was recommended."""
    requests, *tables = _t(
        spark, tables_dir, "rec_requests", "ratings", "interactions", "movies", "user_factors", "movie_factors"
    )
    return _explain_recommendations(cut(_parse_like_requests(requests), "parsed_requests"), *tables)


def known_for(spark: SparkSession, tables_dir: str) -> DataFrame:
    """name, rank, movieId, title, billing, raters: the ten best-known movies of everyone in a cast."""
    (ratings,) = _t(spark, tables_dir, "ratings")
    return _known_for(cut(attach_metadata(spark, tables_dir).select("movieId", "title", "cast_names"), "casts"), ratings)


def fair_movie_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """movieId, ratings, mean_rating, fair_rating: stars corrected for how generous each movie's raters are."""
    return fair_ratings(*_t(spark, tables_dir, "ratings"))
