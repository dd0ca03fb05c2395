"""Metadata answers and details: absent is not null, failures count as {}."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.functions import metadata as md
from marquee.operators.catalog import movie_lookup
from marquee.plans.details import display_labels, movie_details, normalize_requests, recommendation_cards
from marquee.sources.metadata import current_responses, parse_metadata

T0 = dt.datetime(2024, 6, 1)
RESP = "tmdbId bigint, endpoint string, status int, body string, fetched_at timestamp"
SIX = '{"cast":[{"name":"F"},{"name":"E"},{"name":"D"},{"name":"C"},{"name":"B"},{"name":"A"}]}'


def _parsed(spark, rows):
    return {r["tmdbId"]: r for r in parse_metadata(current_responses(spark.createDataFrame(rows, RESP))).collect()}


def test_response_cases(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [
        (1, "movie", 404, '{"poster_path":"/x.jpg","overview":"X"}', T0),
        (2, "movie", 200, "{}", T0),
        (3, "movie", 200, '{"poster_path":null,"overview":null}', T0),
        (4, "movie", 200, '{"poster_path":"","overview":""}', T0),
        (5, "movie", 200, '{"poster_path":"/a.jpg","overview":"P"}', T0),
        (5, "credits", 200, SIX, T0),
        (6, "movie", 200, '{"poster_path":"/old.jpg"', T0),
        (7, "movie", 200, '<html>busy</html>', T0),
        (8, "movie", 200, '[1, 2]', T0),
        (9, "movie", 200, '{"poster_path":"/ok.jpg","overview":"ok"}', T0),
        (9, "movie", 503, None, later),
        (10, "movie", 500, None, T0),
        (10, "movie", 200, '{"overview":"caf\\u00e9","poster_path":5}', later),
        (11, "movie", 200, '{"overview":"café"}', T0),
        (12, "credits", 200, '{"cast":[{"name":"A"},{"name":null},{"character":"x"},{"name":7},"B",{"name":"C"}]}', T0),
        (13, "credits", 200, '{"cast":null}', T0),
        (14, "credits", 200, '{"cast":"none"}', T0),
    ]
    p = _parsed(spark, rows)
    assert (p[1]["poster_path"], p[1]["has_overview"], p[1]["overview"]) == (None, False, None)
    assert (p[2]["has_overview"], p[3]["has_overview"], p[3]["overview"]) == (False, True, None)
    assert (p[4]["poster_path"], p[4]["overview"]) == ("", "")
    assert (p[5]["poster_path"], p[5]["overview"], p[5]["cast_names"]) == ("/a.jpg", "P", ["F", "E", "D", "C", "B", "A"])
    assert p[6]["has_overview"] is False and p[7]["has_overview"] is False and p[8]["has_overview"] is False
    assert p[9]["has_overview"] is False, "a later failed fetch replaces an earlier success"
    assert (p[10]["overview"], p[10]["poster_path"]) == ("café", None)
    assert p[11]["overview"] == "café"
    assert p[12]["cast_names"] == ["A", "C"]
    assert p[13]["cast_names"] is None and p[14]["cast_names"] is None


def test_display_columns(spark):
    parsed = spark.createDataFrame(
        [(1, "/a.jpg", True, "P", ["F", "E", "D", "C", "B", "A"]), (2, "", True, "", []), (3, None, True, None, None),
         (4, None, False, None, None)],
        "tmdbId bigint, poster_path string, has_overview boolean, overview string, cast_names array<string>",
    )
    row = {r["tmdbId"]: r for r in parsed.select(
        "tmdbId",
        md.poster_url(F.col("poster_path"), "http://img").alias("poster"),
        md.plot_or_default(F.col("has_overview"), F.col("overview")).alias("plot"),
        md.top_cast(F.col("cast_names")).alias("cast"),
    ).collect()}
    assert (row[1]["poster"], row[1]["plot"], row[1]["cast"]) == ("http://img/a.jpg", "P", ["F", "E", "D", "C", "B"])
    assert (row[2]["poster"], row[2]["plot"], row[2]["cast"]) == ("", "", [])
    assert (row[3]["poster"], row[3]["plot"], row[3]["cast"]) == ("", None, [])
    assert row[4]["plot"] == md.NO_PLOT


def test_normalize_movie_id(spark):
    refs = [" 12  x", "12.0", "-12", "+12", "0012", "\t7\n", "", None, "１２", "12345678901234567890123", "12x"]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(refs)], "request_id bigint, movie_ref string")
    got = [r["movieId"] for r in normalize_requests(df).orderBy("request_id").collect()]
    assert got == [12, None, None, None, 12, 7, None, None, None, None, None]


def test_lookup_and_details_choose_the_smallest_non_null_link(spark):
    movies = spark.createDataFrame([(1, "A", "Drama||War"), (2, "B", None), (3, "C", "X")], "movieId bigint, title string, genres string")
    links = spark.createDataFrame([(1, None, None), (1, None, 30), (1, None, 20), (2, None, None)],
                                  "movieId bigint, imdbId bigint, tmdbId bigint")
    ids = spark.createDataFrame([(100, 1), (101, 2), (102, 3), (103, None), (104, 9)], "request_id bigint, movieId bigint")
    found = {r["request_id"]: r["tmdbId"] for r in movie_lookup(ids, movies, links).collect()}
    assert found == {100: 20, 101: None}
    parsed = spark.createDataFrame([(20, "/p.jpg", False, None, ["Z"])],
                                   "tmdbId bigint, poster_path string, has_overview boolean, overview string, cast_names array<string>")
    d = {r["request_id"]: r for r in movie_details(ids, movies, links, parsed, "b").collect()}
    assert (d[100]["genres"], d[100]["poster"], d[100]["plot"], d[100]["cast"]) == (["Drama", "", "War"], "b/p.jpg", md.NO_PLOT, ["Z"])
    assert (d[101]["genres"], d[101]["poster"], d[101]["cast"]) == (None, "", [])
    labels = {r["movieId"]: r for r in display_labels(movies, links, parsed, "b").collect()}
    assert (labels[2]["poster_label"], labels[2]["plot_label"], labels[2]["cast_label"]) == (
        md.NO_POSTER_LABEL, md.NO_PLOT, md.NO_CAST_LABEL)


def test_the_catalog_is_not_broadcast_to_show_cards(spark):
    movies = spark.createDataFrame([(1, "One", "Drama|War"), (2, "Two", None)], "movieId long, title string, genres string")
    links = spark.createDataFrame([(1, 10, 100)], "movieId long, imdbId long, tmdbId long")
    recommended = spark.createDataFrame(
        [(5, 1, 2, "Two", 0.9), (5, 2, 1, "One", 0.8)], "request_id long, rank int, movieId long, title string, rating double"
    )
    parsed = parse_metadata(current_responses(spark.createDataFrame([], RESP))).hint("merge")
    cards = recommendation_cards(recommended, movies, links, parsed)
    assert [(r["rank"], r["movieId"], r["genres"]) for r in cards.collect()] == [(2, 1, "Drama, War")]
    assert "Broadcast" not in cards._jdf.queryExecution().executedPlan().toString()


def test_decoded_answers_are_not_broadcast(spark):
    parsed = parse_metadata(current_responses(spark.createDataFrame([], RESP)))
    assert "Broadcast" not in parsed._jdf.queryExecution().executedPlan().toString()
