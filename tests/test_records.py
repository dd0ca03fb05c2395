"""JSON records round trip and ingestion rules."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import types as T

from marquee.sources.ratings import ingest_ratings, merge_latest_ratings
from marquee.sources.records import export_records, import_records
from marquee.sources.tables import SCHEMAS

CATALOG = T.StructType(list(SCHEMAS["movies"].fields) + list(SCHEMAS["links"].fields[1:]))


def test_export_keeps_nulls_unicode_and_big_ids(spark, tmp_path):
    rows = [(2**53 + 1, " Night Garden, The (1950) ", None, None, 2**62), (2, "Don’t Stop", "Drama||War", 7, None),
            (3, "x" * 300, "(no genres listed)", 9, 9)]
    df = spark.createDataFrame(rows, CATALOG)
    path = str(tmp_path / "out")
    export_records(df, path)
    lines = [json.loads(line) for f in sorted(Path(path).glob("part-*")) for line in f.read_text().splitlines()]
    assert all(set(d) == {"movieId", "title", "genres", "imdbId", "tmdbId"} for d in lines)
    assert {d["movieId"] for d in lines} == {2**53 + 1, 2, 3}
    assert any(d["genres"] is None for d in lines)
    back, rejects = import_records(spark, path, CATALOG)
    assert sorted(back.collect()) == sorted(df.collect())
    assert rejects.count() == 0


def test_import_flags_records_that_do_not_fit(spark, tmp_path):
    # made-up malformed records for the test
    p = tmp_path / "bad"
    p.mkdir()
    (p / "part-0.json").write_text('{"movieId": 1, "title": "ok"}\n{"movieId": "one"}\n{"movieId": 3, "title": \n')
    records, rejects = import_records(spark, str(p), CATALOG)
    assert [r["movieId"] for r in records.collect()] == [1]
    assert rejects.count() == 2


def test_ingest_ratings_quarantine_and_latest(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [(1, 1, 4.0, t), (1, 1, 4.0, t), (1, 1, 3.5, t + dt.timedelta(days=1)), (1, 2, None, t), (1, 3, 5.5, t),
            (1, 4, 0.0, t), (1, 5, -1.0, t), (1, 6, 10.0, t), (1, 7, 2.25, t), (2, 1, 0.5, t), (2, 1, 1.0, t)]
    df = spark.createDataFrame(rows, SCHEMAS["ratings"])
    valid, quarantine = ingest_ratings(df)
    assert valid.count() == 4
    reasons = sorted((r["movieId"], r["reason"]) for r in quarantine.collect())
    assert reasons == [(2, "null rating"), (3, "rating out of range"), (4, "rating out of range"),
                       (5, "rating out of range"), (6, "rating out of range"), (7, "rating out of range")]
    latest = {(r["userId"], r["movieId"]): r["rating"] for r in merge_latest_ratings(None, df).collect()}
    assert latest == {(1, 1): 3.5, (2, 1): 1.0}
    one_way = merge_latest_ratings(merge_latest_ratings(None, df.where("movieId = 1")), df.where("movieId <> 1"))
    other = merge_latest_ratings(merge_latest_ratings(None, df.where("movieId <> 1")), df)
    assert sorted(one_way.collect()) == sorted(other.collect())
