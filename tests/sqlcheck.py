"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = [
    "movies", "links", "ratings", "interactions", "user_factors", "movie_factors", "rec_requests",
    "like_events", "search_queries", "detail_requests", "metadata_responses", "documents",
]


def duck(tables_dir: Path):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = tables_dir / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = sorted((tuple(_norm(x, digits) for x in r) for r in cur.fetchall()), key=repr)
    return cols, rows


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    cols, expected = duck_rows(con, sql, digits)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df, digits)
    assert len(got) == len(expected), (len(got), len(expected))
    if got != expected:
        diff = [(a, b) for a, b in zip(got, expected) if a != b][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
