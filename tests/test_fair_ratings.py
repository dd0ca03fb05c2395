"""Fair ratings against a dense solve of the same least-squares problem."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.operators.fair_ratings import fair_ratings
from marquee.oracle import load_sql
from marquee.sources.tables import SCHEMAS, read_table
from sqlcheck import duck


def solved(current, penalty=5.0):
    """Fair rating per movie from (userId, movieId, rating) rows."""
    users, u = np.unique([r[0] for r in current], return_inverse=True)
    movies, m = np.unique([r[1] for r in current], return_inverse=True)
    stars = np.array([r[2] for r in current])
    matrix = np.eye(len(users) + len(movies)) * penalty
    target = np.zeros(len(matrix))
    for a, b in ((u, u), (u, m + len(users)), (m + len(users), u), (m + len(users), m + len(users))):
        np.add.at(matrix, (a, b), 1)
    np.add.at(target, u, stars - stars.mean())
    np.add.at(target, m + len(users), stars - stars.mean())
    offsets = np.linalg.solve(matrix, target)[len(users):]
    return dict(zip(movies.tolist(), (stars.mean() + offsets).tolist(), strict=True))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_equal_a_dense_solve(spark, data_root, scale):
    tables = data_root / scale
    current = duck(tables).execute(f"SELECT userId, movieId, rating FROM ({load_sql('upsert_latest_ratings')})").fetchall()
    expected = solved(current)
    found = {r["movieId"]: r for r in fair_ratings(read_table(spark, str(tables), "ratings")).collect()}
    assert found.keys() == expected.keys()
    for movie, fair in expected.items():
        assert found[movie]["fair_rating"] == pytest.approx(fair, abs=2e-6)
    assert sum(r["ratings"] for r in found.values()) == len(current)


def test_tables_without_ratings_and_with_one(spark):
    nothing = spark.createDataFrame([], SCHEMAS["ratings"])
    assert fair_ratings(nothing).collect() == []
    one = spark.sql("SELECT 1L AS userId, 2L AS movieId, 4.0D AS rating, timestamp'2024-01-01' AS rated_at")
    assert [tuple(r) for r in fair_ratings(one).collect()] == [(2, 1, 4.0, 4.0)]
