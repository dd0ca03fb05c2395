"""Exact search for the best items, and visitors' own factors, against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.operators.nearest import Block, best_items, improve
from marquee.plans.factors import visitor_factors


def every_pair(queries, items, seen, k, cosine):
    out = []
    for i, q in enumerate(queries):
        scores = items @ q
        if cosine:
            scores = scores / (np.sqrt((items * items).sum(axis=1)) * np.sqrt((q * q).sum()))
        left = [(-score, j) for j, score in enumerate(scores) if (i, j) not in seen]
        out += [(i, rank, j, -score) for rank, (score, j) in enumerate(sorted(left)[:k], 1)]
    return out


@pytest.mark.parametrize("cosine", [False, True])
@pytest.mark.parametrize("block_items", [30, 1000])
def test_equals_every_pair(spark, cosine, block_items):
    draw = np.random.default_rng(3)
    # multiples of 1/8, so that sums are exact and ties occur
    queries, items = (draw.integers(-8, 9, (n, 3)) / 8 for n in (70, 200))
    if cosine:
        queries, items = (np.where((x == 0).all(axis=1)[:, None], 1.0, x) for x in (queries, items))
    seen = {(int(a), int(b)) for a, b in zip(draw.integers(0, 70, 3000), draw.integers(0, 260, 3000), strict=True)}
    seen |= {(5, j) for j in range(195)}  # fewer than k items are left

    def table(values, name):
        return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], f"{name} long, vector array<float>")

    found = best_items(
        table(queries, "query_id"), table(items, "item_id"), spark.createDataFrame([*seen, *seen], "query_id long, item_id long"),
        10, cosine, block_items,
    )
    rows = sorted(map(tuple, found.collect()))
    expected = every_pair(queries, items, seen, 10, cosine)
    assert [r[:3] for r in rows] == [r[:3] for r in expected]
    assert np.allclose([r[3] for r in rows], [r[3] for r in expected], rtol=0, atol=1e-12)


@pytest.mark.parametrize("cosine", [False, True])
def test_most_pairs_are_never_scored(cosine):
    draw = np.random.default_rng(4)
    centers = draw.normal(size=(40, 8))
    items = np.repeat(centers, 100, axis=0) + draw.normal(size=(4000, 8)) * 0.1
    queries = items[::20].copy()
    scores, ids = np.full((len(queries), 10), -np.inf), np.zeros((len(queries), 10), np.int64)
    scored = improve(Block(np.arange(4000), items), queries, scores, ids, np.empty(0, np.int64), cosine)
    assert scored < len(queries) * len(items) / 4
    assert [tuple(row) for row in ids] == [
        tuple(r[2] for r in every_pair(queries[i : i + 1], items, set(), 10, cosine)) for i in range(len(queries))
    ]


def test_visitor_factors_minimise_the_weighted_error(spark, data_root):
    factors = spark.read.parquet(str(data_root / "sf0.01" / "movie_factors.parquet"))
    known = {row["movieId"]: np.array(row["features"], float) for row in factors.collect()}
    ids = sorted(known)
    lists = {1: ids[:1], 2: [ids[3], ids[5], ids[3]], 3: ids, 4: [*ids[:9], -1], 5: [-1, -2], 6: [ids[5], ids[3], ids[3]]}
    liked = spark.createDataFrame([(s, m) for s, movies in lists.items() for m in movies], "session_id long, movieId long")
    found = {row["session_id"]: row["features"] for row in visitor_factors(liked, factors).collect()}
    assert found.keys() == {1, 2, 3, 4, 6}
    assert found[2] == found[6]
    matrix = np.array([known[m] for m in ids])
    for session, features in found.items():
        copies = np.array([lists[session].count(m) for m in ids])
        root = np.sqrt(1 + copies)
        # least squares over one row per movie and one per regularised value
        left = np.vstack([matrix * root[:, None], np.sqrt(0.1) * np.eye(8)])
        expected = np.linalg.lstsq(left, np.append(root * (copies > 0), np.zeros(8)), rcond=None)[0]
        assert np.allclose(features, expected, rtol=0, atol=1e-9)


def test_visitor_factors_of_all_sessions(spark, data_root):
    from marquee import jobs

    folder = str(data_root / "sf0.001")
    made = jobs.visitor_factors(spark, folder)
    factors = spark.read.parquet(f"{folder}/movie_factors.parquet")
    liked = jobs.fold_likes(spark, folder).join(factors, "movieId").select("session_id").distinct()
    assert made.columns == ["session_id", "features"]
    assert sorted(r[0] for r in made.select("session_id").collect()) == sorted(r[0] for r in liked.collect())
