"""Plan shape: top-k is trimmed before shuffles, batch plans stay in the JVM,
and no two unbounded inputs meet in a nested loop or a cartesian product."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.operators.popularity import approx_movie_raters
from marquee.sources.tables import read_table

BATCH = [
    jobs.recommend_dedupe,
    jobs.search_titles,
    jobs.movie_details,
    jobs.fold_likes,
    jobs.unlike_by_title,
    jobs.catalog_link_audit,
    jobs.parse_metadata,
    jobs.metadata_fetch_manifest,
    jobs.display_fallback,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH, ids=lambda j: j.__name__)
def test_batch_plans(spark, data_root, job):
    df = job(spark, str(data_root / "sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_top_k_is_a_window_group_limit(spark, data_root):
    df = jobs.search_titles(spark, str(data_root / "sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    assert "WindowGroupLimit" in df._jdf.queryExecution().toString()


def test_filters_and_columns_reach_the_scan(spark, data_root):
    ratings = read_table(spark, str(data_root / "sf0.01"), "ratings")
    df = ratings.where("movieId = 10").select("userId")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(movieId), EqualTo(movieId,10)]" in plan
    assert "ReadSchema: struct<userId:bigint,movieId:bigint>" in plan


def test_approx_raters_within_five_percent(spark, data_root):
    ratings = read_table(spark, str(data_root / "sf0.1"), "ratings")
    approx = {r["movieId"]: r["raters"] for r in approx_movie_raters(ratings).collect()}
    exact = {r["movieId"]: r["n"] for r in ratings.groupBy("movieId").agg(F.countDistinct("userId").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
