"""Streams over landing folders equal their batch results, across batches and a restart."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from marquee.streaming import jobs as sj

STATIC = ["movies", "links", "ratings", "interactions", "user_factors", "movie_factors", "metadata_responses",
          "rec_requests", "like_events", "search_queries"]


def _landing(spark, data_root, tmp_path, table, order_col, chunks=4, reverse=False):
    """A tables folder whose ``table`` is a folder of Parquet chunks in arrival order."""
    src = data_root / "odd"
    tables = tmp_path / "tables"
    tables.mkdir()
    for t in STATIC:
        if t != table:
            (tables / f"{t}.parquet").symlink_to(src / f"{t}.parquet")
    landing = tables / f"{table}.parquet"
    landing.mkdir()
    df = spark.read.parquet(str(src / f"{table}.parquet"))
    order = F.col(order_col).desc() if reverse else F.col(order_col).asc()
    df = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy(order)))
    files = []
    for i in range(1, chunks + 1):
        stage = tmp_path / f"stage{i}"
        df.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(str(stage))
        files.append(next(stage.glob("part-*.parquet")))
    return tables, landing, files


def _land(files, landing, names):
    for i in names:
        shutil.copy(files[i], landing / f"chunk{i}.parquet")


def test_liked_lists_keep_large_ids_beside_missing_ones(spark, tmp_path):
    large = 2**53 + 1
    rows = [(1, 1, "like", large), (1, 2, "like", None), (2, 5, "view", 7)]
    events = spark.createDataFrame(rows, "session_id bigint, seq bigint, action string, movieId bigint")
    stamped = events.withColumns({"ts": F.current_timestamp(), "received_at": F.current_timestamp()})
    stamped.write.parquet(str(tmp_path / "tables" / "like_events.parquet"))
    lists = sj.fold_likes_stream(spark, str(tmp_path / "tables"), out_dir=str(tmp_path / "out"))
    assert sorted(map(tuple, lists.collect())) == [(1, [large], 2), (2, [], 5)]
