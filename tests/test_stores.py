"""Stored tables: merging the same input again changes nothing, and nothing is overwritten."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.stored_table import StoredTable, WriteConflict, hashed


@pytest.mark.parametrize("job", [jobs.land_metadata_responses, jobs.upsert_latest_ratings, jobs.merge_liked_lists],
                         ids=lambda j: j.__name__)
def test_merging_twice_is_harmless(spark, data_root, tmp_path, job):
    out = str(tmp_path / "store")
    first = sorted(map(tuple, job(spark, str(data_root / "odd"), out_dir=out).collect()))
    second = sorted(map(tuple, job(spark, str(data_root / "odd"), out_dir=out).collect()))
    assert first == second


def _store(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "t"), hashed("x", 8))


def _add(stored, batch):
    return batch if stored is None else stored.unionByName(batch)


def test_versions_are_kept(spark, tmp_path):
    table = _store(spark, tmp_path)
    assert table.read() is None
    table.merge(spark.createDataFrame([(1,)], "x int"), _add)
    first = table.latest()
    table.replace(first, spark.createDataFrame([(2,)], "x int").where("false"), table.parts_of(table.read()))
    assert table.read().collect() == []
    table.merge(spark.createDataFrame([(2,)], "x int"), _add)
    assert (first.version, table.latest().version) == (1, 3)
    assert [r["x"] for r in table.read().collect()] == [2]
    assert [r["x"] for r in table.rows(first).collect()] == [1]


def test_a_merge_leaves_untouched_parts_alone(spark, tmp_path):
    table = _store(spark, tmp_path)
    before = set(table.merge(spark.range(1000).select(F.col("id").cast("int").alias("x")), _add).inputFiles())
    after = set(table.merge(spark.createDataFrame([(5,), (1001,)], "x int"), _add).inputFiles())
    assert len(before & after) >= 6 and len(after - before) in (1, 2)
    assert sorted(r["x"] for r in table.read().collect()) == sorted([*range(1000), 5, 1001])


def test_of_two_merges_at_once_one_fails(spark, tmp_path):
    table, other = _store(spark, tmp_path), _store(spark, tmp_path)
    table.merge(spark.createDataFrame([(1,)], "x int"), _add)

    def overtaken(stored, batch):
        other.merge(spark.createDataFrame([(2,)], "x int"), _add)
        return _add(stored, batch)

    with pytest.raises(WriteConflict):
        table.merge(spark.createDataFrame([(3,)], "x int"), overtaken)
    assert sorted(r["x"] for r in table.read().collect()) == [1, 2]
    table.merge(spark.createDataFrame([(3,)], "x int"), _add)
    assert sorted(r["x"] for r in table.read().collect()) == [1, 2, 3]


def test_parts_are_checked(spark, tmp_path):
    table = _store(spark, tmp_path)
    rows = spark.range(100).select(F.col("id").cast("int").alias("x"))
    with pytest.raises(ValueError, match="not to be replaced"):
        table.replace(table.latest(), rows, ["0"])
    table.merge(rows, _add)
    with pytest.raises(ValueError, match="kept in parts by"):
        StoredTable(spark, table.path, hashed("x", 9)).read()
