"""Recommendation responses as JSON records, and model evaluation outputs."""

from __future__ import annotations

import json
from datetime import datetime

from marquee import jobs


def test_export_recommendations_writes_one_record_per_request(spark, data_root, tmp_path):
    out = tmp_path / "export"
    recs = jobs.export_recommendations(spark, str(data_root / "odd"), out_dir=str(out))
    records = [json.loads(line) for f in sorted((out / "responses").glob("part-*")) for line in f.read_text().splitlines()]
    parsed = {r["request_id"]: r for r in jobs.parse_like_requests(spark, str(data_root / "odd")).collect()}
    assert {r["request_id"] for r in records} == set(parsed)
    by_id = {r["request_id"]: r for r in records}
    expected: dict[int, list] = {}
    for r in recs.orderBy("request_id", "rank").collect():
        expected.setdefault(r["request_id"], []).append((r["movieId"], r["title"], r["rating"]))
    for rid, p in parsed.items():
        rec = by_id[rid]
        if p["error"] is not None:
            assert rec == {"request_id": rid, "error": p["error"]}
        else:
            got = [(e["movieId"], e["title"], e["rating"]) for e in rec["recommendations"]]
            assert got == expected.get(rid, [])
            assert all(set(e) == {"movieId", "title", "rating"} for e in rec["recommendations"])


def test_holdout_evaluation_and_tuning(spark, data_root):
    tables = str(data_root / "sf0.001")
    row = jobs.evaluate_holdout_ranking(spark, tables).collect()
    assert len(row) == 1 and 0 < row[0]["found"] <= row[0]["positives"]
    grid = jobs.tune_factors(spark, tables).collect()
    assert len(grid) == 8 and sum(r["chosen"] for r in grid) == 1
    best = max(grid, key=lambda r: r["recall_at_10"])
    assert [r for r in grid if r["chosen"]][0]["recall_at_10"] == best["recall_at_10"]
