"""Liked lists: golden cases, a brute-force replay, cleaning and batch merges."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marquee.operators import likes as lk

EVENTS = "session_id bigint, seq bigint, ts timestamp, received_at timestamp, action string, movieId bigint"


def _events(spark, rows):
    return spark.createDataFrame(
        [(s, q, None, None, a, m) for s, q, a, m in rows], EVENTS
    ).withColumn("ts", F.current_timestamp()).withColumn("received_at", F.current_timestamp())


def _lists(folded):
    out: dict[int, list[int]] = {}
    for r in folded.orderBy("session_id", "pos").collect():
        out.setdefault(r["session_id"], []).append(r["movieId"])
    return out


def brute_force(clicks):
    """Replay of a Python list, click by click in seq order."""
    out: dict[int, list[int]] = {}
    for s, _, a, m in sorted(clicks):
        lst = out.setdefault(s, [])
        if a == "like":
            lst.append(m)
        elif m in lst:
            lst.remove(m)
    return {s: v for s, v in out.items() if v}


def test_golden_replays(spark):
    rows = [(1, 1, "like", 1), (1, 2, "like", 2), (1, 3, "like", 1), (1, 4, "unlike", 1), (1, 5, "unlike", 3),
            (2, 1, "unlike", 1), (2, 2, "like", 1)]
    clicks, _ = lk.clean_like_events(_events(spark, rows))
    assert _lists(lk.fold_likes(clicks)) == {1: [2, 1], 2: [1]}


def test_fold_equals_list_replay_on_random_sessions(spark):
    rng = random.Random(5)
    rows = []
    for s in range(40):
        for q in rng.sample(range(1, 200), rng.randint(1, 30)):
            rows.append((s, q, rng.choice(["like", "like", "unlike"]), rng.randint(1, 4)))
    clicks, _ = lk.clean_like_events(_events(spark, rows).repartition(7))
    assert _lists(lk.fold_likes(clicks)) == brute_force(rows)


def test_cleaning_normalizes_and_quarantines(spark):
    rows = [(1, 1, " LIKE ", 5), (1, 1, " LIKE ", 5), (1, 2, "\tunlike\n", 5), (1, 3, "view", 5),
            (1, 4, None, 5), (1, 5, "like", None)]
    clicks, quarantine = lk.clean_like_events(_events(spark, rows))
    assert sorted((r["seq"], r["action"]) for r in clicks.collect()) == [(1, "like"), (2, "unlike")]
    reasons = sorted((r["seq"], r["reason"]) for r in quarantine.collect())
    assert reasons == [(3, "unknown action"), (4, "unknown action"), (5, "missing movieId")]


def test_merges_in_any_split_and_twice_equal_the_batch_fold(spark, tmp_path):
    from marquee.plans.likes import LikedListStore

    rng = random.Random(11)
    rows = [(s, q, rng.choice(["like", "unlike", "LIKE", "view"]), rng.randint(1, 3))
            for s in range(10) for q in rng.sample(range(1, 60), 12)]
    events = _events(spark, rows)
    clicks, _ = lk.clean_like_events(events)
    expected = _lists(lk.fold_likes(clicks))
    store = LikedListStore(spark, str(tmp_path / "store"))
    # late batch first: higher seqs merged before lower ones, and one batch twice
    for part in [F.col("seq") > 40, F.col("seq") <= 20, (F.col("seq") > 20) & (F.col("seq") <= 40), F.col("seq") <= 20]:
        store.merge(events.where(part))
    stored = store.lists()
    got = {r["session_id"]: list(r["liked_movies"]) for r in stored.collect() if r["liked_movies"]}
    assert got == expected
    last = {r["session_id"]: r["last_seq"] for r in stored.collect()}
    assert last == {s: max(q for s2, q, _, _ in rows if s2 == s) for s in range(10)}


def test_unlike_by_title_removes_the_first_movie_with_that_title(spark):
    movies = spark.createDataFrame([(5, "Emma (1996)"), (6, "Emma (1996)"), (7, None)], "movieId bigint, title string")
    links = spark.createDataFrame([(5,), (6,), (7,)], "movieId bigint")
    rows = [(1, 1, "like", 5), (1, 2, "like", 6), (1, 3, "unlike", 6), (1, 4, "like", 7), (1, 5, "unlike", 7)]
    clicks, _ = lk.clean_like_events(_events(spark, rows))
    retargeted = lk.retarget_unlikes(clicks, lk.title_targets(movies, links))
    assert _lists(lk.fold_likes(retargeted)) == {1: [6]}


def test_blocked_fold_equals_replay_across_many_blocks(spark):
    from marquee.operators.likes import fold_likes

    rng = random.Random(3)
    # one long made-up session spanning many blocks, plus short ones
    rows = [(1, q, rng.choice(["like", "like", "unlike"]), rng.randint(1, 5)) for q in range(1, 400)]
    rows += [(2, q, "like", 9) for q in (1, 2)] + [(3, 1, "unlike", 4)]
    clicks, _ = lk.clean_like_events(_events(spark, rows))
    for block in (1, 7, 64, 4096):
        assert _lists(fold_likes(clicks, block_size=block, max_window_rows=None)) == brute_force(rows), block
    assert _lists(fold_likes(clicks, max_window_rows=10)) == brute_force(rows)
