"""Removal of repeated passages, compared with a search of all windows."""

from __future__ import annotations

import hashlib
import random

from marquee.llm import repeated_passages
from marquee.llm.repeated_passages import REPEAT_WORDS, remove_repeats


def by_brute_force(rows):
    """``doc_id, n_words, n_removed, kept`` by comparing every window with every document's."""
    split = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    last = float("inf")
    first = {}
    for doc_id, words in split:
        for i in range(len(words) - REPEAT_WORDS + 1):
            window = tuple(words[i : i + REPEAT_WORDS])
            first[window] = min(first.get(window, last), last if doc_id is None else doc_id)
    out = []
    for doc_id, words in split:
        gone = set()
        for i in range(len(words) - REPEAT_WORDS + 1):
            if first[tuple(words[i : i + REPEAT_WORDS])] < (last if doc_id is None else doc_id):
                gone.update(range(i, i + REPEAT_WORDS))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((doc_id, len(words), len(gone), kept))
    return sorted(out, key=repr)


def removed(spark, rows, partitions=3):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    return sorted((tuple(r) for r in remove_repeats(docs).collect()), key=repr)


def planted_rows(seed, documents=120):
    """Random texts over few words, with passages of 5 to 40 words copied between them."""
    draw = random.Random(seed)
    passages = [[f"p{draw.randrange(60)}" for _ in range(draw.randrange(5, 41))] for _ in range(12)]
    rows = []
    for doc_id in range(documents):
        words = []
        for _ in range(draw.randrange(0, 6)):
            words += [f"w{draw.randrange(2000)}" for _ in range(draw.randrange(0, 30))]
            if draw.random() < 0.6:
                passage = draw.choice(passages)
                start = draw.randrange(len(passage))
                words += passage[start:] if draw.random() < 0.5 else passage
        rows.append((doc_id * 7 % 1000, draw.choice([" ", "\n", " \t"]).join(words)))
    return rows


def test_equals_brute_force_over_many_packs(spark):
    rows = planted_rows(1) + planted_rows(2, 40)  # the second set repeats ids of the first with other texts
    assert removed(spark, rows) == by_brute_force(rows)
    assert removed(spark, rows, 40) == by_brute_force(rows)


def test_result_does_not_depend_on_the_number_of_buckets(spark, monkeypatch):
    rows = planted_rows(3)
    monkeypatch.setattr(repeated_passages, "BUCKET_WINDOWS", 50)
    assert removed(spark, rows, 5) == by_brute_force(rows)


def test_repeats_of_exactly_the_least_length_at_any_offset(spark):
    passage = [f"s{i}" for i in range(REPEAT_WORDS)]
    rows = [(0, " ".join(passage))]
    for before in range(15):
        own = [f"d{before}x{i}" for i in range(before)]
        rows.append((before + 1, " ".join([*own, *passage, "end"])))
        rows.append((before + 100, " ".join([*own, *passage[1:], "end"])))
    found = {doc_id: n for doc_id, _, n, _ in removed(spark, rows)}
    assert found[0] == 0
    # the shorter passage is a repeat only where "end", or another text's own words, makes it long enough
    assert all(found[before + 1] == REPEAT_WORDS + (before > 0) for before in range(1, 15))
    assert removed(spark, rows) == by_brute_force(rows)


def test_odd_rows(spark):
    long_text = " ".join(f"word{i % 5000}" for i in range(200_000))
    rows = [
        (5, None), (6, ""), (7, " \t\n "), (None, long_text), (8, long_text), (8, long_text),
        (9, "x" * 3_000_000), (10, "Ein Wort mit festem Leerzeichen zählt als eines"), (None, long_text),
    ]
    assert removed(spark, rows) == by_brute_force(rows)


def test_empty_table_and_other_columns(spark):
    empty = spark.createDataFrame([], "text string, doc_id long, pack string, kept int")
    assert remove_repeats(empty).collect() == []
    full = spark.createDataFrame([("a b", 1, "x", 2)], empty.schema)
    assert [tuple(r) for r in remove_repeats(full).collect()] == [(1, 2, 0, "a b")]


def test_job_over_all_documents(spark, data_root):
    from marquee.llm.jobs import remove_repeated_passages

    folder = str(data_root / "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    expected = [(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in by_brute_force(rows)]
    result = remove_repeated_passages(spark, folder)
    assert result.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert sorted(map(tuple, result.collect())) == sorted(expected)
