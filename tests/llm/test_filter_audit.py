"""Filter audit, compared with applying the filters one after the other in every order."""

from __future__ import annotations

import random
import re
from itertools import permutations

from marquee.llm.filter_audit import audit_filters, shapley_weights

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_applying(docs, labels):
    """Every figure by running all 120 sequences over the rows."""
    smallest = {}
    for doc_id, text, _ in docs:
        smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))

    def failing(doc_id, text):
        words = WORD.findall(text)
        yield "A", len(words) < 200
        yield "B", 100 * len(set(words)) < 50 * len(words)
        yield "C", 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)
        yield "D", bool(re.search(r"[#$%&*|]", text))
        yield "E", smallest[text] < doc_id

    parts = {}
    for doc_id, text, lang in docs:
        fails = {name for name, failed in failing(doc_id, text or "") if failed}
        quality, toxic = labels.get(doc_id, (None, None))
        parts.setdefault(lang or "", []).append((fails, quality == 1, toxic == 1))
    out, total = {}, {}
    for part, rows in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[0]]
                left = [row for row in left if name not in row[0]]
                total[part, name] = total.get((part, name), 0) + len(gone)
                out[part, order, step] = [
                    len(left), len(gone), sum(name in row[0] for row in rows) - len(gone),
                    sum(row[0] == {name} for row in rows), sum(row[1] for row in gone), sum(row[2] for row in gone),
                ]
    return {(*key, *row, total[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def audited(spark, docs, labels):
    made = audit_filters(
        spark.createDataFrame(docs, "doc_id long, text string, lang string").repartition(5),
        spark.createDataFrame([(i, *marks) for i, marks in labels.items()], "doc_id long, quality int, toxic int"),
    )
    rows = [tuple(row) for row in made.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_equals_applying_every_order(spark):
    draw = random.Random(5)
    kinds = [None, "", "Short", "plain words here", "ONE $ sign", " x y"]
    for distinct in (1, 99, 100, 101, 400):
        words = [f"w{i % distinct}" for i in range(200)]
        kinds += [" ".join(words), " ".join(words[1:]), "\n".join(["LOUD", "VOICES", "#", *words, "É"])]
    docs = [(i, draw.choice(kinds), draw.choice(["en", "de", None, ""])) for i in draw.sample(range(10**6), 300)]
    docs.append((2_000_000, "alone in its language " * 80, "xx"))
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i, _, _ in docs[::2]}
    assert audited(spark, docs, labels) == by_applying(docs, labels)


def test_shares_are_the_averages_over_all_orders():
    weights = shapley_weights(3)
    values = [0, 5, 7, 9, 4, 8, 8, 11]
    for player, row in enumerate(weights):
        gained = 0
        for order in permutations(range(3)):
            before = sum(1 << p for p in order[: order.index(player)])
            gained += values[before | 1 << player] - values[before]
        assert sum(w * v for w, v in zip(row, values, strict=True)) == gained


def test_odd_tables(spark):
    labels = spark.createDataFrame([(1, 1, 1), (1, 0, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    schema = "doc_id long, text string, lang string, failed int, n string, part int"
    assert audit_filters(spark.createDataFrame([], schema), labels).collect() == []
    rows = [(1, "same", None, 1, "x", 1), (1, "same", "", 1, "x", 1), (None, "same", None, 1, "x", 1)]
    made = audit_filters(spark.createDataFrame(rows, schema), labels).where("filter_order = 'EABCD'").orderBy("step").collect()
    assert [(r["part"], r["kept"], r["removed"]) for r in made] == [("", 1, 2), ("", 0, 1), ("", 0, 0), ("", 0, 0), ("", 0, 0)]
    assert made[0]["good_lost"] + made[1]["good_lost"] == 2  # the row without an id has no label


def test_job_over_all_documents(spark, data_root):
    from marquee.llm.jobs import audit_document_filters

    folder = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()
    labels = {i: (quality, toxic) for i, quality, toxic in spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic").collect()}
    assert set(map(tuple, audit_document_filters(spark, folder).collect())) == by_applying(docs, labels)
