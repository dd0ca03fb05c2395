"""Fill-in-middle examples: cuts recomputed code point by code point, and exact restoring."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marquee.llm.fill_middle import fill_in_middle, restore_texts, wide_characters

TEXTS = [
    None, "", "one line", "one line\n", "a\nb\nc\n", "\n\n\n", "é\nüü\n漢字かな\n😀😀 tail", "no <S> mark\nallowed", "<M>",
    "half a mark <S\n> and <\nP>\n", " not a line end\u0085\r\nbut this is\n", "long ä line\n" * 20_000, "x" * 2_000_000,
]


def expected(doc_id, text, seed, unit, fim_percent, spm_percent):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "lines" else list(text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= fim_percent:
        return doc_id, n, "plain", None, None, text, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h4 % 100 < spm_percent
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, n, "spm" if spm else "psm", len(prefix), len(middle), output, text


@pytest.mark.parametrize("options", [(7, "lines", 100, 50), (3, "chars", 60, 0), (4, "chars", 100, 100)])
def test_equals_cuts_by_code_points(spark, options):
    rows = [(i, text) for i, text in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    made = restore_texts(fill_in_middle(docs, *options)).collect()
    assert sorted(map(tuple, made)) == [expected(i, text, *options) for i, text in rows]


@given(st.text(alphabet=st.characters(codec="utf-8")))
def test_positions_convert_both_ways(text):
    raw = text.encode()
    wide = wide_characters(raw)
    for chars in range(len(text) + 1):
        size = len(text[:chars].encode())
        assert (wide.to_bytes(chars), wide.to_chars(size)) == (size, chars)


def test_odd_tables(spark):
    schema = "form int, doc_id long, text string, output string"
    assert fill_in_middle(spark.createDataFrame([], schema), 1).collect() == []
    rows = spark.createDataFrame([(1, None, "a\nb\n", "x"), (1, None, "a\nb\n", "x"), (2, 5, "a\nb\n", None)], schema)
    made = restore_texts(fill_in_middle(rows, 1)).collect()
    assert [r["restored"] for r in made] == ["a\nb\n"] * 3
    assert made[0] == made[1]  # rows without an id share one draw
    with pytest.raises(ValueError, match="unit"):
        fill_in_middle(rows, 1, unit="words")


def test_job_over_all_documents(spark, data_root):
    from marquee.llm.jobs import rearrange_documents

    folder = str(data_root / "sf0.001")
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    made = {row["doc_id"]: tuple(row) for row in rearrange_documents(spark, folder).collect()}
    assert made.keys() == texts.keys()
    for doc_id, text in texts.items():
        *columns, output, restored = expected(doc_id, text, 7, "lines", 100, 50)
        assert made[doc_id] == (*columns, sha(output), sha(restored))
