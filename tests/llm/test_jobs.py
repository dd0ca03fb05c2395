"""Corpus jobs over a folder of small made-up tables, every column against a plain computation."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken

from marquee.llm import jobs, quality, tokens, warc

WORD = re.compile("[^\x20\x09-\x0d]+")


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def held_out(doc_id: int, folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % folds == fold


@pytest.fixture(scope="module")
def documents():
    """doc_id -> (text, lang, source); the credentials in some texts are made up."""
    rng = random.Random(5)
    words = {"en": "the river runs down from green hills to the sea".split(), "de": "der fluss geht von den hohen bergen in das meer".split()}
    odd = [
        None, "", " \t\n", "...!", "token = 'abcdefgh12' and PASSWORD:short", "AKIA" + "Q1" * 8 + " " + "0af" * 12,
        "api_key=A_b.c-d=e/f secret: 12345678", "É 漢字 🙂 ½", "x" * 50_000, "Same Text", "same text", "SAME TEXT",
    ]
    docs = {i: (text, None, None if i % 2 else "odd") for i, text in enumerate(odd)}
    for i in range(100, 400):
        lang = rng.choice(["en", "de"])
        docs[i] = (" ".join(rng.choices(words[lang], k=rng.randint(5, 60))), lang, rng.choice(["a", "a", "a", "é", "z", None]))
    return docs


@pytest.fixture(scope="module")
def tables(spark, documents, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, *row) for i, row in documents.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(lang == "en")) for i, (_, lang, _) in documents.items() if lang]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    pages = [(i, f"http://example.org/{i}", text) for i, (text, _, _) in documents.items()]
    pages += [(10_000 + i, None, documents[i][0]) for i in (8, 100, 101, 102)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def rows_by_id(table, key="doc_id"):
    rows = table.collect()
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def test_archived_pages(spark, tables):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    found = rows_by_id(jobs.archive_pages(spark, tables), "page_id")
    assert found.keys() == pages.keys()
    for page, payload in pages.items():
        first = min(p for p, other in pages.items() if other == payload) if len(payload) >= 100 else page
        expected = (len(payload), sha(payload), *(("response", None) if first == page else ("revisit", first)))
        row = found[page]
        assert (row["payload_bytes"], row["payload_digest"], row["record_type"], row["refers_to"]) == expected


def test_mixed_documents(spark, tables, documents):
    sizes = {i: len(WORD.findall(text or "")) for i, (text, _, _) in documents.items()}
    sources = sorted({source for _, _, source in documents.values()}, key=lambda s: (s is None, s or ""))
    of_source = {s: sum(sizes[i] for i, row in documents.items() if row[2] == s) for s in sources}
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}
    left, targets = 1.5 * sum(sizes.values()), {}
    while len(targets) < len(sources):
        share = {s: left * weights[s] / sum(weights[o] for o in sources if o not in targets) for s in sources if s not in targets}
        full = [s for s in share if share[s] > 2 * of_source[s]]
        targets |= {s: 2.0 * of_source[s] for s in full} if full else share
        left -= sum(2 * of_source[s] for s in full)
    found = rows_by_id(jobs.mix_documents(spark, tables))
    assert found.keys() == documents.keys()
    for i, (_, _, source) in documents.items():
        row = found[i]
        assert (row["size"], row["source_size"]) == (sizes[i], of_source[source])
        assert row["target"] == pytest.approx(targets[source])
        assert row["taken"] in (0, row["size"], 2 * row["size"])
    for source in sources:
        taken = sum(found[i]["taken"] for i, row in documents.items() if row[2] == source)
        assert abs(taken - targets[source]) <= max(sizes[i] for i, row in documents.items() if row[2] == source)


def test_languages_and_quality_of_held_out_documents(spark, tables, documents):
    languages = rows_by_id(jobs.identify_languages(spark, tables))
    scores = rows_by_id(jobs.score_quality(spark, tables))
    assert languages.keys() == scores.keys() == documents.keys()
    for i, (text, lang, _) in documents.items():
        assert languages[i]["held_out"] == held_out(i, 4, 2) and scores[i]["held_out"] == held_out(i, 3, 1)
        assert 0 <= languages[i]["score"] <= 1 and 0 <= scores[i]["score"] <= 1
        assert scores[i]["predicted"] == (scores[i]["score"] >= 0.5)
        if lang:
            assert languages[i]["lang_pred"] == lang
            assert scores[i]["predicted"] == (lang == "en")
        elif not re.search(r"[^\W\d_]", text or ""):
            assert languages[i]["lang_pred"] == "und"


def test_tokens(spark, tables, documents):
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANKS_FILE))
    bpe = tiktoken.Encoding("test", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = rows_by_id(jobs.tokenize_documents(spark, tables))
    for i, (text, _, _) in documents.items():
        ids = bpe.encode_ordinary(text or "")
        expected = (len(ids), sha(np.array(ids, "<u4").tobytes()), sha((text or "").encode()))
        assert (found[i]["n_tokens"], found[i]["ids_sha256"], found[i]["decoded_sha256"]) == expected


def test_secrets(spark, tables, documents):
    assign = re.compile(
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
    )
    found = rows_by_id(jobs.find_secrets(spark, tables))
    for i, (text, _, _) in documents.items():
        text = text or ""
        kinds = {
            "assign": [m.span() for m in assign.finditer(text) if len(m[2]) >= 8],
            "access": [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
            "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
        }
        spans = sorted((start, place, f"{kind}:{start}:{end}") for place, kind in enumerate(kinds) for start, end in kinds[kind])
        base = ",".join(span for _, _, span in spans)
        row = found[i]
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == tuple(map(len, kinds.values()))
        assert row["base_sha256"] == sha(base.encode())
        assert set(filter(None, base.split(","))) <= set(row["spans"].split(","))


def test_exact_duplicates(spark, tables, documents):
    groups = {}
    for i, (text, _, _) in documents.items():
        groups.setdefault(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""), []).append(i)
    found = rows_by_id(jobs.find_exact_duplicates(spark, tables))
    for text, ids in groups.items():
        for i in ids:
            row = found[i]
            expected = (max(ids), len(ids), i == max(ids), sha(text.encode()))
            assert (row["keep_id"], row["group_size"], row["kept"], row["text_sha256"]) == expected


def test_quality_cut():
    good, bad = np.arange(1000.0), np.arange(-1000.0, 0)
    assert abs(quality.best_cut(good, bad)) < 5
    assert np.mean(good < quality.best_cut(good, good - 900)) <= quality.MAX_GOOD_LOST
    assert quality.best_cut(good, np.array([])) == quality.best_cut(np.array([]), bad) == 0


def test_archive_folders(tmp_path):
    store, folder = warc.open_folder(f"file://{tmp_path}")
    assert (store.type_name, folder) == ("local", str(tmp_path))
