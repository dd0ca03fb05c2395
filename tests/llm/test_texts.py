"""Operators that look at one text at a time, against brute force, library results and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken

from marquee.llm import fingerprints, languages, licences, quality, secret_scan, tokens
from marquee.llm.words import shingle_set

ODD_TEXTS = [None, "", " ", "a", "one two three four", "tab\tand\nline  wide", "É İ ß 漢字 🙂", "x" * 70_000, "w " * 40_000]


def frame(spark, texts, columns="doc_id long, text string, spans string, score string"):
    """Rows with repeated texts' ids, a null id and columns that clash with the operators' own."""
    rows = [(i if i else None, text, "extra", "extra") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, columns)


def test_shingle_sets_match_tuples():
    for text in ["a b c d e f a b c d e", "One two", "", "a b c d e", "A\x0bb c\x1cd e f g"]:
        words = re.findall("[^\x20\x09-\x0d]+", text.lower())
        sets = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        assert len(shingle_set(text.encode())) == len(sets)
    assert (shingle_set(b"A b C d E") == shingle_set(b"a  b c d e")).all()


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANKS_FILE))
    bpe = tiktoken.Encoding("test", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = tokens.decode_tokens(tokens.encode_texts(frame(spark, ODD_TEXTS), ranks), ranks).collect()
    assert len(coded) == len(ODD_TEXTS)
    for row in coded:
        text = row["text"] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == bpe.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text
        assert row["score"] == "extra"


def test_secrets_in_odd_texts(spark):
    # made-up credentials
    body = "A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5"
    checked = f"ghp_{body}{secret_scan.checksum(body)}"
    texts = [
        'İİ PassWord = "abcdefgh"', "token: short", "token=token=abcdefgh", "AKIA" + "Z" * 12, "AKIAZ", "f" * 31,
        "é" + "0" * 32, f"see {checked}.", f"see {checked[:-1]}~", None, "",
    ]
    rows = secret_scan.secret_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r["doc_id"]: r["spans"] for r in rows}
    assert [spans[i] for i in range(len(texts))] == [
        "assign:3:23", "", "assign:0:20", "access:0:16", "", "", "hex:1:33", "checked:4:44", "", "", "",
    ]


def test_fingerprints_locate_edits(spark):
    lines = [f"line {i} of a made up text with some more words to it\n" for i in range(60)]
    old, new = "".join(lines), "".join([*lines[:30], "something else\n", *lines[31:]])
    a, b = fingerprints.fingerprint(old), fingerprints.fingerprint(new)
    start = sum(map(len, lines[:30]))
    assert fingerprints.edited_ranges(a, b) == [(start, start + len("something else\n"))]
    assert 0.95 < fingerprints.likeness(a, b) < 1 and fingerprints.likeness(a, a) == 1
    assert fingerprints.likeness(a, fingerprints.fingerprint("")) == 0


def test_an_inserted_character_moves_few_boundaries():
    rng = random.Random(2)
    for letters in ("".join(map(chr, range(0x4E00, 0x5200))), "0123456789abcdef"):
        line = "".join(rng.choices(letters, k=3000))
        for at in (0, 1500):
            edited = line[:at] + letters[0] + line[at:]
            assert fingerprints.likeness(fingerprints.fingerprint(line), fingerprints.fingerprint(edited)) > 0.8


def test_every_document_meets_the_next_lower_id(spark):
    texts = {i: f"text number {i} " * (i % 7 + 1) for i in range(200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert len(rows) == 200
    for i, text in texts.items():
        following, cut = texts[i - 1 if i else 199], len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert rows[i]["edited_fingerprint"] == fingerprints.fingerprint(edited)
        assert rows[i]["fingerprint"] == fingerprints.fingerprint(text)
        assert rows[i]["n_chars"] == len(text)
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i]["near_next"] == fingerprints.likeness(rows[i]["fingerprint"], fingerprints.fingerprint(following))
        assert rows[i]["near_edited"] == fingerprints.likeness(rows[i]["fingerprint"], rows[i]["edited_fingerprint"])
    assert fingerprints.compare_with_edits(docs.limit(0)).count() == 0
    assert fingerprints.compare_with_edits(frame(spark, ODD_TEXTS)).count() == len(ODD_TEXTS)


def test_languages_of_unseen_words(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([("the cat and the dog", "en"), ("der hund und die katze", "de")] * 5)]
    model = languages.train_languages(spark.createDataFrame([*rows, (99, None, "en"), (98, "x", None)], "doc_id long, text string, lang string"))
    texts = ["the dogs", "die hunde", "12 ½ ² ① !", None, ""]
    found = languages.predict_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    assert [r["lang_pred"] for r in found.orderBy("doc_id").collect()] == ["en", "de", "und", "und", "und"]
    nothing = languages.train_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert languages.predict_languages(frame(spark, ["a b"]), nothing).first()["lang_pred"] == "und"


def test_quality_separates_marks_from_prose(spark):
    # made-up good and bad texts
    docs = [(i, ("some plain words here " if i % 2 else "buy!! now!! $$$ free!! ") * (i % 5 + 1)) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 150)], "doc_id long, quality int")
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    weights = quality.train_quality(docs, labels)
    scores = quality.score_quality(docs, weights).collect()
    assert all((r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in scores)
    assert {r["doc_id"] % 2 for r in quality.keep_good(docs, weights).collect()} == {1}
    untrained = quality.train_quality(docs, labels.limit(0))
    assert quality.score_quality(frame(spark, ODD_TEXTS), untrained).select("score").distinct().first()[0] == 0.5


@pytest.mark.parametrize(
    "text, licence",
    [
        ("prose\nReleased under the MIT licence, MIT License.\nprose", None),
        ("prose\nreleased under the  MIT License\nprose", "MIT"),
        ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
        ("Copyright me\n\n" + licences.TEMPLATES[0][1].strip(), "MIT"),
        ("no licence here", None),
        (None, None),
        ("", None),
    ],
)
def test_licences(spark, text, licence):
    assert licences.licence_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["licence"] == licence


def test_licences_within_sentences_and_between_paragraphs(spark):
    texts = [
        "This package is released under the MIT License and comes with a manual.",
        "About rivers.\n\n" + licences.TEMPLATES[0][1].strip() + "\n\n" + "Hills and weather. " * 60,
        "The MIT campus is under the hill; a license was released.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["licence"] for r in licences.licence_report(docs).collect()}
    assert found == {0: "MIT", 1: "MIT", 2: None}


def test_every_licence_alone_and_inside_other_text(spark):
    long = [(licence, text.strip()) for licence, text in licences.TEMPLATES if len(text) > 300]
    assert {licence for licence, _ in long} >= {
        "MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0",
        "AGPL-3.0", "MPL-2.0", "Unlicense",
    }
    prose = "\n\n".join(f"Paragraph {i} tells of rivers, hills and the weather of day {i}." for i in range(60))
    texts = [form for _, text in long for form in (text, f"{prose}\n\n{text}\n\n{prose}", f"{prose} {text} {prose}")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["licences"] for r in licences.licence_report(docs.repartition(4)).collect()}
    assert [found[i] for i in range(len(texts))] == [[licence] for licence, _ in long for _ in range(3)]


def test_licence_without_its_end(spark):
    bsd = dict(reversed(licences.TEMPLATES))["BSD-3-Clause"].strip()
    text = "About rivers.\n\n" + bsd.rpartition("WHETHER IN CONTRACT")[0] + "\n\n" + "Hills and weather. " * 60
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert licences.licence_report(docs).first()["licence"] == "BSD-3-Clause"
