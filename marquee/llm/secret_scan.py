"""Secret scans: keywords first, patterns only where a keyword was found, checksums last.

An Aho-Corasick automaton runs over each text once and reports where any
keyword starts. Only there is the keyword's pattern tried. Tokens that carry
a checksum of their own count only if it is right. Long hexadecimal runs have
no keyword; one pattern finds them directly.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# tokens whose last six characters are the CRC-32 of the thirty before, in base 62
CHECKED = re.compile(r"(?:gh[opsur]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

KINDS = ("assign", "access", "hex", "checked")
BASE_KINDS = KINDS[:3]
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "api_key", "apikey"),
    "access": ("akia",),
    "checked": ("gho_", "ghp_", "ghs_", "ghu_", "ghr_", "npm_"),
}
SPANS = "array<struct<kind:string,start:long,end:long>>"


def checksum(body: str) -> str:
    """CRC-32 of a token's body as six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def _valid(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 8
    if kind == "access":
        return len(match[0]) >= 16
    return checksum(match[1]) == match[2]


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of every secret, by start and then kind as listed in ``KINDS``.

    Matches of one kind do not overlap: the leftmost wins, and one that then
    fails its check still covers its characters.
    """
    patterns = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}
    found = [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    # the one character whose lower case is two characters long would move the offsets
    lowered = text.replace("İ", "i").lower()
    hits = sorted((end - length + 1, kind) for end, (kind, length) in automaton.iter(lowered))
    covered = dict.fromkeys(patterns, 0)
    for start, kind in hits:
        if start >= covered[kind] and (match := patterns[kind].match(text, start)):
            covered[kind] = match.end()
            if _valid(kind, match):
                found.append((start, kind, match.end()))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[1])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row: kind, start and end (exclusive) in code points.

    A null or empty text has no spans. Repeated rows are scanned each on its
    own, and other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = keyword_automaton()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [
                [{"kind": kind, "start": start, "end": end} for start, kind, end in find_secrets(text or "", automaton)]
                for text in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, spans {SPANS}")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts per kind and the spans of every document, with a digest of those of the base kinds."""
    spans = F.col("spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return scan_secrets(docs).select(
        "doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans")
    )
