"""Fill-in-middle training examples: a text's middle is moved behind its prefix and suffix.

Cuts are made in units, lines or code points, while the text is held as UTF-8.
Between the two, each text has a small exception index: only its multibyte
characters are recorded, with their positions and the bytes they have in
excess of one. A binary search in it converts between code points and bytes;
an ASCII text has an empty index, and its positions are the same in both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import small_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = tuple(mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"


class WideCharacters(NamedTuple):
    """The multibyte characters of a text, in order."""

    chars: np.ndarray  #: position in code points
    starts: np.ndarray  #: position in bytes
    excess: np.ndarray  #: bytes in excess of one per character, summed up to before each; one entry more than characters

    def to_bytes(self, char: int) -> int:
        """The byte position of a code-point position."""
        return char + int(self.excess[np.searchsorted(self.chars, char)])

    def to_chars(self, byte: int) -> int:
        """The code-point position of a byte position between two characters."""
        return byte - int(self.excess[np.searchsorted(self.starts, byte)])


def wide_characters(text: bytes) -> WideCharacters:
    """The exception index of a UTF-8 text."""
    if text.isascii():
        return WideCharacters(np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(1, np.int64))
    raw = np.frombuffer(text, np.uint8)
    starts = np.flatnonzero(raw >= 0xC0)
    lead = raw[starts]
    excess = np.append(0, np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0)))
    return WideCharacters(starts - excess[:-1], starts, excess)


def unit_ends(text: bytes, wide: WideCharacters, unit: str) -> tuple[int, np.ndarray | None]:
    """The number of units, and the byte position behind each line; code points need no list."""
    if unit == "chars":
        return wide.to_chars(len(text)), None
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x0A) + 1
    if text and not text.endswith(b"\n"):
        ends = np.append(ends, len(text))
    return len(ends), ends


def draw(seed: int, doc_id: int | None) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]


def rearrange(text: bytes, drawn: list[int], unit: str, fim_percent: int, spm_percent: int) -> tuple:
    """``n, form, prefix_chars, middle_chars, output`` of one text."""
    wide = wide_characters(text)
    n, ends = unit_ends(text, wide, unit)
    if not text or drawn[2] % 100 >= fim_percent or any(mark in text for mark in MARKS):
        return n, "plain", None, None, text
    units = sorted(number % (n + 1) for number in drawn[:2])
    first, second = (wide.to_bytes(u) if ends is None else int(ends[u - 1]) if u else 0 for u in units)
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    p, s, m = MARKS
    spm = drawn[3] % 100 < spm_percent
    output = b"".join((s, suffix, p, prefix, m, middle) if spm else (p, prefix, s, suffix, m, middle))
    prefix_chars = wide.to_chars(first)
    return n, "spm" if spm else "psm", prefix_chars, wide.to_chars(second) - prefix_chars, output


def fill_in_middle(
    docs: DataFrame, seed: int, unit: str = "lines", fim_percent: int = 100, spm_percent: int = 50
) -> DataFrame:
    """Cuts each text of ``doc_id, text`` at two random places and moves the middle to the end.

    ``unit`` is ``lines`` (a line keeps its line feed) or ``chars``;
    ``fim_percent`` of the texts are rearranged, ``spm_percent`` of those with
    the suffix first. Returns ``doc_id, n, form, prefix_chars, middle_chars,
    output``: ``n`` units, form ``psm``, ``spm`` or ``plain`` (the text as it is).

    Edge cases: null and empty texts, and texts that hold one of the marks,
    stay plain; rows without a doc_id are all cut by the same draw, and so are
    rows that repeat an id; an empty table gives an empty one. Other columns
    are ignored, whatever they are called.
    """
    if unit not in ("lines", "chars"):
        raise ValueError(f"unit must be 'lines' or 'chars', not {unit!r}")
    names = ["n", "form", "prefix_chars", "middle_chars", "output"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [
                rearrange(text or b"", draw(seed, doc_id), unit, fim_percent, spm_percent)
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            ]
            made = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], ["doc_id", *names])

    made = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(cut_texts, SCHEMA)
    return made.withColumn("output", F.col("output").cast("string"))


def restore_texts(examples: DataFrame) -> DataFrame:
    """Adds ``restored``, the original text, rebuilt from ``output`` and ``form`` alone."""
    def between(start: str, end: str):
        return F.split_part(F.split_part("output", F.lit(start), F.lit(2)), F.lit(end), F.lit(1))

    middle = F.split_part("output", F.lit(MIDDLE), F.lit(2))
    psm = F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))
    return examples.withColumn(
        "restored", F.when(F.col("form") == "psm", psm).when(F.col("form") == "spm", spm).otherwise(F.col("output"))
    )
