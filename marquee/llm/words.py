"""Splitting texts into words and hashing words and word shingles.

A word is a maximal run of characters other than ``\\x20`` and
``\\x09-\\x0D``. The functions work on UTF-8 bytes with numpy, a whole text at
a time, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in short batches, so that a task holds the results of few texts at a time."""
    for batch in batches:
        yield from (batch.slice(start, rows) for start in range(0, len(batch), rows))


def scramble(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values, so that their order is random."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


SPACE, LETTER, MARK = 0, 1, 2
#: Words by white space alone.
BY_SPACE = np.full(256, LETTER, np.uint8)
BY_SPACE[[0x20, *range(0x09, 0x0E)]] = SPACE
#: Runs of letters and digits apart from runs of ASCII punctuation.
BY_KIND = np.array(
    [SPACE if not BY_SPACE[b] else LETTER if b >= 128 or chr(b).isalnum() else MARK for b in range(256)], np.uint8
)
BYTE_CODES = scramble(np.arange(1, 257, dtype=np.uint64))
POWERS = np.cumprod(np.full(4096, MULTIPLIER))  #: for the bytes of a run, which is rarely longer


def run_codes(text: bytes, kinds: np.ndarray = BY_SPACE) -> np.ndarray:
    """A 64-bit hash of each run of bytes of the same kind, in order, without white space."""
    if not text:
        return np.empty(0, np.uint64)
    raw = np.frombuffer(text, np.uint8)
    kind = kinds[raw]
    starts = np.append(0, np.flatnonzero(kind[1:] != kind[:-1]) + 1)
    lengths = np.diff(starts, append=len(raw))
    place = np.arange(len(raw)) - np.repeat(starts, lengths)
    longest = int(lengths.max())
    powers = POWERS if longest <= len(POWERS) else np.cumprod(np.full(longest, MULTIPLIER))
    codes = np.add.reduceat(BYTE_CODES[raw] * powers[place], starts)
    return scramble(codes + lengths.astype(np.uint64))[kind[starts] != SPACE]


def shingle_set(text: bytes | None, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles, A-Z lower-cased.

    A text with fewer words than ``length`` has its whole word sequence as one
    shingle; a null text, or one without words, has none.
    """
    words = run_codes((text or b"").lower())
    if not len(words):
        return words
    span = min(length, len(words))
    count = len(words) - span + 1
    rolled = np.full(count, span, np.uint64)
    for i in range(span):
        rolled = rolled * MULTIPLIER + words[i : i + count]
    hashes = np.sort(scramble(rolled))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]
