"""Exact deduplication of arriving documents against the digests of earlier ones.

``build_index`` turns the distinct digests of a history into minimal perfect
hashes: digests are dealt into buckets of bounded size, and each bucket is a
hash function without collisions plus one slot per digest, which holds the
full digest and the locator (id) of the document that represents it. A lookup
is one array access and one comparison of all digest bytes, so a digest that
was never indexed is recognised for certain. Arrivals found in the index are
repeats of the located document; the others are grouped among themselves.

Texts are equal when they are identical after lower-casing A-Z.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import small_batches
from marquee.storage import cut

BUCKET_DIGESTS = 50_000
DIGEST_BYTES = 32
INDEX_SCHEMA = "bucket long, levels array<binary>, digests binary, locators binary"


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, digest`` (SHA-256 of the text with A-Z lower-cased; null is the empty text)."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            made = [hashlib.sha256((text or b"").lower()).digest() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.binary())], ["doc_id", "digest"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(digest, "doc_id long, digest binary")


def text_digest(text: Column) -> Column:
    """The digest of ``text_digests`` as a column expression."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase).cast("binary"), 256))


def bucket_of(n_buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(n_buckets)).alias("bucket")


def _slots(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Slot of each digest at a level, from its first two 64-bit words."""
    return (words[:, 0] + np.uint64(level) * (words[:, 1] | np.uint64(1))) % np.uint64(size)


def perfect_hash(digests: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """A minimal perfect hash of distinct digests: bit levels, and each digest's slot.

    At every level the remaining digests are thrown into a bit array; those
    that land alone stay, and the others go on to the next level. A digest's
    slot is the number of set bits before its own.
    """
    words = digests.view("<u8")
    left, levels, slots, placed = np.arange(len(digests)), [], np.empty(len(digests), np.int64), 0
    while len(left):
        size = 2 * len(left) + 1
        at = _slots(words[left], len(levels), size).astype(np.int64)
        bits = np.bincount(at, minlength=size) == 1
        alone = bits[at]
        slots[left[alone]] = placed + np.cumsum(bits)[at[alone]] - 1
        placed += int(alone.sum())
        left = left[~alone]
        levels.append(bits)
    return levels, slots


def find_slots(digests: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The only slot where each digest can be; -1 if it is in none."""
    words, slots, left, before = digests.view("<u8"), np.full(len(digests), -1), np.arange(len(digests)), 0
    for level, bits in enumerate(levels):
        at = _slots(words[left], level, len(bits)).astype(np.int64)
        here = bits[at]
        slots[left[here]] = before + np.cumsum(bits)[at[here]] - 1
        before += int(bits.sum())
        left = left[~here]
    return slots


def _matrix(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint8).reshape(-1, DIGEST_BYTES)


def build_index(history: DataFrame, n_buckets: int) -> DataFrame:
    """The index over distinct ``digest, keep_id`` rows: one row per bucket of digests."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        digests = _matrix(rows["digest"])
        levels, slots = perfect_hash(digests)
        table, locators = np.empty_like(digests), np.empty(len(rows), "<i8")
        table[slots], locators[slots] = digests, rows["keep_id"].to_numpy()
        # the length of a level is its bit count, so the last byte says how many bits of padding follow
        packed = [np.packbits(bits).tobytes() + bytes([-len(bits) % 8]) for bits in levels]
        return pd.DataFrame(
            [[int(rows["bucket"].iloc[0]), packed, table.tobytes(), locators.tobytes()]],
            columns=["bucket", "levels", "digests", "locators"],
        )

    return history.select(bucket_of(n_buckets), "digest", "keep_id").groupBy("bucket").applyInPandas(
        build, INDEX_SCHEMA
    )


def look_up(arrivals: DataFrame, index: DataFrame, n_buckets: int) -> DataFrame:
    """Adds ``found_id`` to distinct ``digest, last_id, n`` rows: the indexed document, or null."""

    def find(rows: pd.DataFrame, buckets: pd.DataFrame) -> pd.DataFrame:
        found = pd.array([pd.NA] * len(rows), dtype="Int64")
        if len(rows) and len(buckets):
            bucket = buckets.iloc[0]
            packed = [np.frombuffer(level, np.uint8) for level in bucket["levels"]]
            levels = [np.unpackbits(p[:-1])[: 8 * (len(p) - 1) - int(p[-1])].astype(bool) for p in packed]
            digests = _matrix(rows["digest"])
            slots = find_slots(digests, levels)
            table = np.frombuffer(bucket["digests"], np.uint8).reshape(-1, DIGEST_BYTES)
            same = (slots >= 0) & (table[slots] == digests).all(axis=1)
            found[same] = np.frombuffer(bucket["locators"], "<i8")[slots[same]]
        return pd.DataFrame({"digest": rows["digest"], "last_id": rows["last_id"], "n": rows["n"], "found_id": found})

    keyed = arrivals.select(bucket_of(n_buckets), "digest", "last_id", "n")
    return keyed.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInPandas(
        find, "digest binary, last_id long, n long, found_id long"
    )


def exact_duplicates(digests: DataFrame, first_recent: int) -> DataFrame:
    """Groups documents of equal text, given a written table of ``doc_id, digest``.

    Documents with ids of ``first_recent`` or more are the history, whose
    distinct digests are indexed; the others are looked up in it. Of equal
    texts, the document with the largest id stays. Returns one row per input
    row: ``doc_id, digest, keep_id, group_size``.

    Edge cases: rows without a doc_id count in their group, and stay only
    where no row of it has an id (``keep_id`` is then null); repeated rows are
    counted as often as they occur; an empty table gives an empty one.
    """
    flagged = digests.withColumn("recent", F.coalesce(F.col("doc_id") >= first_recent, F.lit(False)))
    distinct = cut(
        flagged.groupBy("recent", "digest").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("n")), "digests"
    )
    n_buckets = distinct.count() // BUCKET_DIGESTS + 1
    history = distinct.where("recent").select("digest", F.col("last_id").alias("keep_id"), "n")
    arrivals = look_up(distinct.where("not recent"), build_index(history, n_buckets), n_buckets)
    arrivals = arrivals.select("digest", F.coalesce("found_id", "last_id").alias("keep_id"), "n")
    groups = cut(
        history.withColumn("recent", F.lit(True)).unionByName(arrivals.withColumn("recent", F.lit(False))), "groups"
    )
    sizes = groups.groupBy("digest").agg(F.sum("n").alias("group_size"))
    sized = groups.join(sizes, "digest").select("recent", "digest", "keep_id", "group_size")
    return flagged.join(sized, ["recent", "digest"]).select("doc_id", "digest", "keep_id", "group_size")


def middle_id(digests: DataFrame) -> int:
    """The id halfway between the smallest and the largest, where history and arrivals part."""
    low, high = digests.agg(F.min("doc_id"), F.max("doc_id")).first()
    return 0 if low is None else (low + high) // 2
