"""Document fingerprints: Merkle trees over paragraphs and sections.

A text is cut into lines (paragraphs), long lines into passages that end at
words picked by their own hash, so that an edit moves no boundary beyond its
surroundings. Passages are the leaves. Runs of leaves form sections, again
ended by the leaves' own hashes, and the root covers the sections. Equal roots
mean equal texts; below differing roots, equal sections are skipped and the
leaves that differ locate the edit.

The fingerprint is the tree as text: ``root|section leaf:chars leaf:chars|...``
with every hash in hex.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.words import scramble, small_batches

LEAF_WORDS = 24
LEAF_CHARS = 8 * LEAF_WORDS
SECTION_LEAVES = 16


def _pieces(text: str) -> Iterator[str]:
    """A text without usable spaces, cut after characters picked by a hash of them and the two before."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    mixed = codes.copy()
    mixed[1:] += codes[:-1] << np.uint64(21)
    mixed[2:] += codes[:-2] << np.uint64(42)
    start = 0
    for end in (np.flatnonzero(scramble(mixed) % np.uint64(LEAF_CHARS // 2) == 0) + 1).tolist():
        if end - start >= LEAF_CHARS // 4:
            yield text[start:end]
            start = end
    if start < len(text):
        yield text[start:]


def _passages(text: str) -> Iterator[str]:
    """Lines; long ones are cut after words whose hash allows it, and long words between their characters."""
    for line in text.splitlines(keepends=True):
        if len(line) <= LEAF_CHARS:
            yield line
            continue
        start = at = 0
        for word in line.split(" "):
            at += len(word) + 1
            if len(word) > LEAF_CHARS:
                yield from _pieces(line[start:at])
            elif xxhash.xxh32_intdigest(word.encode("utf-8", "surrogatepass")) % LEAF_WORDS == 0:
                yield from (line[i : min(i + LEAF_CHARS, at)] for i in range(start, min(at, len(line)), LEAF_CHARS))
            else:
                continue
            start = at
        if start < len(line):
            yield line[start:]


def fingerprint(text: str) -> str:
    """The Merkle tree of a text, as a string.

    Leaves and sections are named by the first 12 hex digits of their hashes;
    what lies above them is hashed over the whole ones.
    """
    branches, leaves, hashes, whole = [], [], [], hashlib.sha256()

    def close() -> None:
        section = xxhash.xxh3_128_digest(b"".join(hashes))
        whole.update(section)
        branches.append(" ".join([section.hex()[:12], *leaves]))
        leaves.clear()
        hashes.clear()

    for passage in _passages(text):
        leaf = xxhash.xxh3_128_digest(passage.encode("utf-8", "surrogatepass"))
        hashes.append(leaf)
        leaves.append(f"{leaf.hex()[:12]}:{len(passage)}")
        if leaf[0] % SECTION_LEAVES == 0:
            close()
    if leaves:
        close()
    return "|".join([whole.hexdigest()[:32], *branches])


def changed_leaves(old: str, new: str) -> tuple[Counter, Counter]:
    """The leaves only in ``old`` and only in ``new``; sections in both are not opened."""
    if old.partition("|")[0] == new.partition("|")[0]:
        return Counter(), Counter()
    ours, theirs = Counter(old.split("|")[1:]), Counter(new.split("|")[1:])
    leaves = [Counter() for _ in range(2)]
    for found, sections in zip(leaves, (ours - theirs, theirs - ours), strict=True):
        for section, times in sections.items():
            for leaf in section.split(" ")[1:]:
                found[leaf] += times
    return leaves[0] - leaves[1], leaves[1] - leaves[0]


def edited_ranges(old: str, new: str) -> list[tuple[int, int]]:
    """Character ranges of ``new`` that ``old`` does not have, neighbours joined."""
    fresh, ranges, at = changed_leaves(old, new)[1], [], 0
    for section in new.split("|")[1:]:
        for leaf in section.split(" ")[1:]:
            end = at + int(leaf.partition(":")[2])
            if fresh[leaf] > 0:
                fresh[leaf] -= 1
                if ranges and ranges[-1][1] == at:
                    at = ranges.pop()[0]
                ranges.append((at, end))
            at = end
    return ranges


def _chars(leaves: Counter) -> int:
    return sum(int(leaf.partition(":")[2]) * n for leaf, n in leaves.items())


def likeness(one: str, other: str) -> float:
    """Share of characters that lie in leaves common to both fingerprints, 0 to 1."""
    only_one, only_other = changed_leaves(one, other)
    total = sum(int(x.partition(":")[2]) for tree in (one, other) for s in tree.split("|")[1:] for x in s.split(" ")[1:])
    return 1.0 - (_chars(only_one) + _chars(only_other)) / total if total else 1.0


def with_next_document(
    docs: DataFrame, compare: Callable[[str, str], dict], schema: pa.Schema, ddl: str
) -> DataFrame:
    """``compare(text, next text)`` for each document and the one after it by descending doc_id.

    The document after the last is the first. The ids are cut into ranges of
    about equal numbers of rows, and each range gets a copy of the document
    that follows it, so every task compares neighbours while it streams and
    the texts move once. ``schema`` and ``ddl`` describe what ``compare``
    returns. Rows without an id come last; equal ids are ordered by text; a
    null text is an empty one.
    """
    n_ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / n_ranges for i in range(1, n_ranges)]
    cuts = sorted(set(docs.approxQuantile("doc_id", shares, 0.1 / n_ranges))) if shares else []
    texts = docs.select(
        (-F.col("doc_id")).alias("place"), F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").cast("double").alias("id")
    )
    if len(cuts) > 0:
        edges = [float("-inf"), *cuts, float("inf")]
        texts = Bucketizer(splits=edges, inputCol="id", outputCol="range", handleInvalid="keep").transform(texts)
    else:
        texts = texts.withColumn("range", F.lit(0.0))
    # high ids come first, and rows without an id last
    part = F.when(F.col("id").isNull(), len(cuts) + 1).otherwise(len(cuts) - F.col("range")).cast("int")
    texts = texts.select(part.alias("part"), "place", "text")
    # the first document of each range, found by id alone: one row per task
    tops = texts.groupBy("part").agg(F.min("place").alias("top"))
    firsts = texts.join(F.broadcast(tops.select("top")), F.col("place").eqNullSafe(F.col("top")))
    firsts = firsts.groupBy("part", "place").agg(F.min("text").alias("text"))
    before = F.coalesce(F.lag("part").over(Window.orderBy("part")), F.max("part").over(Window.partitionBy()))
    copies = firsts.select(before.alias("part"), "place", "text", F.lit(True).alias("copy"))
    dealt = texts.withColumn("copy", F.lit(False)).unionByName(copies)
    dealt = dealt.repartition(n_ranges, "part").sortWithinPartitions("part", "copy", "place", "text")
    fields = pa.schema([("doc_id", pa.int64()), *schema])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in small_batches(batches):
            rows = []
            for place, text, copy in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held:
                    rows.append({"doc_id": held[0], **compare(held[1], text)})
                # a range ends with the copy of the document that follows it
                held = None if copy else (None if place is None else -place, text)
            yield pa.RecordBatch.from_pylist(rows, fields)

    return dealt.select("place", "text", "copy").mapInArrow(neighbours, f"doc_id long, {ddl}")


EDIT_FIELDS = pa.schema(
    [
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)
EDIT_COLUMNS = (
    "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Every document's fingerprint against those of an edited copy and of the next document.

    The edited copy ends with the first characters of the next document in
    place of its own last third; the next document is that with the next lower
    doc_id, and the highest follows the lowest.
    """
    recent: dict[str, str] = {}

    def tree(text: str) -> str:
        """The fingerprint, kept for the next call, where this text is the first of the two."""
        return recent[text] if text in recent else fingerprint(text)

    def compare(text: str, following: str) -> dict:
        own = tree(text)
        next_tree = tree(following)
        recent.clear()
        recent[following] = next_tree
        replaced = len(text) // 3
        edited = text[: len(text) - replaced] + following[:replaced]
        edited_tree = fingerprint(edited)
        return {
            "n_chars": len(text),
            "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
            "fingerprint": own,
            "edited_fingerprint": edited_tree,
            "near_edited": likeness(own, edited_tree),
            "near_next": likeness(own, next_tree),
        }

    return with_next_document(docs, compare, EDIT_FIELDS, EDIT_COLUMNS)
