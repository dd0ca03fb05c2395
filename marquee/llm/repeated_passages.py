"""Removal of passages that an earlier document has too, word for word.

A repeat is found by its anchors. Every document is cut into blocks of seven
words that do not overlap; these are indexed, and every rolling window of seven
words of every document is looked up. Any thirteen words in a row hold one
whole block, so no repeat of that length is missed. Around the hits, all windows
of thirteen words are compared with those of all documents; the windows that
an earlier document has join up to the maximal repeats.

Documents travel in packs of about a million words. A pack asks about each
distinct window once, and is answered with one bit for each, so a passage that
a third of all documents share costs one question per pack, and no pairs of
documents are formed. Questions are dealt over buckets by hash; a bucket holds
about two million windows, whatever the size of the table.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.storage import cut

REPEAT_WORDS = 13
PACK_BYTES = 6_000_000
BUCKET_WINDOWS = 2_000_000
NO_ID = np.iinfo(np.int64).max
#: Odd multipliers of two independent rolling hashes: a window's identity, and the bucket that compares it.
IDENTITY, DEAL = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
ANSWERED = "pack long, bucket long, bits binary"


def pack_documents(docs: DataFrame) -> DataFrame:
    """``pack, n_words, documents``: documents in compressed packs, with a random name each."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.binary()})

    def pack(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            for row in rows:
                stream.write_batch(row)
        n_words = sum(len((text or b"").split()) for row in rows for text in row.column(1).to_pylist())
        name = int.from_bytes(os.urandom(8)) >> 1
        return pa.RecordBatch.from_pydict({"pack": [name], "n_words": [n_words], "documents": [sink.getvalue().to_pybytes()]})

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for start in range(0, len(batch), 100):
                # taken out row by row: a slice would be written with the whole batch's buffers
                rows = pa.RecordBatch.from_pydict(batch.slice(start, 100).to_pydict(), schema)
                held.append(rows)
                size += rows.nbytes
                if size >= PACK_BYTES:
                    yield pack(held)
                    held, size = [], 0
        if held:
            yield pack(held)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        packs, "pack long, n_words long, documents binary"
    )


class Windows(NamedTuple):
    """The windows of one length in a pack, and the distinct ones among them in the order they are asked in."""

    starts: np.ndarray  #: the first word of each window
    group: np.ndarray  #: the distinct window that each is
    hashes: np.ndarray  #: of the distinct windows, as all below
    buckets: np.ndarray
    first_ids: np.ndarray  #: smallest and largest id of the pack's documents that have it
    last_ids: np.ndarray

    def bits(self, answers: list | None) -> np.ndarray:
        """The answers of all buckets, one bit per distinct window."""
        _, counts = np.unique(self.buckets, return_counts=True)
        parts = sorted((answer["bucket"], answer["bits"]) for answer in answers or [])
        unpacked = [np.unpackbits(np.frombuffer(bits, np.uint8), count=n) for n, (_, bits) in zip(counts, parts, strict=True)]
        return np.concatenate(unpacked).astype(bool) if unpacked else np.empty(0, bool)


class Pack:
    """The words of a pack's documents, numbered throughout."""

    def __init__(self, documents: bytes):
        rows = pa.ipc.open_stream(documents).read_all()
        self.doc_ids = rows.column(0).to_pylist()
        self.words = [(text or b"").split() for text in rows.column(1).to_pylist()]  # at \x20 and \x09-\x0D
        self.counts = np.array([len(words) for words in self.words], np.int64)
        self.codes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, chain.from_iterable(self.words)), np.uint64, int(self.counts.sum())
        )
        self.place = np.arange(len(self.codes)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)
        self.left = np.repeat(self.counts, self.counts) - self.place
        self.ids = np.repeat(np.array([NO_ID if i is None else i for i in self.doc_ids], np.int64), self.counts)

    def _roll(self, length: int, multiplier: np.uint64) -> np.ndarray:
        """A hash of the ``length`` words from each word on; without meaning where the words run out."""
        rolled = np.zeros(max(0, len(self.codes) - length + 1), np.uint64)
        for i in range(length):
            rolled ^= self.codes[i : i + len(rolled)]
            rolled *= multiplier
            rolled ^= rolled >> np.uint64(29)
        return rolled

    def windows(self, length: int, n_buckets: int, near: np.ndarray | None = None) -> Windows:
        """The windows of ``length`` words in documents long enough for a repeat, or only those at the words ``near``."""
        inside = (self.left >= length) & (self.left + self.place >= REPEAT_WORDS)
        starts = np.flatnonzero(inside if near is None else inside & near)
        hashes, first, group = np.unique(self._roll(length, IDENTITY)[starts], return_index=True, return_inverse=True)
        buckets = (self._roll(length, DEAL)[starts[first]] % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(buckets, kind="stable")
        renamed = np.empty_like(order)
        renamed[order] = np.arange(len(order))
        group = renamed[group]
        first_ids, last_ids = np.full(len(order), NO_ID), np.full(len(order), np.iinfo(np.int64).min)
        np.minimum.at(first_ids, group, self.ids[starts])
        np.maximum.at(last_ids, group, self.ids[starts])
        return Windows(starts, group, hashes[order], buckets[order], first_ids, last_ids)

    def anchors(self, n_buckets: int, length: int) -> tuple[Windows, np.ndarray]:
        """All rolling windows of a block's length, and which distinct ones are a block somewhere."""
        windows = self.windows(length, n_buckets)
        blocks = np.zeros(len(windows.hashes), bool)
        blocks[windows.group[self.place[windows.starts] % length == 0]] = True
        return windows, blocks

    def repeats(self, n_buckets: int, length: int, shared: list | None) -> Windows:
        """The windows of a repeat's length that hold an anchor found in several documents."""
        anchors, _ = self.anchors(n_buckets, length)
        hits = np.zeros(len(self.codes) + REPEAT_WORDS, np.int64)
        hits[anchors.starts] = anchors.bits(shared)[anchors.group]
        before = np.append(0, np.cumsum(hits))
        offsets = REPEAT_WORDS - length + 1
        near = before[offsets : offsets + len(self.codes)] > before[: len(self.codes)]
        return self.windows(REPEAT_WORDS, n_buckets, near)


def _planes(values: np.ndarray) -> bytes:
    """Integers with their bytes regrouped by significance, so that the many equal high bytes compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def _values(planes: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _questions(pack: int, windows: Windows, columns: dict[str, Callable[[slice], bytes]]) -> pa.RecordBatch:
    """One row per bucket that any of the windows is dealt to."""
    buckets, edges = np.unique(windows.buckets, return_index=True)
    parts = [slice(a, b) for a, b in zip(edges, [*edges[1:], len(windows.buckets)][: len(edges)], strict=True)]
    made = {name: pa.array([column(part) for part in parts], pa.binary()) for name, column in columns.items()}
    return pa.RecordBatch.from_pydict({"bucket": pa.array(buckets, pa.int64()), "pack": pa.array([pack] * len(parts), pa.int64()), **made})


def _answer(asked: DataFrame, kind: str, decide: Callable[[pd.DataFrame, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Answers all questions of a bucket together.

    ``decide`` gets the bucket's rows, the order that sorts its windows by hash
    and the start of each distinct one in it, and returns a bit per window.
    """

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = [_values(planes, kind) for planes in rows["hashes"]]
        ends = np.cumsum([len(part) for part in hashes])
        joined = np.concatenate(hashes)
        order = np.argsort(joined, kind="stable")
        ordered = joined[order]
        bits = decide(rows, order, np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])))
        packed = [np.packbits(part).tobytes() for part in np.split(bits, ends[:-1])]
        return pd.DataFrame({"pack": rows["pack"], "bucket": rows["bucket"], "bits": packed})

    answered = cut(asked.groupBy("bucket").applyInPandas(answer, ANSWERED), "answers")
    return answered.groupBy("pack").agg(F.collect_list(F.struct("bucket", "bits")).alias("answers"))


def _per_window(values: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One value per distinct window, given to each place where it was asked."""
    spread = np.empty(len(order), values.dtype)
    spread[order] = np.repeat(values, np.diff(starts, append=len(order)))
    return spread


def shared_anchors(packs: DataFrame, n_buckets: int, length: int) -> DataFrame:
    """For each pack, which of its anchor windows are a block in one document and occur in another.

    Half of each hash is compared, which makes one window in thousands a false
    hit; the windows around a hit are compared by their full hashes afterwards.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                windows, blocks = Pack(row["documents"]).anchors(n_buckets, length)
                halves = (windows.hashes >> np.uint64(32)).astype("<u4")
                several = windows.first_ids < windows.last_ids
                yield _questions(row["pack"], windows, {
                    "hashes": lambda part, halves=halves: _planes(halves[part]),
                    "blocks": lambda part, blocks=blocks: np.packbits(blocks[part]).tobytes(),
                    "several": lambda part, several=several: np.packbits(several[part]).tobytes(),
                })

    def decide(rows: pd.DataFrame, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
        sizes = [len(planes) // 4 for planes in rows["hashes"]]
        blocks, several = (
            np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(rows[name], sizes, strict=True)])
            for name in ("blocks", "several")
        )
        documents = np.add.reduceat(1 + several[order].astype(np.int64), starts)
        return _per_window((documents > 1) & (np.maximum.reduceat(blocks[order], starts) > 0), order, starts)

    asked = packs.mapInArrow(ask, "bucket long, pack long, hashes binary, blocks binary, several binary")
    return _answer(asked, "<u4", decide)


def earlier_repeats(packs: DataFrame, n_buckets: int, length: int) -> DataFrame:
    """For each pack with its anchors' ``answers``, which windows around them another pack has in an earlier document."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                windows = Pack(row["documents"]).repeats(n_buckets, length, row["answers"])
                yield _questions(row["pack"], windows, {
                    "hashes": lambda part, windows=windows: _planes(windows.hashes[part]),
                    "first_ids": lambda part, windows=windows: _planes(windows.first_ids[part]),
                })

    def decide(rows: pd.DataFrame, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
        ids = np.concatenate([_values(planes, "<i8") for planes in rows["first_ids"]])
        return _per_window(np.minimum.reduceat(ids[order], starts), order, starts) < ids

    return _answer(packs.mapInArrow(ask, "bucket long, pack long, hashes binary, first_ids binary"), "<u8", decide)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Removes from each text of ``doc_id, text`` the words of passages that a document with a smaller id has.

    A passage is thirteen or more words in a row. Both documents are taken as
    they came: words removed from the earlier one still count. Returns
    ``doc_id, n_words, n_removed, kept``, the kept words joined by one space.

    Edge cases: null and empty texts have no words; a row without a doc_id comes
    after all others; rows that repeat an id do not remove each other's words;
    an empty table gives an empty one. Other columns are ignored.
    """
    packs = cut(pack_documents(docs), "packs")
    n_buckets = (packs.agg(F.sum("n_words")).first()[0] or 0) // BUCKET_WINDOWS + 1
    # the longest block of which any repeat holds a whole one
    length = (REPEAT_WORDS + 1) // 2
    anchored = packs.join(shared_anchors(packs, n_buckets, length), "pack", "left")
    earlier = earlier_repeats(anchored, n_buckets, length).withColumnRenamed("answers", "earlier")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pack = Pack(row["documents"])
                windows = pack.repeats(n_buckets, length, row["answers"])
                repeated = windows.bits(row["earlier"])[windows.group] | (
                    windows.first_ids[windows.group] < pack.ids[windows.starts]
                )
                starts = windows.starts[repeated]
                steps = np.zeros(len(pack.codes) + 1, np.int64)
                steps[starts] += 1
                steps[starts + REPEAT_WORDS] -= 1
                kept = np.cumsum(steps[:-1]) == 0
                ends = np.cumsum(pack.counts)
                masks = np.split(kept, ends[:-1])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(pack.doc_ids, pa.int64()),
                    "n_words": pa.array(pack.counts),
                    "n_removed": pa.array([int((~mask).sum()) for mask in masks], pa.int64()),
                    "kept": pa.array([b" ".join(compress(*pair)) for pair in zip(pack.words, masks, strict=True)], pa.binary()),
                })

    removed = anchored.join(earlier, "pack", "left").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept binary"
    )
    return removed.withColumn("kept", F.col("kept").cast("string"))
