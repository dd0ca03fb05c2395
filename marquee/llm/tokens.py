"""Byte-level BPE encoding and decoding with a given rank file.

Texts are encoded where they lie, by ranked merges of the byte pieces of each
match of the split pattern. Decoding concatenates the pieces of the ids. Token
ids are packed as little-endian unsigned 32-bit integers in one
binary value per text, the layout that training shards use.

The rank file is read where the job starts and broadcast (under a megabyte), so
executors need no copy of it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from marquee.llm.words import small_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte piece -> rank, from a file of base64 pieces and ranks."""
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, Path(path).read_bytes().splitlines())}


class Tokenizer:
    """The rank table and what is made of it; sent to each Python worker once and kept there."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def pieces(self) -> list[bytes]:
        pieces = [b""] * (max(self.ranks.values()) + 1)
        for piece, rank in self.ranks.items():
            pieces[rank] = piece
        return pieces


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], name: str = "token_ids") -> DataFrame:
    """Adds the packed token ids of ``text`` as binary column ``name``, replacing one of that name.

    A null text is an empty one; both have no tokens. All other columns pass
    through unchanged, whatever they are called.
    """
    kept = [c for c in docs.columns if c != name]
    schema = StructType([*docs.select(kept).schema.fields]).add(name, BinaryType())
    text_at = kept.index("text")
    tokenizer = docs.sparkSession.sparkContext.broadcast(Tokenizer(ranks))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer.value.encoding
        for batch in small_batches(batches):
            texts = batch.column(text_at).to_pylist()
            ids = [np.array(bpe.encode_ordinary(text or ""), "<u4").tobytes() for text in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], [*kept, name])

    return docs.select(kept).mapInArrow(encode, schema)


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """Adds the bytes that the packed ids in column ``ids`` stand for; null ids decode to no bytes."""
    kept = [c for c in encoded.columns if c != name]
    schema = StructType([*encoded.select(kept).schema.fields]).add(name, BinaryType())
    ids_at = kept.index(ids)
    tokenizer = encoded.sparkSession.sparkContext.broadcast(Tokenizer(ranks))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = tokenizer.value.pieces
        for batch in small_batches(batches):
            packed = pc.fill_null(batch.column(ids_at), b"").to_pylist()
            texts = [b"".join(map(pieces.__getitem__, np.frombuffer(x, "<u4").tolist())) for x in packed]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*kept, name])

    return encoded.select(kept).mapInArrow(decode, schema)


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: encodes every text and decodes it again."""
    coded = decode_tokens(encode_texts(docs.select("doc_id", "text"), ranks).drop("text"), ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
