"""A quality classifier: logistic regression over hashed word n-grams.

A text becomes a sparse vector of its words, marks and their pairs, hashed
into a fixed number of slots and scaled to length one. Training makes
follow-the-regularised-leader updates, one document at a time, so weights
that never help stay exactly zero. A score is the dot product of the vector
with the weights, through the logistic function.

Good documents far outnumber bad ones, so the plain model calls a document bad
only when it is very sure. The constant term is therefore shifted so that a
score of one half is the cut that loses a given share of good documents at
most, as measured on training documents that a trial model has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import BY_KIND, run_codes, scramble, small_batches

SLOT_BITS = 18
MAX_TRAINING_DOCS = 10_000
EPOCHS = 2
MAX_GOOD_LOST = 0.005


def features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text's vector; slot 0 is the constant term."""
    units = run_codes(text or b"", BY_KIND)
    pairs = scramble(units[:-1] * np.uint64(3) + units[1:])
    grams = np.sort((np.concatenate([units, pairs]) >> np.uint64(64 - SLOT_BITS)).astype(np.int64))
    starts = np.flatnonzero(np.diff(grams, prepend=-1))
    values = np.sqrt(np.diff(starts, append=len(grams)))
    return np.append(grams[starts], 0), np.append(values / max(1.0, np.linalg.norm(values)), 1.0)


def logistic(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def follow_leader(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    epochs: int = EPOCHS,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.1,
    l2: float = 0.1,
) -> np.ndarray:
    """Weights after FTRL-proximal updates over ``(slots, values, label)`` examples, in their order."""
    z, n = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for slots, values, label in examples:
            current = weights(slots)
            gradient = (logistic(current @ values) - label) * values
            grown = n[slots] + gradient**2
            z[slots] += gradient - (np.sqrt(grown) - np.sqrt(n[slots])) / alpha * current
            n[slots] = grown
    return weights(slice(None)).astype(np.float32)


def best_cut(good: np.ndarray, bad: np.ndarray, max_lost: float = MAX_GOOD_LOST) -> float:
    """The sum of weights from which on a document counts as good; 0 if either kind is missing.

    At most ``max_lost`` of the ``good`` sums are lower. Where the two kinds lie
    apart, the cut is half-way between them.
    """
    if not len(good) or not len(bad):
        return 0.0
    low, high = np.quantile(good, max_lost, method="lower"), np.quantile(bad, 1 - max_lost, method="higher")
    return float(min(low, (low + high) / 2))


def train_with_cut(examples: list[tuple[np.ndarray, np.ndarray, int]], folds: int = 5) -> np.ndarray:
    """``follow_leader`` weights, their constant term shifted by the best cut of examples left out in a trial."""
    trial = follow_leader([e for i, e in enumerate(examples) if i % folds])
    sums = [(trial[slots] @ values, label) for slots, values, label in examples[::folds]]
    good, bad = (np.array([total for total, label in sums if label == kind]) for kind in (1, 0))
    weights = follow_leader(examples)
    weights[0] -= best_cut(good, bad)
    return weights


def train_quality(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> np.ndarray:
    """Weights learnt from ``doc_id, text`` and ``doc_id, quality`` (0 or 1).

    At most ``max_docs`` labelled documents are used, picked by a hash of
    their id; one task trains on them. Null labels are skipped. Without any
    example all weights are zero, and every score is one half.
    """
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_docs)
    # at most max_docs rows of two numbers
    examples = docs.select("doc_id", F.col("text").cast("binary")).join(F.broadcast(chosen), "doc_id")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            made = [features(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([slots.astype("<i4").tobytes() for slots, _ in made], pa.binary()),
                    pa.array([values.astype("<f4").tobytes() for _, values in made], pa.binary()),
                    batch.column(2).cast(pa.int32()),
                ],
                ["doc_id", "slots", "values", "quality"],
            )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True)]
        rows = [(np.frombuffer(s, "<i4"), np.frombuffer(v, "<f4"), label) for s, v, label in rows]
        yield pa.RecordBatch.from_arrays([pa.array([train_with_cut(rows).tobytes()], pa.binary())], ["weights"])

    ordered = (
        examples.mapInArrow(vectors, "doc_id long, slots binary, values binary, quality int")
        .repartition(1)
        .sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "quality", "slots")
    )
    trained = ordered.mapInArrow(train, "weights binary").first()
    return np.frombuffer(trained["weights"], np.float32) if trained else np.zeros(1 << SLOT_BITS, np.float32)


def quality_scores(texts: list[bytes | None], weights: np.ndarray) -> np.ndarray:
    """The chance of label 1 for each text; null and empty texts have only the constant term."""
    sums = [weights[slots] @ values for slots, values in (features(text) for text in texts)]
    return 1 / (1 + np.exp(-np.clip(np.array(sums, float), -35, 35)))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, score`` for every row, repeated rows included; other columns are not looked at."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = quality_scores(batch.column(1).to_pylist(), weights)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, weights: np.ndarray, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, all columns unchanged."""
    text_at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = quality_scores(batch.column(text_at).cast(pa.binary()).to_pylist(), weights)
            yield batch.filter(pa.array(scores >= threshold))

    return docs.mapInArrow(keep, docs.schema)
