"""The best items for every query vector, by dot product or cosine, without scoring every pair.

The item vectors are dealt into blocks of limited size, longest vectors first,
and each block goes to all tasks in turn. Within a block, items are grouped
around pivot directions. No item of a group scores above what the group's
angle, its width and its longest vector allow, so a group is scored only for
the queries whose k-th best item so far could still be beaten. A query that no
later block can improve is done and takes no part in the next round. The
result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.vectors import norm
from marquee.storage import cut

BLOCK_ITEMS = 100_000
BATCH_QUERIES = 1_000
#: Bounds are raised by this much, more than rounding can take from a score.
SLACK = 1e-9


@dataclass
class Group:
    """Items around one direction."""

    start: int  #: position of the first item in the block's order
    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray


class Block:
    """A block of items, grouped by direction, and the bounds of each group."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        directions = vectors / np.where(norms > 0, norms, 1)[:, None]
        pivots = directions[:: max(1, int(np.sqrt(len(ids))))]
        nearest = np.concatenate([
            (directions[i : i + BATCH_QUERIES] @ pivots.T).argmax(axis=1) for i in range(0, len(ids), BATCH_QUERIES)
        ])
        order = np.argsort(nearest, kind="stable")
        used, starts = np.unique(nearest[order], return_index=True)
        self.ids, self.pivots = ids[order], pivots[used]
        ends = [*starts[1:], len(ids)]
        self.groups = [Group(a, ids[o], vectors[o], norms[o]) for a, b in zip(starts, ends, strict=True) for o in [order[a:b]]]
        cosines = [(directions[order[a:b]] @ pivot).min() for a, b, pivot in zip(starts, ends, self.pivots, strict=True)]
        self.width = np.arccos(np.clip(cosines, -1, 1))
        self.longest = np.array([group.norms.max() for group in self.groups])
        self.shortest = np.array([group.norms.min() for group in self.groups])

    def bounds(self, queries: np.ndarray, lengths: np.ndarray, cosine: bool) -> np.ndarray:
        """The highest score each group (column) can have for each query (row)."""
        angles = np.arccos(np.clip(queries @ self.pivots.T / np.where(lengths > 0, lengths, 1)[:, None], -1, 1))
        closest = np.cos(np.maximum(angles - self.width - 1e-6, 0))
        if cosine:
            return closest + SLACK
        scores = np.maximum(closest * self.longest, closest * self.shortest) * lengths[:, None]
        return scores + SLACK * (1 + np.abs(scores))


def improve(
    block: Block, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray, seen: np.ndarray, cosine: bool
) -> int:
    """Updates each query's best ``scores`` and ``ids`` (rows, best first) with a block; returns the pairs scored.

    ``seen`` has the pairs to leave out, sorted, as row * block size + position.
    """
    k, size, scored = scores.shape[1], len(block.ids), 0
    lengths = np.sqrt((queries * queries).sum(axis=1))
    bounds = block.bounds(queries, lengths, cosine)
    for g in np.argsort(-bounds.mean(axis=0)):
        rows = np.flatnonzero(bounds[:, g] >= scores[:, -1])
        if not len(rows):
            continue
        group = block.groups[g]
        scored += len(rows) * len(group.ids)
        found = queries[rows] @ group.vectors.T
        if cosine:
            found /= lengths[rows, None] * group.norms
        hit, item = np.nonzero(found >= scores[rows, -1:])
        if len(seen) and len(hit):
            pairs = rows[hit] * size + group.start + item
            new = seen[np.minimum(np.searchsorted(seen, pairs), len(seen) - 1)] != pairs
            hit, item = hit[new], item[new]
        if not len(hit):
            continue
        touched = np.unique(hit)
        row = np.concatenate([np.repeat(touched, k), hit])
        score = np.concatenate([scores[rows[touched]].ravel(), found[hit, item]])
        name = np.concatenate([ids[rows[touched]].ravel(), group.ids[item]])
        order = np.lexsort((name, -score, row))
        starts = np.searchsorted(row[order], touched)
        best = order[(starts[:, None] + np.arange(k)).ravel()]
        scores[rows[touched]], ids[rows[touched]] = score[best].reshape(-1, k), name[best].reshape(-1, k)
    return scored


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _score_block(left: DataFrame, block: Block, k: int, cosine: bool) -> DataFrame:
    """``left`` (query_id, vector, scores, ids, seen) with its best items updated."""
    shared = left.sparkSession.sparkContext.broadcast(block)
    order = np.argsort(block.ids)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for whole in batches:
            for batch in (whole.slice(i, BATCH_QUERIES) for i in range(0, len(whole), BATCH_QUERIES)):
                counts = np.diff(batch.column(4).offsets.to_numpy())
                seen = batch.column(4).flatten().to_numpy()
                at = order[np.minimum(np.searchsorted(block.ids, seen, sorter=order), len(order) - 1)]
                pairs = np.sort(np.repeat(np.arange(len(batch)), counts) * len(block.ids) + at)
                scores, ids = (_matrix_like(batch.column(i), k) for i in (2, 3))
                improve(block, _matrix(batch.column(1)), scores, ids, pairs, cosine)
                made = [pa.FixedSizeListArray.from_arrays(x.ravel(), k).cast(pa.list_(pa.from_numpy_dtype(x.dtype))) for x in (scores, ids)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *made], ["query_id", "vector", "scores", "ids"])

    return left.mapInArrow(score, "query_id long, vector array<double>, scores array<double>, ids array<long>")


def _matrix_like(column: pa.Array, k: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), k).copy()


def best_items(
    queries: DataFrame, items: DataFrame, seen: DataFrame, k: int = 10, cosine: bool = False, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """query_id, rank, item_id, score: the ``k`` best items of every query, ties by smaller id.

    ``queries`` has (query_id, vector) and ``items`` (item_id, vector), all
    vectors of one length; ``seen`` has the (query_id, item_id) pairs to leave
    out. For ``cosine``, no vector may be all zeros.
    """
    items = items.select("item_id", F.col("vector").cast("array<double>"), norm(F.col("vector")).alias("length"))
    n_blocks = items.count() // block_items + 1
    blocks = cut(
        items.repartitionByRange(n_blocks, F.desc("length"), "item_id").withColumn("block", F.spark_partition_id()), "blocks"
    )
    longest = {row["block"]: row["length"] for row in blocks.groupBy("block").agg(F.max("length").alias("length")).collect()}
    none = F.array_repeat(F.lit(float("-inf")), k), F.array_repeat(F.lit(0).cast("long"), k)
    left = queries.select("query_id", F.col("vector").cast("array<double>"), none[0].alias("scores"), none[1].alias("ids"))
    done = []
    numbers = sorted(longest)
    for place, number in enumerate(numbers):
        rows = blocks.where(F.col("block") == number).select("item_id", "vector")
        # at most a block's items per query
        own = seen.join(F.broadcast(rows.select("item_id")), "item_id").groupBy("query_id").agg(
            F.collect_set("item_id").alias("seen")
        )
        joined = left.join(own, "query_id", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<long>")))
        table = rows.toArrow().combine_chunks()
        block = Block(table["item_id"].to_numpy(), _matrix(table["vector"].combine_chunks()))
        left = cut(_score_block(joined, block, k, cosine), "best_items")
        if place + 1 < len(numbers):
            most = F.lit(1.0) if cosine else norm(F.col("vector")) * longest[numbers[place + 1]]
            settled = F.element_at("scores", -1) > most * (1 + SLACK) + SLACK
            done.append(left.where(settled))
            left = left.where(~settled)
    for part in done:
        left = left.unionByName(part)
    ranked = left.select("query_id", F.posexplode(F.arrays_zip("scores", "ids")).alias("place", "best"))
    return ranked.where(F.col("best.scores") > float("-inf")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("best.ids").alias("item_id"), F.col("best.scores").alias("score")
    )
