"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a fixed random order, repeated up
to ``max_passes`` times. A document's virtual finish time is the number of
words its source has queued up to and including it, divided by the source's
target. Served in that order, all sources progress in proportion to their
targets, so cutting the merged queue where the budget is spent leaves every
source within about one document of its target.

Both running sums (words within a source, words within the merged queue) are
taken in two steps: totals per small range first, then sums inside each
range, so a source that holds a third of all rows is still spread over many
tasks. Only ids, sources and sizes are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.words import WORD
from marquee.storage import cut

CYCLED_WEIGHTS = (5, 2, 1)
RANGE_ROWS = 10_000


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, budget_share: float, max_passes: int, weights=CYCLED_WEIGHTS) -> DataFrame:
    """Adds ``target`` to ``source, source_size``: a share of the budget by weight.

    Sources are ranked by code point, null last, and take ``weights`` in turn.
    No target exceeds ``max_passes`` times its source's size; what a capped
    source leaves is shared again by weight. That is the water level ``v`` for
    which the sum of ``min(v * weight, cap)`` equals the budget, found by
    running over the sources in the order in which they reach their caps.
    There is one row per source here, not per document.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sources.select(
        "source",
        "source_size",
        F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).alias("weight"),
        (F.col("source_size") * max_passes).alias("cap"),
    )
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    level = (
        F.sum("source_size").over(everyone) * budget_share - F.coalesce(F.sum("cap").over(before), F.lit(0))
    ) / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    reached = weighted.withColumn("level", level)
    stops = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    # levels computed past the first uncapped source are too low; the first one holds for all
    final = F.first(stops, ignorenulls=True).over(
        filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    target = F.least(F.col("cap").cast("double"), F.coalesce(final * F.col("weight"), F.col("cap").cast("double")))
    return reached.select("source", "source_size", target.alias("target"))


def _running_sum(rows: DataFrame, keys: list[str], order: str, size: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``size`` up to each row, per ``keys``, in (range, order) sequence.

    ``rows`` has a column ``range`` that cuts each key's sequence into short
    consecutive pieces.
    """
    totals = rows.groupBy(*keys, "range").agg(F.sum(size).alias("range_size"))
    earlier = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy(*keys, "range").orderBy(order, "row_id", "pass").rowsBetween(
        Window.unboundedPreceding, 0
    )
    summed = rows.withColumn("inside", F.sum(size).over(inside))
    return summed.join(totals, [*keys, "range"]).withColumn(name, F.col("base") + F.col("inside")).drop(
        "base", "inside", "range"
    )


def mix_sources(
    docs: DataFrame,
    budget_share: float = 1.5,
    max_passes: int = 2,
    weights=CYCLED_WEIGHTS,
    seed: int = 7,
) -> DataFrame:
    """Decides how often the mix takes each document of ``doc_id, source, size``.

    The budget is ``budget_share`` times the words of all documents. Returns
    ``doc_id, size, source, copy, source_size, target, passes``, one row per
    input row; ``passes`` is 0 to ``max_passes``, and ``copy`` numbers equal rows. The same input gives the same mix in
    any partitioning.

    Edge cases: null sources form one source; documents without words are
    never taken; rows that repeat a doc_id are documents of their own and, when
    equal, interchangeable, and so are rows without one; an empty table gives
    an empty one. Other columns
    are ignored.
    """
    named = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # a join key for null sources too
    sized = cut(docs.select("doc_id", F.coalesce("size", F.lit(0)).alias("size"), named.alias("key")), "sized")
    per_source = sized.groupBy("key").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    per_source = cut(per_source, "sources")
    source = F.when(F.col("key") != "", F.expr("substring(key, 2)")).alias("source")
    targets = source_targets(per_source.select(source, "source_size"), budget_share, max_passes, weights)
    targets = cut(
        targets.withColumn("key", named).drop("source").join(per_source.select("key", "source_rows"), "key"), "targets"
    )
    totals = targets.agg(F.sum("source_size"), F.sum("source_rows")).first()
    budget, n_rows = (totals[0] or 0) * budget_share, totals[1] or 0

    # a document's place in its source's random order, and the piece of the order it falls in
    place = F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(1 << 40))
    pieces = F.ceil(F.col("source_rows") / RANGE_ROWS)
    queue = (
        sized.where("size > 0")
        .join(targets, "key")
        .select("doc_id", "size", "key", "source_size", "target", place.alias("place"), F.lit(0).alias("pass"),
                (place * pieces / (1 << 40)).cast("long").alias("range"))
        .withColumn("row_id", F.col("doc_id"))
    )
    queue = _running_sum(queue, ["key"], "place", "size", "queued")

    passes = F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1)))
    finish = (F.col("queued") + F.col("pass") * F.col("source_size")) / F.col("target")
    served = queue.drop("pass").withColumn("pass", passes).withColumn("finish", finish)
    # finish times up to 1 hold the budget evenly, so equal steps of time are ranges of similar size
    steps = max(1, n_rows * max_passes // RANGE_ROWS)
    served = served.withColumn("range", F.floor(F.col("finish") * steps))
    served = _running_sum(served.withColumn("all", F.lit(0)), ["all"], "finish", "size", "spent")
    taken = served.where(F.col("spent") <= budget).groupBy("doc_id", "size", "key").agg(F.count("*").alias("n"))

    # rows that repeat a document share its passes evenly
    copies = sized.groupBy("doc_id", "size", "key").agg(F.count("*").alias("copies"))
    same = [copies[name].eqNullSafe(taken[name]) for name in ("doc_id", "size", "key")]
    taken = copies.join(taken, same, "left").select(
        copies["doc_id"], copies["size"], copies["key"], "copies", F.coalesce("n", F.lit(0)).alias("n")
    )
    each = F.explode(F.sequence(F.lit(1), F.col("copies")))
    share = F.floor(F.col("n") / F.col("copies")) + (F.col("copy") <= F.col("n") % F.col("copies")).cast("long")
    return (
        taken.withColumn("copy", each)
        .join(targets, "key")
        .select("doc_id", "size", source, "copy", "source_size", "target", share.alias("passes"))
    )
