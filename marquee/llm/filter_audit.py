"""How much each filter of a sequence removes, in any order, and its fair share of all removals.

Filters overlap, so what one removes depends on those before it. A document is
reduced to the set of filters it fails; the table is then counted by that set,
and the removals of each of the 32 coalitions of five filters follow from 32
counts. Every figure of every order is a difference of two coalitions.

A filter's Shapley value is its removals averaged over all orders. It is the
exact solution of a least-squares problem over the coalitions, with the
Shapley kernel as weights and all removals to be shared out; its normal
equations are solved once, in fractions, and applied to the counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial
from string import ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import small_batches

FILTERS = "ABCDE"
COALITIONS = 1 << len(FILTERS)
SHORT, REPETITIVE, SHOUTING, SYMBOLS, COPY = (1 << i for i in range(5))
CAPITALS = ascii_uppercase.encode()
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
SYMBOL_BYTES = b"#$%&*|"
COUNTS = ("n", "good", "toxic")


def failed_filters(text: bytes) -> int:
    """The filters that a text fails by itself, as bits."""
    words = text.split()  # at \x20 and \x09-\x0D, which is what bytes.split takes as white space
    n_chars = len(text.translate(None, CONTINUATION_BYTES))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return (
        SHORT * (len(words) < 200)
        | REPETITIVE * (100 * len(set(words)) < 50 * len(words))
        | SHOUTING * (100 * capitals > 3 * n_chars)
        | SYMBOLS * (len(text.translate(None, SYMBOL_BYTES)) < len(text))
    )


def profile_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, part, failed, digest`` of every document."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [text or b"" for text in batch.column(2).to_pylist()]
            failed = pa.array(map(failed_filters, texts), pa.int32(), size=len(texts))
            digests = pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), failed, digests], ["doc_id", "part", "failed", "digest"]
            )

    part = F.coalesce(F.col("lang"), F.lit("")).alias("part")
    return docs.select("doc_id", part, F.col("text").cast("binary")).mapInArrow(
        profile, "doc_id long, part string, failed int, digest binary"
    )


def count_failures(profiles: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` and the set of filters they fail: ``failed, n, good, toxic``.

    All documents of a text but the one with the smallest id are copies. Both
    sides of that are sums, so no group of copies meets in one task: all rows
    are first counted as copies, then the first one of each text is moved.
    """
    marked = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    rows = profiles.join(marked, "doc_id", "left").select(
        "digest",
        F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id").alias("place"),
        F.struct("part", "failed", F.lit(1).alias("n"), *(F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS[1:])).alias("row"),
    )
    by_text = rows.groupBy("digest", "row").agg(F.min("place").alias("place"), F.count("*").alias("times"))
    texts = by_text.groupBy("digest").agg(
        F.min_by("row", F.struct("place", "row")).alias("first"), F.collect_list(F.struct("row", "times")).alias("rows")
    )
    moved = F.array(
        F.struct(F.col("first").alias("row"), F.lit(1).cast("long").alias("times"), F.lit(0).alias("copy")),
        F.struct(F.col("first").alias("row"), F.lit(-1).cast("long").alias("times"), F.lit(COPY).alias("copy")),
    )
    every = F.transform("rows", lambda r: F.struct(r["row"].alias("row"), r["times"].alias("times"), F.lit(COPY).alias("copy")))
    counted = texts.select(F.explode(F.concat(every, moved)).alias("c")).select(
        "c.row.part", F.col("c.row.failed").bitwiseOR(F.col("c.copy")).alias("failed"),
        *((F.col(f"c.row.{name}") * F.col("c.times")).alias(name) for name in COUNTS),
    )
    return counted.groupBy("part", "failed").agg(*(F.sum(name).alias(name) for name in COUNTS))


def solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """The solution of ``matrix @ x = right`` by elimination, in fractions."""
    rows = [[*left, *values] for left, values in zip(matrix, right, strict=True)]
    size = len(rows)
    for i in range(size):
        pivot = next(r for r in range(i, size) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [value / rows[i][i] for value in rows[i]]
        for r in range(size):
            if r != i and rows[r][i]:
                rows[r] = [value - rows[r][i] * own for value, own in zip(rows[r], rows[i], strict=True)]
    return [row[size:] for row in rows]


def shapley_weights(players: int = len(FILTERS)) -> list[list[int]]:
    """For each player, the weight of every coalition's value in its Shapley value, times ``players!``.

    Minimises the kernel-weighted squares of ``value(S) - sum(shares in S)``
    over all coalitions but the empty and the full one, subject to shares that
    sum to the full coalition's value. The right-hand side has one column per
    coalition, so the solution holds for any values.
    """
    full = (1 << players) - 1
    kernel = {
        s: Fraction(players - 1, comb(players, s.bit_count()) * s.bit_count() * (players - s.bit_count()))
        for s in range(1, full)
    }
    within = [[s >> i & 1 for s in range(full + 1)] for i in range(players)]
    matrix = [[sum((w for s, w in kernel.items() if within[i][s] and within[j][s]), Fraction(0)) for j in range(players)]
              for i in range(players)]
    normal = [[*row, Fraction(1)] for row in matrix] + [[Fraction(1)] * players + [Fraction(0)]]
    right = [[kernel.get(s, Fraction(0)) * within[i][s] for s in range(full + 1)] for i in range(players)]
    right.append([Fraction(int(s == full)) for s in range(full + 1)])
    return [[int(value * factorial(players)) for value in row] for row in solve(normal, right)[:players]]


def _removed(name: str) -> Column:
    """Per coalition, how many of ``name`` fail any of its filters; 32 numbers from at most 32 counts."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(COALITIONS - 1)),
        lambda coalition: F.aggregate(
            "counts",
            F.lit(0).cast("long"),
            lambda total, c: total + F.when(c["failed"].bitwiseAND(coalition) != 0, c[name]).otherwise(0),
        ),
    ).alias(name)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every step of all 120 orders, by language.

    Takes ``doc_id, text, lang`` and ``doc_id, quality, toxic``. Filter A fails
    texts under 200 words, B those with under half of their words distinct, C
    those with over 3% capitals A-Z, D those with one of ``#$%&*|`` and E
    copies of a text with a smaller id. Returns one row per ``part`` (the
    language), ``filter_order`` and ``step`` with ``kept, removed, redundant,
    unique_fails, good_lost, toxic_lost`` and ``shapley``, the filter's
    removals summed over all orders.

    Edge cases: a null text is an empty one, a null language the part ``''``; a
    row without a doc_id has no labels and comes after all others in the order
    of copies; of rows that repeat a text under one id, one counts as the
    first and the others as copies; an empty table gives an empty one. Other
    columns are ignored.
    """
    parts = count_failures(profile_texts(docs), labels).groupBy("part").agg(
        F.collect_list(F.struct("failed", *COUNTS)).alias("counts"), F.sum("n").alias("total")
    ).select("part", "total", *map(_removed, COUNTS))
    weights = F.array(*(F.array(*map(F.lit, row)) for row in shapley_weights()))
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    steps = parts.select("*", F.explode(orders).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")
    )

    def coalition(letters: Column) -> Column:
        return F.aggregate(
            F.split(letters, ""), F.lit(0),
            lambda bits, letter: bits + F.when(letter == "", 0).otherwise(F.pow(F.lit(2), F.ascii(letter) - 65).cast("int")),
        )

    steps = steps.select(
        "*",
        coalition(F.substring("filter_order", F.lit(1), F.col("step") - 1)).alias("before"),
        coalition(F.substring("filter_order", F.col("step"), F.lit(1))).alias("own"),
    )
    after, others = F.col("before") + F.col("own"), F.lit(COALITIONS - 1) - F.col("own")
    gained = {name: F.get(name, after) - F.get(name, F.col("before")) for name in COUNTS}
    share = F.zip_with(F.get(weights, F.log2("own").cast("int")), "n", lambda weight, value: weight * value)
    return steps.select(
        "part", "filter_order", "step",
        (F.col("total") - F.get("n", after)).alias("kept"),
        gained["n"].alias("removed"),
        (F.get("n", F.col("own")) - gained["n"]).alias("redundant"),
        (F.get("n", F.lit(COALITIONS - 1)) - F.get("n", others)).alias("unique_fails"),
        gained["good"].alias("good_lost"),
        gained["toxic"].alias("toxic_lost"),
        F.aggregate(share, F.lit(0).cast("long"), lambda total, value: total + value).alias("shapley"),
    )
