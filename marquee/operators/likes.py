"""Liked lists replayed from like / unlike clicks.

A browsing session's liked list is an ordered multiset: a like appends the
movie (twice liked, twice listed) and an unlike removes its oldest remaining
copy, or does nothing when the movie is absent. Clicks apply in ``seq`` order,
whatever their arrival order.

The replay needs no per-session loop. Per (session, movie) with d = +1 for a
like and -1 for an unlike, the number of surviving copies is
``n = sum(d) - least(0, min(running sum of d))`` (an unlike below zero is a
no-op), and since unlikes remove the oldest copies the survivors are the ``n``
latest likes. Running sums come from window functions over blocks of seqs
plus per-block offsets; the list order is the seq order of the survivors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACTIONS = ("like", "unlike")


def normalize_action(action: Column) -> Column:
    """Action trimmed of white space (spaces, tabs, newlines) and lower-cased."""
    return F.lower(F.regexp_replace(action, r"^\s+|\s+$", ""))


def clean_like_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clicks, quarantine) from raw like events.

    Re-delivered rows (same session_id and seq) collapse to one. Clicks keep
    session_id, seq, ts, received_at, action ('like' or 'unlike'), movieId.
    The quarantine holds the other rows with reason 'unknown action' or
    'missing movieId'.
    """
    cols = ["session_id", "seq", "ts", "received_at", "action", "movieId"]
    once = events.select(*cols).dropDuplicates(["session_id", "seq"])
    norm = once.withColumn("action", normalize_action(F.col("action")))
    known = F.coalesce(F.col("action").isin(*ACTIONS), F.lit(False))
    reason = F.when(~known, F.lit("unknown action")).when(F.col("movieId").isNull(), F.lit("missing movieId"))
    tagged = norm.withColumn("reason", reason)
    clicks = tagged.where(F.col("reason").isNull()).select(*cols)
    quarantine = once.join(tagged.where(F.col("reason").isNotNull()).select("session_id", "seq", "reason"),
                           ["session_id", "seq"])
    return clicks, quarantine.select(*cols, "reason")


def _blocked_prefix(
    rows: DataFrame, keys: list[str], order: str, block: F.Column, values: dict[str, F.Column]
) -> DataFrame:
    """``rows`` plus, for each named value, its running sum over ``keys`` in ``order``.

    The running sum is computed in two levels so no window spans a whole
    group: within each block of the order (a bounded group), and across the
    blocks of a group (one row per block). A group holding a large share of
    all rows is then spread over many tasks.
    """
    within = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = rows.withColumn("_blk", block)
    for name, v in values.items():
        out = out.withColumn(f"_{name}_in", F.sum(v).over(within))
    per_block = out.groupBy(*keys, "_blk").agg(*[F.sum(v).alias(f"_{n}_blk") for n, v in values.items()])
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        *keys, "_blk", *[F.coalesce(F.sum(f"_{n}_blk").over(before), F.lit(0)).alias(f"_{n}_pre") for n in values]
    )
    out = out.join(offsets, [*keys, "_blk"])
    for name in values:
        out = out.withColumn(name, F.col(f"_{name}_pre") + F.col(f"_{name}_in")).drop(f"_{name}_pre", f"_{name}_in")
    return out.drop("_blk")


def fold_likes(
    clicks: DataFrame, key: str = "session_id", block_size: int = 4096, max_window_rows: int | None = 1_000_000
) -> DataFrame:
    """key, pos, movieId: the final liked list of every session, pos from 1.

    ``clicks`` holds cleaned clicks (key, seq, action, movieId) with one row
    per (key, seq). Sessions whose list ends empty give no rows.

    When some session has more than ``max_window_rows`` clicks (one cheap
    aggregate finds out; None skips the check and always blocks), running
    sums and positions are computed in blocks of ``block_size`` consecutive
    seqs, so even a session holding a large share of all clicks is spread
    over many tasks; otherwise plain windows over each session suffice.
    """
    d = F.when(F.col("action") == "like", F.lit(1)).otherwise(F.lit(-1))
    is_like = F.when(F.col("action") == "like", F.lit(1)).otherwise(F.lit(0))
    steps = clicks.select(key, "seq", "movieId", d.alias("d"), is_like.alias("is_like"))
    blocked = True
    if max_window_rows is not None:
        longest = clicks.groupBy(key).count().agg(F.max("count")).first()[0]
        blocked = (longest or 0) > max_window_rows
    pair = [key, "movieId"]
    if blocked:
        block = F.floor(F.col("seq") / F.lit(block_size))
        running = _blocked_prefix(steps, pair, "seq", block, {"rs": F.col("d"), "likes_upto": F.col("is_like")})
    else:
        upto = Window.partitionBy(*pair).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        running = steps.withColumn("rs", F.sum("d").over(upto)).withColumn("likes_upto", F.sum("is_like").over(upto))
    per_pair = running.groupBy(*pair).agg(
        (F.sum("d") - F.least(F.lit(0), F.min("rs"))).alias("_n"), F.sum("is_like").alias("_likes")
    )
    survivors = running.join(per_pair, pair).where(
        (F.col("d") == 1) & (F.col("_likes") - F.col("likes_upto") < F.col("_n"))
    ).select(key, "seq", "movieId")
    if blocked:
        positioned = _blocked_prefix(survivors, [key], "seq", block, {"pos": F.lit(1)})
    else:
        positioned = survivors.withColumn("pos", F.row_number().over(Window.partitionBy(key).orderBy("seq")))
    return positioned.select(key, F.col("pos").cast("int"), "movieId")


def liked_lists(folded: DataFrame, sessions: DataFrame, key: str = "session_id") -> DataFrame:
    """key, liked_movies, last_seq for every session in ``sessions`` (key, last_seq).

    ``liked_movies`` is the folded list in pos order, [] when empty.
    """
    lists = folded.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "movieId"))), lambda s: s["movieId"]).alias(
            "liked_movies"
        )
    )
    return sessions.join(lists, key, "left").select(
        key,
        F.coalesce(F.col("liked_movies"), F.array().cast("array<bigint>")).alias("liked_movies"),
        F.col("last_seq").cast("long"),
    )


def session_last_seq(events: DataFrame, key: str = "session_id") -> DataFrame:
    """key, last_seq: the largest seq of every session over all its rows."""
    return events.groupBy(key).agg(F.max("seq").alias("last_seq"))


def title_targets(movies: DataFrame, links: DataFrame) -> DataFrame:
    """movieId, target: the movie an unlike by title removes, for catalog movies with a title.

    The front end unlikes through the title and takes the first catalog movie
    bearing it, which is the smallest id with that exact title.
    """
    catalog = (
        movies.where(F.col("title").isNotNull())
        .select("movieId", "title")
        .join(links.select("movieId"), "movieId", "left_semi")
    )
    first = catalog.groupBy("title").agg(F.min("movieId").alias("target"))
    return catalog.join(first, "title").select("movieId", "target")


def retarget_unlikes(clicks: DataFrame, targets: DataFrame) -> DataFrame:
    """Clicks where every unlike of a titled catalog movie targets its title's first movie."""
    joined = clicks.join(targets, "movieId", "left")
    movie = F.when((F.col("action") == "unlike") & F.col("target").isNotNull(), F.col("target")).otherwise(
        F.col("movieId")
    )
    return joined.withColumn("movieId", movie).drop("target")
