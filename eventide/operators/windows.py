"""Epoch-aligned tumbling and sliding window counts.

Times are whole epoch units (seconds or milliseconds).  A window is
``[start, end)``, aligned to the epoch, and is labelled with its end.

Sliding windows are computed from panes: rows are first counted per
slide-sized pane (a partial aggregate that collapses hot keys map-side).  Pane
counts then become window counts from a running sum of pane entries and exits
that emits every window end once; sums of weights spread each pane over the
``size / slide`` windows that contain it.  Either way the work is bounded by
keys x time range / slide, not by raw rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_div
from eventide.operators.scan import CHUNK, OWN, carry, with_chunk, with_halo

# above this many windows per row, "auto" runs the sum of a key's pane entries
# and exits over its whole time instead of one block of windows at a time
SPREAD_LIMIT = 48
KEY_PARTS = 16


def _to_ts(units_col: Column, unit: str) -> Column:
    if unit == "s":
        return F.timestamp_seconds(units_col)
    if unit == "ms":
        return F.timestamp_millis(units_col)
    raise ValueError(f"unknown time unit {unit!r}")


def tumbling_end(time_col: str | Column, size: int, unit: str = "s") -> Column:
    """End of the epoch-aligned tumbling window of length ``size`` holding the row."""
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    return _to_ts((floor_div(c, size) + 1) * F.lit(size), unit)


def tumbling_counts(df: DataFrame, time_col: str, size: int, keys: Sequence[str] = (), unit: str = "s",
                    count_col: str = "cnt") -> DataFrame:
    """Rows per key and tumbling window: ``keys..., window_end, cnt``."""
    return (
        df.where(F.col(time_col).isNotNull())
        .groupBy(*keys, tumbling_end(time_col, size, unit).alias("window_end"))
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def sliding_counts(df: DataFrame, time_col: str, size: int, slide: int, keys: Sequence[str] = (),
                   unit: str = "s", weight: str | None = None, count_col: str = "cnt",
                   method: str = "auto") -> DataFrame:
    """Rows (or the sum of ``weight``) per key and sliding window, via panes.

    Returns ``keys..., window_end, cnt`` with one row per key and window that
    holds at least one row.  Requires ``size % slide == 0``.

    ``method`` picks how pane counts become window counts: ``"spread"`` sends
    every pane to each of its windows and sums (right for any weights);
    ``"blocks"`` and ``"delta"`` run a sum over pane entries and exits and emit
    each window end once, within blocks of windows or over a key's whole time;
    ``"auto"`` chooses by the number of windows per row.
    """
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    per_window = size // slide
    value = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    panes = (
        df.where(F.col(time_col).isNotNull())
        .groupBy(*keys, floor_div(time_col, slide).alias("_pane"))
        .agg(F.sum(value).alias("_n"))
    )
    if method == "auto":
        # the running sums keep windows whose total is positive, so they need counts, not weights
        method = "spread" if weight is not None else "delta" if per_window > SPREAD_LIMIT else "blocks"
    sums = {"delta": _delta_sums, "blocks": block_sums, "spread": _spread_sums}[method](panes, list(keys), per_window)
    return sums.select(*keys, _to_ts(F.col("_end") * F.lit(slide), unit).alias("window_end"),
                       F.col("_sum").alias(count_col))


def _spread_sums(panes: DataFrame, keys: list[str], per_window: int, blocks_per_window: int = 8) -> DataFrame:
    """Window sums by spreading each pane total over its windows.

    Pane totals (small) are shuffled once, by key and block of window ends; a
    pane goes to the one or two blocks its windows end in.  The spread and the
    sum then run inside each partition: the ``per_window``-fold rows never
    cross a shuffle, and the sum needs no further exchange because its keys
    include the partitioning columns.
    """
    block = per_window * blocks_per_window
    first = floor_div(F.col("_pane") + 1, block)
    last = floor_div(F.col("_pane") + per_window, block)
    placed = panes.select(*keys, "_pane", "_n", F.explode(F.sequence(first, last)).alias("_blk"))
    placed = placed.repartition(*[F.col(k) for k in keys], F.col("_blk"))
    lo = F.greatest(F.col("_pane") + 1, F.col("_blk") * block)
    hi = F.least(F.col("_pane") + per_window, (F.col("_blk") + 1) * block - 1)
    spread = placed.select(*keys, "_blk", "_n", F.explode(F.sequence(lo, hi)).alias("_end"))
    return spread.groupBy(*keys, "_blk", "_end").agg(F.sum("_n").alias("_sum")).drop("_blk")


def block_sums(panes: DataFrame, keys: list[str], per_window: int, blocks_per_window: int = 8,
               kept: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``keys, _end, _sum`` from pane totals ``keys, _pane, _n`` by running sums within blocks of window ends.

    A pane goes to the one or two blocks its windows end in, where it enters at
    the first of them and leaves after the last.  Between two such positions a
    key's total is constant.  A task sorts entries and exits and passes the
    window ends on one by one, so it never holds the ``per_window``-fold rows.
    ``kept`` can leave out pane totals once those of a key and block (``_blk``) are together.
    """
    block = per_window * blocks_per_window
    first = floor_div(F.col("_pane") + 1, block)
    last = floor_div(F.col("_pane") + per_window, block)
    placed = panes.select(*keys, "_pane", "_n", F.explode(F.sequence(first, last)).alias("_blk"))
    # few bytes here become many rows: keep all partitions, however small they are, so that none holds many of them
    tasks = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.repartition(tasks, *keys, "_blk")
    if kept:
        placed = kept(placed)
    enter = F.greatest(F.col("_pane") + 1, F.col("_blk") * block)
    leave = F.least(F.col("_pane") + per_window + 1, (F.col("_blk") + 1) * block)
    moves = F.array(F.struct(enter.alias("pos"), F.col("_n").alias("d")), F.struct(leave.alias("pos"), (-F.col("_n")).alias("d")))
    steps = placed.select(*keys, "_blk", F.inline(moves).alias("_pos", "_d"))
    order = Window.partitionBy(*keys, "_blk").orderBy("_pos")
    runs = steps.select(*keys, "_pos", F.lead("_pos").over(order).alias("_next"),
                        F.sum("_d").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_sum"))
    # of several moves at one position only the last has a later one after it
    runs = runs.where((F.col("_next") > F.col("_pos")) & (F.col("_sum") > 0))
    return runs.select(*keys, F.explode(F.sequence(F.col("_pos"), F.col("_next") - 1)).alias("_end"), "_sum")


def window_sums_from_panes(panes: DataFrame, keys: list[str], per_window: int,
                           first: Column | None = None, by_time: bool = False) -> DataFrame:
    """``keys, _end, _sum`` from pane totals ``keys, _pane, _n`` (see ``_delta_sums``).

    With ``by_time`` the constant-count segments are first moved to partitions
    by block of window ends (``_block``) and share of the keys (``_part``) and
    expanded there, so a later per-window step within these needs no shuffle of
    the expanded rows, and a busy time is spread over ``KEY_PARTS`` tasks.
    """
    return _delta_sums(panes, keys, per_window, first, by_time)


def _delta_sums(panes: DataFrame, keys: list[str], per_window: int, first: Column | None = None,
                by_time: bool = False) -> DataFrame:
    """Window sums from a running sum of pane entries and exits.

    Pane ``p`` enters the windows ending at ``p + 1`` and leaves those ending
    after ``p + per_window``.  Summing ``+n`` at ``p + 1`` and ``-n`` at
    ``p + per_window + 1`` in order gives every window's total; between two
    consecutive event positions the total is constant, so each positive
    segment expands straight into its window ends.  The running sum is taken
    per (key, chunk of positions) and completed with earlier chunks' sums, and
    a positive segment always ends within ``per_window`` (at an exit), which a
    look-ahead halo covers.  ``first`` overrides the first window end a pane
    enters (default ``_pane + 1``), for rows that are too late for their
    earliest windows.
    """
    width = per_window * 16
    start = F.col("_pane") + 1 if first is None else first
    enters = panes.select(*keys, start.alias("_pos"), F.col("_n").alias("_d"))
    exits = panes.select(*keys, (F.col("_pane") + per_window + 1).alias("_pos"), (-F.col("_n")).alias("_d"))
    deltas = enters.unionByName(exits).groupBy(*keys, "_pos").agg(F.sum("_d").alias("_d"))
    c = with_chunk(deltas, "_pos", width)
    upto = Window.partitionBy(*keys, CHUNK).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    c = c.withColumn("_local", F.sum("_d").over(upto))
    c = carry(c, keys, F.sum("_d"), "sum", "_before")
    c = c.select(*keys, "_pos", (F.col("_local") + F.coalesce(F.col("_before"), F.lit(0))).alias("_value"))
    h = with_halo(c, "_pos", width, lookahead=per_window)
    nxt = F.lead("_pos").over(Window.partitionBy(*keys, CHUNK).orderBy("_pos"))
    segs = h.withColumn("_next", nxt).where(F.col(OWN) & (F.col("_value") > 0))
    last = F.coalesce(F.col("_next"), F.col("_pos") + 1) - 1
    if not by_time:
        return segs.select(*keys, F.explode(F.sequence(F.col("_pos"), last)).alias("_end"),
                           F.col("_value").alias("_sum"))
    # a positive segment is at most per_window long, so it touches at most two blocks
    span = per_window * 2
    pieces = segs.select(*keys, "_value", F.col("_pos").alias("_a"), last.alias("_z")).select(
        "*", F.explode(F.sequence(floor_div("_a", span), floor_div("_z", span))).alias("_block"))
    # these few rows become per_window times as many: keep all partitions, however small they are now
    tasks = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(KEY_PARTS))).repartition(tasks, "_block", "_part")
    lo = F.greatest(F.col("_a"), F.col("_block") * span)
    hi = F.least(F.col("_z"), (F.col("_block") + 1) * span - 1)
    return pieces.select(*keys, "_block", "_part", F.explode(F.sequence(lo, hi)).alias("_end"), F.col("_value").alias("_sum"))
