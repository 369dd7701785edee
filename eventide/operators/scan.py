"""Skew-safe ordered scans over keyed event sequences.

Many jobs look at a key's events in order: the previous reading of a sensor,
the next login of a user, a running minimum.  A plain window partitioned by the
key puts all of a key's rows into one task, which breaks down when one key
holds a large share of the data.  The helpers here cut each key's sequence into
ranges of its order column ("chunks") and partition by ``(key, chunk)``:

* ``with_halo`` copies the rows near a chunk edge into the neighbouring chunk,
  so patterns that only look a bounded distance back or ahead (a time span)
  are evaluated exactly within each ``(key, chunk)`` partition;
* ``carry`` summarises each ``(key, chunk)`` and combines the summaries of all
  earlier chunks of the key (one row per chunk, so small), which completes
  running aggregates and "previous row" lookups of unbounded reach.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_div

CHUNK = "_chunk"
OWN = "_own"


def with_chunk(df: DataFrame, order_col: str, width: int) -> DataFrame:
    """Tag each row with the chunk of its order column: ``floor(order / width)``."""
    return df.withColumn(CHUNK, floor_div(order_col, width))


def with_halo(df: DataFrame, order_col: str, width: int, lookback: int = 0, lookahead: int = 0) -> DataFrame:
    """Assign rows to chunks of ``width`` units, plus copies into the next chunk
    (rows within ``lookback`` of its start) and the previous chunk (rows within
    ``lookahead`` of its end).  Copies carry ``_own = false``.

    Partitioning by ``(key, _chunk)`` then gives every owned row all rows of its
    key that lie within ``lookback`` before it and ``lookahead`` after it.
    """
    if lookback > width or lookahead > width:
        raise ValueError("chunk width must cover the look-back and look-ahead spans")
    t = F.col(order_col).cast("long")
    own = floor_div(order_col, width)
    start = own * F.lit(width)
    targets = F.array(
        F.struct(own.alias("c"), F.lit(True).alias("o")),
        F.struct((own + 1).alias("c"), (t >= start + F.lit(width - lookback)).alias("o")),
        F.struct((own - 1).alias("c"), (t < start + F.lit(lookahead)).alias("o")),
    )
    # keep the owner entry and only the neighbour copies whose test passed
    picked = F.filter(
        targets,
        lambda s, i: (i == 0) | ((i == 1) & s["o"] & F.lit(lookback > 0)) | ((i == 2) & s["o"] & F.lit(lookahead > 0)),
    )
    return (
        df.withColumn("_t", F.explode(F.transform(picked, lambda s, i: F.struct(s["c"].alias("c"), (i == 0).alias("o")))))
        .withColumn(CHUNK, F.col("_t.c"))
        .withColumn(OWN, F.col("_t.o"))
        .drop("_t")
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    cond = None
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def carry(df: DataFrame, keys: Sequence[str], summary: Column, combine: str, name: str, ahead: bool = False) -> DataFrame:
    """Attach to each row ``name``: the combination of ``summary`` over all
    earlier chunks of the row's key (null for the key's first chunk), or over
    all later ones with ``ahead``.

    ``summary`` is an aggregate evaluated per ``(keys, _chunk)``; ``combine`` is
    the aggregate used across chunks: ``"sum"``, ``"min"``, ``"max"`` or
    ``"last"`` (the value of the nearest such chunk whose summary is not null).
    The cross-chunk window runs over one row per chunk, never over events.
    """
    per_chunk = df.groupBy(*keys, CHUNK).agg(summary.alias("_s"))
    earlier = Window.partitionBy(*keys).orderBy(F.desc(CHUNK) if ahead else F.asc(CHUNK)).rowsBetween(Window.unboundedPreceding, -1)
    if combine == "last":
        across = F.last("_s", ignorenulls=True).over(earlier)
    else:
        agg = {"sum": F.sum, "min": F.min, "max": F.max}[combine]
        across = agg("_s").over(earlier)
    carried = per_chunk.select(*keys, CHUNK, across.alias(name))
    return _null_safe_join(df, carried, list(keys) + [CHUNK])


def with_previous(df: DataFrame, keys: Sequence[str], time_col: str, tiebreak: str, fields: Sequence[str], name: str,
                  width: int) -> DataFrame:
    """Attach ``name``: a struct of ``fields`` of the key's previous row, however far back it lies.

    Inside a chunk that is a ``lag``; for a chunk's first row it is the last row
    of the nearest earlier chunk of the key.
    """
    row = F.struct(time_col, tiebreak, F.struct(*fields).alias("_fields"))
    c = with_chunk(df, time_col, width)
    c = c.withColumn("_near", F.lag(row).over(Window.partitionBy(*keys, CHUNK).orderBy(time_col, tiebreak)))
    c = carry(c, keys, F.max(row), "last", "_far")
    return c.withColumn(name, F.coalesce("_near", "_far")["_fields"]).drop("_near", "_far", CHUNK)


def with_next(df: DataFrame, keys: Sequence[str], order_col: str, name: str, width: int) -> DataFrame:
    """Attach ``name``: the next higher ``order_col`` of the key, however far ahead it lies (null for the last).

    ``order_col`` differs within a key. A chunk's last row finds its successor
    in the nearest later chunk.
    """
    c = with_chunk(df, order_col, width)
    c = c.withColumn("_near", F.lead(order_col).over(Window.partitionBy(*keys, CHUNK).orderBy(order_col)))
    c = carry(c, keys, F.min(order_col), "last", "_far", ahead=True)
    return c.withColumn(name, F.coalesce("_near", "_far")).drop("_near", "_far", CHUNK)
