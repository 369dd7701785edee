"""Epoch and calendar expressions.

Event times arrive as whole epoch seconds or milliseconds.  Window arithmetic is
done on those integers (exact, no time-zone lookups) and only the results are
turned into timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_to_ts(c: str | Column) -> Column:
    """Epoch seconds to a UTC timestamp (null stays null)."""
    return F.timestamp_seconds(col_of(c))


def floor_div(c: str | Column, width: int) -> Column:
    """``floor(c / width)`` as a whole number, exact for any 64-bit epoch value."""
    c = col_of(c).cast("long")
    return F.call_function("div", c - F.pmod(c, F.lit(width)), F.lit(width)).cast("long")


def local_day(epoch_seconds: str | Column, utc_offset_seconds: int = 8 * 3600) -> Column:
    """Calendar date of an epoch-second instant at a fixed UTC offset (default UTC+8)."""
    shifted = col_of(epoch_seconds).cast("long") + F.lit(utc_offset_seconds)
    return F.date_from_unix_date(floor_div(shifted, SECONDS_PER_DAY).cast("int"))
