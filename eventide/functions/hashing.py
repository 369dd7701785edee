"""Bitmap offsets for bounded-memory distinct counting.

A visitor id is written as decimal text and folded character by character with
``h = (h * 61 + code(c)) mod 2**bits``; the result is the visitor's position in
a ``2**bits``-bit bitmap.  Reducing modulo the size at every step keeps the
value small, so no step can overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_MULTIPLIER = 61


def bitmap_offset(value: str | Column, bits: int = 29) -> Column:
    """Position of ``value`` (rendered as text) in a ``2**bits``-bit bitmap."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    size = F.lit(1 << bits).cast("long")
    chars = F.split(text, "")
    return F.when(text.isNull(), F.lit(None).cast("long")).otherwise(
        F.aggregate(
            F.filter(chars, lambda ch: F.length(ch) > 0),
            F.lit(0).cast("long"),
            lambda h, ch: F.pmod(h * HASH_MULTIPLIER + F.ascii(ch).cast("long"), size),
        )
    )
