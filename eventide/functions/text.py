"""Tokenising text messages.

Single spaces and single commas are delimiters.  Trailing delimiters are
removed first; inner empty tokens (two delimiters in a row, a leading
delimiter) are kept as empty strings.  No trimming or case folding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELIMITERS = "[ ,]"


def strip_trailing_delimiters(value: str | Column) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(v, DELIMITERS + r"+\z", "")


def tokens(value: str | Column) -> Column:
    """Array of tokens, or null when the value holds no token."""
    stripped = strip_trailing_delimiters(value)
    return F.when(stripped != "", F.split(stripped, DELIMITERS, -1))


def explode_tokens(df: DataFrame, value: str = "value", token: str = "token", pos: str = "pos") -> DataFrame:
    """One row per token with its 1-based position; other columns are kept."""
    others = [c for c in df.columns if c != value]
    return df.select(*others, F.posexplode(tokens(value)).alias("_p", token)).select(
        *others, (F.col("_p") + 1).cast("int").alias(pos), token
    )
