"""App marketing: sliding one-hour counts of user actions refreshed every five
seconds, per channel and action or over everything, without uninstalls.

Times are epoch milliseconds.  Each row belongs to 720 windows; the counts are
built from five-second panes (``operators.windows.sliding_counts``), so the
720-fold fan-out applies to pane totals, not to events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.windows import sliding_counts
from eventide.sources.tables import read_table

SIZE_MS = 3_600_000
SLIDE_MS = 5_000


def actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with a time whose behavior is not exactly ``'UNINSTALL'`` (nulls kept)."""
    return actions_from(read_table(spark, base_dir, "marketing_events"))


def actions_from(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("ts").isNotNull() & ~F.col("behavior").eqNullSafe("UNINSTALL"))


def marketing_by_channel(spark: SparkSession, base_dir: str, size_ms: int = SIZE_MS,
                         slide_ms: int = SLIDE_MS) -> DataFrame:
    counts = sliding_counts(actions(spark, base_dir), "ts", size_ms, slide_ms, keys=["channel", "behavior"], unit="ms")
    return counts.select("channel", "behavior", "window_end", "cnt")


def marketing_total(spark: SparkSession, base_dir: str, size_ms: int = SIZE_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    counts = sliding_counts(actions(spark, base_dir), "ts", size_ms, slide_ms, unit="ms")
    return counts.select(F.lit("total").alias("channel"), F.lit("total").alias("behavior"), "window_end", "cnt")


_ACTIONS = "(SELECT * FROM marketing_events WHERE ts IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL')"

MARKETING_BY_CHANNEL_SQL = f"""
SELECT channel, behavior, make_timestamp((CAST(floor(ts / 5000.0) AS BIGINT) + 1 + k) * 5000000) AS window_end,
       count(*) AS cnt FROM {_ACTIONS}, range(720) t(k) GROUP BY 1, 2, 3
"""

MARKETING_TOTAL_SQL = f"""
SELECT 'total' AS channel, 'total' AS behavior,
       make_timestamp((CAST(floor(ts / 5000.0) AS BIGINT) + 1 + k) * 5000000) AS window_end, count(*) AS cnt
FROM {_ACTIONS}, range(720) t(k) GROUP BY 3
"""
