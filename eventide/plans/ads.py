"""Ad clicks: a daily click cap per user and ad, blacklist warnings, and
province counts over the clicks that pass.

A click's day is its calendar date at UTC+8 (event time, never the wall
clock).  Within a (user, ad, day) group clicks are ordered by
``(ts, province, city)`` with nulls first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import local_day
from eventide.operators.detectors import first_n_per_group
from eventide.operators.windows import sliding_counts
from eventide.sinks.labelled import with_outputs
from eventide.sources.tables import read_table

CAP = 100
UTC_PLUS_8 = 8 * 3600
WARNING = "click over {cap}times."
CLICK_COLS = ["user_id", "ad_id", "province", "city", "ts"]


def ranked_clicks(clicks: DataFrame, cap: int = CAP, utc_offset: int = UTC_PLUS_8) -> DataFrame:
    """Clicks with their day and rank in the group, trimmed to the first ``cap + 1``."""
    c = clicks.where(F.col("ts").isNotNull()).withColumn("day", local_day("ts", utc_offset))
    order = [F.col("ts").asc(), F.col("province").asc_nulls_first(), F.col("city").asc_nulls_first()]
    return first_n_per_group(c, ["user_id", "ad_id", "day"], order, cap, rank_col="click_no")


def capped_clicks(clicks: DataFrame, cap: int = CAP, utc_offset: int = UTC_PLUS_8) -> DataFrame:
    """The first ``cap`` clicks of every (user, ad, local day) group."""
    return ranked_clicks(clicks, cap, utc_offset).where(F.col("click_no") <= cap).select(*CLICK_COLS)


def blacklist_from(clicks: DataFrame, cap: int = CAP, utc_offset: int = UTC_PLUS_8) -> DataFrame:
    """One warning per group that exceeds ``cap``, raised by its ``cap + 1``-th click."""
    over = ranked_clicks(clicks, cap, utc_offset).where(F.col("click_no") == cap + 1)
    return over.select("user_id", "ad_id", "day", F.col("ts").alias("warn_ts"),
                       F.lit(WARNING.format(cap=cap)).alias("warning_msg"))


def click_cap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pass at most one hundred clicks per user, ad and local day."""
    return capped_clicks(read_table(spark, base_dir, "ad_clicks"))


def click_blacklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warnings for the (user, ad, local day) groups that click more than the cap."""
    return blacklist_from(read_table(spark, base_dir, "ad_clicks"))


def province_counts_from(passed: DataFrame, size: int = 60, slide: int = 30) -> DataFrame:
    return sliding_counts(passed, "ts", size, slide, keys=["province"]).select("province", "window_end", "cnt")


def ad_clicks_by_province(spark: SparkSession, base_dir: str, warnings_dir: str | None = None) -> DataFrame:
    """The whole ad job: cap clicks, warn on overflowing groups, count passing
    clicks per province in one-minute windows sliding every thirty seconds.

    The ranked clicks feed both outputs: ranks up to the cap are counted, the
    rank just past it is a warning. Both are stored under ``warnings_dir``.
    """
    over = F.col("click_no") == CAP + 1
    ranked = ranked_clicks(read_table(spark, base_dir, "ad_clicks")).withColumns({
        "label": F.when(over, "blacklist").otherwise("passed"), "warn_ts": F.when(over, F.col("ts")),
        "warning_msg": F.when(over, WARNING.format(cap=CAP))})
    return province_counts_from(with_outputs(ranked, "ad_clicks", warnings_dir).where("label = 'passed'"))


_RANKED = """(SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, d
                ORDER BY ts, province ASC NULLS FIRST, city ASC NULLS FIRST) AS rn
             FROM (SELECT *, CAST(floor((ts + 28800) / 86400.0) AS BIGINT) AS d FROM ad_clicks WHERE ts IS NOT NULL))"""

CLICK_CAP_SQL = f"SELECT user_id, ad_id, province, city, ts FROM {_RANKED} WHERE rn <= 100"

CLICK_BLACKLIST_SQL = f"""
SELECT user_id, ad_id, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, ts AS warn_ts,
       'click over 100times.' AS warning_msg FROM {_RANKED} WHERE rn = 101
"""

AD_CLICKS_BY_PROVINCE_SQL = f"""
SELECT province, to_timestamp((CAST(floor(ts / 30.0) AS BIGINT) + 1 + k) * 30) AS window_end, count(*) AS cnt
FROM {_RANKED}, range(2) t(k) WHERE rn <= 100 GROUP BY 1, 2
"""
