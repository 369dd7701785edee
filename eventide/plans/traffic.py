"""Shop traffic: trending items, page views and unique visitors per hour.

Input is the behavior log (user, item, category, behavior, epoch-second ts).
Only rows whose behavior is exactly ``'pv'`` are views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.hashing import bitmap_offset
from eventide.functions.report import ranking_report as _report
from eventide.functions.time import floor_div
from eventide.operators.ranking import top_counts, top_per_window
from eventide.operators.scan import CHUNK, carry, with_chunk
from eventide.operators.sessions import sessions
from eventide.operators.windows import sliding_counts, tumbling_end
from eventide.sources.tables import read_table

HOUR = 3600


def views(behavior: DataFrame) -> DataFrame:
    """View rows with a time: behavior exactly 'pv' and ts present."""
    return behavior.where((F.col("behavior") == "pv") & F.col("ts").isNotNull())


def hot_items_from(behavior: DataFrame, size: int = HOUR, slide: int = 300, n: int = 5) -> DataFrame:
    """The ``n`` most viewed items per sliding window (ties: smaller item id first)."""
    seen = views(behavior).where(F.col("item_id").isNotNull())
    panes = seen.groupBy("item_id", floor_div("ts", slide).alias("_pane")).agg(F.count(F.lit(1)).alias("_n"))
    return top_per_window(panes, "item_id", size, slide, n)


def hot_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five items per one-hour window sliding every five minutes."""
    return hot_items_from(read_table(spark, base_dir, "user_behavior"))


# Hot items in SQL over the named view: counts per five-minute pane first (so a
# hot item collapses before anything fans out), then each pane total joins the
# twelve one-hour windows that contain it, then the top five per window end.
HOT_ITEMS_VIEW_SQL = """
WITH panes AS (
  SELECT item_id, floor(unix_seconds(event_time) / 300) AS pane, COUNT(*) AS n
  FROM {view} GROUP BY item_id, floor(unix_seconds(event_time) / 300)
), windows AS (
  SELECT item_id, explode(sequence(pane + 1, pane + 12)) AS end_pane, n FROM panes
), counts AS (
  SELECT end_pane, item_id, SUM(n) AS cnt FROM windows GROUP BY end_pane, item_id
)
SELECT timestamp_seconds(end_pane * 300) AS window_end, CAST(rn AS INT) AS rank, item_id, cnt FROM (
  SELECT end_pane, item_id, cnt,
         ROW_NUMBER() OVER (PARTITION BY end_pane ORDER BY cnt DESC, item_id) AS rn
  FROM counts
) WHERE rn <= 5
"""


def category_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five categories per one-hour window sliding every five minutes."""
    rows = views(read_table(spark, base_dir, "user_behavior")).where(F.col("category_id").isNotNull())
    counts = sliding_counts(rows, "ts", HOUR, 300, keys=["category_id"])
    ranked = top_counts(counts, "window_end", "category_id", 5)
    return ranked.select("window_end", "rank", "category_id", "cnt")


def user_sessions(spark: SparkSession, base_dir: str, idle: int = 1800) -> DataFrame:
    """Each user's visits, which end after ``idle`` seconds without an action, with their actions, views and buys."""
    rows = read_table(spark, base_dir, "user_behavior").where("user_id is not null and ts is not null")
    kinds = {"actions": F.lit(True), "views": F.col("behavior") == "pv", "buys": F.col("behavior") == "buy"}
    return sessions(rows, "user_id", "ts", idle, kinds)


def hot_items_sql(spark: SparkSession, base_dir: str, view: str = "behavior_views") -> DataFrame:
    """The same ranking written in SQL over a named view with an event-time column."""
    behavior = read_table(spark, base_dir, "user_behavior")
    views(behavior).where(F.col("item_id").isNotNull()).select(
        F.col("user_id").alias("user"), "item_id", F.col("category_id").alias("category"),
        F.timestamp_seconds("ts").alias("event_time"),
    ).createOrReplaceTempView(view)
    return spark.sql(HOT_ITEMS_VIEW_SQL.format(view=view))


def ranking_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One printable block per window listing its top items."""
    return _report(hot_items(spark, base_dir))


def page_views_from(behavior: DataFrame) -> DataFrame:
    return (
        views(behavior).groupBy(tumbling_end("ts", HOUR).alias("window_end")).agg(F.count(F.lit(1)).alias("cnt"))
    )


def page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """View rows per epoch-aligned hour."""
    return page_views_from(read_table(spark, base_dir, "user_behavior"))


def page_views_salted_from(behavior: DataFrame, buckets: int = 10) -> DataFrame:
    """Hourly views counted first in ``buckets`` partial counts per hour, then summed.

    The bucket is that of the task that read the row, so a hot hour's rows are
    spread over ``buckets`` aggregation keys and no further column is read.
    """
    salt = F.pmod(F.spark_partition_id(), F.lit(buckets))
    partial = views(behavior).groupBy(tumbling_end("ts", HOUR).alias("window_end"), salt.alias("bucket")).agg(
        F.count(F.lit(1)).alias("part")
    )
    return partial.groupBy("window_end").agg(F.sum("part").cast("long").alias("cnt"))


def page_views_salted(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_views_salted_from(read_table(spark, base_dir, "user_behavior"))


def _visitor_rows(behavior: DataFrame) -> DataFrame:
    return views(behavior).where(F.col("user_id").isNotNull()).select(
        tumbling_end("ts", HOUR).alias("window_end"), "user_id"
    )


def unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct viewers per hour."""
    rows = _visitor_rows(read_table(spark, base_dir, "user_behavior"))
    return rows.groupBy("window_end").agg(F.count_distinct("user_id").alias("uv"))


def visitor_bitmaps_from(behavior: DataFrame, bits: int = 29) -> DataFrame:
    """Bitmaps of the positions that each hour's viewers hash to, in parts of 32,768 positions.

    Only parts with a viewer exist. They merge by OR: within a task, between
    tasks and between batches of a stream. However many views an hour has, a
    task hands on 2^bits bits for it at most (64 MB with 29).
    """
    places = _visitor_rows(behavior).select("window_end", bitmap_offset("user_id", bits).alias("place"))
    rows = places.select("window_end", F.bitmap_bucket_number("place").alias("part"), F.bitmap_bit_position("place").alias("position"))
    return rows.groupBy("window_end", "part").agg(F.bitmap_construct_agg("position").alias("positions"))


def visitors_in_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Positions set per hour; each part of an hour's bitmap occurs once."""
    return bitmaps.groupBy("window_end").agg(F.sum(F.bitmap_count("positions")).alias("uv"))


def bitmap_visitors_from(behavior: DataFrame, bits: int = 29) -> DataFrame:
    return visitors_in_bitmaps(visitor_bitmaps_from(behavior, bits))


def unique_visitors_bitmap(spark: SparkSession, base_dir: str, bits: int = 29) -> DataFrame:
    """Distinct bitmap positions of the hour's viewers (one hash, so collisions undercount)."""
    return bitmap_visitors_from(read_table(spark, base_dir, "user_behavior"), bits)


def unique_visitors_early_fire(spark: SparkSession, base_dir: str, bits: int = 29) -> DataFrame:
    """Every count an hour's bitmap passes through: each new position raises it by one.

    Whatever the arrival order, an hour ending with N positions fires
    1, 2, ..., N exactly once each: the positions are numbered within 512
    stretches of the bitmap, after those of all earlier stretches.
    """
    rows = _visitor_rows(read_table(spark, base_dir, "user_behavior")).distinct()
    places = rows.select("window_end", bitmap_offset("user_id", bits).alias("offset")).distinct()
    c = with_chunk(places, "offset", 1 << max(bits - 9, 0))
    c = carry(c, ["window_end"], F.count(F.lit(1)), "sum", "_before")
    number = F.row_number().over(Window.partitionBy("window_end", CHUNK).orderBy("offset"))
    return c.select("window_end", (number + F.coalesce("_before", F.lit(0))).cast("long").alias("uv"))


def unique_visitors_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ visitor estimate per hour (relative standard deviation ``rsd``)."""
    rows = _visitor_rows(read_table(spark, base_dir, "user_behavior"))
    return rows.groupBy("window_end").agg(F.approx_count_distinct("user_id", rsd).alias("uv_estimate"))


def hourly_traffic_summary(spark: SparkSession, base_dir: str, bits: int = 29) -> DataFrame:
    """Views, exact visitors and bitmap visitors per hour in one pass over the log."""
    v = views(read_table(spark, base_dir, "user_behavior")).select(
        tumbling_end("ts", HOUR).alias("window_end"), "user_id", bitmap_offset("user_id", bits).alias("offset")
    )
    return v.groupBy("window_end").agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv"),
        F.count_distinct("offset").alias("bitmap_uv"),
    )


# DuckDB statements that state the same results; tests compare them with the jobs.
_VIEWS = "SELECT * FROM user_behavior WHERE behavior = 'pv' AND ts IS NOT NULL"

HOT_ITEMS_SQL = f"""
WITH v AS ({_VIEWS} AND item_id IS NOT NULL),
w AS (SELECT item_id, (CAST(floor(ts / 300.0) AS BIGINT) + 1 + k) * 300 AS we FROM v, range(12) t(k)),
c AS (SELECT we, item_id, count(*) AS cnt FROM w GROUP BY we, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY cnt DESC, item_id) AS rn FROM c)
SELECT to_timestamp(we) AS window_end, CAST(rn AS INTEGER) AS rank, item_id, cnt FROM r WHERE rn <= 5
"""

CATEGORY_HOT_SQL = HOT_ITEMS_SQL.replace("item_id", "category_id")

USER_SESSIONS_SQL = """
WITH e AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap FROM user_behavior WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN gap < 1800 THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY ts) AS n FROM e)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS actions,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys
FROM s GROUP BY user_id, n
"""

PAGE_VIEWS_SQL = f"""
SELECT to_timestamp((CAST(floor(ts / 3600.0) AS BIGINT) + 1) * 3600) AS window_end, count(*) AS cnt
FROM ({_VIEWS}) GROUP BY 1
"""

UNIQUE_VISITORS_SQL = f"""
SELECT to_timestamp((CAST(floor(ts / 3600.0) AS BIGINT) + 1) * 3600) AS window_end, count(DISTINCT user_id) AS uv
FROM ({_VIEWS} AND user_id IS NOT NULL) GROUP BY 1
"""

_OFFSET_SQL = """list_reduce(list_prepend(0::BIGINT, list_transform(string_split(CAST(user_id AS VARCHAR), ''),
  lambda c: CAST(ascii(c) AS BIGINT))), lambda h, c: (h * 61 + c) % {size})"""

UNIQUE_VISITORS_BITMAP_SQL = f"""
SELECT to_timestamp((CAST(floor(ts / 3600.0) AS BIGINT) + 1) * 3600) AS window_end,
       count(DISTINCT {_OFFSET_SQL.format(size=1 << 29)}) AS uv
FROM ({_VIEWS} AND user_id IS NOT NULL) GROUP BY 1
"""

UNIQUE_VISITORS_EARLY_FIRE_SQL = f"""
SELECT window_end, CAST(n AS BIGINT) AS uv FROM ({UNIQUE_VISITORS_BITMAP_SQL}) b, range(1, b.uv + 1) t(n)
"""

HOURLY_TRAFFIC_SUMMARY_SQL = f"""
SELECT to_timestamp((CAST(floor(ts / 3600.0) AS BIGINT) + 1) * 3600) AS window_end, count(*) AS pv,
       count(DISTINCT user_id) AS uv,
       count(DISTINCT CASE WHEN user_id IS NOT NULL THEN {_OFFSET_SQL.format(size=1 << 29)} END) AS bitmap_uv
FROM ({_VIEWS}) GROUP BY 1
"""

RANKING_REPORT_SQL = f"""
SELECT window_end,
  '{'=' * 35}' || chr(10) || '窗口结束时间：' ||
  strftime(window_end AT TIME ZONE 'UTC' - INTERVAL 1 MILLISECOND, '%Y-%m-%d %H:%M:%S.%g') || chr(10) ||
  string_agg('NO ' || rank || ': 商品ID = ' || item_id || ' 热门度 = ' || cnt || chr(10), '' ORDER BY rank) ||
  '{'=' * 31}' || chr(10) || chr(10) AS report
FROM ({HOT_ITEMS_SQL}) GROUP BY window_end
"""
