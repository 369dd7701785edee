"""Jobs over the message log of text topics: tokens and word counts, typed
clicks, score pairs, payload watermarks, topic reads and copies, and arrival
windows.

Messages are ordered by ``msg_offset``.  Order-dependent jobs (running counts,
pairs, watermarks) scan in two levels: within ranges of offsets, then across
the ranges' summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.text import explode_tokens
from eventide.operators.scan import CHUNK, carry, with_chunk
from eventide.session import scratch_path
from eventide.sinks.labelled import write_text_lines
from eventide.sources.ingest import WHOLE_NUMBER, ingested, parse_clicks, rejected
from eventide.sources.tables import read_table

OFFSET_CHUNK = 1 << 20


def topic(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_records").where(F.col("topic") == name)


def flatmap_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token of the ``lines`` topic: ``msg_offset, pos, token``."""
    return explode_tokens(topic(spark, base_dir, "lines").select("msg_offset", "value"))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every token (partial counts per task, then per word)."""
    return flatmap_tokens(spark, base_dir).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("cnt"))


def running_word_count(spark: SparkSession, base_dir: str, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """With every token occurrence, how often its word has occurred so far in
    ``(msg_offset, pos)`` order.  A frequent word is counted per offset range
    and completed with the counts of the earlier ranges."""
    t = with_chunk(flatmap_tokens(spark, base_dir).withColumnRenamed("token", "word"), "msg_offset", chunk)
    w = Window.partitionBy("word", CHUNK).orderBy("msg_offset", "pos")
    t = t.withColumn("_local", F.row_number().over(w))
    t = carry(t, ["word"], F.count(F.lit(1)), "sum", "_before")
    return t.select("msg_offset", "pos", "word", (F.col("_local") + F.coalesce("_before", F.lit(0))).cast("long").alias("cnt"))


def text_sink_overwrite(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts written as ``(word,cnt)`` text lines, replacing earlier output;
    returns the lines read back from the folder."""
    out_dir = out_dir or scratch_path(spark, "word_counts_text")
    lines = word_count(spark, base_dir).select(
        F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("cnt").cast("string"), F.lit(")")).alias("value"))
    write_text_lines(lines, out_dir)
    return spark.read.text(out_dir)


def parsed_clicks(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    return parse_clicks(topic(spark, base_dir, "clicks").select("msg_offset", "value"), strict=strict)


def ingest_delimited(spark: SparkSession, base_dir: str, strict: bool = False, out_dir: str | None = None) -> DataFrame:
    """Typed click rows from the ``clicks`` topic; bad messages are quarantined under ``out_dir``."""
    return ingested(parsed_clicks(spark, base_dir, strict), "value", "clicks", out_dir)


def click_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return rejected(parsed_clicks(spark, base_dir), "msg_offset", "value")


def scores(messages: DataFrame) -> DataFrame:
    """``msg_offset, class, score`` of the ``class,name,score`` messages whose score is a whole number."""
    f = F.split(F.col("value"), ",", -1)
    score = F.get(f, 2)
    return messages.where((F.size(f) == 3) & score.rlike(WHOLE_NUMBER)).select(
        "msg_offset", F.get(f, 0).alias("class"), score.try_cast("bigint").alias("score")).where(F.col("score").isNotNull())


def count_window_avg(spark: SparkSession, base_dir: str, size: int = 2, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Every ``size`` consecutive scores of a class give one whole-number average;
    an incomplete last group gives nothing."""
    rows = scores(topic(spark, base_dir, "scores"))
    c = with_chunk(rows, "msg_offset", chunk)
    c = c.withColumn("_local", F.row_number().over(Window.partitionBy("class", CHUNK).orderBy("msg_offset")))
    c = carry(c, ["class"], F.count(F.lit(1)), "sum", "_before")
    n = F.col("_local") + F.coalesce("_before", F.lit(0))
    groups = c.groupBy("class", F.floor((n - 1) / size).cast("long").alias("g")).agg(
        F.count(F.lit(1)).alias("_k"), F.sum("score").alias("_s"))
    return groups.where(F.col("_k") == size).select(
        "class", (F.col("g") + 1).alias("pair_no"), F.expr(f"CAST(_s DIV {size} AS DOUBLE)").alias("avg"))


def watermark_from_payload(spark: SparkSession, base_dir: str, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Event time from the leading millisecond field of ``stamped`` messages and
    the watermark those times carry, as a running maximum in offset order."""
    v = F.col("value")
    head = F.substring_index(v, ",", 1)
    has_comma = v.contains(",")
    rows = topic(spark, base_dir, "stamped").where(~has_comma | head.rlike(WHOLE_NUMBER)).select(
        "msg_offset", "value",
        F.when(has_comma, head.try_cast("bigint")).otherwise(F.lit(0).cast("bigint")).alias("event_ms"),
        F.when(has_comma, head.try_cast("bigint")).alias("_carried"),
    ).where(F.col("event_ms").isNotNull())
    c = with_chunk(rows, "msg_offset", chunk)
    upto = Window.partitionBy(CHUNK).orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, 0)
    c = c.withColumn("_local", F.max("_carried").over(upto))
    c = carry(c, [], F.max("_carried"), "max", "_before")
    return c.select("msg_offset", "event_ms", "value", F.greatest("_local", "_before").alias("watermark_ms"))


def topic_source(spark: SparkSession, base_dir: str, name: str = "sensor", start: str = "earliest") -> DataFrame:
    """One topic's messages from ``start``: ``'earliest'`` or a UTC timestamp text."""
    rows = topic(spark, base_dir, name)
    if start != "earliest":
        rows = rows.where(F.col("event_time") >= F.to_timestamp(F.lit(start)))
    return rows.select("msg_offset", "partition_no", "event_time", "value")


PEOPLE_FIELDS = ["name", "age", "sex"]


def people_rows(messages: DataFrame) -> DataFrame:
    """The declared people table over comma-separated values: missing fields are
    null and fields past the third are dropped; no trimming."""
    f = F.split(F.col("value"), ",", -1)
    return messages.select("msg_offset", *[F.get(f, i).alias(n) for i, n in enumerate(PEOPLE_FIELDS)])


def people_as_csv(people: DataFrame) -> DataFrame:
    """Render the people table back to comma-separated values, null as an empty field."""
    return people.select("msg_offset", F.concat_ws(",", *[F.coalesce(F.col(n), F.lit("")) for n in PEOPLE_FIELDS]).alias("value"))


def topic_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """The people topic through its declared table into a sink topic (batch form)."""
    return people_as_csv(people_rows(topic(spark, base_dir, "people")))


def ingest_time_window(spark: SparkSession, base_dir: str, seconds: int = 5) -> DataFrame:
    """Messages per topic in tumbling windows of their append time."""
    rows = read_table(spark, base_dir, "topic_records")
    return rows.groupBy("topic", F.window("event_time", f"{seconds} seconds").end.alias("window_end")).agg(
        F.count(F.lit(1)).alias("cnt"))


def connect_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids and receipt transaction ids merged into one text stream, each
    side mapped with its own prefix; duplicates stay."""
    orders = read_table(spark, base_dir, "order_events").select(
        F.concat(F.lit("Long:"), F.coalesce(F.col("order_id").cast("string"), F.lit("null"))).alias("value"))
    receipts = read_table(spark, base_dir, "receipts").select(
        F.concat(F.lit("String:"), F.coalesce(F.col("tx_id"), F.lit("null"))).alias("value"))
    return orders.unionByName(receipts)


_LINES = r"""(SELECT msg_offset, regexp_replace(value, '[ ,]+$', '') AS s FROM topic_records WHERE topic = 'lines')"""

FLATMAP_TOKENS_SQL = f"""
SELECT msg_offset, CAST(p AS INTEGER) AS pos, arr[p] AS token FROM (
  SELECT msg_offset, arr, unnest(range(1, len(arr) + 1)) AS p FROM (
    SELECT msg_offset, regexp_split_to_array(s, '[ ,]') AS arr FROM {_LINES} WHERE s <> ''))
"""

WORD_COUNT_SQL = f"SELECT token AS word, count(*) AS cnt FROM ({FLATMAP_TOKENS_SQL}) GROUP BY token"

RUNNING_WORD_COUNT_SQL = f"""
SELECT msg_offset, pos, token AS word, count(*) OVER (PARTITION BY token ORDER BY msg_offset, pos
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt FROM ({FLATMAP_TOKENS_SQL})
"""

TEXT_SINK_OVERWRITE_SQL = f"SELECT '(' || word || ',' || cnt || ')' AS value FROM ({WORD_COUNT_SQL})"

_CLICK_F = "(SELECT msg_offset, string_split(value, ',') AS f FROM topic_records WHERE topic = 'clicks')"
_NUM = "CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"

INGEST_DELIMITED_SQL = f"""
SELECT * FROM (SELECT msg_offset, {_NUM.format(x='f[1]')} AS user_id, {_NUM.format(x='f[2]')} AS ad_id,
  nullif(f[3], '') AS province, nullif(f[4], '') AS city, {_NUM.format(x='f[5]')} AS ts FROM {_CLICK_F} WHERE len(f) = 5)
WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
"""

COUNT_WINDOW_AVG_SQL = """
WITH s AS (SELECT msg_offset, f[1] AS class, TRY_CAST(f[3] AS BIGINT) AS score FROM (
  SELECT msg_offset, string_split(value, ',') AS f FROM topic_records WHERE topic = 'scores')
  WHERE len(f) = 3 AND regexp_full_match(f[3], '[+-]?[0-9]+')),
n AS (SELECT *, row_number() OVER (PARTITION BY class ORDER BY msg_offset) AS rn FROM s WHERE score IS NOT NULL)
SELECT class, CAST((rn + 1) // 2 AS BIGINT) AS pair_no, CAST(trunc(sum(score) / 2) AS DOUBLE) AS avg
FROM n GROUP BY class, (rn + 1) // 2 HAVING count(*) = 2
"""

WATERMARK_FROM_PAYLOAD_SQL = """
SELECT msg_offset, event_ms, value, max(carried) OVER (ORDER BY msg_offset
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS watermark_ms FROM (
  SELECT msg_offset, value,
    CASE WHEN contains(value, ',') THEN TRY_CAST(split_part(value, ',', 1) AS BIGINT) ELSE 0 END AS event_ms,
    CASE WHEN contains(value, ',') THEN TRY_CAST(split_part(value, ',', 1) AS BIGINT) END AS carried
  FROM topic_records WHERE topic = 'stamped'
    AND (NOT contains(value, ',') OR regexp_full_match(split_part(value, ',', 1), '[+-]?[0-9]+')))
WHERE event_ms IS NOT NULL
"""

TOPIC_SOURCE_SQL = "SELECT msg_offset, partition_no, event_time, value FROM topic_records WHERE topic = 'sensor'"

TOPIC_COPY_SQL = """
SELECT msg_offset, coalesce(f[1], '') || ',' || coalesce(f[2], '') || ',' || coalesce(f[3], '') AS value
FROM (SELECT msg_offset, string_split(value, ',') AS f FROM topic_records WHERE topic = 'people')
"""

INGEST_TIME_WINDOW_SQL = """
SELECT topic, to_timestamp((CAST(floor(epoch_us(event_time) / 5000000.0) AS BIGINT) + 1) * 5) AS window_end,
       count(*) AS cnt FROM topic_records GROUP BY 1, 2
"""

CONNECT_UNION_SQL = """
SELECT 'Long:' || coalesce(CAST(order_id AS VARCHAR), 'null') AS value FROM order_events
UNION ALL SELECT 'String:' || coalesce(tx_id, 'null') FROM receipts
"""
