"""Temperature sensors: jump alerts, running extremes, latest values and
mergeable window aggregates.

Readings are ordered per sensor by ``(ts, seq)``; ``seq`` is the arrival
number and breaks ties between equal timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import seconds_to_ts
from eventide.operators.detectors import DEFAULT_CHUNK_SECONDS, value_jumps
from eventide.operators.scan import CHUNK, carry, with_chunk
from eventide.operators.windows import tumbling_end
from eventide.sources.tables import read_table


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with a sensor, a time and a temperature."""
    return read_table(spark, base_dir, "sensor_readings").where(
        F.col("id").isNotNull() & F.col("ts").isNotNull() & F.col("temperature").isNotNull()
    )


def jump_alerts_from(rows: DataFrame, threshold: float = 10.0) -> DataFrame:
    j = value_jumps(rows, ["id"], "ts", "seq", "temperature", threshold)
    return j.select("id", F.col("previous").cast("double"), F.col("temperature").alias("current"), "seq")


def sensor_jump_alerts(spark: SparkSession, base_dir: str, threshold: float = 10.0) -> DataFrame:
    """Consecutive readings of a sensor that differ by at least ``threshold`` degrees."""
    return jump_alerts_from(readings(spark, base_dir), threshold)


def running_min(spark: SparkSession, base_dir: str, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """The lowest temperature of the sensor so far, with every reading.

    Computed per (sensor, time chunk) and completed with the minimum of the
    sensor's earlier chunks, so a busy sensor is spread over many tasks.
    """
    c = with_chunk(readings(spark, base_dir), "ts", chunk_seconds)
    w = Window.partitionBy("id", CHUNK).orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    c = c.withColumn("_local", F.min("temperature").over(w))
    c = carry(c, ["id"], F.min("temperature"), "min", "_before")
    return c.select("id", "seq", "temperature", F.least("_local", "_before").alias("running_min"))


def running_max_by(spark: SparkSession, base_dir: str, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """With every reading, the whole reading holding the sensor's highest
    temperature so far; among equal temperatures the earliest wins.

    Readings compare as ``(temperature, -ts, -seq)``, so the running maximum of
    that struct is the wanted reading.
    """
    c = with_chunk(readings(spark, base_dir), "ts", chunk_seconds)
    key = F.struct(F.col("temperature").alias("t"), (-F.col("ts")).alias("nts"), (-F.col("seq")).alias("nseq"),
                   F.col("seq").alias("seq"), F.col("ts").alias("ts"))
    w = Window.partitionBy("id", CHUNK).orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    c = c.withColumn("_local", F.max(key).over(w))
    c = carry(c, ["id"], F.max(key), "max", "_before")
    best = F.greatest("_local", "_before")
    return c.select("id", "seq", best["seq"].alias("max_seq"), best["ts"].alias("max_ts"),
                    best["t"].alias("max_temperature"))


def jump_alerts_from_table(spark: SparkSession, base_dir: str, threshold: float = 10.0) -> DataFrame:
    """Batch form of the jump alerts (the registered job is the streaming one)."""
    return sensor_jump_alerts(spark, base_dir, threshold)


def latest_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the latest-arriving non-null temperature (batch form of the upsert)."""
    return latest_values_from(read_table(spark, base_dir, "sensor_readings"))


def latest_values_from(rows: DataFrame) -> DataFrame:
    """Per sensor, the reading that arrived last (highest seq) among non-null temperatures."""
    latest = rows.where(F.col("temperature").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct("temperature", "ts"), "seq").alias("r"))
    return latest.select("id", F.col("r.temperature").alias("temperature"), F.col("r.ts").alias("ts"))


def window_aggregates(spark: SparkSession, base_dir: str, size: int = 15) -> DataFrame:
    """Per sensor and tumbling window: readings (null temperatures too) and the
    temperature sum, both mergeable partial aggregates."""
    rows = read_table(spark, base_dir, "sensor_readings").where(F.col("id").isNotNull() & F.col("ts").isNotNull())
    return rows.groupBy("id", tumbling_end("ts", size).alias("window_end")).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("temperature").alias("temperature_sum"))


def map_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pick fields and turn epoch seconds into a timestamp, row by row."""
    rows = read_table(spark, base_dir, "sensor_readings")
    return rows.select("id", seconds_to_ts("ts").alias("event_time"), "temperature", "seq")


def int_sequence(spark: SparkSession, base_dir: str, lo: int = 1) -> DataFrame:
    """Integers from ``lo`` to the number of readings, both included, generated in parallel."""
    hi = read_table(spark, base_dir, "sensor_readings").count()
    return sequence_between(spark, lo, hi)


def sequence_between(spark: SparkSession, lo: int, hi: int) -> DataFrame:
    """Integers ``lo..hi`` inclusive (empty when ``hi < lo``)."""
    return spark.range(lo, max(hi + 1, lo)).select(F.col("id").alias("n"))


_R = "(SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL)"

SENSOR_JUMP_ALERTS_SQL = f"""
SELECT id, prev AS previous, temperature AS current, seq FROM (
  SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY ts, seq) AS prev FROM {_R})
WHERE prev IS NOT NULL AND abs(temperature - prev) >= 10.0
"""

RUNNING_MIN_SQL = f"""
SELECT id, seq, temperature, min(temperature) OVER (PARTITION BY id ORDER BY ts, seq
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_min FROM {_R}
"""

RUNNING_MAX_BY_SQL = f"""
SELECT id, seq, m.seq AS max_seq, m.ts AS max_ts, m.t AS max_temperature FROM (
  SELECT id, seq, max({{'t': temperature, 'nts': -ts, 'nseq': -seq, 'seq': seq, 'ts': ts}})
    OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m FROM {_R})
"""

LATEST_VALUE_UPSERT_SQL = """
SELECT id, r.temperature AS temperature, r.ts AS ts FROM (
  SELECT id, arg_max({'temperature': temperature, 'ts': ts}, seq) AS r FROM sensor_readings
  WHERE temperature IS NOT NULL GROUP BY id)
"""

UDAF_WINDOW_COUNT_SQL = """
SELECT id, to_timestamp((CAST(floor(ts / 15.0) AS BIGINT) + 1) * 15) AS window_end, count(*) AS cnt,
       sum(temperature) AS temperature_sum
FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
"""

MAP_PROJECT_SQL = "SELECT id, to_timestamp(ts) AS event_time, temperature, seq FROM sensor_readings"

INT_SEQUENCE_SQL = "SELECT CAST(range AS BIGINT) AS n FROM range(1, (SELECT count(*) FROM sensor_readings) + 1)"
