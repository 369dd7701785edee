"""Ice-machine cleaning: a cleaning reading must recur within fifteen minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.scan import CHUNK, OWN, with_halo
from eventide.sinks.labelled import with_outputs
from eventide.sources.tables import read_table

CLEANED = "清除成功！"
WITHIN = 900


def recurrence_from(rows: DataFrame, key: str, ts: str, within: int = WITHIN, chunk_seconds: int = 3600) -> DataFrame:
    """Each row starts a match that succeeds if the key's next row follows in
    less than ``within`` seconds (equal times count as following); that row
    starts its own match.  Adds ``next_ts`` and ``matched``.
    """
    halo = with_halo(rows, ts, max(chunk_seconds, within), lookahead=within)
    w = Window.partitionBy(key, CHUNK).orderBy(ts)
    nxt = halo.withColumn("next_ts", F.lead(ts).over(w)).where(F.col(OWN)).drop(OWN, CHUNK)
    return nxt.withColumn("matched", F.coalesce(F.col("next_ts") - F.col(ts) < within, F.lit(False)))


def cleanings(readings: DataFrame, reading: str = "10") -> DataFrame:
    """Cleaning readings with a device and a time."""
    return readings.where(
        F.col("device_id").isNotNull() & F.col("ts").isNotNull() & (F.col("electric") == reading)
    ).select("device_id", "ts")


def clean_results_from(rows: DataFrame, within: int = WITHIN) -> DataFrame:
    """Per cleaning reading: success, or ``timeout <deadline in epoch ms>``."""
    m = recurrence_from(rows, "device_id", "ts", within)
    state = F.when(F.col("matched"), F.lit(CLEANED)).otherwise(
        F.concat(F.lit("timeout "), ((F.col("ts") + within) * 1000).cast("string")))
    return m.select("device_id", F.col("ts").alias("start_ts"), state.alias("result_state"))


def device_clean_timeout(spark: SparkSession, base_dir: str, reading: str = "10", within: int = WITHIN,
                         out_dir: str | None = None) -> DataFrame:
    """Whether each cleaning recurred in time; timeouts are also an output of their own under ``out_dir``."""
    return with_timeouts_apart(clean_results_from(cleanings(read_table(spark, base_dir, "device_readings"), reading), within), out_dir)


def with_timeouts_apart(found: DataFrame, out_dir: str | None) -> DataFrame:
    """Write successes and timeouts as outputs of their own and return both."""
    label = F.when(F.col("result_state") == CLEANED, "main").otherwise("timeout")
    return with_outputs(found.withColumn("label", label), "device_clean", out_dir).drop("label")


DEVICE_CLEAN_TIMEOUT_SQL = """
SELECT device_id, ts AS start_ts,
  CASE WHEN nts IS NOT NULL AND nts - ts < 900 THEN '清除成功！' ELSE 'timeout ' || CAST((ts + 900) * 1000 AS VARCHAR) END
    AS result_state
FROM (SELECT device_id, ts, lead(ts) OVER (PARTITION BY device_id ORDER BY ts) AS nts FROM device_readings
      WHERE device_id IS NOT NULL AND ts IS NOT NULL AND electric = '10')
"""
