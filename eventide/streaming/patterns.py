"""Streaming forms of rules that look a bounded time ahead of a row.

Time is cut into slots at least as long as a rule looks ahead. A new row can
change what the rule finds for rows of its own slot and of the one before, so a
batch applies the rule to these slots anew and replaces what was found in them.
Late rows thus correct earlier results, and nothing is dropped.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import floor_div
from eventide.plans import devices, logins
from eventide.sinks.batch_log import COMPACT_EVERY, due
from eventide.sources.tables import stream_table
from eventide.streaming.detectors import DAY, KeyedRecompute, _days, _null_safe_semi, near_rows
from eventide.streaming.runner import StreamJob, stream_home, stream_job


def found_ahead(rows: DataFrame, home: str, key: str, ahead: int, rule: Callable[[DataFrame], DataFrame],
                start: str, result: str) -> StreamJob:
    """A job that keeps what ``rule`` finds in the stream ``rows`` (``key``, ``ts`` and more).

    ``start`` names the result column with the time of the row that a finding
    starts from; all its other rows follow within ``ahead`` seconds. ``result``
    are the rule's columns with their types.
    """
    spark, width = rows.sparkSession, max(ahead, 60)
    history = T.StructType([*rows.schema.fields, T.StructField("day", T.LongType())])
    job = KeyedRecompute(home, history, T._parse_datatype_string(f"{result}, slot bigint"), [key, "slot"], ["day"])

    def batch(df: DataFrame, bid: int) -> None:
        job.history.write(df.withColumn("day", floor_div("ts", DAY)), bid)
        log = job.history.read(spark).where(F.col("batch_id") <= bid)
        fresh = log.where(F.col("batch_id") == bid).drop("batch_id", "day")
        slot = floor_div("ts", width)
        touched = fresh.select(key, F.explode(F.array(slot - 1, slot)).alias("slot")).distinct()
        past = log.where(F.col("day").isin(_days(fresh, "ts", 2 * width, 2 * width))).drop("batch_id", "day")
        found = rule(near_rows(past, fresh, [key], "ts", width, width, width)).withColumn("slot", floor_div(start, width))
        job.write_results(spark, touched, _null_safe_semi(found, touched, [key, "slot"]), bid)
        if due(bid, COMPACT_EVERY):
            job.history.merge(spark, bid)

    return StreamJob(rows, batch, f"{home}/checkpoint", lambda: job.final(spark).drop("slot", "batch_id"))


@stream_job
def login_fail_repeat_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None, times: int = 3, within: int = 5) -> StreamJob:
    """``times`` login failures in a row within ``within`` seconds, over the login stream."""
    rows = stream_table(spark, base_dir, "login_events", max_files_per_trigger).where("user_id is not null and ts is not null")
    return found_ahead(
        rows, out_dir or stream_home(spark, "login_fail_repeat", base_dir), "user_id", within,
        lambda context: logins.fail_repeats_from(context, times, within), "first_fail_time",
        "user_id bigint, first_fail_time bigint, last_fail_time bigint, warning_msg string, first_seq bigint")


@stream_job
def device_clean_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None, within: int = devices.WITHIN) -> StreamJob:
    """Whether each cleaning recurs within ``within`` seconds, over the device stream.

    The end of input ends the wait. The results that stand are written as two
    outputs, successes and timeouts, to a new folder for each run.
    """
    rows = devices.cleanings(stream_table(spark, base_dir, "device_readings", max_files_per_trigger))
    found = found_ahead(
        rows, out_dir or stream_home(spark, "device_clean", base_dir), "device_id", within,
        lambda context: devices.clean_results_from(context, within), "start_ts",
        "device_id bigint, start_ts bigint, result_state string")
    return dataclasses.replace(found, results=lambda: devices.with_timeouts_apart(found.results(), None))
