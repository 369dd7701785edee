"""Streaming window counts of marketing actions and of ad clicks by province."""

from __future__ import annotations

import dataclasses
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import floor_div
from eventide.operators.windows import sliding_counts
from eventide.plans import ads, marketing
from eventide.sinks.batch_log import COMPACT_EVERY, BatchLog, compact_totals, due
from eventide.sources.tables import stream_table
from eventide.streaming.detectors import click_cap_stream
from eventide.streaming.runner import StreamJob, stream_home, stream_job

SLOT_KEYS = ["channel", "behavior", "ts"]


@stream_job
def marketing_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> StreamJob:
    """Sliding one-hour counts per channel and action over the marketing stream.

    A batch logs its counts per five-second slot, not per window, of which each
    action has 720. Late actions add to their slot; windows are formed from the
    slots' totals.
    """
    home = out_dir or stream_home(spark, "marketing", base_dir)
    log = BatchLog(os.path.join(home, "slots"), T._parse_datatype_string("channel string, behavior string, ts bigint, n bigint"))
    src = marketing.actions_from(stream_table(spark, base_dir, "marketing_events", max_files_per_trigger))

    def batch(df: DataFrame, bid: int) -> None:
        slot = floor_div("ts", marketing.SLIDE_MS) * marketing.SLIDE_MS
        log.write(df.withColumn("ts", slot).groupBy(*SLOT_KEYS).agg(F.count(F.lit(1)).alias("n")), bid)
        if due(bid, COMPACT_EVERY):
            compact_totals(log, spark, bid, SLOT_KEYS, {"n": "sum"})

    def results() -> DataFrame:
        counts = sliding_counts(log.read(spark), "ts", marketing.SIZE_MS, marketing.SLIDE_MS, keys=["channel", "behavior"],
                                unit="ms", weight="n", method="delta")
        return counts.select("channel", "behavior", "window_end", "cnt")

    return StreamJob(src, batch, os.path.join(home, "checkpoint"), results)


@stream_job
def province_clicks_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> StreamJob:
    """Clicks per province and sliding minute, of those that the streaming click cap lets pass.

    A late click can push another one over the cap, so the windows are counted
    from the clicks that pass in the end. Warnings are in the cap's own log.
    """
    home = out_dir or stream_home(spark, "province_clicks", base_dir)
    clicks = click_cap_stream.job(spark, base_dir, home, max_files_per_trigger)
    return dataclasses.replace(clicks, results=lambda: ads.province_counts_from(clicks.results()))
