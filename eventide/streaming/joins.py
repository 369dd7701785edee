"""Joins of two streams whose rows meet within a bounded time."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.plans.orders import payments_from, receipts_from
from eventide.sinks.batch_log import COMPACT_EVERY, BatchLog, due
from eventide.sources.tables import stream_table
from eventide.streaming.runner import StreamJob, stream_home, stream_job, with_event_time

PAIRS = "order_id long, tx_id string, pay_ts long, receipt_ts long, pay_channel string"


@stream_job
def payment_interval_join_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None,
                                 before: int = 3, after: int = 5, disorder: str = "30 days") -> StreamJob:
    """Payments with the receipts from ``before`` seconds before them to ``after`` seconds after, over both streams.

    Each pair is logged when its second row arrives. Spark keeps a row of either
    side until no partner can follow any more, given that rows arrive at most
    ``disorder`` late; later ones find no partner.
    """
    home = out_dir or stream_home(spark, "payment_join", base_dir)
    log = BatchLog(os.path.join(home, "pairs"), T._parse_datatype_string(PAIRS))
    pays = with_event_time(payments_from(stream_table(spark, base_dir, "order_events", max_files_per_trigger)), "pay_ts", disorder=disorder, name="paid")
    confirmed = receipts_from(stream_table(spark, base_dir, "receipts", max_files_per_trigger))
    confirmed = with_event_time(confirmed, "receipt_ts", disorder=disorder, name="confirmed")
    near = f"tx_id = r_tx_id AND confirmed BETWEEN paid - INTERVAL {before} SECONDS AND paid + INTERVAL {after} SECONDS"
    pairs = pays.join(confirmed, F.expr(near)).select(*log.schema.fieldNames())

    def batch(df: DataFrame, bid: int) -> None:
        log.write(df, bid)
        if due(bid, COMPACT_EVERY):
            log.merge(spark, bid)

    return StreamJob(pairs, batch, os.path.join(home, "checkpoint"), lambda: log.read(spark).drop("batch_id"))
