"""Event-time window counts with Spark's own watermarking.

For deployments that accept a lateness bound, counting can be left entirely
to Structured Streaming: ``withWatermark`` + ``groupBy(window(...))`` in append
mode emits each window once, when the watermark passes its end, and drops
state after that.  Rows later than the bound are dropped, and the last
windows of a bounded input are only emitted once later rows move the
watermark on; the batch-log jobs in ``streaming.traffic`` trade these limits
for exact drained results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.streaming.runner import with_event_time


def windowed_counts(stream: DataFrame, ts_col: str, size: str, slide: str | None = None,
                    keys: Sequence[str] = (), unit: str = "s", lateness: str = "1 minute") -> DataFrame:
    """Rows per key and event-time window, finalised when the watermark passes
    the window end: ``keys..., window_end, cnt``."""
    timed = with_event_time(stream, ts_col, unit, lateness)
    win = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    counts = timed.groupBy(*keys, win.alias("w")).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(*keys, F.col("w.end").alias("window_end"), "cnt")


def append_to_files(counts: DataFrame, path: str, checkpoint: str, interval: str | None = "1 second",
                    available_now: bool = False) -> StreamingQuery:
    """Append finalised windows to a Parquet folder (exactly once through the
    file sink's log); the checkpoint is the restart point."""
    w = counts.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    if available_now:
        w = w.trigger(availableNow=True)
    elif interval:
        w = w.trigger(processingTime=interval)
    return w.start()
