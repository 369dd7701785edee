"""Starting, draining and restarting streaming queries."""

from __future__ import annotations

import functools
import hashlib
import os
import re
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.session import scratch_path

BatchFn = Callable[[DataFrame, int], None]

# Layout version of the checkpoints and result logs under a stream's default
# folder; a job never resumes from a folder written in another layout.
LOG_FORMAT = 4

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_home(spark: SparkSession, job: str, base_dir: str) -> str:
    """Default folder of a streaming job's checkpoint and result logs for one input.

    A path with a scheme (``s3://``, ``hdfs://``) is taken as it is, so a job
    that restarts on another machine or in another folder finds its own again.
    """
    located = base_dir.rstrip("/") if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", base_dir) else os.path.abspath(base_dir)
    tag = hashlib.sha1(located.encode()).hexdigest()[:12]
    return scratch_path(spark, "streams", f"format-{LOG_FORMAT}", f"{job}-{tag}")


def with_event_time(stream: DataFrame, ts_col: str, unit: str = "s", disorder: str = "1 millisecond",
                    name: str = "event_time") -> DataFrame:
    """Add an event-time column from epoch ``ts_col`` and track a watermark.

    ``disorder`` is how far behind the largest time seen a row may still
    arrive: ``"1 millisecond"`` for input in time order, a few seconds for
    bounded disorder.
    """
    to_ts = F.timestamp_seconds if unit == "s" else F.timestamp_millis
    return stream.withColumn(name, to_ts(F.col(ts_col))).withWatermark(name, disorder)


def stream_view(stream: DataFrame, name: str, ts_col: str, disorder: str, unit: str = "s") -> None:
    """Make a stream a view for SQL, with its time as ``event_time`` and a watermark (see ``with_event_time``).

    Statements over the view are streams themselves; they can group by
    ``window(event_time, ...)``, and Spark drops the state of windows that closed
    longer than ``disorder`` ago.
    """
    with_event_time(stream, ts_col, unit, disorder).createOrReplaceTempView(name)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries that start inside keep their state in RocksDB, on the executors' disks, unless the session names a store."""
    before = spark.conf.get(STATE_STORE)
    if before.endswith("HDFSBackedStateStoreProvider"):  # Spark's default, which holds all state in memory
        spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


@dataclass
class StreamJob:
    """A streaming job: its input, what it does with each batch, its restart point and what it has found so far."""

    stream: DataFrame
    batch: BatchFn
    checkpoint: str
    results: Callable[[], DataFrame]
    output_mode: str = "append"
    #: Whether the batch is used several times, so that it is read and aggregated once.
    keep_batch: bool = False

    def _run_batch(self, rows: DataFrame, batch_id: int) -> None:
        if not self.keep_batch:
            return self.batch(rows, batch_id)
        rows.persist()
        try:
            self.batch(rows, batch_id)
        finally:
            rows.unpersist()

    def _started(self, **trigger: object) -> StreamingQuery:
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(self._run_batch)
        with state_on_disk(self.stream.sparkSession):
            return writer.option("checkpointLocation", self.checkpoint).trigger(**trigger).start()

    def start(self, interval: str = "1 second") -> StreamingQuery:
        """Keep running: every ``interval`` new input is processed and the restart point is written.

        ``results`` can be called at any time; they are those of the batches that have ended.
        """
        return self._started(processingTime=interval)

    def drained(self, retries: int = 3, retry_wait_s: float = 10.0) -> DataFrame:
        """Process everything available now, stop, and return the results.

        After a failure the query is restarted from its checkpoint, up to
        ``retries`` times, ``retry_wait_s`` apart; batches already committed are
        not repeated and the failed batch is re-run in full.
        """
        attempt = 0
        while True:
            try:
                self._started(availableNow=True).awaitTermination()
                return self.results()
            except StreamingQueryException:
                attempt += 1
                if attempt > retries:
                    raise
                time.sleep(retry_wait_s)


def stream_job(build: Callable[..., StreamJob]) -> Callable[..., DataFrame]:
    """The job as a function that drains its input and returns the results.

    Its ``job`` takes the same arguments and gives the ``StreamJob`` itself, to
    keep it running: ``page_views_stream.job(spark, folder).start()``.
    """

    @functools.wraps(build)
    def drain(*args: object, **options: object) -> DataFrame:
        return build(*args, **options).drained()

    drain.job = build
    return drain
