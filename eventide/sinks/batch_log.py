"""Replay-safe result logs written batch by batch.

A streaming job's ``foreachBatch`` writes each micro-batch's output into its
own folder, in overwrite mode.  If Spark re-runs a batch after a failure, the
rerun replaces the folder, so every batch is applied exactly once.  Readers
merge the folders:

* ``totals``: sum (or min / max) of increments per key;
* ``latest``: per key, the row of the newest batch (and an optional order);
* ``latest_group``: per group, all rows written by the newest batch that wrote
  the group (a batch replaces a group's whole result set).

Every now and then the newest folders are merged into one (``merge``), together
with earlier merged ones that cover no more batches.  A log of n batches thus
consists of about log(n) merged folders and the few batches since, and a row is
written about log(n) times.  Readers open only these.  Merged folders go once
the next merge has ended, if this run wrote them; what an earlier run left
behind is no longer read.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.sinks import folders

BATCH = "batch_id"
_SPAN = re.compile(r"batches=b([0-9]+)_([0-9]+)")


class BatchLog:
    """Folders ``batches=b<first>_<last>`` under ``path``, one for each batch or several merged ones."""

    def __init__(self, path: str, schema: T.StructType, partition_by: Sequence[str] = ()):
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self._written: set[tuple[int, int]] = set()
        self._merged: list[tuple[int, int]] = []

    def _folder(self, span: tuple[int, int]) -> str:
        return f"{self.path}/batches=b{span[0]}_{span[1]}"

    @property
    def _full(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField(BATCH, T.LongType())])

    def _store(self, rows: DataFrame, span: tuple[int, int]) -> None:
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in self._full.fields])
        if self.partition_by:
            # one writer per partition value, or several for a large one, so a folder gets few files
            rows = rows.hint("rebalance", *self.partition_by)
        writer = rows.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self._folder(span))
        self._written.add(span)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch's rows, replacing an earlier attempt of the same batch."""
        self._store(df.withColumn(BATCH, F.lit(batch_id).cast("long")), (batch_id, batch_id))

    def spans(self, spark: SparkSession, before: int | None = None) -> list[tuple[int, int]]:
        """First and last batch of the folders that make up the log, older than batch ``before``."""
        every = [tuple(map(int, m.groups())) for n in folders.names(spark, self.path) if (m := _SPAN.fullmatch(n))]
        live: list[tuple[int, int]] = []
        for first, last in sorted(every, key=lambda s: (s[0], -s[1])):
            if (before is None or last < before) and (not live or first > live[-1][1]) and (
                    first == last or folders.is_complete(spark, self._folder((first, last)))):
                live.append((first, last))
        return live

    def _rows(self, spark: SparkSession, spans: Sequence[tuple[int, int]]) -> DataFrame:
        if not spans:
            return spark.createDataFrame([], self._full)
        found = spark.read.schema(self._full).option("basePath", self.path).parquet(*map(self._folder, spans))
        return found.select(*self._full.fieldNames())

    def snapshot_upto(self, spark: SparkSession, before: int | None = None) -> int | None:
        """Last batch of the merged folder that the log starts with, if any."""
        first = self.spans(spark, before)[:1]
        return first[0][1] if first and first[0][1] > first[0][0] else None

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that one batch wrote, as long as it is not merged."""
        return self._rows(spark, [(batch_id, batch_id)])

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All logged rows with their ``batch_id`` (empty before the first batch).

        With ``before``, the log as that batch found it, also when the batch is
        run again after a merge that includes it.
        """
        return self._rows(spark, self.spans(spark, before))

    def _replace(self, spark: SparkSession, rows: DataFrame, spans: Sequence[tuple[int, int]], upto: int) -> None:
        """Store ``rows`` instead of ``spans``; what the merge before replaced is removed."""
        span = (min((s[0] for s in spans), default=0), upto)
        self._store(rows, span)
        if folders.is_complete(spark, self._folder(span)):
            for old in self._merged:
                folders.remove(spark, self._folder(old))
            self._merged = [s for s in spans if s in self._written and s != span]
            self._written -= set(self._merged)

    def compact(self, spark: SparkSession, upto: int, merged: DataFrame) -> None:
        """Record ``merged`` instead of all batches up to ``upto``."""
        spans = [s for s in self.spans(spark) if s[1] <= upto]
        self._replace(spark, merged.withColumn(BATCH, F.lit(upto).cast("long")), spans, upto)

    def merge(self, spark: SparkSession, upto: int, reduced: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Put the newest folders up to batch ``upto`` into one.

        ``reduced`` turns their rows into fewer ones that mean the same to the
        log's readers; without it all rows stay, with their ``batch_id``.
        """
        spans = self.spans(spark, upto + 1)
        taken: list[tuple[int, int]] = []
        while spans and (not taken or spans[-1][1] - spans[-1][0] <= upto - taken[-1][0]):
            taken.append(spans.pop())
        if len(taken) > 1:
            rows = self._rows(spark, taken)
            self._replace(spark, rows if reduced is None else reduced(rows).withColumn(BATCH, F.lit(upto).cast("long")), taken, upto)

    def totals(self, spark: SparkSession, keys: Sequence[str], measures: dict[str, str],
               rows: DataFrame | None = None) -> DataFrame:
        """Per key, ``measures`` (column -> ``sum`` / ``min`` / ``max``) over all batches."""
        aggs = [getattr(F, how)(c).alias(c) for c, how in measures.items()]
        rows = self.read(spark) if rows is None else rows
        return rows.groupBy(*keys).agg(*aggs)

    def latest(self, spark: SparkSession, keys: Sequence[str], order: Sequence[str] = (),
               rows: DataFrame | None = None) -> DataFrame:
        """Per key, the row with the highest ``(order..., batch_id)``."""
        rows = self.read(spark) if rows is None else rows
        others = [c for c in self.schema.fieldNames() if c not in keys]
        rank_key: Column = F.struct(*[F.col(c) for c in order], F.col(BATCH))
        best = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), rank_key).alias("_w"))
        return best.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in others])

    def latest_group(self, spark: SparkSession, group: Sequence[str], rows: DataFrame | None = None) -> DataFrame:
        """Per group, the rows written by the newest batch that wrote the group."""
        rows = self.read(spark) if rows is None else rows
        newest = F.max(BATCH).over(Window.partitionBy(*group))
        return rows.withColumn("_newest", newest).where(F.col(BATCH) == F.col("_newest")).drop("_newest", BATCH)


COMPACT_EVERY = 50


def due(batch_id: int, every: int | None) -> bool:
    """Whether a job compacts its logs after ``batch_id``."""
    return bool(every) and batch_id % every == every - 1


def compact_totals(log: BatchLog, spark: SparkSession, bid: int, keys: Sequence[str], measures: dict[str, str]) -> None:
    log.merge(spark, bid, lambda rows: log.totals(spark, keys, measures, rows))


def compact_latest(log: BatchLog, spark: SparkSession, bid: int, keys: Sequence[str], order: Sequence[str] = ()) -> None:
    log.merge(spark, bid, lambda rows: log.latest(spark, keys, order, rows))


def compact_groups(log: BatchLog, spark: SparkSession, bid: int, group: Sequence[str]) -> None:
    log.merge(spark, bid, lambda rows: log.latest_group(spark, group, rows))
