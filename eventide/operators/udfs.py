"""Extension points for a caller's own logic. Rows travel in Arrow batches.

* ``map_with_lifecycle``: a row function with setup once per task before its
  first row and teardown after its last (``mapInPandas``);
* ``flatmap_udtf``: a function giving zero or more rows per input row, run as
  a Python table function joined laterally;
* ``apply_per_window``: a function over each keyed event-time window, given the
  key, the window bounds and all the window's rows (``applyInPandas``);
* ``KeyedProcessFunction``: per-key state and event-time timers over a stream
  (run by ``streaming.keyed.KeyedJob``).
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ship_by_value(module_name: str) -> None:
    """Serialise a module's functions and classes by value when Spark sends
    them to Python workers, so workers need not have this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


ship_by_value(__name__)


class RowFunction:
    """A caller's row function: ``open`` once per task, ``map`` per Arrow batch, ``close`` at the end."""

    def open(self) -> None:
        pass

    def map(self, rows: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError

    def close(self) -> None:
        pass


def map_with_lifecycle(df: DataFrame, make: Callable[[], RowFunction], schema: T.StructType | str) -> DataFrame:
    """Apply the function built by ``make`` to every row; each task builds and
    opens its own instance and closes it after its last batch, even on error."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = make()
        fn.open()
        try:
            for batch in batches:
                yield fn.map(batch)
        finally:
            fn.close()

    return df.mapInPandas(run, schema)


def flatmap_udtf(df: DataFrame, input_col: str, fn: Callable[[Any], Iterable[tuple]], schema: str,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Rows ``keep..., <fn outputs>`` for every output tuple of ``fn(input)``."""

    class _Flat:
        def eval(self, value: Any) -> Iterator[tuple]:
            yield from fn(value)

    table_fn = F.udtf(_Flat, returnType=schema, useArrow=True)
    out_cols = [f.name for f in T._parse_datatype_string(schema).fields]
    return df.lateralJoin(table_fn(F.col(input_col).outer()).alias("u")).select(
        *[df[c] for c in keep], *[F.col(f"u.{c}") for c in out_cols])


WindowFn = Callable[[tuple, pd.Timestamp, pd.Timestamp, pd.DataFrame], pd.DataFrame]


def apply_per_window(df: DataFrame, keys: Sequence[str], time_col: str, size: str, fn: WindowFn,
                     schema: T.StructType | str) -> DataFrame:
    """Call ``fn(key, window_start, window_end, rows)`` once per key and
    tumbling event-time window of ``size`` (all rows of a window reach the call)."""
    framed = df.withColumn("_w", F.window(time_col, size)).withColumn("window_start", F.col("_w.start")).withColumn(
        "window_end", F.col("_w.end")).drop("_w")

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        *k, start, end = key
        return fn(tuple(k), start, end, rows.drop(columns=["window_start", "window_end"]))

    return framed.groupBy(*keys, "window_start", "window_end").applyInPandas(run, schema)


class KeyedState:
    """What a keyed function sees of its key: ``values`` to keep, and timers to set or cancel."""

    def __init__(self, values: dict | None = None, timers: Iterable[int] = (), clock: int | None = None):
        self.values, self.timers, self.clock = values or {}, set(timers), clock

    def due(self, time: float) -> Iterator[int]:
        """Timers up to ``time``, earliest first, including those set meanwhile."""
        while self.timers and (first := min(self.timers)) <= time:
            self.timers.remove(first)
            yield first


class KeyedProcessFunction:
    """Per-key logic: ``on_row`` for each row in order, ``on_timer`` for each timer before any later row."""

    def on_row(self, key: tuple, row: dict, state: KeyedState) -> Iterable[tuple]:
        return ()

    def on_timer(self, key: tuple, time: int, state: KeyedState) -> Iterable[tuple]:
        return ()


def grouped_aggregate(fn: Callable[[pd.Series], Any], return_type: T.DataType) -> Callable:
    """Turn ``fn(values) -> scalar`` into a grouped aggregate usable in
    ``groupBy(...).agg(...)`` and over windows; values arrive as Arrow batches."""
    return F.pandas_udf(fn, return_type)


def _long_sum(values: pd.Series) -> int:
    return int(values.dropna().astype("int64").sum())


# Example caller aggregate: a 64-bit sum of whole numbers.
long_sum = grouped_aggregate(_long_sum, T.LongType())


def rows_from_values(spark: SparkSession, values: Iterable[Any], schema: T.StructType | str) -> DataFrame:
    """A table from values held by the job: scalars, tuples, dicts (records) or
    map entries (``dict.items()``)."""
    rows = []
    for v in values:
        if isinstance(v, dict):
            rows.append(v)
        elif isinstance(v, tuple | list):
            rows.append(tuple(v))
        else:
            rows.append((v,))
    return spark.createDataFrame(rows, schema)


def partition_by_key(df: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Hash-redistribute ``df`` so that equal keys share a task; adds ``task``."""
    return df.repartition(tasks, *keys).withColumn("task", F.spark_partition_id())
