"""A caller's own logic per key, with saved values and event-time timers, over a stream in any order.

The logic sees each key's rows in order of time, whatever order they arrive in.
Time is cut into slices. For every key and slice the job stores what the logic
gave out and the state it ended with. When rows arrive, the key is rewound to
the state saved before their slice, and its rows from there on run again; their
results replace the earlier ones. In-order input thus repeats at most a slice,
and a late row is never dropped.

A task reads its keys' rows one after another from a sorted stream, so it holds
a key's state but never its rows.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from eventide.functions.time import floor_div
from eventide.operators.udfs import KeyedProcessFunction, KeyedState
from eventide.sinks.batch_log import BATCH, COMPACT_EVERY, BatchLog, due
from eventide.streaming.runner import StreamJob

# workers need not have this package installed
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: What a stored row is: a result; one that only stands if the key's input ends in this slice; or the state after it.
RESULT, AT_END, STATE = "result", "at_end", "state"
DAY = 86_400


def _slices(rows: Iterable[dict], keys: Sequence[str], order: Sequence[str], fn: KeyedProcessFunction) -> Iterator[tuple]:
    """``(key, slice, kind, value)`` for sorted rows; a key's first row can hold the state to start from."""
    key: tuple | None = None
    state, part = KeyedState(), None

    def ended() -> Iterator[tuple]:
        """The state after a slice, and what its timers give if no row follows."""
        saved = json.dumps([state.values, sorted(state.timers), state.clock])
        yield key, part, STATE, saved
        last = KeyedState(*json.loads(saved))
        for timer in last.due(float("inf")):
            for found in fn.on_timer(key, timer, last):
                yield key, part, AT_END, found

    for row in rows:
        own = tuple(row[k] for k in keys)
        if own != key:
            if part is not None:
                yield from ended()
            key, part, state = own, None, KeyedState()
        if row["_state"] is not None:
            state = KeyedState(*json.loads(row["_state"]))
            continue
        if part is not None and row["_slice"] != part:
            yield from ended()
        part, time = row["_slice"], row[order[0]]
        for timer in state.due(time):
            for found in fn.on_timer(key, timer, state):
                yield key, part, RESULT, found
        for found in fn.on_row(key, {c: v for c, v in row.items() if c[0] != "_"}, state):
            yield key, part, RESULT, found
        state.clock = time
    if part is not None:
        yield from ended()


class KeyedJob:
    """Stored rows, states and results of one keyed function over ``stream``.

    ``order`` names whole-number columns, first the time in seconds or whatever
    else timers and ``slice_seconds`` count; ``keys`` and ``order`` are never null. ``schema`` describes the tuples that ``fn`` gives.
    Values that ``fn`` keeps must be fit for JSON.
    """

    def __init__(self, stream: DataFrame, home: str, keys: Sequence[str], order: Sequence[str], fn: KeyedProcessFunction,
                 schema: str, slice_seconds: int = 3600):
        self.stream, self.home, self.keys, self.order, self.fn = stream, home, list(keys), list(order), fn
        self.width, self.schema = slice_seconds, T._parse_datatype_string(schema)
        key_fields = [stream.schema[k] for k in keys]
        day, part = T.StructField("_day", T.LongType()), T.StructField("_slice", T.LongType())
        self.history = BatchLog(os.path.join(home, "history"), T.StructType([*stream.schema.fields, part, day]), ["_day"])
        self.found = BatchLog(os.path.join(home, "found"), T.StructType(
            [*(T.StructField(f"_key_{f.name}", f.dataType) for f in key_fields), part, T.StructField("_kind", T.StringType()),
             T.StructField("_state", T.StringType()), T.StructField("result", self.schema)]))
        self.stored_keys = [f"_key_{k}" for k in keys]

    def _processed(self, rows: DataFrame) -> DataFrame:
        """Run the function over rows and starting states; equal keys share a task and arrive in order."""
        keys, order, fn, names = self.keys, self.order, self.fn, self.schema.fieldNames()
        kinds = to_arrow_schema(self.found.schema)

        def stored(found: tuple) -> dict:
            key, part, kind, value = found
            row: dict[str, Any] = {f"_key_{k}": v for k, v in zip(keys, key, strict=True)}
            row |= {"_slice": part, "_kind": kind, "_state": value if kind == STATE else None}
            return row | {"result": None if kind == STATE else dict(zip(names, value, strict=True))}

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = []
            for found in _slices((row for batch in batches for row in batch.to_pylist()), keys, order, fn):
                out.append(stored(found))
                if len(out) == 4096:
                    yield pa.RecordBatch.from_pylist(out, schema=kinds)
                    out = []
            yield pa.RecordBatch.from_pylist(out, schema=kinds)

        starts_first = F.col("_state").isNull()
        return rows.repartition(*keys).sortWithinPartitions(*keys, starts_first, *order).mapInArrow(run, self.found.schema)

    def _batch(self, df: DataFrame, bid: int) -> None:
        spark = df.sparkSession
        time = F.col(self.order[0])
        self.history.write(df.withColumns({"_slice": floor_div(time, self.width), "_day": floor_div(time, DAY)}), bid)
        fresh = self.history.batch(spark, bid)
        first_day = fresh.agg(F.min(floor_div(F.col("_slice") * self.width, DAY))).first()[0]
        touched = fresh.groupBy(*self.keys).agg(F.min("_slice").alias("_from"))
        log = self.history.read(spark, before=bid + 1)
        if first_day is not None:
            log = log.where(F.col("_day") >= first_day)
        again = log.join(touched, self.keys).where("_slice >= _from").drop("_from", "_day", BATCH).withColumn("_state", F.lit(None).cast("string"))
        saved = self.found.read(spark, before=bid).where(F.col("_kind") == STATE)
        saved = saved.select(*[F.col(s).alias(k) for s, k in zip(self.stored_keys, self.keys, strict=True)], "_slice", "_state", BATCH)
        saved = saved.join(touched, self.keys).where("_slice < _from").groupBy(*self.keys).agg(
            F.max_by("_state", F.struct("_slice", BATCH)).alias("_state"))
        self.found.write(self._processed(again.unionByName(saved, allowMissingColumns=True)), bid)
        if due(bid, COMPACT_EVERY):
            self.history.merge(spark, bid)
            self.found.merge(spark, bid, lambda rows: self.found.latest_group(spark, [*self.stored_keys, "_slice"], rows))

    def results(self) -> DataFrame:
        """What the function gives for all rows so far, with all timers fired."""
        spark = self.stream.sparkSession
        newest = self.found.latest_group(spark, [*self.stored_keys, "_slice"])
        last = newest.where(F.col("_kind") == STATE).groupBy(*self.stored_keys).agg(F.max("_slice").alias("_slice"))
        ended = newest.where(F.col("_kind") == AT_END).join(last, [*self.stored_keys, "_slice"], "left_semi")
        return reduce(DataFrame.unionByName, [newest.where(F.col("_kind") == RESULT).select("result.*"), ended.select("result.*")])

    def job(self) -> StreamJob:
        return StreamJob(self.stream, self._batch, os.path.join(self.home, "checkpoint"), self.results)
