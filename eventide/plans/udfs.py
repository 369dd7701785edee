"""Jobs that run caller-supplied logic through the extension points of
``eventide.operators.udfs``, with example functions taken from the domain."""

from __future__ import annotations

import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.udfs import (
    KeyedProcessFunction, KeyedState, RowFunction, apply_per_window, flatmap_udtf, map_with_lifecycle,
    partition_by_key, rows_from_values, ship_by_value,
)
from eventide.plans.topics import people_rows, scores, topic
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.keyed import KeyedJob
from eventide.streaming.runner import StreamJob, stream_home, stream_job

ship_by_value(__name__)


class AgeBands(RowFunction):
    """Example row function: parse the people topic's age text and give an age
    band; the band table is built once per task in ``open``."""

    def open(self) -> None:
        # (lower bound, band name) pairs, ascending
        self.bands = [(0, "child"), (18, "adult"), (65, "senior")]

    def map(self, rows: pd.DataFrame) -> pd.DataFrame:
        digits = rows["age"].astype("string").str.extract(r"\A0*([0-9]{1,19})\Z", expand=False)
        # numbers that no 64-bit integer holds count as missing
        age = pd.Series([int(d) if pd.notna(d) and int(d) < 2**63 else None for d in digits], index=rows.index, dtype="Int64")
        band = pd.Series([None] * len(rows), index=rows.index, dtype="object")
        for lo, name in self.bands:
            band = band.mask(age.ge(lo).fillna(False), name)
        return pd.DataFrame({"msg_offset": rows["msg_offset"], "name": rows["name"], "age": age,
                             "sex": rows["sex"], "age_band": band})

    def close(self) -> None:
        self.bands = []


def udf_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """People records through a row function with per-task setup and teardown."""
    people = people_rows(topic(spark, base_dir, "people"))
    return map_with_lifecycle(people, AgeBands,
                              "msg_offset long, name string, age long, sex string, age_band string")


def _tokens(value: str | None) -> Iterable[tuple]:
    """Example flat-map function: the message's tokens with their positions."""
    if value is None:
        return
    stripped = re.sub(r"[ ,]+$", "", value)
    if stripped:
        for i, tok in enumerate(re.split(r"[ ,]", stripped), start=1):
            yield i, tok


def udtf_flatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text messages through a caller's function giving zero or more rows each."""
    msgs = topic(spark, base_dir, "lines").select("msg_offset", "value")
    return flatmap_udtf(msgs, "value", _tokens, "pos int, token string", keep=["msg_offset"])


def _channel_window_summary(key: tuple, start: pd.Timestamp, end: pd.Timestamp, rows: pd.DataFrame) -> pd.DataFrame:
    """Example window function: actions, distinct users and the busiest action."""
    top = rows["behavior"].value_counts(dropna=False).rename_axis("name").reset_index(name="n")
    top = top.sort_values(["n", "name"], ascending=[False, True], na_position="last")
    return pd.DataFrame({
        "channel": [key[0]], "window_start": [start], "window_end": [end], "actions": [len(rows)],
        "users": [rows["user_id"].nunique()], "top_behavior": [top["name"].iloc[0]],
    })


def window_function_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """A caller's function over each (channel, hour) window of marketing actions."""
    rows = read_table(spark, base_dir, "marketing_events").where(F.col("ts").isNotNull()).withColumn(
        "event_time", F.timestamp_millis("ts"))
    return apply_per_window(
        rows, ["channel"], "event_time", "1 hour", _channel_window_summary,
        "channel string, window_start timestamp, window_end timestamp, actions long, users long, top_behavior string")


class LoginSessions(KeyedProcessFunction):
    """Example keyed function: attempts of a user until none comes for ``idle`` seconds."""

    def __init__(self, idle: int = 1800):
        self.idle = idle

    def on_row(self, key: tuple, row: dict, state: KeyedState) -> Iterable[tuple]:
        seen = state.values or {"start": row["ts"], "attempts": 0, "failures": 0}
        failed = row["login_state"] == "fail"
        state.values = seen | {"end": row["ts"], "attempts": seen["attempts"] + 1, "failures": seen["failures"] + failed}
        state.timers = {row["ts"] + self.idle}
        return ()

    def on_timer(self, key: tuple, time: int, state: KeyedState) -> Iterable[tuple]:
        seen, state.values = state.values, {}
        yield key[0], seen["start"], seen["end"], seen["attempts"], seen["failures"]


def _user_logins(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    rows = stream_table(spark, base_dir, "login_events", max_files_per_trigger)
    return rows.where("user_id is not null and ts is not null").select("user_id", "ts", "seq", "login_state")


@stream_job
def keyed_process(spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> StreamJob:
    """Login sessions of every user by keyed state and timers over the login stream."""
    schema = "user_id long, session_start long, session_end long, attempts long, failures long"
    return KeyedJob(_user_logins(spark, base_dir, max_files_per_trigger), out_dir or stream_home(spark, "login_sessions", base_dir),
                    ["user_id"], ["ts", "seq"], LoginSessions(), schema).job()


class LoginBursts(KeyedProcessFunction):
    """Failures of a user within ``span`` seconds of the first; any other attempt in between cancels the burst."""

    def __init__(self, span: int = 2, min_fails: int = 2):
        self.span, self.min_fails = span, min_fails

    def on_row(self, key: tuple, row: dict, state: KeyedState) -> Iterable[tuple]:
        if row["login_state"] != "fail":
            state.values, state.timers = {}, set()
        elif state.values:
            state.values |= {"last": row["ts"], "fails": state.values["fails"] + 1}
        else:
            state.values, state.timers = {"first": row["ts"], "last": row["ts"], "fails": 1}, {row["ts"] + self.span + 1}
        return ()

    def on_timer(self, key: tuple, time: int, state: KeyedState) -> Iterable[tuple]:
        burst, state.values = state.values, {}
        if burst["fails"] >= self.min_fails:
            yield key[0], burst["first"], burst["last"], f"login fail in {self.span}s for {burst['fails']} times"


@stream_job
def keyed_process_bursts(spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> StreamJob:
    """Bursts of login failures by keyed state and timers, those still open at the end of the input included."""
    schema = "user_id long, first_fail_time long, last_fail_time long, warning_msg string"
    return KeyedJob(_user_logins(spark, base_dir, max_files_per_trigger), out_dir or stream_home(spark, "login_bursts", base_dir),
                    ["user_id"], ["ts", "seq"], LoginBursts(), schema).job()


class ScoreGroups(KeyedProcessFunction):
    """The whole-number average of every ``size`` consecutive scores of a class."""

    def __init__(self, size: int = 2):
        self.size = size

    def on_row(self, key: tuple, row: dict, state: KeyedState) -> Iterable[tuple]:
        seen = state.values or {"groups": 0, "scores": 0, "sum": 0}
        total, count = seen["sum"] + row["score"], seen["scores"] + 1
        if count < self.size:
            state.values = seen | {"scores": count, "sum": total}
            return
        state.values = {"groups": seen["groups"] + 1, "scores": 0, "sum": 0}
        average = abs(total) // self.size  # rounded toward zero
        yield key[0], seen["groups"] + 1, float(average if total >= 0 else -average)


@stream_job
def count_window_avg_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> StreamJob:
    """Averages of every two scores of a class over the topic as a stream; an incomplete pair waits for its second score."""
    rows = scores(stream_table(spark, base_dir, "topic_records", max_files_per_trigger).where(F.col("topic") == "scores"))
    return KeyedJob(rows, out_dir or stream_home(spark, "score_pairs", base_dir), ["class"], ["msg_offset"], ScoreGroups(),
                    "class string, pair_no long, avg double", slice_seconds=4096).job()


def key_partition(spark: SparkSession, base_dir: str, tasks: int = 8) -> DataFrame:
    """Sensor readings redistributed so that each sensor sits in one of ``tasks`` tasks."""
    rows = read_table(spark, base_dir, "sensor_readings")
    return partition_by_key(rows, ["id"], tasks).select("id", "seq", "task")


# Temperature bands used as a literal lookup table: (name, lower bound, upper bound), degrees Celsius; the outer bands are open.
TEMPERATURE_BANDS = [("freezing", None, 0.0), ("cold", 0.0, 15.0), ("mild", 15.0, 25.0),
                     ("warm", 25.0, 35.0), ("hot", 35.0, None)]


def literal_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """A job-held collection of bands turned into a table, then used to classify readings.

    The band table has a fixed handful of rows, so it is broadcast.
    """
    bands = rows_from_values(spark, TEMPERATURE_BANDS, "band string, lo double, hi double")
    readings = read_table(spark, base_dir, "sensor_readings").where(F.col("temperature").isNotNull())
    joined = readings.join(F.broadcast(bands), (bands["lo"].isNull() | (readings["temperature"] >= bands["lo"])) & (bands["hi"].isNull() | (readings["temperature"] < bands["hi"])))
    return joined.groupBy("band", "lo", "hi").agg(F.count(F.lit(1)).alias("readings"))
