"""Caller-logic extension points and the jobs built on them."""

import pandas as pd
from pyspark.sql import functions as F

from eventide.operators.udfs import RowFunction, map_with_lifecycle, partition_by_key, rows_from_values
from eventide.plans import topics, traffic, udfs


class CountingFunction(RowFunction):
    """Marks every row with whether ``open`` ran before it and counts rows per instance."""

    def open(self):
        self.opened, self.rows = True, 0

    def map(self, rows: pd.DataFrame) -> pd.DataFrame:
        self.rows += len(rows)
        return pd.DataFrame({"id": rows["id"], "opened": [self.opened] * len(rows)})

    def close(self):
        self.opened = False


def test_lifecycle_opens_before_first_row(spark):
    df = spark.range(0, 1000, numPartitions=4)
    out = map_with_lifecycle(df, CountingFunction, "id long, opened boolean")
    assert out.where("opened").count() == 1000


def test_age_bands(spark, sf001):
    got = udfs.udf_lifecycle(spark, sf001)
    people = topics.topic_copy(spark, sf001)
    assert got.count() == people.count()
    bad = got.where("age is null").count()
    assert got.where("age_band is null").count() == bad


def test_udtf_matches_native_tokens(spark, sf001):
    a, b = udfs.udtf_flatmap(spark, sf001), topics.flatmap_tokens(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_window_function_sees_whole_windows(spark, sf001):
    got = udfs.window_function_udf(spark, sf001)
    total = got.agg(F.sum("actions")).first()[0]
    rows = spark.read.parquet(f"{sf001}/marketing_events.parquet").where("ts is not null").count()
    assert total == rows


def test_key_partition_keeps_keys_together(spark, sf001):
    got = udfs.key_partition(spark, sf001, tasks=5)
    assert got.groupBy("id").agg(F.countDistinct("task").alias("t")).where("t > 1").count() == 0
    assert got.select("task").distinct().count() <= 5


def test_literal_rows_accept_every_shape(spark, sf001):
    assert rows_from_values(spark, [1, 2], "n long").count() == 2
    assert rows_from_values(spark, {"a": 1, "b": 2}.items(), "k string, v long").count() == 2
    assert rows_from_values(spark, [{"k": "a", "v": 1}], "k string, v long").count() == 1
    bands = udfs.literal_rows(spark, sf001)
    readings = spark.read.parquet(f"{sf001}/sensor_readings.parquet").where("temperature is not null").count()
    assert bands.agg(F.sum("readings")).first()[0] == readings


def test_partition_by_key_adds_task(spark):
    df = partition_by_key(spark.createDataFrame([("a",), ("b",), ("a",)], "k string"), ["k"], 3)
    assert df.groupBy("k").agg(F.countDistinct("task").alias("t")).where("t > 1").count() == 0


def test_approximate_visitors_within_bound(spark, sf001):
    est = traffic.unique_visitors_approx(spark, sf001)
    exact = traffic.unique_visitors(spark, sf001)
    j = est.join(exact, "window_end", "full_outer")
    assert j.where("uv is null or uv_estimate is null").count() == 0
    over = j.where("abs(uv_estimate - uv) > greatest(0.05 * uv, CASE WHEN uv < 20 THEN 1 ELSE 0 END)")
    assert over.count() == 0


def test_grouped_aggregate_matches_builtin(spark, sf001):
    from eventide.operators.udfs import long_sum

    rows = spark.read.parquet(f"{sf001}/sensor_readings.parquet").where("ts is not null")
    got = rows.groupBy("id").agg(long_sum("ts").alias("s"))
    want = rows.groupBy("id").agg(F.sum("ts").alias("s"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_event_time_helper(spark, tmp_path):
    from eventide.sources.tables import stream_table
    from eventide.streaming.runner import with_event_time

    stream = with_event_time(stream_table(spark, str(tmp_path), "login_events"), "ts", disorder="3 seconds")
    assert stream.isStreaming and "event_time" in stream.columns
