"""Streaming jobs equal their batch jobs however the input is cut into
batches, after a stop and restart with more input, and when a batch is
written twice."""

import os

import pytest
from pyspark.sql import functions as F

from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from eventide.plans import ads, logins
from eventide.sinks.batch_log import BatchLog, compact_totals
from eventide.streaming import detectors
from tests.conftest import data_root
from tests.tables import split_table


T_TS, T_L = TimestampType(), LongType()
T_SCHEMA = StructType().add("k", StringType()).add("v", LongType())


def _comparable(df):
    from pyspark.sql import types as T

    return df.select(*[F.array_sort(F.map_entries(f.name)).alias(f.name) if isinstance(f.dataType, T.MapType)
                       else F.col(f.name) for f in df.schema.fields])


def same(a, b):
    a, b = _comparable(a), _comparable(b)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def cut_dir(tmp_path_factory):
    """sf0.01 tables, each split into 5 files of shuffled rows (one file per batch)."""
    dest = str(tmp_path_factory.mktemp("cut"))
    src = os.path.join(data_root(), "sf0.01")
    for name in ["user_behavior", "login_events", "ad_clicks", "order_events", "receipts", "sensor_readings",
                 "change_records", "access_log", "marketing_events", "device_readings", "topic_records"]:
        split_table(src, name, dest, parts=5)
    return dest


def test_restart_continues_without_loss_or_repeat(spark, tmp_path):
    src = os.path.join(data_root(), "sf0.01")
    staged = str(tmp_path / "in")
    split_table(src, "login_events", staged, parts=4)
    table_dir = os.path.join(staged, "login_events.parquet")
    held = sorted(os.listdir(table_dir))[2:]
    parked = str(tmp_path / "parked")
    os.makedirs(parked)
    for f in held:
        os.rename(os.path.join(table_dir, f), os.path.join(parked, f))
    out = str(tmp_path / "out")
    first = detectors.login_fail_stream(spark, staged, out_dir=out, max_files_per_trigger=1).count()
    for f in held:
        os.rename(os.path.join(parked, f), os.path.join(table_dir, f))
    again = detectors.login_fail_stream(spark, staged, out_dir=out, max_files_per_trigger=1)
    same(again, logins.login_fail_pairs(spark, staged))
    assert first <= again.count()


def test_click_cap_stream_warnings(spark, cut_dir, tmp_path):
    out = str(tmp_path / "cc")
    detectors.click_cap_stream(spark, cut_dir, out_dir=out, max_files_per_trigger=1)
    same(detectors.click_cap_stream_warnings(spark, out), ads.click_blacklist(spark, cut_dir))


def test_writing_a_batch_twice_changes_nothing(spark, tmp_path):
    from pyspark.sql import types as T

    log = BatchLog(str(tmp_path / "log"), T.StructType([T.StructField("k", T.StringType()),
                                                        T.StructField("v", T.LongType())]))
    one = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    log.write(one, 0)
    log.write(spark.createDataFrame([("a", 5)], "k string, v long"), 1)
    log.write(spark.createDataFrame([("a", 5)], "k string, v long"), 1)
    assert sorted(map(tuple, log.latest(spark, ["k"]).collect())) == [("a", 5), ("b", 2)]
    assert sorted(map(tuple, log.totals(spark, ["k"], {"v": "sum"}).collect())) == [("a", 6), ("b", 2)]


def test_compacted_latest_and_groups(spark, tmp_path):
    from pyspark.sql import types as T

    from eventide.sinks.batch_log import compact_groups, compact_latest

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    log = BatchLog(str(tmp_path / "latest"), schema)
    log.write(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    log.write(spark.createDataFrame([("a", 3)], schema), 1)
    compact_latest(log, spark, 1, ["k"])
    log.write(spark.createDataFrame([("b", 4)], schema), 2)
    assert sorted(map(tuple, log.latest(spark, ["k"]).collect())) == [("a", 3), ("b", 4)]
    groups = BatchLog(str(tmp_path / "groups"), schema)
    groups.write(spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], schema), 0)
    groups.write(spark.createDataFrame([("a", 7)], schema), 1)
    compact_groups(groups, spark, 1, ["k"])
    assert sorted(map(tuple, groups.latest_group(spark, ["k"]).collect())) == [("a", 7), ("b", 5)]


def test_many_batches_leave_few_folders(spark, tmp_path):
    schema, every = T_SCHEMA, 10
    for log in (BatchLog(str(tmp_path / "rows"), schema), BatchLog(str(tmp_path / "sums"), schema)):
        for batch in range(120):
            log.write(spark.createDataFrame([("a", 1), (f"k{batch}", batch)], schema), batch)
            if batch % every == every - 1:
                if log.path.endswith("rows"):
                    log.merge(spark, batch)
                else:
                    compact_totals(log, spark, batch, ["k"], {"v": "sum"})
        assert len(log.spans(spark)) <= 5 and len(os.listdir(log.path)) <= 25
        assert log.totals(spark, ["k"], {"v": "sum"}).where("k = 'a'").first().v == 120 and log.read(spark).select("k").distinct().count() == 121
    kept = BatchLog(str(tmp_path / "rows"), schema).read(spark)
    assert kept.count() == 240 and kept.where("k = concat('k', batch_id)").count() == 120


def test_a_warning_that_stands_is_written_once(spark, tmp_path):
    clicks = "user_id long, ad_id long, province string, city string, ts long"
    for start in (0, 1000, 2000):  # made up: 300 clicks of one user on one ad, in order
        spark.createDataFrame([(1, 2, "p", "c", 86_400 + start + i) for i in range(150)], clicks).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "in" / "ad_clicks.parquet"))
        detectors.click_cap_stream(spark, str(tmp_path / "in"), out_dir=str(tmp_path / "out"))
    assert detectors._warning_log(str(tmp_path / "out")).read(spark).count() == 1
    spark.createDataFrame([(1, 2, "p", "c", 86_000)], clicks).coalesce(1).write.mode("append").parquet(str(tmp_path / "in" / "ad_clicks.parquet"))
    detectors.click_cap_stream(spark, str(tmp_path / "in"), out_dir=str(tmp_path / "out"))
    assert detectors.click_cap_stream_warnings(spark, str(tmp_path / "out")).first().warn_ts == 86_400 + 99
