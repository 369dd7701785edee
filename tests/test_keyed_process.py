"""Keyed state and timers over a stream against the native session query."""

import pytest

from eventide.functions.time import floor_div
from eventide.plans.logins import login_fail_burst
from eventide.plans.udfs import AgeBands, keyed_process, keyed_process_bursts, literal_rows
from eventide.sinks.batch_log import BatchLog
from eventide.sources.tables import read_table
from tests.tables import split_table


def test_late_rows_are_processed(spark, tmp_path):
    for ts in (5000, 100, 4000):
        row = [(1, "ip", "fail", ts, ts)]
        spark.createDataFrame(row, "user_id long, ip string, login_state string, ts long, seq long").coalesce(1).write.mode("append").parquet(
            str(tmp_path / "login_events.parquet"))
        found = keyed_process(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert sorted(map(tuple, found)) == [(1, 100, 100, 1, 1), (1, 4000, 5000, 2, 2)]


@pytest.mark.parametrize("files", [1, 5])
def test_login_bursts_in_one_and_in_shuffled_batches(spark, sf001, tmp_path, files):
    split_table(sf001, "login_events", str(tmp_path), parts=files)
    found = keyed_process_bursts(spark, str(tmp_path), str(tmp_path / "out"), max_files_per_trigger=1)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, login_fail_burst(spark, sf001).collect()))


def test_a_late_row_repeats_only_what_follows_it(spark, tmp_path):
    """Made-up attempts: one a minute for ten hours, then one more in the ninth hour."""
    logins = "user_id long, ip string, login_state string, ts long, seq long"
    table = str(tmp_path / "login_events.parquet")
    spark.createDataFrame([(1, "ip", "fail", 60 * i, i) for i in range(600)], logins).coalesce(1).write.parquet(table)
    keyed_process_bursts(spark, str(tmp_path), str(tmp_path / "out"))
    spark.createDataFrame([(1, "ip", "fail", 8 * 3600 + 1, 9000)], logins).coalesce(1).write.mode("append").parquet(table)
    found = keyed_process_bursts(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert [tuple(r) for r in found] == [(1, 8 * 3600, 8 * 3600 + 1, "login fail in 2s for 2 times")]
    stored = spark.read.parquet(str(tmp_path / "out" / "found")).where("_kind = 'state' and batch_id = 1")
    assert sorted(r._slice for r in stored.collect()) == [8, 9]


def test_floor_division_is_exact_for_large_numbers(spark):
    values = [(1 << 60) + 1, (1 << 62) - 1, -(1 << 62) - 1, -1, 0, 7]
    rows = spark.createDataFrame([(v,) for v in values], "v long").select("v", floor_div("v", 3).alias("q")).collect()
    assert all(r.q == r.v // 3 for r in rows)


def test_ages_beyond_any_integer_are_missing():
    import pandas as pd

    bands = AgeBands()
    bands.open()
    ages = ["9" * 20, "9" * 5000, "0" * 30 + "17", "70", "7\n", None, "x", str(2**63)]
    found = bands.map(pd.DataFrame({"msg_offset": range(8), "name": "n", "age": ages, "sex": "f"}))
    assert [None if pd.isna(a) else int(a) for a in found.age] == [None, None, 17, 70, None, None, None, None]


def test_extreme_temperatures_fall_into_a_band(spark, tmp_path):
    rows = [("a", 1, t, 1) for t in (5000.0, -5000.0, float("nan"), 20.0)]
    spark.createDataFrame(rows, "id string, ts long, temperature double, seq long").write.parquet(str(tmp_path / "sensor_readings.parquet"))
    assert sum(r.readings for r in literal_rows(spark, str(tmp_path)).collect()) == 4


def test_a_log_is_read_as_an_earlier_batch_found_it(spark, tmp_path):
    schema = spark.range(0).schema
    log = BatchLog(str(tmp_path / "log"), schema)
    for batch in range(4):
        log.write(spark.range(batch, batch + 1), batch)
        if batch in (1, 3):
            log.compact(spark, batch, log.read(spark).select("id"))
    assert sorted(r.id for r in log.read(spark, before=3).collect()) == [0, 1, 2]
    assert sorted(r.id for r in log.read(spark).collect()) == [0, 1, 2, 3]
