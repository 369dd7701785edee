"""Edge cases on small hand-built tables: equal times, exact bounds, arrival
versus event order, null keys, late rows and empty input."""

import pytest

from eventide.plans import ads, devices, logins, sensors, topics, traffic
from tests.tables import write_tables

T0 = 1_762_128_000  # 2025-11-03 00:00:00 UTC


@pytest.fixture
def base(tmp_path):
    return str(tmp_path / "tables")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_login_failures_follow_event_time_not_arrival(spark, base):
    # arrival order: fail 0, fail 1, success 5, fail 3 (the last arrives after the success)
    write_tables(base, {"login_events": [
        (1, "ip", "fail", T0, 1), (1, "ip", "fail", T0 + 1, 2), (1, "ip", "success", T0 + 5, 3),
        (1, "ip", "fail", T0 + 3, 4)]})
    assert rows(logins.login_fail_pairs(spark, base), "first_fail_time", "last_fail_time") == [
        (T0, T0 + 1), (T0 + 1, T0 + 3)]
    burst = logins.login_fail_burst(spark, base)
    assert rows(burst, "first_fail_time", "last_fail_time", "warning_msg") == [
        (T0, T0 + 1, "login fail in 2s for 2 times")]
    assert logins.login_fail_sequence(spark, base).count() == 0  # span of exactly 3 s does not match
    assert rows(logins.login_fail_repeat(spark, base), "first_fail_time", "last_fail_time") == [(T0, T0 + 3)]


def test_four_quick_failures_overlap(spark, base):
    write_tables(base, {"login_events": [(7, None, "fail", T0 + i, 10 + i) for i in range(4)] + [
        (8, None, "FAIL", T0, 20), (8, None, None, T0, 21), (8, None, "fail", T0, 22)]})
    assert logins.login_fail_pairs(spark, base).where("user_id = 7").count() == 3
    assert logins.login_fail_repeat(spark, base).count() == 2
    assert logins.login_fail_pairs(spark, base).where("user_id = 8").count() == 0


def test_burst_cancelled_by_success_and_span_is_fixed(spark, base):
    write_tables(base, {"login_events": [
        (1, None, "fail", T0, 1), (1, None, "success", T0 + 1, 2), (1, None, "fail", T0 + 2, 3),
        (2, None, "fail", T0, 4), (2, None, "fail", T0 + 2, 5), (2, None, "fail", T0 + 4, 6),
        (2, None, "fail", T0 + 5, 7)]})
    got = rows(logins.login_fail_burst(spark, base), "user_id", "first_fail_time", "last_fail_time", "warning_msg")
    # user 1: first burst cancelled, second has one failure; user 2: [0,2] then [4,6]
    assert got == [(2, T0, T0 + 2, "login fail in 2s for 2 times"), (2, T0 + 4, T0 + 5, "login fail in 2s for 2 times")]


def test_click_cap_local_day_and_warning(spark, base):
    midnight_utc8 = T0 + 16 * 3600  # 2025-11-04 00:00 at UTC+8
    clicks = [(1, 5, "p", "c", midnight_utc8 - 200 + i) for i in range(121)]
    clicks += [(1, 5, "p", "c", midnight_utc8 + 10)]  # next local day: passes
    clicks += [(None, 5, None, "", T0 + i) for i in range(3)]
    write_tables(base, {"ad_clicks": clicks})
    assert ads.click_cap(spark, base).count() == 100 + 1 + 3
    warn = ads.click_blacklist(spark, base).collect()
    assert len(warn) == 1 and warn[0]["warn_ts"] == midnight_utc8 - 200 + 100
    assert warn[0]["warning_msg"] == "click over 100times."


def test_device_cleaning_needs_recurrence(spark, base):
    write_tables(base, {"device_readings": [
        (1, "10", T0), (1, "15", T0 + 10), (2, "10", T0), (2, "15", T0 + 20),
        (3, "10", T0), (3, " 10", T0 + 1), (3, "10", T0 + 899), (3, "10", T0 + 899)]})
    got = rows(devices.device_clean_timeout(spark, base), "device_id", "start_ts", "result_state")
    assert got == sorted([
        (1, T0, f"timeout {(T0 + 900) * 1000}"), (2, T0, f"timeout {(T0 + 900) * 1000}"),
        (3, T0, "清除成功！"), (3, T0 + 899, "清除成功！"), (3, T0 + 899, f"timeout {(T0 + 1799) * 1000}")])


def test_sensor_jumps_and_running_extremes(spark, base):
    write_tables(base, {"sensor_readings": [
        ("s1", T0, 35.8, 1), ("s1", T0 + 1, 36.3, 2), ("s1", T0 + 2, 32.8, 3), ("s1", T0 + 3, 37.1, 4),
        ("s2", T0, 20.0, 5), ("s2", T0 + 9000, 30.0, 6), ("s2", T0 + 9001, None, 7), ("s2", T0 + 9000, 30.0, 8)]})
    alerts = rows(sensors.sensor_jump_alerts(spark, base), "id", "previous", "current", "seq")
    assert alerts == [("s2", 20.0, 30.0, 6)]  # exactly 10 alerts, across hours; a repeat differs by 0
    mins = rows(sensors.running_min(spark, base).where("id = 's1'"), "seq", "running_min")
    assert mins == [(1, 35.8), (2, 35.8), (3, 32.8), (4, 32.8)]
    best = rows(sensors.running_max_by(spark, base).where("id = 's2'"), "seq", "max_seq")
    assert best == [(5, 5), (6, 6), (8, 6)]  # equal temperature later in order does not win


def test_count_window_pairs(spark, base):
    msgs = [(i, "scores", 0, None, None, v) for i, v in enumerate(
        ["a,x,100", "b,x,81", "a,y,78", "b,y,59", "a,z,99", "b,z,97", "a,bad,7.5", "a,,", "only,two"])]
    write_tables(base, {"topic_records": msgs})
    got = rows(topics.count_window_avg(spark, base), "class", "pair_no", "avg")
    assert got == [("a", 1, 89.0), ("b", 1, 70.0)]


def test_tokens_keep_inner_empties(spark, base):
    msgs = [(1, "lines", 0, None, None, "a  b,"), (2, "lines", 0, None, None, ",x"), (3, "lines", 0, None, None, " ,, "),
            (4, "lines", 0, None, None, ""), (5, "lines", 0, None, None, "RIVER river")]
    write_tables(base, {"topic_records": msgs})
    got = rows(topics.flatmap_tokens(spark, base), "msg_offset", "pos", "token")
    assert got == [(1, 1, "a"), (1, 2, ""), (1, 3, "b"), (2, 1, ""), (2, 2, "x"), (5, 1, "RIVER"), (5, 2, "river")]
    assert rows(topics.word_count(spark, base), "word", "cnt") == [("", 2), ("RIVER", 1), ("a", 1), ("b", 1),
                                                                  ("river", 1), ("x", 1)]


def test_bitmap_collisions_undercount(spark, base):
    write_tables(base, {"user_behavior": [(u, 1, 1, "pv", T0) for u in range(1, 200)] + [(None, 1, 1, "pv", T0)]})
    exact = traffic.unique_visitors(spark, base).collect()[0]["uv"]
    small = traffic.unique_visitors_bitmap(spark, base, bits=4).collect()[0]["uv"]
    assert exact == 199 and small <= 16
    summary = traffic.hourly_traffic_summary(spark, base).collect()[0]
    assert (summary["pv"], summary["uv"]) == (200, 199) and summary["bitmap_uv"] <= 199


def test_empty_input(spark, base):
    write_tables(base, {"user_behavior": [], "login_events": []})
    assert traffic.hot_items(spark, base).count() == 0
    assert logins.login_fail_burst(spark, base).count() == 0


def test_successors_are_found_across_chunks(spark):
    """Made-up keys with gaps of many chunks between their rows."""
    import random

    from eventide.operators.scan import with_next

    rng = random.Random(5)
    rows = {(k, rng.randrange(-300, 300) * rng.choice([1, 1, 50])) for k in ("a", "b", None) for _ in range(120)}
    found = with_next(spark.createDataFrame(list(rows), "k string, seq long"), ["k"], "seq", "next", 8).collect()
    order = {k: sorted(s for key, s in rows if key == k) for k in ("a", "b", None)}
    assert {(r.k, r.seq, r.next) for r in found} == {(k, s, n) for k, own in order.items() for s, n in zip(own, [*own[1:], None], strict=True)}
