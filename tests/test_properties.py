"""Detectors against short plain-Python models on generated event sequences."""

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.plans import logins
from tests.tables import write_tables

T0 = 1_762_128_000

events = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 12), st.sampled_from(["fail", "success", "FAIL", None])),
    min_size=0, max_size=25)


def model_pairs(rows):
    out = set()
    by_user = {}
    for seq, (u, dt, s) in enumerate(rows):
        by_user.setdefault(u, []).append((T0 + dt, seq, s == "fail"))
    for u, evs in by_user.items():
        evs.sort()
        for (t1, _, f1), (t2, s2, f2) in zip(evs, evs[1:]):
            if f1 and f2 and t2 - t1 <= 2:
                out.add((u, t1, t2, s2))
    return out


def model_bursts(rows):
    out = set()
    by_user = {}
    for seq, (u, dt, s) in enumerate(rows):
        by_user.setdefault(u, []).append((T0 + dt, seq, s == "fail"))
    for u, evs in by_user.items():
        evs.sort()
        burst = None
        for t, _, f in evs:
            if burst and t > burst[0] + 2:
                if burst[1] >= 2:
                    out.add((u, burst[0], burst[2]))
                burst = None
            if f:
                burst = [t, 1, t] if burst is None else [burst[0], burst[1] + 1, t]
            elif burst:
                burst = None
        if burst and burst[1] >= 2:
            out.add((u, burst[0], burst[2]))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events)
def test_login_detectors_match_models(spark, rows):
    base = tempfile.mkdtemp()
    write_tables(base, {"login_events": [(u, None, s, T0 + dt, seq) for seq, (u, dt, s) in enumerate(rows)]})
    pairs = {(r["user_id"], r["first_fail_time"], r["last_fail_time"], r["seq"])
             for r in logins.login_fail_pairs(spark, base).collect()}
    assert pairs == model_pairs(rows)
    bursts = {(r["user_id"], r["first_fail_time"], r["last_fail_time"])
              for r in logins.login_fail_burst(spark, base).collect()}
    assert bursts == model_bursts(rows)


orders_st = st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["create", "pay", "modify"]),
                               st.integers(0, 2000)), max_size=20)


crossing_events = st.lists(
    st.tuples(st.integers(1, 2), st.integers(0, 60), st.sampled_from(["fail", "fail", "fail", "success"])),
    min_size=0, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(crossing_events)
def test_bursts_across_fold_chunks_match_model(spark, rows):
    from eventide.operators.detectors import failure_bursts

    df = spark.createDataFrame([(u, T0 + dt, seq, s == "fail") for seq, (u, dt, s) in enumerate(rows)],
                               "user_id long, ts long, seq long, fail boolean")
    got = failure_bursts(df, ["user_id"], "ts", "seq", df["fail"], span=2, min_fails=2, fold_seconds=5)
    got = {(r["user_id"], r["first_fail_time"] if "first_fail_time" in r else r["first_ts"], r["last_ts"])
           for r in got.collect()}
    assert got == model_bursts(rows)


def test_long_failure_stretch(spark):
    from eventide.operators.detectors import failure_bursts

    # one failure per second for 200 s, a success at 101 s, then more failures
    rows = [(1, T0 + t, t, t != 101) for t in range(200)]
    df = spark.createDataFrame(rows, "user_id long, ts long, seq long, fail boolean")
    got = sorted((r["first_ts"], r["last_ts"], r["fails"]) for r in
                 failure_bursts(df, ["user_id"], "ts", "seq", df["fail"], fold_seconds=7).collect())
    # bursts of three from 0 s; the one at 99 s is cancelled by the success; bursts of three from 102 s,
    # and a last burst of two that the end of input closes
    want = sorted([(T0 + t, T0 + t + 2, 3) for t in range(0, 99, 3)] + [(T0 + t, T0 + t + 2, 3)
                  for t in range(102, 198, 3)] + [(T0 + 198, T0 + 199, 2)])
    assert got == want
