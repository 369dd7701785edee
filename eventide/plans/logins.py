"""Login-failure detection over the login log.

Rows need a user and a time; each user's rows are evaluated in ``(ts, seq)``
order.  A failure is a row whose state is exactly ``'fail'``; anything else,
including other spellings and nulls, is a non-failure that breaks a chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.detectors import consecutive_matches, failure_bursts
from eventide.sources.tables import read_table


def logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "login_events").where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())


def is_failure(state: str = "login_state") -> Column:
    return F.coalesce(F.col(state) == "fail", F.lit(False))


def fail_pairs_from(events: DataFrame, within: int = 2) -> DataFrame:
    """Each failure directly preceded by a failure at most ``within`` seconds earlier."""
    fail = is_failure()
    m = consecutive_matches(events, ["user_id"], "ts", "seq", [fail, fail], within, inclusive=True)
    return m.select(
        "user_id", F.col("step0.ts").alias("first_fail_time"), F.col("step1.ts").alias("last_fail_time"),
        F.lit(f"login fail 2 times in {within}s").alias("warning_msg"), F.col("step1.seq").alias("seq"),
    )


def login_fail_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two failures in a row within two seconds; pairs overlap."""
    return fail_pairs_from(logins(spark, base_dir))


def login_fail_by_ip(spark: SparkSession, base_dir: str, within: int = 2) -> DataFrame:
    """Two failures in a row from one address within two seconds, for attacks that try one user after another."""
    rows, fail = read_table(spark, base_dir, "gateway_logins").where("ip is not null and ts is not null"), is_failure()
    m = consecutive_matches(rows, ["ip"], "ts", "seq", [fail, fail], within, inclusive=True, payload=["user_id"])
    return m.select(
        "ip", F.col("step1.user_id").alias("user_id"), F.col("step0.ts").alias("first_fail_time"), F.col("step1.ts").alias("last_fail_time"),
        F.lit(f"login fail 2 times in {within}s").alias("warning_msg"), F.col("step1.seq").alias("seq"))


def login_fail_burst(spark: SparkSession, base_dir: str, span: int = 2, min_fails: int = 2) -> DataFrame:
    """One warning per closed burst of at least ``min_fails`` failures (see ``failure_bursts``)."""
    b = failure_bursts(logins(spark, base_dir), ["user_id"], "ts", "seq", is_failure(), span, min_fails)
    return b.select(
        "user_id", F.col("first_ts").alias("first_fail_time"), F.col("last_ts").alias("last_fail_time"),
        F.concat(F.lit(f"login fail in {span}s for "), F.col("fails").cast("string"), F.lit(" times")).alias("warning_msg"),
    )


def login_fail_repeat(spark: SparkSession, base_dir: str, times: int = 3, within: int = 5) -> DataFrame:
    """``times`` consecutive failures spanning less than ``within`` seconds; matches overlap."""
    return fail_repeats_from(logins(spark, base_dir), times, within)


def fail_repeats_from(events: DataFrame, times: int = 3, within: int = 5) -> DataFrame:
    fail = is_failure()
    m = consecutive_matches(events, ["user_id"], "ts", "seq", [fail] * times, within)
    return m.select(
        "user_id", F.col("step0.ts").alias("first_fail_time"), F.col(f"step{times - 1}.ts").alias("last_fail_time"),
        F.lit(f"login fail {times} times").alias("warning_msg"), F.col("step0.seq").alias("first_seq"),
    )


def login_fail_sequence(spark: SparkSession, base_dir: str, steps: list[Column] | None = None,
                        within: int = 3) -> DataFrame:
    """Consecutive rows meeting one condition per step (default: fail, fail, fail) within ``within`` s."""
    steps = steps or [is_failure(), is_failure(), is_failure()]
    m = consecutive_matches(logins(spark, base_dir), ["user_id"], "ts", "seq", steps, within)
    return m.select(
        "user_id", F.col("step0.ts").alias("first_fail_time"), F.col(f"step{len(steps) - 1}.ts").alias("last_fail_time"),
        F.col("step0.seq").alias("first_seq"),
    )


_E = """(SELECT user_id, ts, seq, coalesce(login_state = 'fail', false) AS f FROM login_events
         WHERE user_id IS NOT NULL AND ts IS NOT NULL)"""

LOGIN_FAIL_PAIRS_SQL = f"""
SELECT user_id, pts AS first_fail_time, ts AS last_fail_time, 'login fail 2 times in 2s' AS warning_msg, seq FROM (
  SELECT *, lag(f) OVER w AS pf, lag(ts) OVER w AS pts FROM {_E} e WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
) WHERE f AND pf AND ts - pts <= 2
"""

LOGIN_FAIL_BY_IP_SQL = """
WITH e AS (SELECT *, coalesce(login_state = 'fail', false) AS f FROM gateway_logins WHERE ip IS NOT NULL AND ts IS NOT NULL)
SELECT ip, user_id, pts AS first_fail_time, ts AS last_fail_time, 'login fail 2 times in 2s' AS warning_msg, seq FROM (
  SELECT *, lag(f) OVER w AS pf, lag(ts) OVER w AS pts FROM e WINDOW w AS (PARTITION BY ip ORDER BY ts, seq)
) WHERE f AND pf AND ts - pts <= 2
"""

_TRIPLES = f"""
SELECT *, lead(f, 1) OVER w AS f1, lead(f, 2) OVER w AS f2, lead(ts, 2) OVER w AS ts2
FROM {_E} e WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
"""

LOGIN_FAIL_REPEAT_SQL = f"""
SELECT user_id, ts AS first_fail_time, ts2 AS last_fail_time, 'login fail 3 times' AS warning_msg, seq AS first_seq
FROM ({_TRIPLES}) WHERE f AND f1 AND f2 AND ts2 - ts < 5
"""

LOGIN_FAIL_SEQUENCE_SQL = f"""
SELECT user_id, ts AS first_fail_time, ts2 AS last_fail_time, seq AS first_seq
FROM ({_TRIPLES}) WHERE f AND f1 AND f2 AND ts2 - ts < 3
"""
