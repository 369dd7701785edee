"""Streaming forms of the ordered detectors: login failures, click caps,
order statuses, payment reconciliation and sensor jumps.

Each micro-batch appends its rows to a history log and recomputes the results
of the keys it touched from their history with the batch operator, writing
them under its batch id together with a marker row per touched key.  Readers
keep, per key, what the newest batch that touched the key wrote.  A late row
therefore corrects the results it changes, nothing is dropped, replays are
harmless, and the drained result equals the batch job's.

Histories are partitioned by time (hour or day) so that a batch reads only
the partitions its rows fall in where the rule has a bounded reach (the click
cap's local day); the rules with unbounded reach (previous reading, any later
pay) read the touched keys' whole history.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import floor_div
from eventide.operators.scan import with_previous
from eventide.plans import ads, logins, orders
from eventide.sinks.batch_log import COMPACT_EVERY, BatchLog, compact_groups, compact_latest, due
from eventide.sources.tables import SCHEMAS, stream_table
from eventide.streaming.runner import StreamJob, stream_home, stream_job

MARK = "_marker"


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


def _null_safe_semi(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    k = keys_df.select(*[F.col(c).alias(f"_k_{c}") for c in keys]).distinct()
    cond: Column | None = None
    for c in keys:
        e = df[c].eqNullSafe(k[f"_k_{c}"])
        cond = e if cond is None else cond & e
    return df.join(k, cond, "left_semi")


class KeyedRecompute:
    """History and per-key results of one streaming detector."""

    def __init__(self, home: str, history_schema: T.StructType, result_schema: T.StructType, keys: Sequence[str],
                 partition_by: Sequence[str] = ()):
        self.keys = list(keys)
        self.history = BatchLog(os.path.join(home, "history"), history_schema, partition_by)
        self.results = BatchLog(os.path.join(home, "results"),
                                T.StructType(result_schema.fields + [T.StructField(MARK, T.BooleanType())]))

    def write_results(self, spark: SparkSession, touched: DataFrame, results: DataFrame, bid: int) -> None:
        marks = touched.select(*self.keys).distinct()
        for f in self.results.schema.fields:
            if f.name not in self.keys:
                marks = marks.withColumn(f.name, F.lit(f.name == MARK).cast(f.dataType) if f.name == MARK
                                         else F.lit(None).cast(f.dataType))
        res = results.withColumn(MARK, F.lit(False)).select(*self.results.schema.fieldNames())
        self.results.write(res.unionByName(marks.select(*self.results.schema.fieldNames())), bid)
        if due(bid, COMPACT_EVERY):
            compact_groups(self.results, spark, bid, self.keys)

    def final(self, spark: SparkSession) -> DataFrame:
        return self.results.latest_group(spark, self.keys).where(~F.col(MARK)).drop(MARK)


def near_rows(history: DataFrame, batch: DataFrame, keys: Sequence[str], time_col: str, back: int,
              ahead: int, width: int) -> DataFrame:
    """History rows of the batch's keys lying within ``[t - back, t + ahead]``
    (rounded out to ``width``-second buckets) of some batch row time ``t``.

    The batch is reduced to its distinct (key, bucket) pairs first, so a busy
    key costs one row per bucket, and the history is matched with a semi join:
    no pairs of rows are formed.
    """
    lo, hi = -(-back // width), -(-ahead // width)
    buckets = batch.select(*keys, floor_div(time_col, width).alias("_b")).distinct()
    spread = buckets.select(*keys, F.explode(F.sequence(F.col("_b") - lo, F.col("_b") + hi)).alias("_b")).distinct()
    tagged = history.withColumn("_b", floor_div(time_col, width))
    return _null_safe_semi(tagged, spread, list(keys) + ["_b"]).drop("_b")


DAY = 86_400


def _days(batch: DataFrame, time_col: str, back: int, ahead: int) -> list[int]:
    """The event days a batch's neighbourhoods can touch (a short list per batch)."""
    lo = floor_div(F.col(time_col) - back, DAY)
    hi = floor_div(F.col(time_col) + ahead, DAY)
    spans = batch.select(F.explode(F.sequence(lo, hi)).alias("d")).distinct()
    return [r[0] for r in spans.collect()]


@stream_job
def login_fail_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None, within: int = 2) -> StreamJob:
    """Two-failures warnings over the login stream, evaluated in (ts, seq) order.

    A new row can only change the decision on itself and on rows up to
    ``within`` seconds after it, and each decision looks at most ``within``
    seconds back.  So a batch re-checks the rows within ``within`` after its own
    rows, reading only history within ``2 * within`` of them (history is
    partitioned by event day), and logs one decision per rechecked row, keyed by
    ``seq``; the newest decision of a row wins.
    """
    home = out_dir or stream_home(spark, "login_fail", base_dir)
    hist_schema = T.StructType(SCHEMAS["login_events"].fields + [T.StructField("day", T.LongType())])
    history = BatchLog(os.path.join(home, "history"), hist_schema, partition_by=["day"])
    decisions = BatchLog(os.path.join(home, "decisions"), _schema(
        ("seq", T.LongType()), ("user_id", T.LongType()), ("first_fail_time", T.LongType()),
        ("last_fail_time", T.LongType()), ("warning_msg", T.StringType()), ("warn", T.BooleanType())))
    src = stream_table(spark, base_dir, "login_events", max_files_per_trigger).where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull())

    def batch(df: DataFrame, bid: int) -> None:
        history.write(df.withColumn("day", floor_div("ts", DAY)), bid)
        fresh = history.read(spark).where(F.col("batch_id") == bid).drop("batch_id", "day")
        days = _days(fresh, "ts", 2 * within, 2 * within)
        past = history.read(spark).where(F.col("day").isin(days) & (F.col("batch_id") <= bid)).drop(
            "batch_id", "day")
        context = near_rows(past, fresh, ["user_id"], "ts", 2 * within, 2 * within, within)
        rechecked = near_rows(context, fresh, ["user_id"], "ts", 0, within, within)
        warnings = logins.fail_pairs_from(context, within)
        out = rechecked.select("seq", "user_id").join(warnings.drop("user_id"), "seq", "left").withColumn(
            "warn", F.col("warning_msg").isNotNull())
        decisions.write(out, bid)
        if due(bid, COMPACT_EVERY):
            history.merge(spark, bid)
            compact_latest(decisions, spark, bid, ["seq"])

    def results() -> DataFrame:
        final = decisions.latest(spark, ["seq"]).where(F.col("warn"))
        return final.select("user_id", "first_fail_time", "last_fail_time", "warning_msg", "seq")

    return StreamJob(src, batch, os.path.join(home, "checkpoint"), results)


@stream_job
def sensor_jump_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None, threshold: float = 10.0) -> StreamJob:
    """Temperature jumps of ``threshold`` or more between consecutive readings,
    as a restartable stream (restart point in the checkpoint; failed runs retried
    three times, ten seconds apart).

    A new reading changes the decision on itself and on the sensor's next
    reading.  A batch therefore reads the history of its sensors in the event
    hours it touches (history is partitioned by event day), plus, from a per-(sensor, hour) summary of first and last
    readings, the last reading before and the first reading after each touched
    hour; it re-checks its readings and their successors and logs one decision
    per rechecked reading (keyed by ``seq``; the newest wins).
    """
    home = out_dir or stream_home(spark, "sensor_jumps", base_dir)
    reading = "struct<ts:bigint,seq:bigint,temperature:double>"
    hist_schema = T.StructType(SCHEMAS["sensor_readings"].fields + [T.StructField("day", T.LongType())])
    history = BatchLog(os.path.join(home, "history"), hist_schema, partition_by=["day"])
    edges = BatchLog(os.path.join(home, "hour_edges"), _schema(
        ("id", T.StringType()), ("hour", T.LongType()), ("first", T._parse_datatype_string(reading)),
        ("last", T._parse_datatype_string(reading))))
    decisions = BatchLog(os.path.join(home, "decisions"), _schema(
        ("seq", T.LongType()), ("id", T.StringType()), ("previous", T.DoubleType()), ("current", T.DoubleType()),
        ("alert", T.BooleanType())))
    src = stream_table(spark, base_dir, "sensor_readings", max_files_per_trigger).where(
        F.col("id").isNotNull() & F.col("ts").isNotNull() & F.col("temperature").isNotNull())
    rec = F.struct("ts", "seq", "temperature")

    def batch(df: DataFrame, bid: int) -> None:
        history.write(df.withColumn("day", floor_div("ts", DAY)), bid)
        fresh = history.read(spark).where(F.col("batch_id") == bid).drop("batch_id").withColumn(
            "hour", floor_div("ts", 3600))
        edges.write(fresh.groupBy("id", "hour").agg(F.min(rec).alias("first"), F.max(rec).alias("last")), bid)
        touched = fresh.select("id", "hour").distinct()
        days = [r[0] for r in fresh.select("day").distinct().collect()]  # event days of one batch
        past = history.read(spark).where(F.col("day").isin(days) & (F.col("batch_id") <= bid)).withColumn(
            "hour", floor_div("ts", 3600))
        core = _null_safe_semi(past, touched, ["id", "hour"]).select("id", "ts", "seq", "temperature")
        merged = _null_safe_semi(edges.read(spark).where(F.col("batch_id") <= bid), touched.select("id"), ["id"]) \
            .groupBy("id", "hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        by_hour = Window.partitionBy("id").orderBy("hour")
        around = merged.select("id", "hour", F.lag("last").over(by_hour).alias("before"),
                               F.lead("first").over(by_hour).alias("after"))
        around = _null_safe_semi(around, touched, ["id", "hour"])
        outer = around.select("id", F.explode(F.array("before", "after")).alias("r")).where(F.col("r").isNotNull())
        context = core.unionByName(outer.select("id", "r.ts", "r.seq", "r.temperature")).dropDuplicates(["seq"])
        fresh_seqs = fresh.select(F.col("seq").alias("_s"), F.lit(True).alias("_new"))
        ctx = context.join(fresh_seqs, context["seq"] == fresh_seqs["_s"], "left").drop("_s")
        ctx = with_previous(ctx, ["id"], "ts", "seq", ["temperature", "_new"], "_before", 3600)
        ctx = ctx.withColumn("_prev", F.col("_before.temperature")).withColumn(
            "_after_new", F.coalesce(F.col("_before._new"), F.lit(False)))
        rechecked = ctx.where(F.coalesce(F.col("_new"), F.lit(False)) | F.col("_after_new"))
        decisions.write(rechecked.select(
            "seq", "id", F.col("_prev").alias("previous"), F.col("temperature").alias("current"),
            F.coalesce(F.abs(F.col("temperature") - F.col("_prev")) >= threshold, F.lit(False)).alias("alert")), bid)
        if due(bid, COMPACT_EVERY):
            history.merge(spark, bid)
            edges.merge(spark, bid)
            compact_latest(decisions, spark, bid, ["seq"])

    def results() -> DataFrame:
        return decisions.latest(spark, ["seq"]).where(F.col("alert")).select("id", "previous", "current", "seq")

    return StreamJob(src, batch, os.path.join(home, "checkpoint"), results)


CLICK_GROUP = ["user_id", "ad_id", "day"]


@stream_job
def click_cap_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     max_files_per_trigger: int | None = None, cap: int = ads.CAP) -> StreamJob:
    """The click cap over the click stream, counters restarting at each local
    midnight of event time.

    Per (user, ad, day) only the first ``cap + 1`` clicks can ever matter (a late
    click only pushes later ones out), so each batch keeps exactly those rows
    for the groups it touched: the group's kept rows plus the batch's clicks,
    re-ranked.  Warnings go to their own log.
    """
    home = out_dir or stream_home(spark, "click_cap", base_dir)
    kept_schema = _schema(*[(c, SCHEMAS["ad_clicks"][c].dataType) for c in ads.CLICK_COLS],
                          ("day", T.DateType()), ("click_no", T.IntegerType()))
    kept = KeyedRecompute(home, kept_schema, kept_schema, CLICK_GROUP, partition_by=["day"])
    warnings = _warning_log(home)
    src = stream_table(spark, base_dir, "ad_clicks", max_files_per_trigger).where(F.col("ts").isNotNull())

    def batch(df: DataFrame, bid: int) -> None:
        fresh = ads.ranked_clicks(df, cap).drop("click_no")
        days = [r[0] for r in fresh.select("day").distinct().collect()]  # the calendar days of one batch
        before = kept.results.read(spark, before=bid).where(F.col("day").isin(days))
        newest = F.max("batch_id").over(Window.partitionBy(*CLICK_GROUP))
        prior = _null_safe_semi(before, fresh, CLICK_GROUP).withColumn("_n", newest).where(
            (F.col("batch_id") == F.col("_n")) & ~F.col(MARK)).select(*ads.CLICK_COLS, "day", "click_no")
        ranked = ads.first_n_per_group(fresh.unionByName(prior.drop("click_no")), CLICK_GROUP, [
            F.col("ts").asc(), F.col("province").asc_nulls_first(), F.col("city").asc_nulls_first()], cap,
            rank_col="click_no")
        kept.write_results(spark, fresh, ranked, bid)
        now, earlier = (rows.where(F.col("click_no") == cap + 1).select(
            "user_id", "ad_id", "day", F.col("ts").alias("warn_ts"), F.lit(ads.WARNING.format(cap=cap)).alias("warning_msg"))
            for rows in (kept.results.batch(spark, bid), prior))
        warnings.write(now.exceptAll(earlier).withColumn("is_add", F.lit(True)).unionByName(
            earlier.exceptAll(now).withColumn("is_add", F.lit(False))), bid)
        if due(bid, COMPACT_EVERY):
            warnings.merge(spark, bid)

    def results() -> DataFrame:
        return kept.final(spark).where(F.col("click_no") <= cap).select(*ads.CLICK_COLS)

    return StreamJob(src, batch, os.path.join(home, "checkpoint"), results, keep_batch=True)


def _warning_log(home: str) -> BatchLog:
    return BatchLog(os.path.join(home, "warnings"), _schema(
        ("user_id", T.LongType()), ("ad_id", T.LongType()), ("day", T.DateType()), ("warn_ts", T.LongType()),
        ("warning_msg", T.StringType()), ("is_add", T.BooleanType())))


def click_cap_stream_warnings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The blacklist warnings that ``click_cap_stream`` wrote under ``out_dir``, one for each group over the cap.

    The log has a warning once; if a late click changes it, the log takes it back and adds the new one.
    """
    log = _warning_log(out_dir).read(spark).drop("batch_id")
    return log.where("is_add").drop("is_add").exceptAll(log.where("not is_add").drop("is_add"))


@stream_job
def order_status_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None, deadline: int = orders.DEADLINE) -> StreamJob:
    """Order statuses over the order stream.

    Spark's streaming aggregation keeps every order's earliest create and pay
    (checkpointed state) and hands each batch only the orders it changed.
    Their statuses are logged as of the batch; a created, unpaid order whose
    deadline is still ahead is logged as pending, partitioned by deadline day.
    When the event clock (the largest time seen) passes deadlines, the batch
    reads just those days of the pending log and reports ``timeout`` as of the
    batch that left the order pending, so any later change of the order wins.
    The end of input passes every deadline.
    """
    home = out_dir or stream_home(spark, "order_status", base_dir)
    clock = BatchLog(os.path.join(home, "clock"), _schema(("t", T.LongType())))
    pending = BatchLog(os.path.join(home, "pending"), _schema(
        ("order_id", T.LongType()), ("c", T.LongType()), ("deadline_day", T.LongType())), partition_by=["deadline_day"])
    status = BatchLog(os.path.join(home, "status"), _schema(
        ("order_id", T.LongType()), ("result_state", T.StringType()), ("as_of", T.LongType())))
    src = stream_table(spark, base_dir, "order_events", max_files_per_trigger).where(
        F.col("order_id").isNotNull() & F.col("ts").isNotNull())
    firsts = src.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("ts"))).alias("c"),
        F.min(F.when(F.col("event_type") == "pay", F.col("ts"))).alias("p"),
        F.max("ts").alias("seen"))

    def batch(changed: DataFrame, bid: int) -> None:
        clock.write(changed.agg(F.max("seen").alias("t")), bid)
        ticks = clock.read(spark).where(F.col("batch_id") <= bid)
        before = ticks.where(F.col("batch_id") < bid).agg(F.max("t")).first()[0]
        now = ticks.agg(F.max("t")).first()[0]
        if now is None:
            return
        s = orders.order_status_from_firsts(changed, deadline)
        waiting = (F.col("result_state") == orders.TIMEOUT) & (F.col("c") + deadline > F.lit(now))
        pending.write(s.where(waiting).select("order_id", "c", floor_div(F.col("c") + deadline, DAY).alias(
            "deadline_day")), bid)
        fresh = s.where(~waiting).select("order_id", "result_state", F.lit(bid).cast("long").alias("as_of"))
        passed = spark.createDataFrame([], status.schema)
        if before is not None and now > before:
            passed = pending.read(spark).where(
                F.col("deadline_day").between(before // DAY, now // DAY) & (F.col("batch_id") < bid)
                & (F.col("c") + deadline > F.lit(before)) & (F.col("c") + deadline <= F.lit(now))
            ).select("order_id", F.lit(orders.TIMEOUT).alias("result_state"), F.col("batch_id").alias("as_of"))
        status.write(fresh.unionByName(passed), bid)
        if due(bid, COMPACT_EVERY):
            for log in (clock, pending):
                log.merge(spark, bid)
            compact_latest(status, spark, bid, ["order_id"], ["as_of"])

    def results() -> DataFrame:
        # end of input: every order still pending (no status as of its pending batch or later) times out
        latest = status.latest(spark, ["order_id"], order=["as_of"]).select("order_id", "result_state", "as_of")
        waits = pending.read(spark).groupBy("order_id").agg(F.max("batch_id").alias("_pb"))
        return waits.join(latest, "order_id", "full_outer").select(
            "order_id", F.when(F.col("as_of").isNull() | (F.col("_pb") > F.col("as_of")), F.lit(orders.TIMEOUT))
            .otherwise(F.col("result_state")).alias("result_state"))

    return StreamJob(firsts, batch, os.path.join(home, "checkpoint"), results, "update", keep_batch=True)


@stream_job
def payment_reconcile_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None, before: int = 3,
                             after: int = 5) -> StreamJob:
    """Reconciliation over payments and receipts read as two streams (merged
    into one tagged stream).

    A new row can only change rows of its transaction lying within
    ``before + after`` seconds of it.  Each batch reads the history (partitioned
    by event day) within twice that reach of its rows, groups identical rows
    with their multiplicity, and rewrites the results of the affected payment
    and receipt identities: a payment's matched pairs or its unmatched row, a
    receipt's unmatched row.  A receipt arriving after its payment was reported
    unmatched thus replaces that report with the matched pair.
    """
    reach = before + after
    home = out_dir or stream_home(spark, "payment_reconcile", base_dir)
    hist_schema = _schema(("side", T.StringType()), ("order_id", T.LongType()), ("tx_id", T.StringType()),
                          ("ts", T.LongType()), ("pay_channel", T.StringType()), ("day", T.LongType()))
    history = BatchLog(os.path.join(home, "history"), hist_schema, partition_by=["day"])
    ident = ["side", "tx_id", "ts", "order_id", "pay_channel"]
    res_schema = _schema(("side", T.StringType()), ("tx_id", T.StringType()), ("ts", T.LongType()),
                         ("order_id", T.LongType()), ("pay_channel", T.StringType()), ("status", T.StringType()),
                         ("pay_ts", T.LongType()), ("receipt_ts", T.LongType()),
                         ("pair_channel", T.StringType()), ("pair_order", T.LongType()))
    job = KeyedRecompute(home, hist_schema, res_schema, ident)
    pays = stream_table(spark, base_dir, "order_events", max_files_per_trigger).where(
        (F.col("event_type") == "pay") & F.col("ts").isNotNull() & F.col("tx_id").isNotNull() & (F.col("tx_id") != "")
    ).select(F.lit("pay").alias("side"), "order_id", "tx_id", "ts", F.lit(None).cast("string").alias("pay_channel"))
    recs = stream_table(spark, base_dir, "receipts", max_files_per_trigger).where(F.col("ts").isNotNull()).select(
        F.lit("receipt").alias("side"), F.lit(None).cast("long").alias("order_id"), "tx_id", "ts", "pay_channel")

    def batch(df: DataFrame, bid: int) -> None:
        history.write(df.withColumn("day", floor_div("ts", DAY)), bid)
        fresh = history.read(spark).where(F.col("batch_id") == bid).drop("batch_id", "day")
        days = _days(fresh, "ts", 2 * reach, 2 * reach)
        past = history.read(spark).where(F.col("day").isin(days) & (F.col("batch_id") <= bid)).drop("batch_id", "day")
        context = near_rows(past, fresh, ["tx_id"], "ts", 2 * reach, 2 * reach, reach)
        affected = near_rows(context, fresh, ["tx_id"], "ts", reach, reach, reach).select(*ident).distinct()
        p = context.where(F.col("side") == "pay").groupBy("order_id", "tx_id", "ts").agg(F.count(F.lit(1)).alias("m"))
        r = context.where(F.col("side") == "receipt").groupBy("tx_id", "ts", "pay_channel").agg(
            F.count(F.lit(1)).alias("k"))
        pr = p.alias("p").join(r.alias("r"), (F.col("p.tx_id") == F.col("r.tx_id")) & F.col("r.ts").between(
            F.col("p.ts") - before, F.col("p.ts") + after), "full_outer")
        pay_side = pr.where(F.col("p.ts").isNotNull()).select(
            F.lit("pay").alias("side"), F.col("p.tx_id").alias("tx_id"), F.col("p.ts").alias("ts"),
            F.col("p.order_id").alias("order_id"), F.lit(None).cast("string").alias("pay_channel"),
            F.when(F.col("r.ts").isNotNull(), "matched-pays").otherwise("unmatched-pays").alias("status"),
            F.col("p.ts").alias("pay_ts"), F.col("r.ts").alias("receipt_ts"), F.col("r.pay_channel").alias("pair_channel"),
            F.col("p.order_id").alias("pair_order"),
            (F.col("m") * F.coalesce(F.col("k"), F.lit(1))).alias("_copies"))
        rec_side = pr.where(F.col("p.ts").isNull()).select(
            F.lit("receipt").alias("side"), F.col("r.tx_id").alias("tx_id"), F.col("r.ts").alias("ts"),
            F.lit(None).cast("long").alias("order_id"), F.col("r.pay_channel").alias("pay_channel"),
            F.lit("unmatched-receipts").alias("status"), F.lit(None).cast("long").alias("pay_ts"),
            F.col("r.ts").alias("receipt_ts"), F.col("r.pay_channel").alias("pair_channel"),
            F.lit(None).cast("long").alias("pair_order"), F.col("k").alias("_copies"))
        rows = _null_safe_semi(pay_side.unionByName(rec_side), affected, ident)
        rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copy", "_copies")
        job.write_results(spark, affected, rows, bid)
        if due(bid, COMPACT_EVERY):
            history.merge(spark, bid)

    def results() -> DataFrame:
        return job.final(spark).select("status", F.col("pair_order").alias("order_id"), "tx_id", "pay_ts", "receipt_ts",
                                       F.col("pair_channel").alias("pay_channel"))

    return StreamJob(pays.unionByName(recs), batch, os.path.join(home, "checkpoint"), results)
