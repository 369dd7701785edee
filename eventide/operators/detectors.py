"""Per-key detectors over ordered event sequences.

* ``consecutive_matches``: n directly consecutive rows of a key, each meeting
  its own condition, spanning less than (or at most) a time bound;
* ``failure_bursts``: bursts anchored at a failure, closed after a fixed span
  and cancelled by any other event inside it;
* ``value_jumps``: consecutive readings that differ by at least a threshold;
* ``first_n_per_group``: rank rows within groups to pass the first n and flag
  the (n+1)-th.

Bounded-span patterns run on ``(key, time chunk)`` partitions with halo copies
(``scan.with_halo``); unbounded look-backs carry chunk summaries
(``scan.carry``), so no key is ever gathered into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_div
from eventide.operators.scan import CHUNK, OWN, carry, with_halo, with_previous

DEFAULT_CHUNK_SECONDS = 3600


def consecutive_matches(df: DataFrame, keys: Sequence[str], time_col: str, tiebreak: str,
                        steps: Sequence[Column], within: int, inclusive: bool = False,
                        payload: Sequence[str] = (), chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Matches of ``len(steps)`` directly consecutive rows of a key.

    Rows are ordered by ``(time_col, tiebreak)``; step ``i`` must hold on the
    ``i``-th row of the match and ``last time - first time`` must be below
    ``within`` (or at most, when ``inclusive``).  Matches overlap.  Returns
    ``keys`` and a struct column ``step{i}`` per step with ``time_col``,
    ``tiebreak`` and ``payload``.
    """
    n = len(steps)
    cols = [time_col, tiebreak, *payload]
    base = df.select(*keys, *cols, *[s.alias(f"_p{i}") for i, s in enumerate(steps)])
    halo = with_halo(base, time_col, max(chunk_seconds, within), lookahead=within)
    w = Window.partitionBy(*keys, CHUNK).orderBy(time_col, tiebreak)
    rec = F.struct(*[F.col(c) for c in cols], *[F.col(f"_p{i}") for i in range(n)])
    out = halo.select(
        *keys, OWN, rec.alias("step0"), *[F.lead(rec, i).over(w).alias(f"step{i}") for i in range(1, n)]
    ).where(F.col(OWN))
    cond = F.col("step0._p0")
    for i in range(1, n):
        cond = cond & F.col(f"step{i}").isNotNull() & F.col(f"step{i}._p{i}")
    span = F.col(f"step{n - 1}.{time_col}") - F.col(f"step0.{time_col}")
    cond = cond & ((span <= within) if inclusive else (span < within))
    keep = [F.struct(*[F.col(f"step{i}.{c}").alias(c) for c in cols]).alias(f"step{i}") for i in range(n)]
    return out.where(cond).select(*keys, *keep)


_BURST = "struct<first_ts: bigint, last_ts: bigint, fails: int>"


def _chunk_fold(span: int, min_fails: int) -> str:
    """SQL lambda body folding one chunk's sorted events ``ev`` from entry state ``a``.

    ``a`` is null (no burst open) or the anchor of a burst opened before the
    chunk.  The result holds the bursts that open and close inside the chunk
    (``out``), what became of the entry burst (``ef``: closed, cancelled or
    open; ``ea`` failures it gained; ``el`` its last failure) and the burst
    left open at the chunk's end (``xa``, ``xf``, ``xl``).
    """
    burst = "named_struct('first_ts', b.anchor, 'last_ts', b.last, 'fails', b.fails)"
    reset = ("named_struct('anchor', cast(null as bigint), 'fails', 0, 'last', cast(null as bigint), "
             "'entry', false, 'out', {out}, 'ef', {ef}, 'ea', {ea}, 'el', {el})")
    keep_entry = "if(b.entry, '{fate}', b.ef)", "if(b.entry, b.fails, b.ea)", "if(b.entry, b.last, b.el)"
    expire = reset.format(
        out=f"if(b.entry or b.fails < {min_fails}, b.out, array_append(b.out, {burst}))",
        ef=keep_entry[0].format(fate="closed"), ea=keep_entry[1], el=keep_entry[2])
    step1 = f"if(b.anchor is not null and e.ts > b.anchor + {span}, {expire}, b)"
    opened = ("named_struct('anchor', e.ts, 'fails', 1, 'last', e.ts, 'entry', false, 'out', c.out, "
              "'ef', c.ef, 'ea', c.ea, 'el', c.el)")
    joined = ("named_struct('anchor', c.anchor, 'fails', c.fails + 1, 'last', e.ts, 'entry', c.entry, "
              "'out', c.out, 'ef', c.ef, 'ea', c.ea, 'el', c.el)")
    cancel = reset.format(out="c.out", ef=keep_entry[0].format(fate="cancelled").replace("b.", "c."),
                          ea=keep_entry[1].replace("b.", "c."), el=keep_entry[2].replace("b.", "c."))
    step2 = f"if(e.fail, if(c.anchor is null, {opened}, {joined}), if(c.anchor is not null, {cancel}, c))"
    init = (f"named_struct('anchor', a, 'fails', 0, 'last', cast(null as bigint), 'entry', a is not null, "
            f"'out', cast(array() as array<{_BURST}>), 'ef', cast(null as string), 'ea', 0, "
            f"'el', cast(null as bigint))")
    finish = ("named_struct('out', z.out, 'ef', if(z.entry, 'open', z.ef), 'ea', if(z.entry, z.fails, z.ea), "
              "'el', if(z.entry, z.last, z.el), 'xa', if(z.entry, cast(null as bigint), z.anchor), "
              "'xf', if(z.entry, 0, z.fails), 'xl', if(z.entry, cast(null as bigint), z.last))")
    return (f"aggregate(ev, {init}, (b, e) -> element_at(transform(array({step1}), c -> {step2}), 1), "
            f"z -> {finish})")


def _stitch(span: int, width: int, min_fails: int) -> str:
    """SQL expression walking a run's chunk summaries ``chunks`` in order: picks
    each chunk's fold for the burst actually open at its start and emits the
    bursts that cross chunk edges.  Returns ``picks`` (chunk, variant) and
    ``emits``."""
    burst = "named_struct('first_ts', {a}, 'last_ts', {l}, 'fails', {n})"
    emit_if = "if({n} >= " + str(min_fails) + ", array_append({arr}, " + burst + "), {arr})"
    init = (f"named_struct('ca', cast(null as bigint), 'ct', 0, 'cl', cast(null as bigint), "
            f"'picks', cast(array() as array<struct<ck: bigint, vi: int>>), 'emits', cast(array() as array<{_BURST}>))")
    # carried burst whose span ended before this chunk: the chunk's first row closes it
    stale = f"s.ca is not null and s.ca < k.ck * {width} - {span}"
    live = f"s.ca is not null and s.ca >= k.ck * {width} - {span}"
    vi = f"if({live}, cast(s.ca - (k.ck * {width} - {span}) + 1 as int), 0)"
    emits0 = f"if({stale}, {emit_if.format(n='s.ct', arr='s.emits', a='s.ca', l='s.cl')}, s.emits)"
    body = (
        "element_at(transform(array(element_at(k.variants, " + vi + " + 1)), v -> "
        "named_struct("
        f"'ca', if({live} and v.ef = 'open', s.ca, v.xa), "
        f"'ct', if({live} and v.ef = 'open', s.ct + v.ea, v.xf), "
        f"'cl', if({live} and v.ef = 'open', coalesce(v.el, s.cl), v.xl), "
        f"'picks', array_append(s.picks, named_struct('ck', k.ck, 'vi', {vi})), "
        f"'emits', if({live} and v.ef = 'closed', "
        + emit_if.format(n="s.ct + v.ea", arr=emits0, a="s.ca", l="coalesce(v.el, s.cl)")
        + f", {emits0}))), 1)"
    )
    finish = f"named_struct('picks', z.picks, 'emits', if(z.ca is not null, {emit_if.format(n='z.ct', arr='z.emits', a='z.ca', l='z.cl')}, z.emits))"
    return f"aggregate(chunks, {init}, (s, k) -> {body}, z -> {finish})"


def failure_bursts(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, is_fail: Column,
                   span: int = 2, min_fails: int = 2, chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
                   fold_seconds: int = 60) -> DataFrame:
    """Closed bursts with at least ``min_fails`` failures.

    A failure while no burst is open anchors one over ``[anchor, anchor + span]``;
    failures inside join it, any other row inside cancels it, and the first row
    after the span closes it.  No burst is open after a gap longer than
    ``span`` or after a non-failure row, so each key's rows are split into runs
    at those points.  A run is then cut into ``fold_seconds`` chunks; each chunk
    is folded once for every state it can be entered in (no burst, or a burst
    anchored in the last ``span`` seconds before it), and the chunks' small
    summaries are stitched in order.  No step gathers more than one chunk of
    one key's rows.  Returns ``keys, first_ts, last_ts, fails``.
    """
    base = df.select(*keys, F.col(ts).alias("ts"), F.col(tiebreak).alias("_tb"), is_fail.alias("fail"))
    halo = with_halo(base, "ts", max(chunk_seconds, span), lookback=span)
    w = Window.partitionBy(*keys, CHUNK).orderBy("ts", "_tb")
    marked = halo.withColumn("_prev_ts", F.lag("ts").over(w)).withColumn("_prev_fail", F.lag("fail").over(w)) \
        .where(F.col(OWN)).drop(OWN)
    # no burst is open after a gap longer than the span, nor after any non-failure row (it either
    # cancels the open burst or finds none), so a new run starts there; the non-failure row itself
    # stays with the run it ends, whose last burst it may cancel
    marked = marked.withColumn(
        "_start", F.when(F.col("_prev_ts").isNull() | (F.col("ts") - F.col("_prev_ts") > span) | ~F.col("_prev_fail"),
                         F.struct("ts", "_tb"))
    )
    w_run = w.rowsBetween(Window.unboundedPreceding, 0)
    marked = marked.withColumn("_run", F.last("_start", ignorenulls=True).over(w_run))
    marked = carry(marked, keys, F.max("_start"), "last", "_run_before")
    rows = marked.withColumn("_run", F.coalesce("_run", "_run_before")).withColumn("_ck", floor_div("ts", fold_seconds))
    group = [*keys, "_run", "_ck"]
    starts = ", ".join(["cast(null as bigint)"] + [f"_ck * {fold_seconds} - {span - i}" for i in range(span)])
    chunks = rows.groupBy(*group).agg(F.sort_array(F.collect_list(F.struct("ts", "_tb", "fail"))).alias("ev")) \
        .withColumn("variants", F.expr(f"transform(array({starts}), a -> {_chunk_fold(span, min_fails)})")).drop("ev")
    # only each variant's few state fields travel to the per-run stitch; the bursts inside a chunk stay
    # with the chunk and are picked up by the join below
    states = F.transform("variants", lambda v: F.struct(*[v[f].alias(f) for f in ("ef", "ea", "el", "xa", "xf", "xl")]))
    per_run = chunks.groupBy(*keys, "_run").agg(
        F.sort_array(F.collect_list(F.struct(F.col("_ck").alias("ck"), states.alias("variants")))).alias("chunks"))
    stitched = per_run.select(*keys, "_run", F.expr(_stitch(span, fold_seconds, min_fails)).alias("st"))
    crossing = stitched.select(*keys, F.explode("st.emits").alias("b"))
    picks = stitched.select(*keys, "_run", F.explode("st.picks").alias("p")).select(
        *[F.col(c).alias(f"_p_{c}") for c in [*keys, "_run"]], F.col("p.ck").alias("_p__ck"),
        F.col("p.vi").alias("_vi"))
    cond = None
    for c in group:
        e = F.col(c).eqNullSafe(F.col(f"_p_{c}"))
        cond = e if cond is None else cond & e
    chosen = chunks.join(picks, cond, "inner").select(
        *keys, F.explode(F.element_at(F.col("variants"), F.col("_vi") + 1)["out"]).alias("b"))
    bursts = chosen.unionByName(crossing)
    return bursts.select(*keys, F.col("b.first_ts").alias("first_ts"), F.col("b.last_ts").alias("last_ts"),
                         F.col("b.fails").alias("fails"))


def value_jumps(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, value: str, threshold: float,
                chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Rows whose ``value`` differs from the key's previous row by ``>= threshold``.

    Adds ``previous``, the value of that row, which may lie arbitrarily far back.
    """
    found = with_previous(df, keys, ts, tiebreak, [value], "_prev", chunk_seconds).withColumn("previous", F.col("_prev")[value])
    return found.where(F.abs(F.col(value) - F.col("previous")) >= threshold).drop("_prev")


def first_n_per_group(df: DataFrame, group: Sequence[Column | str], order: Sequence[Column], n: int,
                      rank_col: str = "_rank") -> DataFrame:
    """Number rows within each group and keep the first ``n + 1``.

    Rows ranked ``<= n`` pass; the row ranked ``n + 1`` marks a group that
    overflowed.  The literal bound lets Spark trim each group to ``n + 1`` rows
    inside every task before the shuffle, so an oversized group (a click bot)
    never reaches one task whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n + 1)
