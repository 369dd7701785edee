"""Quality rules whose cutoffs are chosen with a guarantee on good documents.

A document fails the base rules when it is too short or mostly repeats itself.
Of the others, further rules reject those with too large a share of symbols,
repeated lines, repeated words or capitals. Their cutoffs are not set by hand:
they are tightened in steps, and a step is taken only if an exact binomial test
on labelled documents shows that all rules together reject at most a given share
of the good documents of the stratum (language).

Steps are tested one after another until one fails, each rejecting all that the
one before does. Only the first step that rejects too much can then be wrongly
passed, so a stratum's tests need not share the permitted error. Strata do share
it, and one that passes all its steps leaves its part to the others. The order
of steps comes from the labelled junk, not from the good documents it is tested
on: first those that catch most of it. Rules that catch no more junk are not
used, and where labels are too few for a guarantee, nothing more is rejected.

Null texts have no words and fail the base rules. Null languages form a stratum
of their own; labels that are null, or belong to no document, are not used.
Where a doc_id repeats, each of its rows takes its label. An empty table gives
no rows.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.corpus import materialised, read_corpus

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACES = " \t\n\x0b\x0c\r"

#: Shares of words, lines or characters; a document is rejected when one exceeds its cutoff.
MEASURES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "capitals": "try_divide(n_capitals, word_chars)",
}
#: Cutoffs tried for every measure, strictest first.
CUTOFFS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words in runs of three words that the text has twice or more."""

    def covered(at: Column) -> Column:
        reach = F.transform(at, lambda p, i: F.coalesce(F.least(F.lit(3), F.get(at, i + 1) - p), F.lit(3)))
        return F.aggregate(reach, F.lit(0), lambda a, x: a + x)

    def places(runs: Column) -> Column:
        twice = lambda x, i: (x["h"] == F.get(runs, i - 1)["h"]) | (x["h"] == F.get(runs, i + 1)["h"])
        return F.sort_array(F.transform(F.filter(runs, lambda x, i: F.coalesce(twice(x, i), F.lit(False))), lambda x: x["i"]))

    def count(hashes: Column) -> Column:
        runs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_with(_with(runs, places), covered))

    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    return _with(words, lambda w: F.when(F.size(w) < 4, 0).otherwise(_with(hashes(w), count)))


def measured(docs: DataFrame) -> DataFrame:
    """Counts over each whole text, from which the rules are computed."""
    text = F.coalesce("text", F.lit(""))
    without = lambda chars: F.length(text) - F.length(F.translate(text, chars, ""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    counts = _with(words, lambda w: F.struct(F.size(w).alias("words"), _repeated_words(w).alias("repeated")))
    line_counts = _with(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    rows = docs.select(
        F.col("doc_id").cast("bigint"), F.col("lang").alias("stratum"), counts.alias("w"), line_counts.alias("l"),
        F.length(F.translate(text, SPACES, "")).alias("word_chars"), without(SYMBOLS).alias("n_symbols"), without(CAPITALS).alias("n_capitals"))
    rows = rows.select(
        "doc_id", "stratum", F.col("w.words").alias("n_words"), "word_chars", "n_symbols", F.col("l.n").alias("n_lines"),
        (F.col("l.n") - F.col("l.distinct")).alias("n_dup_lines"), F.col("w.repeated").alias("n_repeat_words"), "n_capitals")
    return rows.select("doc_id", "stratum", *[F.col(c).cast("bigint") for c in rows.columns[2:]])


def base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _log_gamma(x: Column) -> Column:
    """Stirling's series after seven steps up, right to 1e-12 for x >= 1."""
    z = x + 7
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    low = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5) * (x + 6)
    return (z - 0.5) * F.log(z) - z + 0.9189385332046727 + series - F.log(low)


def binomial_tail(n: Column, k: Column, share: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials of chance ``share``.

    Terms are summed from the k-th down until they no longer count. Within one
    standard deviation of the expected number, where the tail is never small,
    the result is 1.
    """
    n, k = n.cast("double"), k.cast("double")
    near = k > n * share - F.sqrt(n * share * (1 - share))
    ways = _log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1)
    log_term = ways + k * math.log(share) + (n - k) * math.log1p(-share)
    ratio = lambda j: j * (1 - share) / ((n - j + 1) * share)
    terms = F.least(k, F.ceil(40 / (1 - ratio(k)))).cast("int")
    start = F.struct(F.lit(1.0).alias("sum"), F.lit(1.0).alias("term"))

    def add(done: Column, i: Column) -> Column:
        term = done["term"] * ratio(k - i)
        return F.struct((done["sum"] + term).alias("sum"), term.alias("term"))

    total = F.aggregate(F.sequence(F.lit(0), terms), start, add, lambda done: done["sum"])
    return F.when(near, 1.0).otherwise(F.exp(log_term) * total)


def _steps(junk: dict[tuple[int, ...], int]) -> list[tuple[int, ...]]:
    """The order of tests: for each step, how many cutoffs of each rule are in use, counted from the loosest.

    ``junk`` counts documents by the first cutoff of each rule that rejects them.
    """
    steps, at = [], [0] * len(MEASURES)

    def tighten(rule: int, to: int) -> None:
        for at[rule] in range(at[rule] + 1, to + 1):
            steps.append(tuple(at))

    while junk:
        moves = [(r, to) for r in range(len(at)) for to in range(at[r] + 1, len(CUTOFFS) + 1)]
        gains = [sum(n for first, n in junk.items() if first[r] <= to) / (to - at[r]) for r, to in moves]
        if not any(gains):
            break
        rule, to = moves[gains.index(max(gains))]
        tighten(rule, to)
        junk = {first: n for first, n in junk.items() if first[rule] > to}
    for rule in range(len(at)):
        if at[rule]:
            tighten(rule, len(CUTOFFS))
    return steps


def _small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def safe_cutoffs(measures: DataFrame, labels: DataFrame, most_rejected: float = 0.01, error: float = 0.05) -> DataFrame:
    """``stratum``, ``rule`` and ``cutoff`` for all rules with a cutoff that is proven safe.

    Over all rules together at most ``most_rejected`` of a stratum's good
    documents are rejected, except with probability ``error`` for all strata
    together. Of the safe steps, the one that catches most labelled junk is used,
    then the one that rejects fewest good documents, then the strictest.
    """
    spark = measures.sparkSession
    marked = labels.where("quality in (0, 1)").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    held = measures.where(~base_failed()).join(marked, "doc_id")
    passed = lambda m: F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda c: ~F.coalesce(m > c, F.lit(False))))
    first = F.array(*[passed(F.expr(m)) + 1 for m in MEASURES.values()]).alias("first")
    counts = defaultdict(lambda: {True: {}, False: {}})
    for r in held.groupBy("stratum", "good", first).agg(F.count(F.lit(1)).alias("n")).collect():
        counts[r.stratum][r.good][tuple(r["first"])] = r.n

    tests = []
    for stratum, by in counts.items():
        n = sum(by[True].values())
        if (1 - most_rejected) ** n > error:
            continue  # too few labels for any cutoff
        for i, at in enumerate(_steps(by[False])):
            good, junk = (sum(k for f, k in by[g].items() if any(x <= y for x, y in zip(f, at, strict=True))) for g in (True, False))
            tests.append({"stratum": stratum, "i": i, "at": at, "n": n, "good": good, "junk": junk})
    tested = _small_table(spark, tests, "stratum string, i int, at array<int>, n bigint, good bigint, junk bigint")
    strata = defaultdict(list)
    for r in tested.withColumn("chance", binomial_tail(F.col("n"), F.col("good"), most_rejected)).orderBy("i").collect():
        strata[r.stratum].append(r)

    open_strata = len(strata)
    for highest in sorted(max(r.chance for r in steps) for steps in strata.values()):
        if open_strata == 1 or highest > error / open_strata:
            break
        open_strata -= 1
    cutoffs = []
    for stratum, steps in strata.items():
        highest = accumulate((r.chance for r in steps), max)
        safe = [r for r, chance in zip(steps, highest, strict=True) if chance <= error / open_strata]
        if safe:
            best = max(safe, key=lambda r: (r.junk, -r.good, r.i))
            cutoffs += [{"stratum": stratum, "rule": rule, "cutoff": CUTOFFS[-k]} for rule, k in zip(MEASURES, best["at"], strict=True) if k]
    return _small_table(spark, cutoffs, "stratum string, rule string, cutoff double")


def judged(measures: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents."""
    by_stratum = cutoffs.groupBy(F.col("stratum").alias("_stratum")).pivot("rule", list(MEASURES)).agg(F.min("cutoff"))
    rows = measures.join(by_stratum, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
    rejected = F.lit(False)
    for rule, measure in MEASURES.items():
        rejected = rejected | F.coalesce(F.expr(measure) > F.col(rule), F.lit(False))
    rows = rows.withColumn("base_failed", base_failed())
    kept = F.when(F.col("base_failed"), False).otherwise(~rejected)
    return rows.withColumn("kept", kept).drop("_stratum", *MEASURES)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts of all documents and which of them the rules keep."""
    measures = materialised(measured(read_corpus(spark, base_dir)), "quality-measures")
    found = judged(measures, safe_cutoffs(measures, read_corpus(spark, base_dir, "labels")))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
