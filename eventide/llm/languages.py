"""Language of web pages from their text, markup, address and neighbours on the same host.

Each source of evidence says how likely it is under each language, and Bayes'
rule multiplies them:

* the page's text, by frequencies of three-byte strings in documents of known
  language;
* the language that the markup declares and the suffix of the address, by how
  often pages whose text is in a language declare it or have that suffix;
* the host's other pages, as the prior: a host with few pages leans on its
  domain, a small domain on all pages.

A page is never counted as evidence for itself. Without text (null, empty or
only markup) the other evidence decides. Null and odd addresses share one host.
Rows may repeat. If no document has a known language, the language is null; an
empty table of pages gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.corpus import materialised, read_corpus

BINS = 1 << 15
#: Neighbouring strings overlap, so their evidence counts for less than that of independent ones.
TEXT_WEIGHT = 0.1
#: As how many pages the level above counts in a host's or domain's prior.
PRIOR_PAGES = 5.0

_MARKUP = re.compile(rb"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", re.DOTALL | re.IGNORECASE)


def _strings(text: bytes) -> np.ndarray:
    """Hashed three-byte strings of a text with small letters and single spaces."""
    data = np.frombuffer(b" ".join(text.lower().split()), dtype=np.uint8).astype(np.uint32)
    return ((data[:-2] * 7_919) ^ (data[1:-1] * 331) ^ data[2:] * 13) % BINS if len(data) > 2 else data[:0]


def language_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """Logarithms of string frequencies for each language of ``text``, ``lang``, counted over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                totals.setdefault(lang, np.zeros(BINS, dtype=np.int64))
                totals[lang] += np.bincount(_strings(text.encode()), minlength=BINS)
        for lang, n in totals.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), type=pa.string()), pa.array(at.astype(np.int32)), pa.array(n[at])], names=["lang", "at", "n"])

    known = docs.select("text", "lang").where("text is not null and lang is not null")
    counts = known.mapInArrow(run, "lang string, at int, n bigint").groupBy("lang", "at").agg(F.sum("n").alias("n"))
    profiles: dict[str, np.ndarray] = {}
    for r in counts.groupBy("lang").agg(F.collect_list("at").alias("at"), F.collect_list("n").alias("n")).collect():  # BINS numbers each
        profiles[r.lang] = np.full(BINS, 0.5)
        profiles[r.lang][r.at] += r.n
    return {lang: np.log(n / n.sum()) for lang, n in sorted(profiles.items())}


def _texts(pages: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Adds ``text``: the logarithm of the page text's likelihood under each language."""
    table = np.array(list(profiles.values()), dtype=np.float32).reshape(-1, BINS)

    @F.pandas_udf("array<double>")
    def likelihoods(htmls: pd.Series) -> pd.Series:
        return htmls.map(lambda html: (TEXT_WEIGHT * table[:, _strings(_MARKUP.sub(b" ", (html or "").encode()))].sum(axis=1, dtype=np.float64)).tolist())

    return pages.withColumn("text", likelihoods("html"))


def _shares(logs: Column) -> Column:
    """Probabilities in proportion to the exponentials."""
    powers = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda a, y: a + y))


def identified(pages: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``page_id``, ``lang``, ``probability`` and ``text_lang`` (by the text alone) of ``page_id``, ``url``, ``html``."""
    names, every = F.array(*map(F.lit, profiles)), range(len(profiles))
    if not profiles:
        return pages.selectExpr("page_id", "cast(null as string) lang", "cast(null as double) probability", "cast(null as string) text_lang")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    rows = pages.select("page_id", "html", host.alias("host"), declared.alias("declared"))
    rows = rows.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1))
    rows = _texts(rows, profiles).drop("html")
    rows = materialised(rows.withColumn("p", _shares(F.col("text"))), "languages-texts")

    def summed(key: str) -> DataFrame:
        """Expected pages in each language for each value of ``key``."""
        return rows.groupBy(key).agg(F.array(*[F.sum(F.get("p", F.lit(i))) for i in every]).alias(f"by_{key}"))

    totals = rows.agg(*[F.coalesce(F.sum(F.get("p", F.lit(i))), F.lit(0.0)) for i in every]).first()
    overall = F.array(*[F.lit(float(x)) for x in totals])
    for key in ("declared", "suffix", "domain", "host"):
        rows = rows.join(summed(key), key)
    others = lambda counts: F.zip_with(counts, "p", lambda n, p: F.greatest(n - p, F.lit(0.0)))
    size = lambda counts: F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)

    def leaning(counts: Column, above: Column) -> Column:
        return F.zip_with(counts, above, lambda n, up: (n + PRIOR_PAGES * up) / (size(counts) + PRIOR_PAGES))

    # how likely a language's pages are to declare this, or to have this suffix
    given = lambda key: F.zip_with(others(F.col(f"by_{key}")), "all", lambda n, total: F.log((n + 0.5) / (total + 1)))
    rows = rows.withColumn("all", others(overall))
    rows = rows.withColumn("prior", F.transform("all", lambda n: (n + 1) / (size(F.col("all")) + len(profiles))))
    rows = rows.withColumn("prior", leaning(others(F.col("by_domain")), F.col("prior")))
    rows = rows.withColumn("prior", leaning(others(F.col("by_host")), F.col("prior")))
    logs = F.transform("prior", lambda p: F.log(p))
    for evidence in (F.col("text"), given("declared"), given("suffix")):
        logs = F.zip_with(logs, evidence, lambda a, b: a + b)
    rows = rows.withColumn("fused", _shares(logs))
    best = lambda p: F.get(names, F.array_position(p, F.array_max(p)).cast("int") - 1)
    return rows.select("page_id", best(F.col("fused")).alias("lang"), F.array_max("fused").alias("probability"), best(F.col("p")).alias("text_lang"))


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Languages of all pages, with profiles counted over all documents."""
    return identified(read_corpus(spark, base_dir, "pages"), language_profiles(read_corpus(spark, base_dir)))
