"""Toxicity scores from confirmed examples and unlabelled text.

Only toxic documents are confirmed; everything else may hold toxic ones that
nobody has marked. The classifier therefore never treats other text as clean.
Its risk on clean text is that on all text less the share that toxic text has
in it, which is known from the toxic examples and their prior. That difference
cannot truly be negative, so when it falls below zero, the step that would fit
noise is turned around (non-negative positive-unlabelled learning).

The features are words of the whole text. Null and empty texts have none and
get the score of the bias. Without toxic examples every score is 0. Labels that
are null or belong to no document are not used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.corpus import materialised, read_corpus

_LETTERS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> set[str]:
    return set(_LETTERS.findall((text or "").lower()))


@dataclass
class ToxicityModel:
    """Weights of words and a bias; a text's score is the logistic function of their sum."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        total = self.bias + sum(map(self.weights.__getitem__, self.weights.keys() & words_of(text)))
        return float(1 / (1 + np.exp(-np.clip(total, -60, 60))))

    def of(self, text: str | Column) -> Column:
        """The score as a column."""

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield texts.map(self.score).astype("float64")

        return scores(text)


def fit_nonnegative(toxic: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 300, rate: float = 0.05,
                    decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Linear weights and bias that minimise the class-prior-corrected logistic risk.

    ``toxic`` and ``mixed`` (unlabelled text) have a row for each document.
    """
    w = np.zeros(toxic.shape[1] + 1, dtype=toxic.dtype)
    w[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    chance = lambda x: 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -60, 60)))
    slope = lambda x, g: np.append(g.astype(x.dtype, copy=False) @ x, g.sum()).astype(x.dtype) / max(len(x), 1)
    for step in range(1, steps + 1):
        p, u = chance(toxic), chance(mixed)
        clean_risk = -np.log1p(-np.minimum(u, 1 - 1e-6)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-6)).mean()
        clean = slope(mixed, u) - prior * slope(toxic, p)
        gradient = prior * slope(toxic, p - 1) + clean if clean_risk >= 0 else -clean
        gradient[:-1] += decay * w[:-1]
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, prior: float | None = None, most_toxic: int = 3_000, most_mixed: int = 9_000,
          most_words: int = 2_000) -> ToxicityModel:
    """Fit a model on at most ``most_toxic`` toxic and ``most_mixed`` other rows of ``docs``, drawn by a hash.

    Its features are the ``most_words`` words that most toxic examples have.
    ``prior`` is the share of toxic documents, by default that among the labels.
    """
    docs, labels = docs.select("doc_id", "text"), labels.where("toxic is not null").select("doc_id", "toxic")
    ids = docs.select("doc_id").where("doc_id is not null").distinct()
    known = ids.join(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id")
    if prior is None:
        prior = known.agg(F.avg("toxic")).first()[0]
    draw = lambda rows, n: rows.orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(n).select("doc_id")
    toxic = draw(known.where("toxic = 1"), most_toxic).withColumn("is_toxic", F.lit(True))
    drawn = [tuple(r) for r in toxic.unionByName(draw(ids, most_mixed).withColumn("is_toxic", F.lit(False))).collect()]
    if not any(t for _, t in drawn):
        return ToxicityModel({}, -60.0)
    sample = docs.sparkSession.createDataFrame(drawn, "doc_id bigint, is_toxic boolean")  # as many rows as the bounds allow
    # rows that repeat an id count once, so the bounds hold for rows too
    drawn_rows = materialised(docs.join(F.broadcast(sample), "doc_id").groupBy("doc_id", "is_toxic").agg(F.min("text").alias("text")), "toxicity-sample")
    words = F.pandas_udf(lambda s: s.map(lambda t: sorted(words_of(t))), "array<string>")
    rows = drawn_rows.select("is_toxic", words("text").alias("words"))
    common = rows.where("is_toxic").select(F.explode("words").alias("word")).groupBy("word").count().where("count > 1")
    vocabulary = [r.word for r in common.orderBy(F.desc("count"), "word").limit(most_words).collect()]
    place = {w: i for i, w in enumerate(vocabulary)}
    columns = F.pandas_udf(lambda s: s.map(lambda t: np.array([place[w] for w in words_of(t) & place.keys()], dtype="<u4").tobytes()), "binary")
    rows = drawn_rows.select("is_toxic", columns("text").alias("columns"))

    def matrix(found: list) -> np.ndarray:
        present = np.zeros((len(found), len(vocabulary)), dtype=np.float32)
        for row, r in zip(present, found, strict=True):
            row[np.frombuffer(r.columns, "<u4")] = 1
        return present

    examples = [matrix(rows.where(F.col("is_toxic") == toxic).collect()) for toxic in (True, False)]
    weights, bias = fit_nonnegative(*examples, min(max(prior, 1e-3), 1 - 1e-3))
    return ToxicityModel({w: float(x) for w, x in zip(vocabulary, weights, strict=True)}, bias)


def held_out() -> Column:
    """A fifth of the documents, chosen by their ids, from which nothing is learnt."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents by a model that has not seen the held-out fifth."""
    docs = read_corpus(spark, base_dir)
    model = train(docs.where(~held_out()), read_corpus(spark, base_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.of("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
