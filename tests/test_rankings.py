"""Counts per sliding window and the top of each window, against plain Python."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from eventide.operators.windows import sliding_counts


@pytest.mark.parametrize("method", ["blocks", "spread", "delta"])
def test_sliding_counts_match_a_count_per_window(spark, method):
    rng = random.Random(1)
    # before and after the epoch, dense and sparse, with equal times
    rows = [(rng.choice("ab"), int(rng.gauss(0, 900))) for _ in range(300)] + [("c", 5), ("c", 5), ("c", 100_000)]
    got = sliding_counts(spark.createDataFrame(rows, "k string, t long"), "t", 60, 5, keys=["k"], method=method)
    want = Counter((k, (t // 5 + 1 + i) * 5) for k, t in rows for i in range(12))
    assert {(r[0], r[1]): r[2] for r in got.select("k", F.unix_seconds("window_end"), "cnt").collect()} == want
