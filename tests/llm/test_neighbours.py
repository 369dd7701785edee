"""Nearest neighbours against a full comparison; the vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm.neighbours import nearest

SCHEMA = "vec_id bigint, embedding array<float>, score string, rank int"


def exact(rows, count, queries):
    rows = {i: np.array(v, dtype=np.float32).astype(np.float64) for i, v in rows}
    out = {}
    for q in queries:
        scores = sorted((-float((v * rows[q]).sum()), i) for i, v in rows.items() if i != q and len(v) == len(rows[q]))
        out[q] = [(i, -s) for s, i in scores[:count]]
    return out


@pytest.mark.parametrize("equal_norms", [True, False])
def test_recall_over_several_shards(spark, equal_norms):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 24))
    vectors = centres[rng.integers(0, 12, 3000)] + 0.7 * rng.normal(size=(3000, 24))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None] if equal_norms else 1
    vectors[500:900] = vectors[499]  # many copies of one vector
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([(i, v, "own", 1) for i, v in rows], SCHEMA)
    found = {}
    for r in nearest(frame, F.col("vec_id") % 20 == 0, 10, shard_rows=900, query_rows=50).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(found.setdefault(r.query_id, [])) + 1
        found[r.query_id].append((r.vec_id, r.score))
    truth = exact(rows, 10, range(0, 3000, 20))
    assert {len(x) for x in found.values()} == {10} and found.keys() == truth.keys()
    assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in t}) / 10 for q, t in truth.items()]) >= 0.95
    copies = [q for q in truth if 499 <= q < 900]
    assert all([i for i, _ in found[q]] == [i for i, _ in truth[q]] for q in copies)


def test_unusable_vectors_and_small_tables(spark):
    nan, inf = float("nan"), float("inf")
    good = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (20, [1.0, 0.0]), (3, [-1.0, 2.0]), (40, [1.0, 2.0, 3.0])]
    bad = [(60, None), (5, [0.0, 0.0]), (80, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (None, [1.0, 1.0]), (100, [])]
    frame = spark.createDataFrame([(*r, None, None) for r in [*good, *bad, good[0]]], SCHEMA)
    found = nearest(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in found] == [
        (0, 1, 20, 1.0), (0, 2, 1, 0.5), (0, 3, 3, -1.0), (20, 1, 0, 1.0), (20, 2, 1, 0.5), (20, 3, 3, -1.0)]
    assert nearest(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0
