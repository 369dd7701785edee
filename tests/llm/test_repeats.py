"""Removal of repeated passages against a count of all strings; all texts are made up."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.llm.repeats import without_repeats
from tests.llm.texts import frame, odd_texts, sentences


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    often = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if often[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        out.append((bytes(b for b, g in zip(d, gone, strict=True) if not g), sum(gone), spans))
    return out


def corpus(seed, length):
    """Texts that share passages at other places, copies, near copies and texts that repeat themselves."""
    rng = random.Random(seed)
    passages = [sentences(seed * 100 + i, length // 5) for i in range(6)]
    texts = [sentences(seed * 999 + i, rng.randint(1, length // 2)) for i in range(60)]
    for _ in range(60):
        parts = [rng.choice(passages)[rng.choice([0, 0, rng.randint(0, length)]) :], sentences(rng.randint(0, 10**9), rng.randint(0, 30))]
        rng.shuffle(parts)
        texts.append(rng.choice(["", "x", "é"]).join(parts))
    near = [list(t) for t in rng.choices(texts, k=30)]
    for t in near:
        for _ in range(rng.randint(0, 3)):
            if t:
                t[rng.randrange(len(t))] = rng.choice("aeéxyz")
    same = sentences(seed, 60)
    return texts + ["".join(t) for t in near] + [same + same, same[:length] * 2, "ab" * length, "a" * (length + 1), "a" * length, *odd_texts()]


@pytest.mark.parametrize(("length", "gram", "seed"), [(40, 12, 1), (40, 30, 2), (100, 32, 3), (400, 128, 4)])
def test_equals_a_count_of_all_strings(spark, length, gram, seed):
    texts = corpus(seed, length)
    found = without_repeats(frame(spark, list(enumerate(texts))).repartition(4), lambda kept: kept, length, gram).collect()
    expected = plain(texts, length)
    assert len(found) == len(texts)
    assert {r.doc.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in found} == dict(enumerate(expected))


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = sentences(1, 100)
    rows = without_repeats(frame(spark, [(None, text), (None, text), (3, text[50:]), (4, None)]), F.length, 60, 20).collect()
    assert sorted((r.kept, r.n_spans) for r in rows) == [(0, 0), (0, 1), (0, 1), (0, 1)]
    assert without_repeats(frame(spark, []), F.length).count() == 0


def test_copies_on_both_sides_of_a_hashed_segment(spark):
    """Long texts are hashed in segments that cut copies of a text at different places."""
    base = sentences(3, 30_000, 5000)
    texts = ["x" * 1000 + base, base, base + "y", base[:150_000] + "#" + base[150_000:], sentences(4, 200)]
    found = without_repeats(frame(spark, list(enumerate([*texts, texts[1]]))).coalesce(1), lambda kept: kept, 400, 128).collect()
    expected = dict(enumerate(plain([*texts, texts[1]], 400)))
    assert {r.doc.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in found} == expected
