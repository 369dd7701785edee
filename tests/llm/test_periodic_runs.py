"""Periodic runs against a search by every period; all texts are made up."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from eventide.llm.periodic_runs import run_report, runs, with_runs
from tests.llm.texts import frame, odd_texts, sentences


def plain(words, shortest=12):
    """All runs, by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i >= period and j + period - i >= shortest:
                found.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def left(words, found):
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping(seed):
    rng = random.Random(seed)
    words = [rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(0, 80))]
    for _ in range(rng.randint(0, 2)):
        at, period, times = rng.randint(0, len(words)), rng.randint(1, 9), rng.randint(2, 6)
        words[at:at] = [rng.choice("abxyz") for _ in range(period)] * times
    return words


def test_runs_equal_a_search_by_every_period():
    for seed in range(1500):
        words = looping(seed)
        for shortest in (2, 5, 12):
            assert runs(np.array([ord(w) for w in words], dtype=np.int64), shortest) == plain(words, shortest)


def test_whole_texts_and_their_collapsed_form(spark):
    texts = [*odd_texts(), *(" ".join(looping(s)) for s in range(200)), "\n".join(["same line here"] * 3000),
             sentences(5, 300) + " you know what" * 5, *(sentences(s, 60) for s in range(50)), sentences(7, 200) * 3]
    rows = {r.doc["doc_id"]: r for r in with_runs(frame(spark, list(enumerate(texts)))).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        expected = plain(words) if len(words) < 2000 else None
        found = [tuple(r) for r in rows[i].runs]
        assert expected is None or found == expected
        assert rows[i].collapsed == left(words, found) and rows[i].doc["start"] == "own"
    assert [tuple(r) for r in rows[len(odd_texts()) + 200].runs] == [(0, 9000, 3)]


def test_report(spark):
    text = "say it again now " * 4 + "then " + "la " * 20 + "end"  # made up: two loops
    rows = [(1, text), (1, text), (None, "a b c"), (2, None)]
    found = run_report(frame(spark, rows)).orderBy(F.col("doc_id").asc_nulls_first()).collect()
    longest = (2, 17, 20, 1, 20_000, hashlib.sha256(b"0,16,4\n17,20,1\n").hexdigest(), hashlib.sha256(b"say it again now then la end").hexdigest())
    assert tuple(found[1][1:]) == tuple(found[2][1:]) == longest
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(found[0]) == (None, 0, None, None, None, None, nothing, hashlib.sha256(b"a b c").hexdigest())
    assert tuple(found[3]) == (2, 0, None, None, None, None, nothing, nothing)
    assert run_report(frame(spark, [])).count() == 0
