"""Groups of similar documents against a comparison of all pairs; all texts are made up."""

import random

import numpy as np
import pyarrow as pa

from eventide.llm import minhash
from eventide.llm.minhash import BINS, shingle_sets, signatures, similar_groups
from tests.llm.texts import frame, odd_texts, sentences


def shingles(text, k):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if len(words) >= k else {tuple(words)} - {()}


def plain(rows, k, percent):
    """The smallest id of each row's group, from all pairs."""
    sets, group = [shingles(t, k) for _, t in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                one, other = group[i], group[j]
                group = [one if g == other else g for g in group]
    names = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return {(rows[i][0], len(sets[i]), names[group[i]]) for i in range(len(rows))}


def edited(text, changes, seed):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def corpus():
    common = sentences(50, 60)  # in many documents that are otherwise different
    texts = [*odd_texts(), *(sentences(s, 30 + s) for s in range(60)), *(common + sentences(100 + s, 30) for s in range(80))]
    for s in range(25):  # chains of small edits: the ends differ more than neighbours
        text = sentences(200 + s, 40 + 12 * s)
        for step in range(8):
            texts.append(text)
            text = edited(text, 1 + s % 4, 10 * s + step)
    texts += [sentences(300, 9).upper(), sentences(300, 9).lower(), "Only two", "only TWO", "only"]
    random.Random(3).shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_all_pairs(spark):
    rows = corpus()
    for k, percent in ((3, 85), (5, 80)):
        found = {tuple(r) for r in similar_groups(frame(spark, rows), k, percent).collect()}
        assert found == plain(rows, k, percent)


def test_no_pair_is_compared_twice(spark, monkeypatch):
    text, compared, confirmed = sentences(7, 120), [], minhash._confirmed
    rows = list(enumerate(edited(text, 5, s) for s in range(60)))  # alike, but most of them not enough to be linked

    def counted(pairs, sets, percent):
        compared.append([tuple(r) for r in pairs.select("a", "b").collect()])
        return confirmed(pairs, sets, percent)

    monkeypatch.setattr(minhash, "_confirmed", counted)
    assert {tuple(r) for r in similar_groups(frame(spark, rows), 3, 85).collect()} == plain(rows, 3, 85)
    every = [pair for turn in compared for pair in turn]
    assert len(every) == len(set(every)) > 0
    assert len(compared[0]) <= len(rows)  # each text with its nearest centre only


def test_large_groups_take_few_comparisons(spark, monkeypatch):
    text, compared, confirmed = sentences(8, 150), [], minhash._confirmed
    rows = list(enumerate([text, *(edited(text, 4 + s % 8, s) for s in range(300))]))  # near copies, half of them too far from all others

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return confirmed(pairs, sets, percent)

    monkeypatch.setattr(minhash, "_confirmed", counted)
    assert {tuple(r) for r in similar_groups(frame(spark, rows), 3, 85).collect()} == plain(rows, 3, 85)
    assert len(compared) <= 3  # the number of searches does not grow with the group
    assert sum(compared) <= 4 * len(rows)


def test_missing_and_repeated_ids(spark):
    a, b = sentences(1, 50), sentences(2, 50)
    rows = [(None, a), (4, a), (4, a), (None, b), (None, ""), (7, None), (8, "")]
    found = sorted(map(tuple, similar_groups(frame(spark, rows)).collect()), key=str)
    assert found == sorted([(None, 46, 4), (4, 46, 4), (4, 46, 4), (None, 46, None), (None, 0, None), (7, 0, 7), (8, 0, 8)], key=str)
    assert similar_groups(frame(spark, [])).count() == 0


def test_shares_of_equal_bins_estimate_the_overlap():
    text = sentences(9, 500)
    pairs = [(text, edited(text, n, n)) for n in (5, 20, 80)] + [(sentences(s, 14), edited(sentences(s, 14), 1, s)) for s in range(200)]
    hashes, ends = shingle_sets(pa.array([t for p in pairs for t in p]), 3)
    found = signatures(hashes, ends)
    assert found.shape == (2 * len(pairs), BINS)
    equal = (found[::2] == found[1::2]).mean(axis=1)
    truth = np.array([len(shingles(a, 3) & shingles(b, 3)) / len(shingles(a, 3) | shingles(b, 3)) for a, b in pairs])
    assert np.abs(equal[:3] - truth[:3]).max() < 0.12 and abs((equal[3:] - truth[3:]).mean()) < 0.03
