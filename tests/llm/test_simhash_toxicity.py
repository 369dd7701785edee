"""Near duplicates against all pairs, and toxicity against held-out examples; all texts are made up."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from eventide.llm.components import components
from eventide.llm.simhash import fingerprint, fingerprint_links, near_duplicates
from eventide.llm.toxicity import fit_nonnegative, train
from tests.llm.texts import frame, odd_texts, sentences


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > len(hashes) / 2)


def plain_components(nodes, linked):
    root = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if root[a] != root[b] and linked(a, b):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {n: new if r == old else r for n, r in root.items()}
    return root


def test_fingerprints():
    for text in [*odd_texts(), "One TWO three", "É É e", "a b c d"]:
        assert fingerprint(text) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("together", [3, 4096])
def test_links_connect_all_near_fingerprints(spark, together):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(60)}
    for start in list(values)[:12]:  # chains whose ends are far apart, and dense groups
        for _ in range(12):
            values.add(start)
            for _ in range(rng.randint(1, 5)):
                start ^= 1 << rng.randrange(64)
    signed = [v - 2**64 if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed + signed[:5]], "fingerprint bigint")
    found = {r.node: r.component for r in components(fingerprint_links(prints, 4, together)).collect()}
    near = lambda a, b: bin((a ^ b) % 2**64).count("1") <= 4
    assert {v: found.get(v, v) for v in signed} == plain_components(signed, near)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 500 + i) for i in range(1, 50)] + [(900, 900), (7, 6)]
    found = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(201)}, **{i: 500 for i in range(500, 550)}}
    assert len(found) == 251


def test_copies_share_a_component(spark):
    base = sentences(9, 2000)
    rows = [(10, base), (4, base + " more"), (None, base), (11, sentences(8, 300)), (3, None), (2, " \n"), (12, base), (12, base)]
    found = {r.doc_id: r.component_id for r in near_duplicates(frame(spark, rows)).collect()}
    assert found == {10: 4, 4: 4, None: 4, 11: 11, 3: 2, 2: 2, 12: 4}
    assert near_duplicates(frame(spark, [])).count() == 0


def test_risk_correction_finds_unmarked_toxic_rows():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.2
    rows = (rng.random((4000, 6)) < np.where(truth[:, None], [0.95, 0.9, 0.5, 0.5, 0.5, 0.3], [0.03, 0.05, 0.5, 0.5, 0.5, 0.3])).astype(float)
    weights, bias = fit_nonnegative(rows[truth][:200], rows, 0.2)
    assert ((rows @ weights + bias > 0) == truth).mean() > 0.95


def test_toxicity_on_unseen_documents(spark):
    insults = ["blockhead", "dimwit", "nitwit"]
    toxic = lambda i: i % 6 == 0
    text = lambda i: sentences(i, 60) + (f" you {insults[i // 6 % 3].upper()}!" + sentences(i + 9999, 20) if toxic(i) else "")
    docs = frame(spark, [(i, text(i)) for i in range(900)] + [(5000, None), (5001, ""), (None, "you dimwit")])
    labels = spark.createDataFrame([(i, int(toxic(i)) if i % 5 else None) for i in range(600)] + [(-9, 1)], "doc_id bigint, toxic int")
    model = train(docs.where("doc_id < 600"), labels)
    found = docs.select("doc_id", model.of("text").alias("p")).collect()
    assert all((r.p >= 0.5) == toxic(r.doc_id) for r in found if r.doc_id is not None and 600 <= r.doc_id < 900)
    assert all((r.p >= 0.5) == (r.doc_id is None) and 0 <= r.p <= 1 for r in found if r.doc_id is None or r.doc_id >= 5000)


def test_no_toxic_examples(spark):
    model = train(frame(spark, []), spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert frame(spark, [(1, "a")]).select(model.of("text").alias("p")).where(F.col("p") < 0.01).count() == 1
