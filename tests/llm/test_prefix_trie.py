"""Tries of conversations against sequences that are put together; all turns are made up."""

import hashlib
import random

from eventide.llm import prefix_trie as prefix_trie_module
from eventide.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, base_id bigint, head int, owner string, n string, position string"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "own", "own", "own") for r in rows], SCHEMA)


def content(role, text):
    role, text = role or "", text or ""
    return hashlib.sha256(f"{len(role.encode())}:{role}{text}".encode()).digest()


def plain(rows):
    own, forks = {}, {}
    for conv, turn, role, text, base, head in rows:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", content(role, text), text or ""))
            forks[conv] = base, max(head or 0, 0)
    own = {c: [(role, text) for _, _, role, _, text in sorted(turns)] for c, turns in own.items()}
    full = {c: own.get(base, [])[:head] + own[c][head:] for c, (base, head) in forks.items()}
    members = {}
    for c, turns in full.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    children, leaves, saved = {}, {}, {}
    for node, inside in members.items():
        if node:
            children.setdefault(node[:-1], []).append(node)
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] = leaves.get(node[:depth], 0) + (node not in children)
            saved[node[:depth]] = saved.get(node[:depth], 0) + ((len(inside) - 1) * len(node[-1][1]) if node else 0)
    found = []
    for node, inside in members.items():
        ends = ",".join(str(c) for c in sorted(inside) if len(full[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.append((min(inside), len(node), parent, len(inside), len(children.get(node, [])), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def conversations(seed, n):
    rng, rows = random.Random(seed), []
    for c in range(n):
        base, head = rng.choice([c - c % 10, c, 5000]), rng.randint(0, 5)
        for turn in range(rng.randint(1, 7)):
            rows.append((c, rng.choice([turn, turn, turn, None, 2]), rng.choice(["user", "bot", None]), rng.choice(["", None, "hé", "yes", "no way", "\U0001f600"]), base, head))
    return rows


def test_nodes_equal_sequences_put_together(spark):
    rows = conversations(1, 150) + [(None, 1, "user", "lost", 0, 1), (-7, 0, "user", "yes", None, None)]
    rows += [(7000 + c, t, "user", "same", 7000 + c, 0) for c in range(60) for t in range(3)]  # copies
    random.Random(2).shuffle(rows)
    assert sorted(map(tuple, prefix_trie(frame(spark, rows)).collect()), key=str) == plain(rows)


def test_long_conversations_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie_module, "BLOCK", 32)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(5, t, "user", f"{t % 7}", 0, 3) for t in range(700)] + [(0, 0, "user", "first", 0, 0)]
    rows += [(6 + c, t, "bot", f"{t % 7}", 5, 300 + 100 * c) for c in range(3) for t in range(480 + c)]
    turns = frame(spark, rows)
    ranges = prefix_trie_module._multiplied(turns.selectExpr("conv_id", "base_id", "bigint(head) head", "turn", "role", "1L chars", "unhex(sha2(text, 256)) digest"))
    assert ranges.where("conv_id = 5").select("part").distinct().count() > 1
    found = prefix_trie(turns).collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(map(tuple, found), key=str) == plain(rows)


def test_no_conversations(spark):
    assert prefix_trie(frame(spark, [])).count() == 0
    assert prefix_trie(frame(spark, [(None, 1, "user", "lost", 0, 1)])).count() == 0
