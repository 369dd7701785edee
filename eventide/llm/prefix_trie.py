"""Shared beginnings of conversations, as the nodes of a prefix trie.

Conversations can continue others: ``c`` starts with the first ``head`` turns of
conversation ``base`` and goes on with its own turns after the first ``head``.
Each distinct sequence of first turns is a node, from the empty root on.
Training on the trie instead of on the conversations saves the repeated turns.

Texts of continued conversations are never put together. Every turn has a
128-bit map ``x -> a * x + b`` (modulo 2^64, from its SHA-256), and a sequence
of turns is their product, so that the fingerprint of any beginning is the
product of the base's head and a part of the own turns:

1. Turns are sorted into ranges over all tasks and multiplied up in each range.
   One row for each range carries the product on to the next, so a conversation
   of any length is spread over tasks.
2. Each conversation gets one map that takes the products of its own turns to
   those of the rebuilt conversation.
3. Beginnings with equal fingerprints form a node. Each holds a reference to its
   last turn, the other half of the turn's SHA-256; differing references under a
   node stop the job.
4. A conversation owns the nodes of which it is the smallest member; they lie one
   under the other. Sums over a subtree come from the chains of its members, so
   no step walks down the trie.

Turns are ordered by number (null first), equal numbers by role and content.
Null roles and texts are empty, and rows without a conv_id belong to no
conversation. Repeated rows are turns of their own. Further columns of any name
are ignored. Without conversations there is no root and no row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.corpus import materialised

TURN = "conv_id bigint, base_id bigint, head bigint, position bigint, a bigint, b bigint, before_a bigint, before_b bigint, ref1 bigint, ref2 bigint, chars bigint"
#: Ids or nodes of one conversation that are put together before larger steps.
BLOCK = 4096


def then(first: tuple, second: tuple) -> tuple:
    """The map that applies ``first``, then ``second``."""
    return first[0] * second[0], first[1] * second[0] + second[1]


def undone(one: tuple) -> tuple:
    """The inverse map; ``a`` is odd, so it has one."""
    inverse = one[0]
    for _ in range(5):  # each step doubles the number of right bits, three at first
        inverse = inverse * (np.uint64(2) - one[0] * inverse)
    return inverse, -one[1] * inverse


def _maps(digests: pa.Array) -> tuple[np.ndarray, ...]:
    """The map and the reference of each turn."""
    data = np.frombuffer(b"".join(digests.to_pylist()), dtype="<u8").reshape(-1, 4)
    return data[:, 0] | np.uint64(1), data[:, 1].copy(), data[:, 2].view(np.int64), data[:, 3].view(np.int64)


def _columns(batch: pa.RecordBatch, *names: str) -> tuple[np.ndarray, ...]:
    return tuple(batch.column(n).to_numpy(zero_copy_only=False).view(np.uint64) for n in names)


def _running(begins: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Products from the start of each group on; ``begins`` is where the group of each row starts."""
    a, b, rows, width = a.copy(), b.copy(), np.arange(len(a)), 1
    while len(late := rows[rows - width >= begins]):
        a[late], b[late] = then((a[late - width], b[late - width]), (a[late], b[late]))
        width *= 2
    return a, b


def _multiplied(turns: DataFrame) -> DataFrame:
    """Position and product of each turn within its conversation and range (``part``); ranges rise with conv_id and turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, conv, carried = TaskContext.get().partitionId(), None, (0, np.uint64(1), np.uint64(0))
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("conv_id").to_numpy()
            ta, tb, ref1, ref2 = _maps(batch.column("digest"))
            new = np.concatenate([[True], ids[1:] != ids[:-1]])
            begins = np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
            a, b = _running(begins, ta, tb)
            position = np.arange(len(ids)) - begins + 1
            if ids[0] == conv:  # goes on from the batch before
                on = begins == 0
                a[on], b[on] = then(carried[1:], (a[on], b[on]))
                position[on] += carried[0]
            conv, carried = ids[-1], (position[-1], a[-1], b[-1])
            before = then((a, b), undone((ta, tb)))
            numbers = [x.view(np.int64) for x in (a, b, *before)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("conv_id", "base_id", "head")), pa.array(position), *map(pa.array, numbers), pa.array(ref1), pa.array(ref2),
                 batch.column("chars"), pa.array(np.full(len(ids), part, dtype=np.int32))],
                names=[*(c.split()[0] for c in TURN.split(", ")), "part"])

    order = ["conv_id", "turn", "role", "digest"]
    return turns.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, TURN + ", part int")


def _carried_on(turns: DataFrame) -> DataFrame:
    """Positions and products from the start of each conversation, across ranges.

    The driver reads two rows for each range, never turns or conversations.
    """
    last = F.max_by(F.struct("conv_id", "position", "a", "b"), F.struct("conv_id", "position")).alias("last")
    ends = turns.groupBy("part").agg(F.min("conv_id").alias("first"), last).orderBy("part").collect()
    carries, conv, carried = {}, None, (0, np.uint64(1), np.uint64(0))
    with np.errstate(over="ignore"):
        for end in ends:
            own = end["last"]["position"], *(np.array([end["last"][x]], dtype=np.int64).view(np.uint64)[0] for x in "ab")
            if end["first"] == conv:
                carries[end["part"]] = conv, *carried
            if end["last"]["conv_id"] == conv:
                own = carried[0] + own[0], *then(carried[1:], own[1:])
            conv, carried = end["last"]["conv_id"], own

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, ids = batch.column("part").to_numpy(), batch.column("conv_id").to_numpy()
            position = batch.column("position").to_numpy().copy()
            products = [x.copy() for x in _columns(batch, "a", "b", "before_a", "before_b")]
            for part in np.unique(parts).tolist():
                if part in carries:
                    conv, count, *earlier = carries[part]
                    on = (parts == part) & (ids == conv)
                    position[on] += count
                    for i in (0, 2):
                        products[i][on], products[i + 1][on] = then(earlier, (products[i][on], products[i + 1][on]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(position), *(pa.array(x.view(np.int64)) for x in products), *batch.columns[8:11]],
                names=batch.schema.names[:11])

    return turns.mapInArrow(run, TURN)


def _forks(turns: DataFrame) -> DataFrame:
    """One row for each conversation: the length of its head, the map (a, b) from own to rebuilt products, and its end node."""
    own = turns.groupBy("conv_id").agg(F.min("base_id").alias("base_id"), F.min("head").alias("head"), F.max("position").alias("own_turns"))
    at = turns.select("conv_id", "position", "a", "b")
    heads = own.select("base_id", "head").distinct().join(own.select(F.col("conv_id").alias("base_id"), F.col("own_turns").alias("base_turns")), "base_id")
    heads = heads.select("base_id", "head", F.least("head", "base_turns").alias("h"))
    heads = heads.join(at.toDF("base_id", "h", "head_a", "head_b"), ["base_id", "h"])
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    forks = own.join(heads, ["base_id", "head"], "left").withColumn("cut", F.least("head", "own_turns"))
    forks = forks.join(at.toDF("conv_id", "cut", "cut_a", "cut_b"), ["conv_id", "cut"], "left")
    forks = forks.join(at.toDF("conv_id", "own_turns", "all_a", "all_b"), ["conv_id", "own_turns"])
    for name, empty in (("h", zero), ("head_a", one), ("head_b", zero), ("cut_a", one), ("cut_b", zero)):
        forks = forks.withColumn(name, F.coalesce(name, empty))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shift = then(_columns(batch, "head_a", "head_b"), undone(_columns(batch, "cut_a", "cut_b")))
            end = then(shift, _columns(batch, "all_a", "all_b"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("conv_id", "base_id", "head", "h")), *(pa.array(x.view(np.int64)) for x in (*shift, *end))],
                names=["conv_id", "base_id", "head", "h", "shift_a", "shift_b", "end_a", "end_b"])

    return forks.mapInArrow(run, "conv_id bigint, base_id bigint, head bigint, h bigint, shift_a bigint, shift_b bigint, end_a bigint, end_b bigint")


def _members(turns: DataFrame, forks: DataFrame, *sums: str) -> DataFrame:
    """Sums over conversations for each node that they pass down to depth ``deepest``, with the smallest conversation.

    One row stands for all conversations with the same head, so it is not repeated for each of them.
    """
    added = [F.sum(x).alias(x) for x in sums] + [F.min("conv_id").alias("owner")]
    bases = forks.groupBy("base_id", F.least("h", "deepest").alias("h")).agg(*added).where("h > 0")
    shared = bases.join(turns.withColumnRenamed("conv_id", "base_id").drop("head"), "base_id").where("position <= h")
    own = turns.drop("base_id", "head").join(forks, "conv_id").where("position > head and position - head + h <= deepest")
    own = own.withColumn("position", F.expr("position - head + h")).withColumn("owner", F.col("conv_id"))
    rest = ["position", "ref1", "ref2", "chars", "owner", *sums]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shift = _columns(batch, "shift_a", "shift_b")
            node, parent = then(shift, _columns(batch, "a", "b")), then(shift, _columns(batch, "before_a", "before_b"))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x.view(np.int64)) for x in (*node, *parent)), *(batch.column(c) for c in rest)],
                names=["node_a", "node_b", "parent_a", "parent_b", *rest])

    schema = ", ".join(f"{c} bigint" for c in ("node_a", "node_b", "parent_a", "parent_b", *rest))
    own = own.select("shift_a", "shift_b", "a", "b", "before_a", "before_b", *rest).mapInArrow(run, schema)
    shared = shared.select(F.col("a").alias("node_a"), F.col("b").alias("node_b"), F.col("before_a").alias("parent_a"), F.col("before_b").alias("parent_b"), *rest)
    root = forks.where("deepest >= 0").agg(*added).where("owner is not null")
    nothing = {c: F.lit(None).cast("bigint") for c in ("parent_a", "parent_b")} | {c: F.lit(0).cast("bigint") for c in ("node_b", "position", "ref1", "ref2", "chars")}
    root = root.withColumns({"node_a": F.lit(1).cast("bigint"), **nothing}).select(*shared.columns)
    return own.unionByName(shared).unionByName(root)


def _nodes(members: DataFrame) -> DataFrame:
    """One row for each node; all its members must refer to the same last turn and come from the same node."""
    same = ["parent_a", "parent_b", "position", "ref1", "ref2"]
    found = members.groupBy("node_a", "node_b").agg(
        F.sum("n").alias("n"), F.min("owner").alias("owner"), F.min("chars").alias("chars"),
        *(F.min(c).alias(c) for c in same), *(F.max(c).alias(f"max_{c}") for c in same))
    equal = " and ".join(f"{c} <=> max_{c}" for c in same)
    checked = F.when(F.expr(equal), F.col("n")).otherwise(F.raise_error(F.lit("two beginnings of conversations have the same fingerprint")).cast("bigint"))
    return found.select("node_a", "node_b", "parent_a", "parent_b", F.col("position").alias("depth"), "owner", "chars", checked.alias("n"))


def _with_chain_sums(nodes: DataFrame) -> DataFrame:
    """``leaves`` and ``saved`` summed over the nodes of the same owner from each node down."""
    nodes = nodes.withColumn("block", F.expr(f"depth div {BLOCK}"))
    down = Window.partitionBy("owner", "block").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    below = Window.partitionBy("owner").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = nodes.groupBy("owner", "block").agg(F.sum("leaf").alias("leaf"), F.sum("saves").alias("saves"))
    blocks = blocks.select("owner", "block", F.sum("leaf").over(below).alias("more_leaves"), F.sum("saves").over(below).alias("more_saved"))
    inside = nodes.withColumns({"leaves": F.sum("leaf").over(down), "saved": F.sum("saves").over(down)})
    return inside.join(blocks, ["owner", "block"]).withColumns({
        "leaves": F.expr("leaves + coalesce(more_leaves, 0)"), "saved": F.expr("saved + coalesce(more_saved, 0)")}).drop("block", "more_leaves", "more_saved")


def _id_hashes(forks: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    Ids travel in blocks, and the task that hashes a node holds one block at a time.
    """
    listed = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    kinds = pa.schema([("node_a", pa.int64()), ("node_b", pa.int64()), ("ends_sha256", pa.string())])
    blocks = forks.groupBy("end_a", "end_b", F.expr(f"floor(conv_id / {BLOCK})").alias("block")).agg(listed.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, hashed = None, None
        for batch in batches:
            rows = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("end_a", "end_b", "ids")), strict=True):
                if (a, b) == node:
                    hashed.update(b"," + ids.encode())
                    continue
                if node:
                    rows.append({"node_a": node[0], "node_b": node[1], "ends_sha256": hashed.hexdigest()})
                node, hashed = (a, b), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist(rows, schema=kinds)
        if node:
            yield pa.RecordBatch.from_pylist([{"node_a": node[0], "node_b": node[1], "ends_sha256": hashed.hexdigest()}], schema=kinds)

    ordered = blocks.repartition("end_a", "end_b").sortWithinPartitions("end_a", "end_b", "block")
    return ordered.mapInArrow(run, "node_a bigint, node_b bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """All nodes of the trie of ``turns`` (conv_id, turn, role, text, and for continued conversations base_id and head).

    A node is named by its smallest member ``conv_id`` and its ``depth``.
    ``n_leaves`` and ``saved_tokens`` cover its whole subtree, itself included;
    a node saves its last text's characters once for each member but one.
    ``ends_sha256`` is a checksum of the members that have no further turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), F.col("base_id").cast("bigint"), F.greatest(F.coalesce("head", F.lit(0)), F.lit(0)).cast("bigint").alias("head"),
        "turn", role.alias("role"), F.length(text).cast("bigint").alias("chars"), F.unhex(F.sha2(content, 256)).alias("digest"))
    turns = materialised(_carried_on(materialised(_multiplied(rows), "trie-ranges")), "trie-turns")
    forks = materialised(_forks(turns), "trie-forks")

    every = forks.withColumns({"deepest": F.lit((1 << 63) - 1), "n": F.lit(1).cast("bigint")})
    nodes = materialised(_nodes(_members(turns, every, "n")), "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("node_a"), F.col("parent_b").alias("node_b")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, ["node_a", "node_b"], "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0).cast("bigint")), "leaf": F.col("n_children").isNull().cast("bigint"), "saves": F.expr("(n - 1) * chars")})
    nodes = materialised(_with_chain_sums(nodes), "trie-chains")

    chains = nodes.groupBy(F.col("owner").alias("conv_id")).agg(
        (F.min("depth") - 1).alias("deepest"), F.sum("leaf").alias("other_leaves"), F.sum("saves").alias("other_saved"))
    hanging = _members(turns, forks.join(chains, "conv_id"), "other_leaves", "other_saved")
    hanging = hanging.groupBy("node_a", "node_b").agg(F.sum("other_leaves").alias("other_leaves"), F.sum("other_saved").alias("other_saved"))
    parents = nodes.select(F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), F.col("owner").alias("parent_conv_id"))
    found = nodes.join(hanging, ["node_a", "node_b"], "left").join(_id_hashes(forks), ["node_a", "node_b"], "left")
    return found.join(parents, ["parent_a", "parent_b"], "left").select(
        F.col("owner").alias("conv_id"), "depth", "parent_conv_id", F.col("n").alias("n_convs"), "n_children",
        F.expr("leaves + coalesce(other_leaves, 0)").alias("n_leaves"), F.expr("saved + coalesce(other_saved, 0)").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
