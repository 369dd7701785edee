"""Near-duplicate documents by the share of word shingles that they have in common.

Two documents are linked if their sets of shingles overlap by ``similarity`` or
more (intersection by union). Groups are what chains of links connect.

1. Every shingle gets one hash. Its upper bits choose one of ``BINS`` bins, and
   each bin keeps its least hash, so one pass over a set gives its whole
   signature. An empty bin copies a filled one, which it finds by a fixed random
   walk, the same for all documents.
   One bit of each bin makes a short sketch that travels with the document.
2. ``ROWS`` neighbouring bins form a band, and documents with an equal band meet
   in a bucket. The centre of a bucket is the document that meets most others.
   Each is compared with the centre whose sketch is nearest, then with further
   centres of its buckets that it is not connected with. This connects most
   groups, and the pairs grow with the members, not with their square.
3. Links that lead past the centres are found by rare shingles, among documents
   that meet in a bucket and are not connected yet. With the shingles of all
   sets in one order, rarest first, linked sets share one near their beginnings,
   and what follows it in both must be enough for the overlap. This loses no
   link, and few other pairs pass.
4. All links are confirmed on the full sets, and no pair is compared twice.

Documents with equal sets are one node, so copies cost nothing. A pair at the
limit of 0.85 shares a given band with probability 0.38 and misses all 42 bands
once in 400 million times.

Null, empty and blank texts have no shingles and are linked with nothing; a text
with fewer words than a shingle has one, all its words. Null doc_ids never name a
group that has another id. Repeated rows are copies; further columns of any name
are ignored. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.components import components
from eventide.llm.corpus import materialised, read_corpus
from eventide.llm.words import slices, split_words, word_hashes

BINS = 256
ROWS = 6
BANDS = BINS // ROWS
#: Bits by which two sketches may differ beyond what is expected at the limit, before full sets are compared.
SPARE_BITS = 25
#: Bits for each text in the table that tells which texts are read again, and the most that it has (16 MB).
TABLE_BITS, MOST_BITS = 16, 1 << 27
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _stirred(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, rising within each text, and where each text's end."""
    words, ends = split_words(pc.ascii_lower(texts))
    hashes = _stirred(np.append(word_hashes(words), np.zeros(shingle, dtype=np.uint64)))
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    sizes = ends - starts
    counts = np.where(sizes >= shingle, sizes - shingle + 1, np.minimum(sizes, 1))
    text = np.repeat(np.arange(len(ends)), counts)
    first = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[text]
    found = np.zeros(len(text), dtype=np.uint64)
    for i in range(shingle):
        # a text of fewer words is one shingle of them all
        found = _stirred(found + hashes[first + i] * (first + i < ends[text]) + np.uint64(i + 1))
    bounds = np.concatenate([[0], np.cumsum(counts)]).tolist()
    for a, b in zip(bounds, bounds[1:], strict=False):
        found[a:b].sort()
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
    return found[new], np.searchsorted(text[new], np.arange(len(ends)), "right")


def _walk(step: int) -> np.ndarray:
    """Where each empty bin looks at its ``step``-th try."""
    return (_stirred(np.arange(BINS, dtype=np.uint64) + np.uint64(BINS * (step + 1))) % np.uint64(BINS)).astype(np.int64)


def signatures(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The least hash of every bin, one row for each set; sets must not be empty."""
    text = np.searchsorted(ends, np.arange(len(hashes)), "right")
    slot = text * BINS + (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]])) if len(slot) else slot
    least = np.zeros(len(ends) * BINS, dtype=np.uint64)
    filled = np.zeros(len(ends) * BINS, dtype=bool)
    least[slot[first]], filled[slot[first]] = hashes[first], True
    empty, step = np.flatnonzero(~filled), 0
    while len(empty):
        source = empty - empty % BINS + _walk(step)[empty % BINS]
        hit = filled[source]
        least[empty[hit]] = least[source[hit]]
        empty, step = empty[~hit], step + 1
    return least.reshape(-1, BINS)


def band_hashes(found: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature."""
    out = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(found), 1))
    for i in range(ROWS):
        out = _stirred(out + found[:, i : BANDS * ROWS : ROWS])
    return out.view(np.int64)


def set_hashes(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each set."""
    sizes = np.diff(ends, prepend=0)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_stirred(hashes), dtype=np.uint64)])
    return _stirred(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(values))


def _sketched(docs: DataFrame, shingle: int, least: int) -> DataFrame:
    """For each row ``doc_id``, ``text_hash``, ``node`` (hash of the set), ``n`` (its size), ``bands`` and ``sketch``.

    Sets of fewer than ``least`` shingles can only be linked with equal ones; their bands and sketch are empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                hashes, ends = shingle_sets(part.column(2), shingle)
                sizes = np.diff(ends, prepend=0)
                wide = sizes >= least
                kept = np.repeat(wide, sizes)
                found = signatures(hashes[kept], np.cumsum(sizes[wide]))
                lists = _lists(band_hashes(found).ravel(), np.cumsum(np.where(wide, BANDS, 0)))
                bits = np.packbits((found & np.uint64(1)).astype(bool), axis=1).view(np.int64)
                sketches = _lists(bits.ravel(), np.cumsum(np.where(wide, BINS // 64, 0)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(set_hashes(hashes, ends)), pa.array(sizes.astype(np.int64)), lists, sketches],
                    names=["doc_id", "text_hash", "node", "n", "bands", "sketch"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, "doc_id bigint, text_hash bigint, node bigint, n bigint, bands array<bigint>, sketch array<bigint>")


def _places(hashes: Column, bits: int) -> list[Column]:
    """The two bits of a table of ``bits`` bits that stand for a hash."""
    return [F.pmod(hashes, F.lit(bits)), F.pmod(F.xxhash64(hashes), F.lit(bits))]


def _table(hashes: DataFrame, bits: int) -> np.ndarray:
    """A table of ``bits`` bits with those set that stand for the column ``text_hash``."""
    places = hashes.select(F.explode(F.array(*_places(F.col("text_hash"), bits))).alias("place"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod("place", F.lit(64)).cast("int"))
    words = places.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("set")).toArrow()
    table = np.zeros(bits // 64, dtype=np.int64)
    table[words["word"].to_numpy()] = words["set"].to_numpy()
    return table


def _full_sets(docs: DataFrame, hashes: DataFrame, shingle: int) -> DataFrame:
    """``node`` and all ``shingles`` of the texts with these hashes, and of a few others.

    Texts are chosen where they are read, by a small table of bits, so that only sets travel.
    """
    bits = min(MOST_BITS, 64 << (TABLE_BITS * hashes.count() // 64).bit_length())
    table = _table(hashes, bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (c.to_numpy() for c in batch.columns[:2])
            wanted = (table[one >> 6] >> (one & 63)) & (table[other >> 6] >> (other & 63)) & 1
            for part in slices(batch.filter(pa.array(wanted.astype(bool))), 2):
                hashes, ends = shingle_sets(part.column(2), shingle)
                yield pa.RecordBatch.from_arrays([pa.array(set_hashes(hashes, ends)), _lists(hashes.view(np.int64), ends)], names=["node", "shingles"])

    texts = docs.select(*(p.alias(f"place_{i}") for i, p in enumerate(_places(F.xxhash64("text"), bits))), "text")
    return texts.mapInArrow(run, "node bigint, shingles array<bigint>").dropDuplicates(["node"]).withColumn("n", F.size("shingles").cast("bigint"))


def _stars(met: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of each member ``node`` with the centres of its buckets that fit in size and sketch, and how many bits of the sketches are ``differing``."""
    centre = F.max(F.struct("weight", "node", "n", "sketch")).over(Window.partitionBy("bucket"))
    pairs = met.select("node", "bucket").join(members, "node").withColumn("centre", centre).where("node <> centre.node")
    differing = sum((F.bit_count(F.get("sketch", F.lit(i)).bitwiseXOR(F.get("centre.sketch", F.lit(i)))) for i in range(BINS // 64)), F.lit(0))
    fits = (100 * F.least("n", "centre.n") >= percent * F.greatest("n", "centre.n")) & (F.col("differing") <= BINS * (100 - percent) // 200 + SPARE_BITS)
    ends = F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")
    return pairs.withColumn("differing", differing).where(fits).select("node", "differing", *ends).distinct()


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs that are not connected yet."""
    one, other = (groups.select(F.col("node").alias(x), F.col("component").alias(f"group_{x}")) for x in "ab")
    return pairs.join(one, "a", "left").join(other, "b", "left").where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")


def _unconnected(met: DataFrame, groups: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the members of buckets that hold several components."""
    labelled = met.select("node", "bucket").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    bucket = Window.partitionBy("bucket")
    several = F.min("component").over(bucket) != F.max("component").over(bucket)
    return labelled.withColumn("several", several).where("several").select("node", "component").distinct()


def _rare_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of different components that can overlap enough, by the rarest shingle that they share.

    ``left`` counts the shingles of a set from a place on that others have too.
    Linked sets have at least their overlap left at the first one they share.
    """
    every = sets.select("node", F.explode("shingles").alias("shingle"))
    shared = materialised(every.groupBy("shingle").agg(F.count(F.lit(1)).alias("k")).where("k > 1"), "minhash-shared")
    ordered = every.join(shared, "shingle").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("k", "shingle"))).alias("rising"))
    least = F.ceil(F.col("n") * percent / 100)
    first = F.slice("rising", F.lit(1), F.greatest(F.size("rising") - least + 1, F.lit(0)).cast("int"))
    begun = ordered.join(sets.select("node", "component", "n"), "node").select("node", "component", "n", F.size("rising").alias("m"), F.posexplode(first).alias("i", "rare"))
    begun = materialised(begun.select("node", "component", "n", (F.col("m") - F.col("i")).alias("left"), "rare.shingle"), "minhash-rare")
    one, other = begun.alias("one"), begun.alias("other")
    enough = (100 + percent) * F.least("one.left", "other.left") >= percent * (F.col("one.n") + F.col("other.n"))
    apart = (F.col("one.node") < F.col("other.node")) & (F.col("one.component") != F.col("other.component"))
    pairs = one.join(other, (F.col("one.shingle") == F.col("other.shingle")) & apart & enough)
    return pairs.select(F.col("one.node").alias("a"), F.col("other.node").alias("b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets overlap by at least ``percent`` in a hundred."""
    one, other = (sets.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(one, "a").join(other, "b").where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups with those made one that new links connect."""
    one, other = (groups.select(F.col("node").alias(x), F.col("component").alias(f"group_{x}")) for x in "ab")
    between = links.join(one, "a", "left").join(other, "b", "left").select(
        F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b"))
    moved = components(between).select(F.col("node").alias("component"), F.col("component").alias("now"))
    single = moved.join(groups, "component", "left_anti").select(F.col("component").alias("node"), F.col("now").alias("component"))
    return groups.join(moved, "component", "left").select("node", F.coalesce("now", "component").alias("component")).unionByName(single)


def similar_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that links lead to."""
    least = -(-percent // (100 - percent)) if percent < 100 else 1 << 40  # smaller sets cannot differ and still be linked
    rows = materialised(_sketched(docs, shingle, least), "minhash-rows")
    nodes = rows.where("n > 0").groupBy("node").agg(
        F.min("doc_id").alias("first"), F.min("text_hash").alias("text_hash"), F.first("n").alias("n"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    nodes = materialised(nodes, "minhash-nodes")
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    met = materialised(banded.withColumn("k", F.count(F.lit(1)).over(Window.partitionBy("bucket"))).where("k > 1"), "minhash-met")
    # sizes and sketches join only the few members that share a bucket
    weights = met.groupBy("node").agg(F.sum("k").alias("weight"))
    members = materialised(weights.join(nodes.select("node", "n", "sketch", "text_hash"), "node"), "minhash-members")
    sets = materialised(_full_sets(docs, members.select("text_hash"), shingle), "minhash-sets")

    stars = materialised(_stars(met, members.drop("text_hash"), percent), "minhash-stars")
    nearest = stars.groupBy("node").agg(F.min(F.struct("differing", "a", "b")).alias("pair")).select("pair.a", "pair.b")
    tested = materialised(nearest.distinct(), "minhash-pairs")
    groups = materialised(components(_confirmed(tested, sets, percent)), "minhash-groups")
    others = stars.select("a", "b").distinct().join(tested, ["a", "b"], "left_anti")
    others = materialised(_apart(others, groups), "minhash-pairs")
    groups = materialised(_joined(groups, _confirmed(others, sets, percent)), "minhash-groups")

    sets = materialised(sets.join(_unconnected(met, groups), "node"), "minhash-apart")
    rare = _rare_pairs(sets, percent).join(tested.unionByName(others), ["a", "b"], "left_anti")
    links = materialised(_confirmed(materialised(rare, "minhash-pairs"), sets, percent), "minhash-links")
    if not links.isEmpty():
        groups = materialised(_joined(groups, links), "minhash-groups")

    nodes = nodes.join(groups, "node", "left").select("node", "first", F.coalesce("component", "node").alias("component"))
    nodes = materialised(nodes, "minhash-named")
    named = nodes.join(nodes.groupBy("component").agg(F.min("first").alias("component_id")), "component").select("node", "component_id")
    linked = rows.where("n > 0").join(named, "node").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return linked.unionByName(rows.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with the group of near copies that share 85% of their three-word shingles; one of each group is kept."""
    found = similar_groups(read_corpus(spark, base_dir), shingle=3, percent=85)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
