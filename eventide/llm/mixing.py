"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots, each filled with a block of the same number of
words from one source. Slot ``i`` goes to the source whose share of the
cumulative weights holds the golden-ratio point ``frac(i * phi)``, so every
stretch of the mix, however short, has the sources close to their weights. A
source's blocks are its documents in shuffled order, cut into equal blocks; its
k-th slot takes its k-th block, and a source that is used more often than it is
long starts again from its first document.

Documents without words, or with a null text, have size 0 and are never taken.
A null source is a source of its own, the last in order. Null doc_ids and
repeated rows are allowed, each row being a document; an empty table gives an
empty mix. The order depends on contents alone, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.corpus import materialised, read_corpus
from eventide.operators.scan import CHUNK, carry

GOLDEN = 0.6180339887498949
#: Slots or shuffled documents that are numbered together; keeps each window of a large source small.
SLOTS_TOGETHER, PARTS_OF_SOURCE = 65_536, 1_024
SHARE_BINS = 1_024


def word_count(text: Column) -> Column:
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.coalesce(F.size(words), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """Words that the mix should take from each source, in proportion to its weight.

    Sources in order get ``weights`` in turn. Together they are to give as many
    words as there are. A source gives at most ``most_repeats`` times its size;
    what that leaves over is shared by the others, again by weight. With
    sources sorted by the level at which they reach their limit, that fills up
    all of them to one common level. One row for each source.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("rank", F.row_number().over(order))
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = ranked.withColumn("weight", turn).withColumn("most", most_repeats * F.col("source_size"))
    everything = Window.partitionBy()
    full = Window.orderBy(F.col("most") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(full), F.lit(0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full), F.lit(0)))
    ranked = ranked.withColumn("level", level)
    target = F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight"))
    return ranked.select("source", "rank", "source_size", target.alias("target"))


def schedule(spark: SparkSession, targets: DataFrame, block: int) -> DataFrame:
    """``slot``, ``rank`` (of the source) and ``turn`` (the source's slots before it)."""
    wanted = targets.withColumn("turns", F.ceil(F.round("target") / block))
    n = wanted.agg(F.sum("turns")).first()[0] or 0
    running = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    shares = wanted.where("turns > 0").select("rank", "turns", F.sum("turns").over(running).alias("to"))
    shares = shares.select("rank", "turns", ((F.col("to") - F.col("turns")) / max(n, 1)).alias("lo"), (F.col("to") / max(n, 1)).alias("hi"))
    bin_of = lambda x: F.floor(x * SHARE_BINS)
    by_bin = shares.withColumn("bin", F.explode(F.sequence(bin_of(F.col("lo")), bin_of(F.col("hi")))))
    slots = spark.range(n).select(F.col("id").alias("slot"), ((F.col("id") + 1) * GOLDEN % 1).alias("u"))
    dealt = slots.withColumn("bin", bin_of(F.col("u"))).join(by_bin, "bin").where("u >= lo and u < hi")
    dealt = dealt.select("slot", "rank", F.floor(F.col("slot") / SLOTS_TOGETHER).alias(CHUNK))
    within = F.row_number().over(Window.partitionBy("rank", CHUNK).orderBy("slot")) - 1
    dealt = carry(dealt, ["rank"], F.count(F.lit(1)), "sum", "earlier")
    dealt = dealt.select("slot", "rank", (F.coalesce("earlier", F.lit(0)) + within).alias("turn"))
    # the points miss a source's number of slots by a few: spare slots are dropped, missing ones close the mix
    got = wanted.join(dealt.groupBy("rank").agg(F.count(F.lit(1)).alias("got")), "rank", "left").fillna(0, ["got"])
    missing = got.where("turns > got").select("rank", F.explode(F.sequence(F.col("got"), F.col("turns") - 1)).alias("turn"))
    missing = missing.select((F.lit(n) + F.col("turn")).alias("slot"), "rank", "turn")
    kept = dealt.join(wanted.select("rank", "turns"), "rank").where("turn < turns").drop("turns")
    return kept.unionByName(missing)


def mix(sized: DataFrame, targets: DataFrame, block: int = 4_096) -> DataFrame:
    """The mix as pieces of documents: ``slot``, all columns of ``sized``, ``use`` (the source's passes before), ``start`` and ``length`` in words.

    ``sized`` has ``source``, ``size`` and ``shuffle`` (a number that orders the
    documents at random); ``targets`` comes from ``source_targets``.
    """
    known = targets.select(F.col("source").alias("_source"), "rank", "source_size", F.round("target").cast("bigint").alias("words"))
    part = F.shiftrightunsigned("shuffle", 54).cast("bigint") % PARTS_OF_SOURCE
    docs = sized.where("size > 0").join(known, F.col("source").eqNullSafe(F.col("_source"))).withColumn(CHUNK, part).drop("_source")
    order = Window.partitionBy("rank", CHUNK).orderBy("shuffle", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = carry(docs, ["rank"], F.sum("size"), "sum", "before")
    first = F.coalesce("before", F.lit(0)) + F.coalesce(F.sum("size").over(order), F.lit(0))
    placed = placed.withColumn("first", first).drop("before", CHUNK)
    passes = F.sequence(F.lit(0).cast("bigint"), F.greatest(F.ceil(F.col("words") / F.col("source_size")) - 1, F.lit(0)))
    runs = placed.withColumn("use", F.explode(passes)).withColumn("from", F.col("use") * F.col("source_size") + F.col("first"))
    runs = runs.withColumn("to", F.least(F.col("from") + F.col("size"), "words")).where("from < to")
    turn = lambda c: F.floor(c / block)
    runs = runs.withColumn("turn", F.explode(F.sequence(turn(F.col("from")), turn(F.col("to") - 1))))
    pieces = runs.join(schedule(sized.sparkSession, targets, block), ["rank", "turn"])
    lo, hi = F.greatest("from", F.col("turn") * block), F.least("to", (F.col("turn") + 1) * block)
    return pieces.select("slot", *sized.columns, "use", (lo - F.col("from")).alias("start"), (hi - lo).alias("length"))


def _sized(docs: DataFrame) -> DataFrame:
    """Size of each row, and ``shuffle`` and ``copy``, which together tell rows with words apart."""
    sized = docs.select(F.col("doc_id").cast("bigint"), "source", word_count(F.col("text")).alias("size"), shuffle_of("doc_id", "text"))
    # rows without words are never taken, so they need no number and meet in no task
    alone = F.when(F.col("size") == 0, F.monotonically_increasing_id())
    return _numbered(sized.withColumn("_alone", alone), "shuffle", "_alone").drop("_alone")


def shuffle_of(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id).cast("bigint"), text).alias("shuffle")


def _numbered(rows: DataFrame, *equal: str) -> DataFrame:
    """``copy`` counts rows that are ``equal``; its order depends on their contents alone."""
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy(*equal).orderBy("source")) - 1)


def words_taken(docs: DataFrame, block: int = 4_096) -> DataFrame:
    """What the mix takes of each document.

    Columns: ``doc_id``, ``copy`` (0, 1, ... for equal rows), ``size``,
    ``source_size`` and ``target`` (of its source), ``taken`` (words, repeats
    counted).
    """
    sized = materialised(_sized(docs), "mixing-sizes")
    targets = materialised(source_targets(sized), "mixing-targets")
    taken = mix(sized, targets, block).groupBy("shuffle", "copy").agg(F.sum("length").alias("taken"))
    rows = sized.where("size > 0").join(taken, ["shuffle", "copy"], "left").select(*sized.columns, "taken")
    rows = rows.unionByName(sized.where("size = 0").withColumn("taken", F.lit(0).cast("bigint")))
    goals = targets.select(F.col("source").alias("_source"), "source_size", "target")
    rows = rows.join(goals, F.col("source").eqNullSafe(F.col("_source")))
    return rows.select("doc_id", "copy", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def shared_out(docs: DataFrame, block: int = 4_096) -> DataFrame:
    """``docs`` in the order of the mix, each once for every time it is used.

    A document stands where the schedule takes its first words, so every stretch
    has the sources close to their weights, and a document's uses lie a whole
    pass over its source apart. Documents stay whole, so a source can exceed its
    target by a part of the last one taken.
    """
    sized = materialised(_sized(docs), "mixing-sizes")
    pieces = mix(sized, materialised(source_targets(sized), "mixing-targets"), block)
    uses = pieces.groupBy("shuffle", "copy", "use").agg(F.min(F.struct("slot", "start")).alias("at"))
    worded = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(
        F.struct(*docs.columns).alias("doc"), shuffle_of("doc_id", "text"), "source")
    # compared as a difference, copies are no key of the join, which can then use the order by ``shuffle``:
    # the texts move once for both steps
    placed = _numbered(worded, "shuffle").join(uses.withColumnRenamed("copy", "used"), "shuffle").where("copy - used = 0")
    placed = placed.select("doc", "at.slot", "shuffle")
    return placed.repartitionByRange("slot", "shuffle").sortWithinPartitions("slot", "shuffle").select("doc.*")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with the number of words that a mix by source weights takes of each."""
    return words_taken(read_corpus(spark, base_dir)).drop("copy")
