"""Approximate nearest neighbours by largest inner product, over shards with a search graph each.

Equal vectors are stored once with their smallest ids. The stored vectors are
dealt over shards by a hash, each of a size that one task can index in memory.
Queries go to every shard in blocks, and the best answers of all shards are
merged. Scores are computed from the original vectors in double precision.

Vectors that are null, zero, or hold null or non-finite components take no part,
nor do rows without an id. Where an id repeats, its first vector in order
counts. Vectors are only compared with vectors of the same length. A query with
fewer candidates than asked for gets all of them; empty tables give no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.corpus import materialised, read_corpus
from eventide.llm.graph_index import GraphIndex

SHARD_ROWS = 8_192
QUERY_ROWS = 4_096


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(rows: DataFrame, is_query: Column, count: int = 20, shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS,
            width: int = 96) -> DataFrame:
    """The ``count`` nearest other rows of each query among ``vec_id``, ``embedding``.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller id. ``width`` is how many candidates a search keeps: more
    find more of the true neighbours and take longer.
    """
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    rows = rows.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min("embedding").alias("vector"))
    rows = materialised(rows.withColumn("is_query", is_query), "neighbours-vectors")

    # a query never needs more than count + 1 of equal vectors, itself included
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    stored = rows.withColumn("place", place).where(F.col("place") <= count + 1).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    stored = materialised(stored, "neighbours-stored")
    n, asked = stored.count(), rows.where("is_query").count()
    shards, blocks = max(1, -(-n // shard_rows)), max(1, -(-asked // query_rows))
    shard = F.pmod(F.xxhash64(F.element_at("ids", 1)), F.lit(shards)).cast("int")

    def build(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(group.vector.to_numpy()).astype(np.float32)
        index = GraphIndex.build(vectors)
        group = group.assign(neighbours=list(index.neighbours))
        return group.assign(node=np.arange(len(group)))

    graph = stored.select(F.size("vector").alias("dims"), shard.alias("shard"), "vector", "ids").groupBy("dims", "shard").applyInPandas(
        build, "dims int, shard int, vector array<double>, ids array<bigint>, neighbours array<int>, node int")
    graph = materialised(graph, "neighbours-graph")

    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if index.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        index = index.sort_values("node")
        vectors, asked = np.stack(index.vector.to_numpy()).astype(np.float64), np.stack(queries.vector.to_numpy()).astype(np.float64)
        ids, graph = index.ids.to_numpy(), GraphIndex(vectors.astype(np.float32), np.stack(index.neighbours.to_numpy()))
        parts = []
        for query_id, query, found in zip(queries.vec_id.tolist(), asked, graph.search(asked.astype(np.float32), count + 1, width), strict=True):
            scores = (vectors[found] * query).sum(axis=1)
            members = np.concatenate([ids[i] for i in found])
            scores = np.repeat(scores, [len(ids[i]) for i in found])
            other = members != query_id
            members, scores = members[other], scores[other]
            best = np.lexsort((members, -scores))[:count]
            parts.append(pd.DataFrame({"query_id": query_id, "vec_id": members[best], "score": scores[best]}))
        return pd.concat(parts)

    number = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    asked = rows.where("is_query").select(F.size("vector").alias("dims"), block.alias("block"), "vec_id", "vector", number(shards).alias("shard"))
    keys = ["dims", "shard", "block"]
    answers = graph.withColumn("block", number(blocks)).groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    return nearest(read_corpus(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
