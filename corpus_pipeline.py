"""From raw documents to training sequences.

Each stage takes the documents that the one before has left, and all but the
last return documents with the same columns. ``run`` writes every stage's
result to the shared folder, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.corpus import materialised, read_corpus, tokenizer_file
from eventide.llm.mixing import shared_out
from eventide.llm.packing import pack
from eventide.llm.repeats import readable, without_repeats
from eventide.llm.simhash import without_near_duplicates
from eventide.llm.toxicity import train


#: Shortest repeated passage that is removed: some 45 words.
REPEATED_BYTES = 240


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the toxic examples among ``docs`` does not reject."""
    model = train(docs, read_corpus(spark, sf_dir, "labels"))
    return docs.where(model.of(docs["text"]) < 0.5)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, or any if none has an id."""
    return without_near_duplicates(docs, shingle=4, max_bits=4)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less all passages of ``REPEATED_BYTES`` or more that also occur elsewhere; emptied documents go."""
    found = without_repeats(docs, lambda kept: kept, length=REPEATED_BYTES, gram=REPEATED_BYTES // 3)
    text = readable(F.col("kept"), F.col("n_removed") > 0)
    cut = found.where("n_removed = 0 or octet_length(kept) > 0").select("doc.*", text.alias("text"), "n_removed")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents, as often and in the order in which the mix of sources takes them."""
    return shared_out(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1024 token ids."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("repeated_passages", without_repeated_passages),
    ("source_mix", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = materialised(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
