"""Reading the corpus tables and naming scratch space, shared by the text jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

#: One word: a run of characters other than space and the controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_corpus(spark: SparkSession, base_dir: str, table: str = "documents") -> DataFrame:
    """A table of the corpus.

    Spark hands 10,000 rows at once to Python by default, which is much memory
    for rows that hold whole texts. A session with that default gets 1,000.
    """
    if spark.conf.get(_BATCH_ROWS) == "10000":
        spark.conf.set(_BATCH_ROWS, "1000")
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new path in the shared folder that ``spark.checkpoint.dir`` names.

    All executors and the driver must see it, so it is never a local temporary
    folder on a cluster; a ``local`` master without the setting gets one.
    """
    from eventide.session import scratch_path

    return scratch_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def materialised(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back: later steps survive lost executors."""
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder`` (default: the folder ``TOKENIZER_DIR`` names).

    It is read once where the job starts and travels with the task code, so
    executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
