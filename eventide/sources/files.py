"""File readers: plain log lines, headerless CSV with a fixed schema, and
compressed files spread over nested folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventide.session import use_utc

ORDER_CSV_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("event_type", T.StringType()),
    T.StructField("tx_id", T.StringType()), T.StructField("ts", T.LongType()),
])

READING_CSV_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("ts", T.LongType()),
    T.StructField("temperature", T.DoubleType()), T.StructField("seq", T.LongType()),
])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``); an empty line gives an empty string
    and the final newline adds no row.  A folder is read file by file in parallel."""
    return spark.read.text(path)


def stream_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The same lines as a stream of the files appearing under ``path``."""
    return spark.readStream.text(path)


def read_headerless_csv(spark: SparkSession, path: str, schema: T.StructType = ORDER_CSV_SCHEMA) -> DataFrame:
    """Headerless comma-separated files with a fixed schema; an empty field is null."""
    use_utc(spark)
    return spark.read.schema(schema).option("header", "false").option("mode", "PERMISSIVE").csv(path)


def read_nested_compressed(spark: SparkSession, top: str, schema: T.StructType = READING_CSV_SCHEMA) -> DataFrame:
    """Every file below ``top``, at any depth, as headerless CSV; compressed
    files (``.gz``, ``.bz2``, ...) are decompressed according to their name."""
    use_utc(spark)
    return spark.read.schema(schema).option("header", "false").option("recursiveFileLookup", "true").csv(top)
