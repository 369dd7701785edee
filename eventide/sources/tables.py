"""Fixed schemas of the raw event tables and a reader that applies them.

Each table is read with its declared schema (no inference), so a job sees the
same column types whatever the files hold, and Catalyst can prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventide.session import use_utc

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": _schema(("user_id", _L), ("item_id", _L), ("category_id", _I), ("behavior", _S), ("ts", _L)),
    "access_log": _schema(("line_no", _L), ("line", _S)),
    "login_events": _schema(("user_id", _L), ("ip", _S), ("login_state", _S), ("ts", _L), ("seq", _L)),
    "gateway_logins": _schema(("user_id", _L), ("ip", _S), ("login_state", _S), ("ts", _L), ("seq", _L)),
    "order_events": _schema(("order_id", _L), ("event_type", _S), ("tx_id", _S), ("ts", _L)),
    "receipts": _schema(("tx_id", _S), ("pay_channel", _S), ("ts", _L)),
    "ad_clicks": _schema(("user_id", _L), ("ad_id", _L), ("province", _S), ("city", _S), ("ts", _L)),
    "marketing_events": _schema(("user_id", _L), ("behavior", _S), ("channel", _S), ("ts", _L)),
    "sensor_readings": _schema(("id", _S), ("ts", _L), ("temperature", _D), ("seq", _L)),
    "device_readings": _schema(("device_id", _L), ("electric", _S), ("ts", _L)),
    "change_records": _schema(("msg_offset", _L), ("value", _S)),
    "topic_records": _schema(
        ("msg_offset", _L), ("topic", _S), ("partition_no", _I), ("event_time", T.TimestampType()),
        ("msg_key", _S), ("value", _S),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<base>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its fixed schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def as_stream_glob(path: str) -> str:
    """A glob matching exactly ``path``, so a file stream accepts a single file
    as well as a folder of files."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


#: Files that a stream reads in one batch unless told otherwise, so that waiting input gets many restart points.
FILES_PER_BATCH = 64


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table as a stream of its files, oldest first.

    New files appearing under the table are picked up by later micro-batches;
    the stream's checkpoint records which files were processed.
    """
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false").option(
        "maxFilesPerTrigger", str(max_files_per_trigger or FILES_PER_BATCH))
    return reader.parquet(as_stream_glob(table_path(base_dir, name)))
