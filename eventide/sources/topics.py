"""Reading message topics from a Kafka broker.

Transport is kept apart from decoding: these readers only deliver each
message's ``value`` as text (plus its coordinates), and the jobs decode that
column exactly as they decode the message-log table.  Progress is recorded in
the streaming checkpoint, not in consumer-group offsets.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_topic(spark: SparkSession, servers: str, topic: str, start: str = "earliest",
                start_timestamp_ms: int | None = None, start_offsets: dict[int, int] | None = None) -> DataFrame:
    """A topic as a stream of ``msg_offset, partition_no, event_time, msg_key, value``.

    ``start`` is ``"earliest"`` or ``"latest"``; ``start_timestamp_ms`` starts
    every partition at its first message at or after that time instead, and
    ``start_offsets`` each partition at its own offset (-2: the earliest). All of
    them count at the first start only.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    if start_timestamp_ms is not None:
        reader = reader.option("startingTimestamp", str(start_timestamp_ms))
    elif start_offsets is not None:
        reader = reader.option("startingOffsets", json.dumps({topic: {str(p): o for p, o in start_offsets.items()}}))
    else:
        reader = reader.option("startingOffsets", start)
    return reader.load().select(
        F.col("offset").alias("msg_offset"), F.col("partition").alias("partition_no"),
        F.col("timestamp").alias("event_time"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"))
