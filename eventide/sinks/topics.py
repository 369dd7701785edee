"""Publishing rows to a Kafka topic as comma-separated text values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def as_csv_value(df: DataFrame) -> DataFrame:
    """One ``value`` per row: the row's fields joined by commas (null as empty)."""
    return df.select(F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
                     .alias("value"))


def publish(stream: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Continuously publish a stream's rows; the checkpoint makes restarts resume."""
    return (as_csv_value(stream).writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).start())


def publish_batch(df: DataFrame, servers: str, topic: str) -> None:
    """Publish a table's rows once (for example, replaying a file into a topic)."""
    as_csv_value(df).write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
