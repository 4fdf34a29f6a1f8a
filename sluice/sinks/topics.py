"""Topic writers: Kafka, and a file-backed topic with the same columns.

The file-backed form keeps ``topic, msg_key, value`` rows as Parquet so a
pipeline can be run and checked where no broker is reachable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kafka_frame(df: DataFrame, topic: str, key: str | None = "msg_key", value: str = "value") -> DataFrame:
    """Rows in the Kafka sink's shape: ``topic``, ``key`` and ``value`` as UTF-8."""
    cols = [F.lit(topic).alias("topic"), F.col(value).cast("string").alias("value")]
    if key and key in df.columns:
        cols.append(F.col(key).cast("string").alias("key"))
    return df.select(*cols)


def write_topic(df: DataFrame, servers: str, topic: str, key: str | None = "msg_key",
                value: str = "value") -> None:
    """Batch write to a Kafka topic."""
    (kafka_frame(df, topic, key, value).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).save())


def stream_topic(df: DataFrame, servers: str, topic: str, checkpoint: str,
                 key: str | None = "msg_key", value: str = "value", trigger: dict | None = None):
    """Streaming write to a Kafka topic; progress is kept in ``checkpoint``."""
    return (kafka_frame(df, topic, key, value).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def write_topic_files(df: DataFrame, path: str, topic: str, key: str | None = "msg_key",
                      value: str = "value") -> None:
    """Append messages to a file-backed topic under ``path``."""
    kafka_frame(df, topic, key, value).write.mode("append").parquet(path)
