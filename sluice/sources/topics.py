"""Message-log records: the Kafka source options and log dumps with its columns.

A log dump has ``topic, partition, offset, msg_key, value, ts``. Replayed
fetches repeat a record verbatim, so ``(topic, partition, offset)`` identifies
a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_KEY = ["topic", "partition", "offset"]


def topic_rows(log: DataFrame, topic: str) -> DataFrame:
    """Rows of one topic, repeats included (the filter reaches the scan)."""
    return log.filter(F.col("topic") == F.lit(topic))


def distinct_records(log: DataFrame) -> DataFrame:
    """Each ``(topic, partition, offset)`` once; repeats are verbatim copies."""
    return log.dropDuplicates(LOG_KEY)


def topic_records(log: DataFrame, topic: str) -> DataFrame:
    """The distinct records of one topic."""
    return distinct_records(topic_rows(log, topic))


def kafka_options(servers: str, topic: str, starting: str = "earliest",
                  extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``.

    ``starting`` is ``earliest``, ``latest`` or a JSON offsets map (for
    example a consumer group's committed offsets, see ``committed_offsets_json``);
    new partitions are discovered by the source itself. Offsets that the broker
    no longer holds fail the query; ``extra`` can allow the loss.
    """
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting, "failOnDataLoss": "true"}
    opts.update(extra or {})
    return opts


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               extra: dict[str, str] | None = None) -> DataFrame:
    """Stream a Kafka topic as log rows with UTF-8 text keys and values."""
    raw = spark.readStream.format("kafka").options(**kafka_options(servers, topic, starting, extra)).load()
    return raw.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"))


def resume_from_committed(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """Records each consumer group still has to read.

    A group reads a partition from its committed offset on; a partition with
    no committed offset starts at the end of the log and yields nothing.
    The offsets table has one row per group and partition, so the join is an
    equi-join on ``(topic, partition)`` with a range condition on the offset.
    """
    committed = offsets.filter(F.col("committed_offset").isNotNull()).select(
        "group_id", "topic", "partition", "committed_offset")
    recs = distinct_records(log).select("topic", "partition", "offset", "value")
    return (recs.join(committed, ["topic", "partition"])
            .filter(F.col("offset") >= F.col("committed_offset"))
            .select("group_id", "topic", "partition", "offset", "value"))


def committed_offsets_json(offsets: DataFrame, group_id: str) -> DataFrame:
    """A group's committed offsets as the JSON ``startingOffsets`` map, one row
    per topic (``{"topic": {"0": 17, ...}}``)."""
    g = offsets.filter((F.col("group_id") == group_id) & F.col("committed_offset").isNotNull())
    return g.groupBy("topic").agg(F.to_json(F.map_from_entries(F.collect_list(
        F.struct(F.col("partition").cast("string"), F.col("committed_offset"))))).alias("_parts")) \
        .select("topic", F.concat(F.lit('{"'), F.col("topic"), F.lit('":'), F.col("_parts"),
                                  F.lit("}")).alias("starting_offsets"))
