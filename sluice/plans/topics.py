"""Jobs over a message-log dump: dedup, envelopes, strict decoding, loads.

Replayed fetches repeat a record verbatim, so a record is its
``(topic, partition, offset)``. Jobs whose result is a max-by per id need no
dedup (a repeat cannot change a maximum); the others drop repeats first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.json import compact_json, is_json_object, json_text
from sluice.functions.text import java_split
from sluice.functions.time import compact_datetime, day_key
from sluice.operators.decode import as_table, json_envelope, parse_delimited, parse_json_strict
from sluice.operators.routing import drop_blank, drop_empty
from sluice.session import scratch_path
from sluice.sources.tables import read_table
from sluice.sources.topics import distinct_records, resume_from_committed, topic_records, topic_rows

# The constant suffix the relay appends to every record.
RELAY_SUFFIX = ",flinkx"
PRICE_FIELDS = [("id", "bigint"), ("num", "string"), ("price", "int")]
SCORE_FIELDS = [("id", "integer", False), ("name", "string", True),
                ("sex", "string", True), ("score", "number", False, "float")]


def log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records")


def topic_dedup_replayed(spark: SparkSession, folder: str) -> DataFrame:
    """Each (topic, partition, offset) once, all columns as stored."""
    return distinct_records(log(spark, folder))


def topic_json_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct record as key, value and metadata{topic, partition, offset}."""
    return json_envelope(distinct_records(log(spark, folder)))


def drop_empty_values(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows whose value is not null or empty (white space is kept)."""
    return drop_empty(log(spark, folder), "value")


def drop_blank_values(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows whose value has a character that is not white space."""
    return drop_blank(log(spark, folder), "value")


def split_fields_java(spark: SparkSession, folder: str) -> DataFrame:
    """Ragged records split on ',' with trailing empty fields removed."""
    df = topic_records(log(spark, folder), "ragged").filter(F.col("value").isNotNull())
    return df.select("partition", "offset", java_split(F.col("value"), ",").alias("fields")) \
        .withColumn("n_fields", F.size("fields"))


def students(log_df: DataFrame) -> DataFrame:
    """'username age' records, flagged valid or not (for the quarantine)."""
    df = topic_records(log_df, "students").filter(F.col("value").isNotNull())
    return parse_delimited(df, "value", " ", [("username", "string"), ("age", "int")],
                           on_error="flag", valid="valid")


def student_lines_table(spark: SparkSession, folder: str) -> DataFrame:
    """Students exposed to SQL as view ``students``; invalid records are written
    to a quarantine, which is view ``students_quarantine``."""
    parsed = students(log(spark, folder))
    path = scratch_path(spark, "students-quarantine")
    parsed.filter(~F.col("valid")).select("partition", "offset", "value").write.parquet(path)
    as_table(spark.read.parquet(path), "students_quarantine")
    as_table(parsed.filter(F.col("valid")).select("partition", "offset", "username", "age"), "students")
    return spark.sql("SELECT partition, offset, username, age FROM students")


def topic_resume_from_committed(spark: SparkSession, folder: str) -> DataFrame:
    """Records each consumer group still has to read from its committed offsets."""
    return resume_from_committed(log(spark, folder), read_table(spark, folder, "group_offsets"))


def relay_records(log_df: DataFrame, suffix: str = RELAY_SUFFIX) -> DataFrame:
    df = topic_records(log_df, "relay").filter(F.col("value").isNotNull())
    return df.select("partition", "offset", F.concat(F.col("value"), F.lit(suffix)).alias("value"))


def topic_suffix_relay(spark: SparkSession, folder: str) -> DataFrame:
    """Relay records with the constant suffix appended (tombstones skipped)."""
    return relay_records(log(spark, folder))


def prices(log_df: DataFrame, on_error: str = "flag", distinct: bool = True) -> DataFrame:
    """Non-blank price records parsed by position as id, num, price."""
    df = topic_records(log_df, "prices") if distinct else topic_rows(log_df, "prices")
    df = drop_blank(df, "value")
    return parse_delimited(df, "value", ",", PRICE_FIELDS, on_error=on_error, valid="valid")


def price_parse_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Price records parsed strictly: any short or non-numeric record fails the job."""
    return prices(log(spark, folder), on_error="fail", distinct=False).select("id", "num", "price")


def valid_prices(log_df: DataFrame) -> DataFrame:
    return prices(log_df).filter(F.col("valid")).select("partition", "offset", "id", "num", "price")


def latest_price_per_id(log_df: DataFrame) -> DataFrame:
    """Replace-into semantics: the record with the greatest offset wins per id."""
    df = prices(log_df, distinct=False).filter(F.col("valid"))
    return df.groupBy("id").agg(F.max_by(F.struct("num", "price"), F.struct("offset", "partition"))
                                .alias("_w")).select("id", "_w.num", "_w.price")


def price_replace_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """The stored price table after a replace-into load of every valid record."""
    return latest_price_per_id(log(spark, folder))


def scores(log_df: DataFrame, on_error: str = "flag", distinct: bool = True) -> DataFrame:
    df = topic_records(log_df, "scores") if distinct else topic_rows(log_df, "scores")
    df = df.filter(F.col("value").isNotNull())
    return parse_json_strict(df, "value", SCORE_FIELDS, on_error=on_error, valid="valid")


def score_parse_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Score JSON decoded strictly: any record missing a field fails the job."""
    return scores(log(spark, folder), on_error="fail", distinct=False).select("id", "name", "sex", "score")


def upsert_scores(store: DataFrame, log_df: DataFrame) -> DataFrame:
    """The score table after upserting, per id, the valid record with the
    greatest offset."""
    valid = scores(log_df, distinct=False).filter(F.col("valid"))
    latest = valid.groupBy("id").agg(
        F.max_by(F.struct("name", "sex", "score"), F.struct("offset", "partition")).alias("_w"))
    s, n = store.alias("s"), latest.alias("n")
    joined = s.join(n, F.col("s.id") == F.col("n.id"), "full")
    has_new = F.col("n.id").isNotNull()
    return joined.select(
        F.coalesce(F.col("n.id"), F.col("s.id")).alias("id"),
        *[F.when(has_new, F.col(f"n._w.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
          for c in ("name", "sex")],
        F.when(has_new, F.col("n._w.score")).otherwise(F.col("s.score")).cast("float").alias("score"))


def score_json_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stored scores after a strict, upserting load of topic 'scores'."""
    return upsert_scores(read_table(spark, folder, "score_store"), log(spark, folder))


def counter_values(log_df: DataFrame) -> DataFrame:
    """Counter records with the payload's 'value' field, flagged valid."""
    df = drop_blank(topic_records(log_df, "counter"), "value")
    env = json_envelope(df)
    return env.select(F.col("metadata.partition").alias("partition"),
                      F.col("metadata.offset").alias("offset"),
                      is_json_object(F.col("value")).alias("valid"),
                      json_text(F.col("value"), "$.value").alias("value"))


def dated(log_df: DataFrame) -> DataFrame:
    return topic_records(log_df, "dated").filter(F.col("value").isNotNull())


def dated_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """The 'date' field as text, as an event time, and as a day key."""
    df = dated(log(spark, folder)).select(
        "partition", "offset", json_text(F.col("value"), "$.date").alias("date_text"))
    df = df.withColumn("event_time", compact_datetime(F.col("date_text")))
    return df.withColumn("day", day_key(F.col("event_time")))


def dated_json_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level and nested fields of schemaless JSON as text, and the compact document."""
    df = dated(log(spark, folder))
    obj = is_json_object(F.col("value"))
    return df.select("partition", "offset",
                     F.when(obj, json_text(F.col("value"), "$.date")).alias("date"),
                     F.when(obj, json_text(F.col("value"), "$.attrs.zone")).alias("zone"),
                     F.when(obj, compact_json(F.col("value"))).alias("compact"))


def is_dated(value: Column) -> Column:
    """Whether a text is a JSON object whose date is a string 'yyyyMMddHHmmss' of a real time."""
    kind = F.schema_of_variant(F.variant_get(F.try_parse_json(value), "$.date", "variant"))
    valid = (is_json_object(value) & F.coalesce(kind == "STRING", F.lit(False))
             & compact_datetime(json_text(value, "$.date")).isNotNull())
    return F.coalesce(valid, F.lit(False))


def archive_lines(log_df: DataFrame) -> DataFrame:
    """Dated records as '"<date>"-<compact json>' lines with their day, flagged valid."""
    df = dated(log_df)
    date = json_text(F.col("value"), "$.date")
    return df.select("partition", "offset", is_dated(F.col("value")).alias("valid"),
                     F.substring(date, 1, 8).alias("day"),
                     F.concat(F.lit('"'), date, F.lit('"-'), compact_json(F.col("value"))).alias("line"),
                     "value")


def ad_events(log_df: DataFrame) -> DataFrame:
    """Valid 'id,devId,time' ad records keyed by ad id and the end of their hour."""
    df = topic_records(log_df, "ads").filter(F.col("value").isNotNull())
    df = parse_delimited(df, "value", ",", [("ad_id", "int"), ("dev_id", "string"), ("_ms", "bigint")])
    df = df.withColumn("event_time", F.timestamp_millis(F.col("_ms")))
    return df.select("partition", "offset", "ad_id", "dev_id", "event_time",
                     F.window("event_time", "1 hour").end.alias("hour_end"))


def ad_hour_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Ad events keyed by ad id and hour end (the aggregation is the caller's)."""
    return ad_events(log(spark, folder))


def ad_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ad events and distinct devices per ad id and hour end."""
    return ad_events(log(spark, folder)).groupBy("ad_id", "hour_end").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("dev_id").alias("devices"))


def topic_consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Consumer lag per group and partition: records between the committed
    offset and the end of the log.

    The log end is the greatest distinct offset + 1 per partition (a small
    aggregate, one row per partition); a group that never committed starts
    at the end, so its lag is 0.
    """
    ends = log(spark, folder).groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("log_end_offset"))
    offsets = read_table(spark, folder, "group_offsets")
    j = offsets.join(ends, ["topic", "partition"], "left")
    end = F.coalesce(F.col("log_end_offset"), F.lit(0).cast("bigint"))
    return j.select("group_id", "topic", "partition", "committed_offset",
                    end.alias("log_end_offset"),
                    F.when(F.col("committed_offset").isNull(), F.lit(0).cast("bigint"))
                    .otherwise(F.greatest(end - F.col("committed_offset"), F.lit(0).cast("bigint")))
                    .alias("lag"))
