"""Keyed tick jobs: tumbling, sliding and session windows, count windows and
a punctuated watermark. Tick times are epoch milliseconds; key ``hub_main``
carries a tenth of the ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.decode import parse_delimited
from sluice.operators.routing import drop_empty
from sluice.operators.windows import (
    count_window, punctuated_late_rows, sessions, sliding_window, tumbling_window, window_agg)
from sluice.plans.topics import log
from sluice.sources.topics import topic_records

BUCKET_MS = 3_600_000
SESSION_GAP_MS = 500
MARKER_KEY = "hub_main"
MARKER_BOUND_MS = 60_000
PUNCTUATED_WINDOW_MS = 2000


def ticks(log_df: DataFrame) -> DataFrame:
    """Valid 'key,t' tick records, each log position once, with ``ts`` = t
    as a timestamp and ``log_ts`` the producer time."""
    df = topic_records(log_df, "ticks").filter(F.col("value").isNotNull()).withColumnRenamed("ts", "log_ts")
    df = parse_delimited(df, "value", ",", [("key", "string"), ("t", "bigint")])
    return df.withColumn("ts", F.timestamp_millis(F.col("t")))


def tick_window_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of tick times per key and 4-millisecond tumbling window."""
    out = window_agg(ticks(log(spark, folder)), "key", tumbling_window("ts", "4 milliseconds"),
                     F.sum("t").alias("sum_t"))
    return out.select("key", "window_start", "window_end", "sum_t")


def distinct_times(df: DataFrame) -> DataFrame:
    out = window_agg(df, "key", tumbling_window("ts", "2 seconds"),
                     F.sort_array(F.collect_set("t")).alias("times"))
    return out.select("key", "window_start", "window_end", "times")


def tick_window_distinct_times(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct tick times per key and 2-second tumbling window."""
    return distinct_times(ticks(log(spark, folder)))


def tick_sliding_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks and distinct tick times per key in 2-second windows every 500 ms."""
    out = window_agg(ticks(log(spark, folder)), "key",
                     sliding_window("ts", "2 seconds", "500 milliseconds"),
                     F.count(F.lit(1)).alias("ticks"), F.count_distinct("t").alias("distinct_times"))
    return out.select("key", "window_start", "window_end", "ticks", "distinct_times")


def tick_session_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Tick sessions per key closed by gaps over 500 ms, with their distinct times."""
    df = ticks(log(spark, folder)).withColumn("_seq", F.struct("partition", "offset"))
    s = sessions(df, "key", "t", "_seq", SESSION_GAP_MS, BUCKET_MS)
    out = s.groupBy("key", "session_start").agg(
        F.max("t").alias("_last"), F.count(F.lit(1)).alias("ticks"),
        F.sort_array(F.collect_set("t")).alias("times"))
    return out.select("key", F.timestamp_millis(F.col("session_start")).alias("session_start"),
                      F.timestamp_millis(F.col("_last") + SESSION_GAP_MS).alias("session_end"),
                      "ticks", "times")


def tick_punctuated_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """2-second tick windows per key under a watermark that only marker ticks
    (key ``hub_main``) advance, to their time less 60 s.

    Arrival order is producer time, then partition and offset. A tick is
    dropped when the watermark set by earlier marker ticks has reached its
    window end less 1 ms. One row per key and window with kept or dropped
    ticks: counts of both and the sum of kept tick times.
    """
    df = ticks(log(spark, folder)).withColumn("_arrival_ms", F.unix_millis("log_ts"))
    d = punctuated_late_rows(df, ["_arrival_ms", "partition", "offset"], "t",
                             F.col("key") == F.lit(MARKER_KEY), MARKER_BOUND_MS,
                             PUNCTUATED_WINDOW_MS, range_width=BUCKET_MS)
    out = d.groupBy("key", "window_end_ms").agg(
        F.count(F.when(~F.col("late"), 1)).alias("kept"),
        F.count(F.when(F.col("late"), 1)).alias("dropped"),
        F.sum(F.when(~F.col("late"), F.col("t"))).alias("sum_t"))
    return out.select("key",
                      F.timestamp_millis(F.col("window_end_ms") - PUNCTUATED_WINDOW_MS).alias("window_start"),
                      F.timestamp_millis("window_end_ms").alias("window_end"), "kept", "dropped", "sum_t")


def ragged_count_window_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive pairs of non-empty ragged records per partition, in offset
    order; an odd last record is in no pair."""
    df = drop_empty(topic_records(log(spark, folder), "ragged"), "value")
    out = count_window(df, "partition", "offset", 2, 1 << 16, ["offset", "value"])
    return out.select("partition", "batch_no", F.col("offset").alias("offsets"),
                      F.col("value").alias("values"))
