"""Sensor-reading jobs: routing, windows, detectors, sessions and lateness.

``sensor_readings`` arrives in ``reading_seq`` order; ``reading_time`` is
epoch seconds. One sensor holds about a tenth of the rows, so every per-sensor
ordered scan runs over ``(sensor, hour)`` buckets (see
``sluice.operators.ordered``).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.format import shortest_decimal
from sluice.functions.time import day_key, epoch_seconds
from sluice.operators.detectors import sustained_rise, value_jump
from sluice.operators.routing import filter_rows, route, select_routes, shard_filter, side_outputs
from sluice.operators.udfs import udf_filter, udf_map, udtf_flat_map, window_apply
from sluice.operators.windows import late_rows, sessions, tumbling_window, window_agg
from sluice.session import scratch_path
from sluice.sinks.files import records_per_file, write_day_buckets
from sluice.sources.tables import read_table

BUCKET_SECONDS = 3600
HIGH_ABOVE = 30.0
FREEZING_BELOW = 32.0
JUMP_THRESHOLD = 1.7
RISE_HORIZON_SECONDS = 1
SESSION_GAP_SECONDS = 600


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings")


def timed(df: DataFrame) -> DataFrame:
    """Readings with a time and a temperature, the input of every detector."""
    return df.filter(F.col("reading_time").isNotNull() & F.col("temperature").isNotNull())


def sensor_reading_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor over the whole table (map-side partial counts absorb the hot sensor)."""
    return (readings(spark, folder).groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("readings")))


def sensor_filter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """High readings of sensor_1 by equality, and of ids containing '_1'."""
    df = readings(spark, folder).filter(F.col("temperature") > HIGH_ABOVE)
    out = filter_rows(df, {"equals": F.col("sensor_id") == "sensor_1",
                           "contains": F.col("sensor_id").contains("_1")})
    return out.select("predicate", "reading_seq", "sensor_id", "reading_time", "temperature")


def routed(df: DataFrame) -> DataFrame:
    return route(df, [("high", F.col("temperature") > HIGH_ABOVE),
                      ("low", F.col("temperature") <= HIGH_ABOVE)])


def sensor_high_low_split(spark: SparkSession, folder: str) -> DataFrame:
    """Route readings to 'high' (above 30) or 'low', then select both branches."""
    out = select_routes(routed(readings(spark, folder)), "high", "low")
    return out.select("reading_seq", "sensor_id", "reading_time", "temperature", "route")


def sensor_side_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Main output plus a freezing alarm below 32 degrees or a second-channel
    message otherwise, all from one read."""
    t = F.col("temperature")
    out = side_outputs(readings(spark, folder), [
        ("main", None, None),
        ("freezing", t < FREEZING_BELOW, F.concat(F.lit("Freezing Alarm for "), F.col("sensor_id"))),
        ("second", t >= FREEZING_BELOW, F.concat(F.lit("sssss "), F.col("sensor_id"))),
    ])
    return out.select("channel", "reading_seq", "sensor_id", "temperature", "message")


def sensor_shard_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose sequence number modulo 2 is shard 0."""
    out = shard_filter(readings(spark, folder), "reading_seq", 2, 0)
    return out.select("shard", "reading_seq", "sensor_id")


def sensor_warning_healthy_merge(spark: SparkSession, folder: str) -> DataFrame:
    """High readings as (id, temperature, 'warning') merged with low ones as
    (id, null, 'healthy').

    Both branches come from one table, so the merge is one projection over a
    single scan rather than a union of two scans.
    """
    df = routed(readings(spark, folder)).filter(F.col("route").isNotNull())
    high = F.col("route") == "high"
    return df.select("reading_seq", "sensor_id",
                     F.when(high, F.col("temperature")).alias("temperature"),
                     F.when(high, F.lit("warning")).otherwise(F.lit("healthy")).alias("status"))


def window_min(df: DataFrame, size: str = "3 seconds") -> DataFrame:
    w = tumbling_window(epoch_seconds(F.col("reading_time")), size)
    out = window_agg(df, "sensor_id", w, F.min("temperature").alias("min_temperature"))
    return out.select("sensor_id", "window_start", "window_end", "min_temperature")


def sensor_window_min(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest temperature per sensor and 3-second tumbling window."""
    return window_min(timed(readings(spark, folder)))


def jumps(df: DataFrame) -> DataFrame:
    out = value_jump(df, "sensor_id", "reading_time", "reading_seq", "temperature",
                     JUMP_THRESHOLD, BUCKET_SECONDS)
    return out.select("sensor_id", "reading_seq", "reading_time", "temperature", "diff")


def sensor_value_jump(spark: SparkSession, folder: str) -> DataFrame:
    """Readings more than 1.7 degrees away from the sensor's previous reading."""
    return jumps(timed(readings(spark, folder))).drop("reading_time")


def rises(df: DataFrame) -> DataFrame:
    return sustained_rise(df, "sensor_id", "reading_time", "reading_seq", "temperature",
                          RISE_HORIZON_SECONDS, BUCKET_SECONDS)


def sensor_sustained_rise(spark: SparkSession, folder: str) -> DataFrame:
    """A rise that is not followed by a fall within 1 second raises one alert."""
    return rises(timed(readings(spark, folder)))


def sensor_hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC hour: count, min, max, mean and freezing readings."""
    df = readings(spark, folder).filter(F.col("reading_time").isNotNull())
    w = tumbling_window(epoch_seconds(F.col("reading_time")), "1 hour")
    out = window_agg(df, "sensor_id", w,
                     F.count(F.lit(1)).alias("readings"),
                     F.min("temperature").alias("min_temperature"),
                     F.max("temperature").alias("max_temperature"),
                     F.avg("temperature").alias("avg_temperature"),
                     F.count(F.when(F.col("temperature") < FREEZING_BELOW, 1)).alias("freezing"))
    return out.select("sensor_id", F.col("window_start").alias("hour_start"), "readings",
                      "min_temperature", "max_temperature", "avg_temperature", "freezing")


def sensor_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Activity sessions per sensor, closed by silences longer than 10 minutes."""
    df = readings(spark, folder).filter(F.col("reading_time").isNotNull())
    s = sessions(df, "sensor_id", "reading_time", "reading_seq", SESSION_GAP_SECONDS,
                 BUCKET_SECONDS * 24)
    out = s.groupBy("sensor_id", "session_start").agg(
        F.max("reading_time").alias("_last"), F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"))
    return out.select("sensor_id", epoch_seconds(F.col("session_start")).alias("session_start"),
                      epoch_seconds(F.col("_last") + SESSION_GAP_SECONDS).alias("session_end"),
                      "readings", "min_temperature", "max_temperature")


def late(df: DataFrame, size_ms: int = 3000, delay_ms: int = 1000) -> DataFrame:
    """Readings (with a time) flagged late under a bounded-disorder watermark."""
    d = df.filter(F.col("reading_time").isNotNull()).withColumn(
        "_t_ms", F.col("reading_time") * 1000)
    return late_rows(d, "reading_seq", "_t_ms", size_ms, delay_ms).drop("_t_ms")


def sensor_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose 3-second window had closed under a 1-second watermark when they arrived."""
    out = late(readings(spark, folder)).filter(F.col("late"))
    return out.select("reading_seq", "sensor_id", "reading_time",
                      F.timestamp_millis(F.col("window_end_ms")).alias("window_end"))


def jump_alert_lines(df: DataFrame) -> DataFrame:
    """Jump alerts as 'id,time,temperature,diff' lines with their UTC day."""
    j = jumps(timed(df))
    return j.select(
        "reading_seq", day_key(epoch_seconds(F.col("reading_time"))).alias("day"),
        F.concat_ws(",", "sensor_id", F.col("reading_time").cast("string"),
                    shortest_decimal(F.col("temperature")), shortest_decimal(F.col("diff"))).alias("line"))


def sensor_jump_alerts_daily_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write jump alerts as text lines under day=yyyyMMdd folders; return the rows written."""
    alerts = jump_alert_lines(readings(spark, folder)).checkpoint()
    out = scratch_path(spark, "jump-alerts")
    write_day_buckets(alerts, out, max_records=records_per_file(48))
    return alerts


def delivered_once(df: DataFrame) -> DataFrame:
    """Dated readings with their UTC day; of repeated deliveries, the first in sequence."""
    once = df.filter(F.col("reading_time").isNotNull()).groupBy(
        "sensor_id", "reading_time", "temperature").agg(F.min("reading_seq").alias("reading_seq"))
    event_time = epoch_seconds(F.col("reading_time"))
    return once.select("reading_seq", "sensor_id", event_time.alias("event_time"), "temperature",
                       day_key(event_time).alias("day"))


def sensor_daily_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Land the readings under day=yyyyMMdd folders, undated ones in a quarantine beside them."""
    df, path = readings(spark, folder), scratch_path(spark, "daily-readings")
    df.filter(F.col("reading_time").isNull()).write.parquet(f"{path}/undated")
    days = delivered_once(df)
    # Ranges of day and sequence: few folders per task, several tasks for a busy day.
    days.repartitionByRange("day", "reading_seq").write.partitionBy("day").parquet(f"{path}/days")
    return spark.read.schema(days.schema).parquet(f"{path}/days")


def sensor_window_udaf(spark: SparkSession, folder: str) -> DataFrame:
    """A whole-window Python function per sensor and 3-second window: count,
    lowest and latest temperature."""

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["sensor_id", "window_start", "reading_time", "reading_seq"])
        g = pdf.groupby(["sensor_id", "window_start"], sort=False)["temperature"]
        return pd.DataFrame({"readings": g.size(), "min_temperature": g.min(),
                             "last_temperature": g.last()}).reset_index()

    df = timed(readings(spark, folder)).withColumn(
        "window_start", tumbling_window(epoch_seconds(F.col("reading_time")), "3 seconds").start)
    return window_apply(df, ["sensor_id", "window_start"], summarise,
                        "sensor_id string, window_start timestamp, readings long, "
                        "min_temperature double, last_temperature double")


def sensor_fahrenheit_udf(spark: SparkSession, folder: str) -> DataFrame:
    """A caller-supplied scalar map (Celsius to Fahrenheit) and predicate (above 86 F)."""
    df = readings(spark, folder).filter(F.col("temperature").isNotNull())
    df = udf_map(df, lambda s: s * 9.0 / 5.0 + 32.0, "double", "temperature", "fahrenheit")
    df = udf_filter(df, lambda s: s > 86.0, "fahrenheit")
    return df.select("reading_seq", "sensor_id", "temperature", "fahrenheit")


class ThresholdAlarms:
    """Flat-map handler: zero, one or two alarm rows per reading."""

    def open(self, task_index: int) -> None:
        self.task = task_index

    def process(self, pdf: pd.DataFrame) -> pd.DataFrame:
        cold = pdf[pdf["temperature"] < FREEZING_BELOW].assign(alarm="freezing")
        hot = pdf[pdf["temperature"] > HIGH_ABOVE].assign(alarm="high")
        out = pd.concat([cold, hot])[["reading_seq", "sensor_id", "temperature", "alarm"]]
        return out.assign(task=self.task)

    def close(self) -> pd.DataFrame | None:
        return None


def sensor_alarm_flat_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading to zero or more alarm rows through a handler with open and close hooks."""
    df = readings(spark, folder).filter(F.col("temperature").isNotNull()).select(
        "reading_seq", "sensor_id", "temperature")
    return udtf_flat_map(df, ThresholdAlarms,
                         "reading_seq long, sensor_id string, temperature double, alarm string, task int")
