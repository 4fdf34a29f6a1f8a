"""Streaming forms of the jobs, each run over its table read as a stream.

Every job keeps its checkpoints under a fresh folder below the session's
checkpoint root and returns its final output read back. Keyed detectors use
``OrderedReplay`` (keyed list and value state, event-time timers); windowed
jobs use Spark's own windowed aggregation in append mode. The lateness rule
is applied exactly, per row, by the first stage (``replay.drop_late``). Jobs with
``**lasting`` pass ``root``, ``final``, ``max_files`` and ``idle_ms`` on to ``keyed_stream``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.functions.text import split_tokens
from sluice.operators.cells import to_cells_dynamic
from sluice.operators.decode import parse_delimited
from sluice.plans import devices as device_jobs
from sluice.plans import logins as login_jobs
from sluice.plans import sensors as sensor_jobs
from sluice.session import scratch_path
from sluice.sinks.cells import write_cells
from sluice.streaming.arrivals import FullBatches, first_of_each_value
from sluice.streaming.dedup import first_per_offset
from sluice.streaming.handlers import ConsecutivePair, FailureBurst, SustainedRise, ValueJump
from sluice.streaming.keyed import CounterChangelog, OrderedReplay
from sluice.streaming.patterns import RepeatTail
from sluice.streaming.replay import (
    FLUSH_TIME_MS, drop_late, flush, order_breaks, run, staged_stream, table_stream)

HOUR_MS = 3_600_000
STRING_SENTINEL = "\u0000flush"
LONG_SENTINEL = -(1 << 63)


def _sink(df: DataFrame, path: str, checkpoint: str, mode: str = "append"):
    return lambda: (df.writeStream.format("parquet").option("path", path)
                    .option("checkpointLocation", checkpoint).outputMode(mode)
                    .trigger(availableNow=True).start())


def keyed_stream(spark: SparkSession, folder: str, table: str, name: str, key: str, t: str,
                 seq: str, cols: list[str], unit_ms: int, delay_ms: int, handler,
                 out_schema: str, sentinel, keep: Column | None = None, root: str | None = None,
                 final: bool = True, max_files: int | None = None, idle_ms: int | None = None) -> DataFrame:
    """Run an event handler per key over a table read as a stream.

    Stage one drops late rows; stage two replays each key's kept rows in
    ``(t, seq)`` order through ``handler``. ``keep`` filters rows after the
    lateness rule (rows it removes still count for lateness).

    With a lasting ``root`` a later run goes on where this one stopped; it is given
    ``final=False`` while more input is to come. ``final`` adds a control row
    that moves the watermark past every pending row and timer, and closes the stream.
    A key without rows for ``idle_ms`` is forgotten.
    """
    root = root or scratch_path(spark, name)
    staging, out = f"{root}/staged", f"{root}/out"
    src = table_stream(spark, folder, table, max_files).filter(F.col(t).isNotNull()).select(*cols)
    run(drop_late(src, seq, lambda b: F.col(t) * F.lit(unit_ms), delay_ms, staging, f"{root}/late"))
    staged_schema = StructType(src.schema.fields + StructType.fromDDL("_t_ms long, final_ms long").fields)
    if final:
        flush(spark, staging, staged_schema, key, sentinel, t, FLUSH_TIME_MS // unit_ms, "end")
    s = staged_stream(spark, staging, staged_schema)
    if keep is not None:
        s = s.filter(keep | (F.col(key) == F.lit(sentinel)))
    s = s.withColumn("_et", F.timestamp_millis("_t_ms")).withWatermark("_et", f"{delay_ms + 1} milliseconds")
    out_struct = StructType.fromDDL(out_schema)
    replay = OrderedReplay(handler, src.schema, t, seq, unit_ms, out_struct.fieldNames(), sentinel, idle_ms)
    run(_sink(s.select(*cols, "final_ms").groupBy(key).transformWithStateInPandas(
        replay, out_struct, "Append", "EventTime"), out, f"{root}/state"))
    return spark.read.schema(out_struct).parquet(out)


def login_failure_burst_stream(spark: SparkSession, folder: str, **lasting) -> DataFrame:
    """Failure bursts with keyed list state and timers, 1-hour watermark delay."""
    cols = ["user_id", "login_seq", "ip", "event_type", "event_time"]
    h = FailureBurst("event_time", lambda r: r["event_type"] == login_jobs.FAIL,
                     ["login_seq", "ip", "event_time"], login_jobs.BURST_HORIZON_SECONDS, 2)
    return keyed_stream(spark, folder, "login_events", "login-bursts", "user_id", "event_time",
                        "login_seq", cols, 1000, HOUR_MS, h,
                        "user_id long, login_seq long, ip string, event_time long, fired_at long",
                        LONG_SENTINEL, **lasting)


def login_fail_fail_match_stream(spark: SparkSession, folder: str, **lasting) -> DataFrame:
    """Consecutive failures per user from keyed last-event state, 1-hour watermark delay."""
    cols = ["user_id", "login_seq", "event_type", "event_time"]
    h = ConsecutivePair("event_time", "login_seq", lambda r: r["event_type"] == login_jobs.FAIL,
                        login_jobs.PAIR_WITHIN_SECONDS, "warning")
    return keyed_stream(spark, folder, "login_events", "login-pairs", "user_id", "event_time",
                        "login_seq", cols, 1000, HOUR_MS, h,
                        "user_id long, first_seq long, second_seq long, first_time long, "
                        "second_time long, warning_msg string", LONG_SENTINEL, **lasting)


def sensor_value_jump_stream(spark: SparkSession, folder: str, **lasting) -> DataFrame:
    """Jump alerts from per-sensor value state, 1-hour watermark delay."""
    cols = ["sensor_id", "reading_seq", "reading_time", "temperature"]
    h = ValueJump("reading_time", "reading_seq", "temperature", sensor_jobs.JUMP_THRESHOLD)
    return keyed_stream(spark, folder, "sensor_readings", "sensor-jumps", "sensor_id",
                        "reading_time", "reading_seq", cols, 1000, HOUR_MS, h,
                        "sensor_id string, reading_seq long, temperature double, diff double",
                        STRING_SENTINEL, keep=F.col("temperature").isNotNull(), **lasting)


def sensor_sustained_rise_stream(spark: SparkSession, folder: str, **lasting) -> DataFrame:
    """Sustained-rise alerts from value state and event-time timers, 1-hour delay."""
    return sensor_sustained_rise_stream_checked(spark, folder, **lasting).select("sensor_id", "armed_seq", "deadline")


def sensor_sustained_rise_stream_checked(spark: SparkSession, folder: str, **lasting) -> DataFrame:
    """Sustained-rise alerts with the two temperatures that set the timer."""
    cols = ["sensor_id", "reading_seq", "reading_time", "temperature"]
    h = SustainedRise("reading_time", "reading_seq", "temperature", sensor_jobs.RISE_HORIZON_SECONDS)
    return keyed_stream(spark, folder, "sensor_readings", "sensor-rises", "sensor_id",
                        "reading_time", "reading_seq", cols, 1000, HOUR_MS, h,
                        "sensor_id string, armed_seq long, deadline long, previous_temperature double, "
                        "temperature double", STRING_SENTINEL, keep=F.col("temperature").isNotNull(),
                        **lasting).select("sensor_id", "armed_seq", "deadline", "previous_temperature", "temperature")


def windowed_stream(spark: SparkSession, name: str, src: DataFrame, order, t_ms: Column,
                    key: str, size_ms: int, delay_ms: int, aggs: list[Column],
                    sentinel, keep: Column | None = None) -> DataFrame:
    """Tumbling-window aggregation in append mode after the exact lateness rule
    (a row is late when the watermark has reached its window end less 1 ms).

    Stage two's own watermark trails by ``delay + size`` so it never drops a
    kept row; windows are emitted when the control row passes them.
    """
    root = scratch_path(spark, name)
    staging, out = f"{root}/staged", f"{root}/out"

    def late(t, wm):
        return wm >= (F.floor(t / size_ms) + 1) * size_ms - 1

    run(drop_late(src, order, lambda b: t_ms, delay_ms, staging, f"{root}/late", late_when=late))
    staged_schema = StructType(src.schema.fields + [StructType.fromDDL("_t_ms long").fields[0]])

    def stage_two():
        s = staged_stream(spark, staging, staged_schema)
        if keep is not None:
            s = s.filter(keep | (F.col(key) == F.lit(sentinel)))
        s = (s.withColumn("_et", F.timestamp_millis("_t_ms"))
             .withWatermark("_et", f"{delay_ms + size_ms} milliseconds"))
        res = (s.groupBy(key, F.window("_et", f"{size_ms} milliseconds").alias("_w")).agg(*aggs)
               .withColumn("window_start", F.col("_w.start")).withColumn("window_end", F.col("_w.end"))
               .drop("_w"))
        return _sink(res, out, f"{root}/state")()

    run(stage_two)
    _flush_window(spark, staging, staged_schema, key, sentinel, "end")
    run(stage_two)
    return spark.read.parquet(out).filter(F.col(key) != F.lit(sentinel))


def _flush_window(spark, staging, schema, key, sentinel, tag):
    vals = {f.name: None for f in schema.fields}
    vals[key] = sentinel
    vals["_t_ms"] = FLUSH_TIME_MS
    spark.createDataFrame([tuple(vals[f.name] for f in schema.fields)], schema) \
        .write.mode("overwrite").parquet(f"{staging}/flush-{tag}")


def _readings_stream(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, folder, "sensor_readings").filter(F.col("reading_time").isNotNull()) \
        .select("reading_seq", "sensor_id", "reading_time", "temperature")


def sensor_window_min_stream(spark: SparkSession, folder: str) -> DataFrame:
    """3-second tumbling minimum per sensor under a 1-second watermark."""
    out = windowed_stream(spark, "sensor-window-min", _readings_stream(spark, folder), "reading_seq",
                          F.col("reading_time") * 1000, "sensor_id", 3000, 1000,
                          [F.min("temperature").alias("min_temperature")], STRING_SENTINEL,
                          keep=F.col("temperature").isNotNull())
    return out.select("sensor_id", "window_start", "window_end", "min_temperature")


def sensor_tumbling_window_stream_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and mean temperature per sensor in 2-second windows, 1-second watermark."""
    out = windowed_stream(spark, "sensor-window-stats", _readings_stream(spark, folder), "reading_seq",
                          F.col("reading_time") * 1000, "sensor_id", 2000, 1000,
                          [F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature")],
                          STRING_SENTINEL)
    return out.select("sensor_id", "window_start", "window_end", "readings", "avg_temperature")


def _tick_stream(spark: SparkSession, folder: str, topic: str, fields) -> DataFrame:
    src = table_stream(spark, folder, "topic_records").filter(
        (F.col("topic") == topic) & F.col("value").isNotNull())
    src = parse_delimited(first_per_offset(src), "value", ",", fields)
    return src.withColumn("log_ms", F.unix_millis("ts"))


def tick_window_distinct_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct tick times per key and 2-second window under a 1-second
    bounded watermark over producer-time arrival order."""
    src = _tick_stream(spark, folder, "ticks", [("key", "string"), ("t", "bigint")]).select(
        "key", "t", "partition", "offset", "log_ms")
    out = windowed_stream(spark, "tick-distinct", src, ["log_ms", "partition", "offset"], F.col("t"),
                          "key", 2000, 1000, [F.collect_set("t").alias("_times")], STRING_SENTINEL)
    return out.select("key", "window_start", "window_end", F.sort_array("_times").alias("times"))


def ad_hourly_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ad events and distinct devices per ad id and hour under a 1-minute watermark."""
    src = _tick_stream(spark, folder, "ads", [("ad_id", "int"), ("dev_id", "string"), ("ms", "bigint")]) \
        .select(F.col("ad_id").cast("string").alias("ad"), "dev_id", "ms", "partition", "offset", "log_ms")
    out = windowed_stream(spark, "ad-hourly", src, ["log_ms", "partition", "offset"], F.col("ms"),
                          "ad", HOUR_MS, 60_000,
                          [F.count(F.lit(1)).alias("events"), F.collect_set("dev_id").alias("_devs")],
                          STRING_SENTINEL)
    return out.select(F.col("ad").cast("int").alias("ad_id"), F.col("window_end").alias("hour_end"),
                      "events", F.size("_devs").cast("bigint").alias("devices"))


def word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-word counts in update mode; the final result is each word's last update."""
    root = scratch_path(spark, "word-count")
    lines = table_stream(spark, folder, "text_lines")
    counts = lines.select(F.explode(split_tokens(F.col("line"))).alias("word")).groupBy("word").count()

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{root}/updates/b{batch_id}")

    run(lambda: counts.writeStream.outputMode("update").foreachBatch(each_batch)
        .option("checkpointLocation", f"{root}/state").trigger(availableNow=True).start())
    upd = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/updates")
    return upd.groupBy("word").agg(F.max_by("count", "batch").alias("count"))


def word_count_changelog_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Retract changelog of per-word counts from keyed counter state."""
    root = scratch_path(spark, "word-changelog")
    words = table_stream(spark, folder, "text_lines").select(
        F.explode(split_tokens(F.col("line"))).alias("word"))
    res = words.groupBy("word").transformWithStateInPandas(
        CounterChangelog("word"), "is_add boolean, word string, count long", "Append", "None")
    run(_sink(res, f"{root}/out", f"{root}/state"))
    return spark.read.parquet(f"{root}/out").select("is_add", "word", "count")


def _device_warning_stream(spark: SparkSession, folder: str) -> DataFrame:
    p = device_jobs.parsed(table_stream(spark, folder, "device_lines")).filter(F.col("valid"))
    hits = p.filter(F.col("temp_now") > F.col("temp_before")).select(
        "device_id", "path", "line_no", F.col("temp_now_text").alias("temp_now"),
        F.col("_epoch").alias("epoch_s"))
    return hits.groupBy("device_id").transformWithStateInPandas(
        RepeatTail(device_jobs.RISES_PER_MATCH, hits.schema, ["epoch_s", "path", "line_no"],
                   ["device_id", "path", "line_no", "temp_now"], device_jobs.WARNING),
        "device_id string, path string, line_no long, temp_now string, warning_msg string",
        "Append", "None")


def device_rise_warnings_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Six-rise warnings as device files arrive, from the last five hits per
    device; warnings are written as text part files with a checkpoint, invalid
    lines to a quarantine."""
    root = scratch_path(spark, "device-warnings")
    lines = device_jobs.parsed(table_stream(spark, folder, "device_lines"))
    run(_sink(lines.filter(~F.col("valid")).select("path", "line_no", "line"), f"{root}/quarantine", f"{root}/ck-quarantine"))
    run(_sink(_device_warning_stream(spark, folder), f"{root}/out", f"{root}/state"))
    out = spark.read.parquet(f"{root}/out")
    found = spark.readStream.schema(out.schema).parquet(f"{root}/out")
    run(lambda: found.select(F.concat_ws(",", "device_id", "temp_now", "warning_msg").alias("line")).writeStream
        .format("text").option("path", f"{root}/text").option("checkpointLocation", f"{root}/ck-text")
        .trigger(availableNow=True).start())
    return out


def keyed_process_custom(spark: SparkSession, folder: str, **lasting) -> DataFrame:
    """A custom per-user handler on the keyed-process runner: a success after
    three or more failures, none more than 10 minutes after the previous one,
    raises a compromise alert (value and list state, an event-time timer,
    1-hour watermark delay)."""
    from sluice.streaming.handlers import FailStreakThenSuccess
    cols = ["user_id", "login_seq", "event_type", "event_time"]
    h = FailStreakThenSuccess("event_time", "login_seq", lambda r: r["event_type"] == login_jobs.FAIL,
                              lambda r: r["event_type"] == "success", 3, login_jobs.PAIR_WITHIN_SECONDS)
    return keyed_stream(spark, folder, "login_events", "login-compromise", "user_id", "event_time",
                        "login_seq", cols, 1000, HOUR_MS, h,
                        "user_id long, success_seq long, success_time long, fails long, "
                        "first_fail_time long", LONG_SENTINEL, **lasting)


def _topic_log_stream(spark: SparkSession, folder: str, topic: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    s = table_stream(spark, folder, "topic_records", max_files)
    if topic is not None:
        s = s.filter(F.col("topic") == F.lit(topic))
    return first_per_offset(s)


def _run_twice(df: DataFrame, out: str, checkpoint: str) -> None:
    """Run a stream into a Parquet-backed sink, then restart it from its
    checkpoint; the restart resumes where the first run stopped."""
    run(_sink(df, out, checkpoint))
    run(_sink(df, out, checkpoint))


def topic_suffix_relay_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Relay records republished with the suffix to a file-backed output topic,
    with checkpointed source progress; returns the published messages."""
    from sluice.plans.topics import RELAY_SUFFIX
    root = scratch_path(spark, "relay")
    s = _topic_log_stream(spark, folder, "relay", max_files).filter(F.col("value").isNotNull())
    msgs = s.select(F.lit("relay_out").alias("topic"), "partition", "offset",
                    F.concat(F.col("value"), F.lit(RELAY_SUFFIX)).alias("value"))
    _run_twice(msgs, f"{root}/topic", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/topic").select("partition", "offset", "value")


def topic_resume_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Each consumer group's remaining records, read as a stream from its
    committed offsets (a stream-static join on topic and partition); the
    query keeps its own progress in its checkpoint after the first start."""
    from sluice.sources.tables import read_table
    root = scratch_path(spark, "resume")
    committed = read_table(spark, folder, "group_offsets").filter(F.col("committed_offset").isNotNull()) \
        .select("group_id", "topic", "partition", "committed_offset")
    s = _topic_log_stream(spark, folder, max_files=max_files)
    out = (s.join(committed, ["topic", "partition"]).filter(F.col("offset") >= F.col("committed_offset"))
           .select("group_id", "topic", "partition", "offset", "value"))
    _run_twice(out, f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def device_warnings_topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Six-rise warnings published as messages keyed by device id to a
    file-backed topic, from the streaming pattern state; progress is checkpointed."""
    root = scratch_path(spark, "device-topic")
    res = _device_warning_stream(spark, folder)
    msgs = res.select(F.lit("device_warnings").alias("topic"), "path", "line_no",
                      F.col("device_id").alias("msg_key"),
                      F.concat_ws(",", "device_id", "temp_now", "warning_msg").alias("value"))
    _run_twice(msgs, f"{root}/topic", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/topic").select("path", "line_no", "msg_key", "value")


def sensor_activity_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Activity sessions per sensor (silences over 10 minutes close one) from
    Spark's session windows in append mode, after a 1-hour lateness rule.

    Stage two's watermark trails by the delay plus the gap, so a kept row can
    never belong to a session that was already emitted.
    """
    gap_ms, delay_ms = sensor_jobs.SESSION_GAP_SECONDS * 1000, HOUR_MS
    root = scratch_path(spark, "sensor-sessions")
    staging, out = f"{root}/staged", f"{root}/out"
    src = _readings_stream(spark, folder)
    run(drop_late(src, "reading_seq", lambda b: F.col("reading_time") * 1000, delay_ms, staging, f"{root}/late"))
    staged_schema = StructType(src.schema.fields + [StructType.fromDDL("_t_ms long").fields[0]])

    def stage_two():
        s = (staged_stream(spark, staging, staged_schema)
             .withColumn("_et", F.timestamp_millis("_t_ms"))
             .withWatermark("_et", f"{delay_ms + gap_ms + 1} milliseconds"))
        res = (s.groupBy("sensor_id", F.session_window("_et", f"{gap_ms} milliseconds").alias("_s"))
               .agg(F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temperature"),
                    F.max("temperature").alias("max_temperature"))
               .select("sensor_id", F.col("_s.start").alias("session_start"),
                       F.col("_s.end").alias("session_end"), "readings", "min_temperature",
                       "max_temperature"))
        return _sink(res, out, f"{root}/state")()

    run(stage_two)
    _flush_window(spark, staging, staged_schema, "sensor_id", STRING_SENTINEL, "end")
    run(stage_two)
    return spark.read.parquet(out).filter(F.col("sensor_id") != F.lit(STRING_SENTINEL))


def login_ascending_time_check_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Logins that arrived after a later one, with the latest time seen before each."""
    root = scratch_path(spark, "login-order")
    src = table_stream(spark, folder, "login_events").select("login_seq", "user_id", "event_time")
    run(order_breaks(src, "login_seq", "event_time", f"{root}/out", f"{root}/checkpoint"))
    schema = StructType(src.schema.fields + StructType.fromDDL("latest long").fields)
    return (spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{root}/out")
            .withColumnRenamed("latest", "latest_time")
            .withColumn("behind_seconds", F.col("latest_time") - F.col("event_time")))


MARKER_SENSOR, MARKER_DELAY_MS, MARKER_WINDOW_MS = "sensor_1", 60_000, 3000


def sensor_marker_watermark_stream(spark: SparkSession, folder: str, root: str | None = None,
                                   max_files: int | None = None) -> DataFrame:
    """Readings and their minimum per sensor and 3-second window, under a watermark
    that only the marker sensor moves, to its latest time less 60 seconds.

    Spark's own watermark follows all rows, so each micro-batch writes its share
    of every window it touches, and the shares are put together when read. What
    lies under ``root`` is all that a later run needs to go on.
    """
    root = root or scratch_path(spark, "marker-windows")
    src = table_stream(spark, folder, "sensor_readings", max_files).select(
        "reading_seq", "sensor_id", "reading_time", "temperature")
    start = F.floor(F.col("_t_ms") / MARKER_WINDOW_MS) * MARKER_WINDOW_MS

    def shares(d: DataFrame) -> DataFrame:
        return d.groupBy("sensor_id", start.alias("start")).agg(
            F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("low"))

    run(drop_late(src, "reading_seq", lambda b: F.col("reading_time") * 1000, MARKER_DELAY_MS, f"{root}/windows",
                  f"{root}/checkpoint", late_when=lambda t, wm: wm >= start + MARKER_WINDOW_MS - 1,
                  marker=F.col("sensor_id") == MARKER_SENSOR, summary=shares))
    out = (spark.read.schema("sensor_id string, start long, readings long, low double")
           .option("recursiveFileLookup", "true").parquet(f"{root}/windows"))
    return out.groupBy("sensor_id", "start").agg(
        F.sum("readings").alias("readings"), F.min("low").alias("min_temperature")).select(
        "sensor_id", F.timestamp_millis("start").alias("window_start"),
        F.timestamp_millis(F.col("start") + MARKER_WINDOW_MS).alias("window_end"), "readings", "min_temperature")


def login_new_address_alerts_stream(spark: SparkSession, folder: str, root: str | None = None,
                                    max_files: int | None = None) -> DataFrame:
    """Successful logins from an address that the user had not used before, but for the first one.

    A later run with the same ``root`` knows all earlier addresses and reads only
    what has arrived since.
    """
    root = root or scratch_path(spark, "new-addresses")
    good = table_stream(spark, folder, "login_events", max_files).filter(
        (F.col("event_type") == "success") & F.col("ip").isNotNull())
    known = first_of_each_value(good.select("user_id", "ip", "login_seq", "event_time"), "user_id", "ip", "login_seq",
                                "known_addresses", f"{root}/addresses", f"{root}/checkpoint")
    return known.filter("known_addresses > 0")


def ragged_put_batches_stream(spark: SparkSession, folder: str, root: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Cells of ragged records, written to a cell table two records at a time.

    A last single record of a partition waits in the state, also for a later run
    with the same ``root``, and so do records that arrive before earlier ones. A write that fails ends the query with its error; the
    next run repeats that micro-batch, and equal cell versions count once.
    """
    root = root or scratch_path(spark, "put-batches")
    log = table_stream(spark, folder, "topic_records", max_files).filter(F.col("topic") == "ragged")
    records = log.select("partition", "offset", "value", F.unix_millis("ts").alias("version"))
    full = records.groupBy("partition").transformWithStateInPandas(
        FullBatches("partition", "offset", ["value", "version"], 2),
        "partition int, batch_no long, offset long, value string, version long", "Append", "None")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{root}/puts/b{batch_id}"
        to_cells_dynamic(batch, "value", ",", 2, "cf").write.mode("overwrite").parquet(path)
        write_cells(batch.sparkSession.read.parquet(path), f"{root}/cells")

    run(lambda: full.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True).start())
    return (spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/puts")
            .select("partition", "batch_no", "offset", "row_key", "qualifier", "value"))
