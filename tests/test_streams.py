"""The streaming rise timer equals the batch operator applied to the rows the
lateness rule keeps, which equals a plain event loop."""

import time

import pytest
from pyspark.sql import functions as F

import event_loops as loops
from compare import diff
from sluice.operators.windows import drop_late_by_delay
from sluice.plans import expected_sql, sensors, streams
from sluice.session import scratch_path
from sluice.sources.tables import read_table


def test_sustained_rise_stream_equals_batch_on_kept_rows(spark, sf0001):
    alerts = streams.sensor_sustained_rise_stream_checked(spark, sf0001).collect()
    got = {(r.sensor_id, r.armed_seq, r.deadline) for r in alerts}
    df = read_table(spark, sf0001, "sensor_readings").filter(F.col("reading_time").isNotNull())
    kept = drop_late_by_delay(df, "reading_seq", "reading_time", 3600).filter(F.col("temperature").isNotNull())
    batch = {(r.sensor_id, r.armed_seq, r.deadline) for r in sensors.rises(kept).collect()}
    rows = [{"k": r.sensor_id, "t": r.reading_time, "s": r.reading_seq, "v": r.temperature}
            for r in kept.select("sensor_id", "reading_time", "reading_seq", "temperature").collect()]
    assert got == batch == loops.sustained_rises(rows, 1)
    pairs = {b["s"]: (a["v"], b["v"]) for ev in loops.by_key(rows, "k", "t", "s").values() for a, b in zip(ev, ev[1:])}
    assert alerts and all((r.previous_temperature, r.temperature) == pairs[r.armed_seq] for r in alerts)


@pytest.mark.parametrize("table,order,name", [
    ("login_events", "login_seq", "login_new_address_alerts_stream"),
    ("sensor_readings", "reading_seq", "sensor_marker_watermark_stream"),
    ("topic_records", "offset", "ragged_put_batches_stream")])
def test_later_runs_go_on_where_earlier_ones_stopped(spark, sf0001, table, order, name):
    folder, root = scratch_path(spark, "arriving"), scratch_path(spark, "lasting")
    rows = read_table(spark, sf0001, table)
    cuts = rows.approxQuantile(order, [0.3, 0.7], 0.01)
    parts = [rows.where(F.col(order) <= cuts[0]), rows.where(F.col(order).between(cuts[0] + 1, cuts[1])),
             rows.where(F.col(order) > cuts[1])]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
        got = getattr(streams, name)(spark, folder, root=root)
    a, b, only_stream, only_sql = diff(got, sf0001, expected_sql.load(name))
    assert a and (a, only_stream, only_sql) == (b, [], [])


def test_put_batches_do_not_depend_on_the_order_of_files(spark, sf0001):
    folder = scratch_path(spark, "shuffled")
    # Files that each hold records from all over the log, read one at a time.
    read_table(spark, sf0001, "topic_records").repartition(5).write.parquet(f"{folder}/topic_records.parquet")
    got = streams.ragged_put_batches_stream(spark, folder, max_files=1)
    a, b, only_stream, only_sql = diff(got, sf0001, expected_sql.load("ragged_put_batches_stream"))
    assert a and (a, only_stream, only_sql) == (b, [], [])


def test_first_addresses_of_many_users_are_found_together(spark):
    folder = scratch_path(spark, "many-users")
    # Made-up logins: 100,000 users with two addresses each, the second one used twice.
    rows = spark.range(300_000).select(
        F.col("id").alias("login_seq"), (F.col("id") % 100_000).alias("user_id"),
        F.when(F.col("id") < 100_000, "a").otherwise("b").alias("ip"), F.lit("success").alias("event_type"),
        (2 * F.col("id")).alias("event_time"))
    rows.write.parquet(f"{folder}/login_events.parquet")
    begun = time.monotonic()
    got = streams.login_new_address_alerts_stream(spark, folder)
    assert got.where("ip = 'b' and login_seq = user_id + 100000 and event_time = 2 * login_seq and known_addresses = 1").count() == 100_000
    assert got.count() == 100_000
    # A call for each user takes a minute or more.
    assert time.monotonic() - begun < 30
