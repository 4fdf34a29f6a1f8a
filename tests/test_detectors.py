"""Detectors and ordered scans against Python event loops.

Bucket widths are kept tiny so that keys span many buckets and every
cross-bucket carry is exercised; the events are made up for the test.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import event_loops as loops
from sluice.operators.detectors import failure_burst, sustained_rise, value_jump
from sluice.operators.windows import count_window, late_rows, sessions

SCHEMA = "k string, t long, s long, v double, fail boolean"

events = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40),
              st.sampled_from([1.0, 2.0, 2.0, 3.5, 5.0]), st.booleans()),
    min_size=0, max_size=40)

PROPS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    data = [(k, t, i + 1, v, f) for i, (k, t, v, f) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA), [dict(zip("ktsvf", r)) | {"fail": r[4]} for r in data]


@PROPS
@given(events, st.sampled_from([1, 3, 7]))
def test_value_jump(spark, rows, width):
    df, py = frame(spark, rows)
    got = {(r.k, r.s) for r in value_jump(df, "k", "t", "s", "v", 1.7, width).collect()}
    assert got == loops.value_jumps(py, 1.7)


@PROPS
@given(events, st.sampled_from([1, 2, 5]), st.sampled_from([2, 5]))
def test_sustained_rise(spark, rows, horizon, width):
    df, py = frame(spark, rows)
    got = {(r.k, r.armed_seq, r.deadline) for r in sustained_rise(df, "k", "t", "s", "v", horizon, width).collect()}
    assert got == loops.sustained_rises(py, horizon)


@PROPS
@given(events, st.sampled_from([2, 3]), st.sampled_from([3, 4, 9]))
def test_failure_burst(spark, rows, horizon, width):
    df, py = frame(spark, rows)
    out = failure_burst(df, "k", "t", "s", F.col("fail"), horizon, 2, width, ["k", "s", "t"])
    assert {(r.k, r.s, r.fired_at) for r in out.collect()} == loops.failure_bursts(py, horizon, 2)


@PROPS
@given(events, st.sampled_from([0, 2, 5]), st.sampled_from([1, 4]))
def test_sessions(spark, rows, gap, width):
    df, py = frame(spark, rows)
    s = sessions(df, "k", "t", "s", gap, width).groupBy("k", "session_start").agg(
        F.max("t").alias("last"), F.count(F.lit(1)).alias("n"))
    assert {(r.k, r.session_start, r.last, r.n) for r in s.collect()} == loops.sessions(py, gap)


@PROPS
@given(events, st.sampled_from([3, 5]), st.sampled_from([1, 2]), st.sampled_from([2, 16]))
def test_late_rows(spark, rows, size, delay, width):
    df, py = frame(spark, rows)
    got = {r.s for r in late_rows(df, "s", "t", size, delay, range_width=width).filter("late").collect()}
    assert got == loops.late_by_window(py, size, delay)


def test_count_window_drops_incomplete_batch(spark):
    df = spark.createDataFrame([("p", i, f"r{i}") for i in range(5)], "k string, o long, v string")
    out = count_window(df, "k", "o", 2, 2, ["o", "v"]).orderBy("batch_no").collect()
    assert [(r.batch_no, r.o, r.v) for r in out] == [(0, [0, 1], ["r0", "r1"]), (1, [2, 3], ["r2", "r3"])]


@PROPS
@given(st.lists(st.integers(-50, 50), max_size=30), st.sampled_from([1, 2, 3]), st.sampled_from([2, 3]))
def test_arrival_max_two_levels(spark, values, width, fanout):
    from sluice.operators.ordered import with_arrival_max
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "o long, v long")
    got = {r.o: r.m for r in with_arrival_max(df, "o", "v", width, "m", fanout=fanout).collect()}
    assert got == {i: (max(values[:i]) if i else None) for i in range(len(values))}
