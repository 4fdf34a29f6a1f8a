"""One case for each rule of an operator: its bounds, ties and nulls. All rows are made up for the tests."""

from pyspark.sql import functions as F

from sluice.operators.aggregates import count_changelog, word_count
from sluice.operators.detectors import sustained_rise, value_jump
from sluice.operators.routing import co_map, route, select_routes, side_outputs
from sluice.operators.windows import sessions, sliding_window, tumbling_window, window_agg

CELLS = "row_key string, family string, qualifier string, value string, version long"


def series(spark, *points):
    """(t, v) of one key in order of arrival."""
    return spark.createDataFrame([("k", t, i, v) for i, (t, v) in enumerate(points)], "k string, t long, s long, v double")


def test_windows_hold_their_start_and_not_their_end(spark):
    df = series(spark, (0, 1.0), (9, 2.0), (10, 4.0)).withColumn("ts", F.timestamp_seconds("t"))
    fixed = window_agg(df, "k", tumbling_window("ts", "10 seconds"), F.sum("v").alias("v"))
    assert sorted(r.v for r in fixed.collect()) == [3.0, 4.0]
    # Every moment lies in two windows of ten seconds that start five apart.
    moving = window_agg(df, "k", sliding_window("ts", "10 seconds", "5 seconds"), F.sum("v").alias("v"))
    assert [r.v for r in moving.orderBy("window_start").collect()] == [1.0, 3.0, 6.0, 4.0]


def test_a_session_goes_on_over_a_silence_of_exactly_the_gap(spark):
    df = sessions(series(spark, (0, 0.0), (7, 0.0), (15, 0.0), (15, 0.0)), "k", "t", "s", 7, 5)
    assert sorted((r.session_start, r["count"]) for r in df.groupBy("session_start").count().collect()) == [(0, 2), (15, 2)]


def test_a_jump_is_more_than_the_threshold_in_either_direction(spark):
    df = series(spark, (0, 0.0), (1, 2.0), (1, 4.5), (9, 2.25), (9, 2.25))
    assert sorted((r.s, r.diff) for r in value_jump(df, "k", "t", "s", "v", 2.0, 4).collect()) == [(2, 2.5), (3, 2.25)]


def test_a_rise_holds_unless_a_fall_comes_by_its_deadline(spark):
    def deadlines(*points):
        return sorted(r.deadline for r in sustained_rise(series(spark, *points), "k", "t", "s", "v", 5, 4).collect())
    assert deadlines((0, 1.0), (1, 2.0), (6, 1.0)) == []            # falls at the deadline
    assert deadlines((0, 1.0), (1, 2.0), (7, 1.0)) == [6]           # falls after it
    assert deadlines((0, 1.0), (1, 2.0), (3, 2.0), (4, 9.0)) == [6]  # equal and higher values keep the timer
    assert deadlines((0, 1.0), (1, 2.0), (2, 1.0), (3, 2.0)) == [8]  # a fall clears it, the next rise sets it anew


def test_a_row_takes_its_first_route_and_side_outputs_leave_the_main_one_whole(spark):
    df = series(spark, (0, 31.0), (1, 32.0), (2, None))
    routed = route(df, [("hot", F.col("v") > 31), ("warm", F.col("v") > 30)])
    assert [r.s for r in select_routes(routed, "warm").collect()] == [0]
    assert select_routes(routed, "warm", "hot").count() == 2
    merged = co_map(select_routes(routed, "hot").select("k", "v"), df.where("v is null").select("k", F.lit("?").alias("state")))
    assert {(r.v, r.state) for r in merged.collect()} == {(32.0, None), (None, "?")}
    sides = side_outputs(df, [("main", None, None), ("cold", F.col("v") < 32, F.lit("c")), ("rest", F.col("v") >= 32, F.lit("r"))])
    assert {r.channel: r["count"] for r in sides.groupBy("channel").count().collect()} == {"main": 3, "cold": 1, "rest": 1}


def test_words_are_what_stands_between_single_spaces(spark):
    lines = spark.createDataFrame([("Up  up ",), ("up\tÜb",), ("",)], "line string")
    assert {r.word: r["count"] for r in word_count(lines, "line").collect()} == {"Up": 1, "": 2, "up": 1, "up\tÜb": 1}
    log = count_changelog(spark.createDataFrame([("x",)] * 3, "w string"), "w").collect()
    assert sorted((r["count"], r.is_add) for r in log) == [(1, False), (1, True), (2, False), (2, True), (3, True)]
