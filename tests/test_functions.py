"""Column functions on small hand-made rows, odd cases included."""

import datetime as dt

from pyspark.sql import functions as F

from sluice.functions import (
     is_blank, is_empty, java_split, split_tokens, strict_decimal,
    strict_integer, strip_ws)


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_java_split_edge_rules(spark):
    df = one_col(spark, [",a,,b,,", ",,", "", "a", None, "a,b"])
    got = [r.f for r in df.select(java_split(F.col("v"), ",").alias("f")).collect()]
    assert got == [["", "a", "", "b"], [], [""], ["a"], None, ["a", "b"]]


def test_split_tokens_keeps_inner_empties_and_tabs(spark):
    df = one_col(spark, ["a  b", " a ", "x\ty z", "   "])
    got = [r.f for r in df.select(split_tokens(F.col("v")).alias("f")).collect()]
    assert got == [["a", "", "b"], ["", "a"], ["x\ty", "z"], []]


def test_empty_and_blank(spark):
    vals = [None, "", "\t", " ", "x", "　", " x "]
    df = one_col(spark, vals)
    rows = df.select(is_empty("v").alias("e"), is_blank("v").alias("b")).collect()
    assert [r.e for r in rows] == [True, True, False, False, False, False, False]
    assert [r.b for r in rows] == [True, True, True, True, False, True, False]


def test_strip_ws_removes_tabs_and_carriage_returns(spark):
    df = one_col(spark, [" 41 ", "12\r", "\t7\t", "a b"])
    assert [r.s for r in df.select(strip_ws("v").alias("s")).collect()] == ["41", "12", "7", "a b"]


def test_strict_numbers(spark):
    df = one_col(spark, ["12", "-3", " 12", "12x", "+5", "1.5", "99999999999", "", "20.5"])
    rows = df.select(strict_integer(F.col("v"), "int").alias("i"), strict_decimal(F.col("v")).alias("d")).collect()
    assert [r.i for r in rows] == [12, -3, None, None, None, None, None, None, None]
    assert [r.d for r in rows] == [12.0, -3.0, None, None, None, 1.5, 99999999999.0, None, 20.5]
