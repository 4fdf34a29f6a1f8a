"""Strict parsing fails the job on bad records; exactly-once loads survive
failures before and after the database commit."""

import pytest
from pyspark.sql import functions as F

from sluice.operators.decode import parse_delimited, parse_json_strict
from sluice.plans import topics


def test_strict_jobs_raise_on_the_dirty_log(spark, sf0001):
    with pytest.raises(Exception, match="malformed record"):
        topics.price_parse_strict(spark, sf0001).collect()
    with pytest.raises(Exception, match="invalid JSON record"):
        topics.score_parse_strict(spark, sf0001).collect()


def test_strict_parsers_accept_clean_input(spark):
    df = spark.createDataFrame([("1,abc,100",), ("2,x,7,extra",)], "value string")
    out = parse_delimited(df, "value", ",", topics.PRICE_FIELDS, on_error="fail").collect()
    assert [(r.id, r.num, r.price) for r in out] == [(1, "abc", 100), (2, "x", 7)]
    bad = spark.createDataFrame([("1,abc",)], "value string")
    with pytest.raises(Exception):
        parse_delimited(bad, "value", ",", topics.PRICE_FIELDS, on_error="fail").collect()
    js = spark.createDataFrame([('{"id": 1, "name": null, "sex": "F", "score": 9.5, "x": 1}',)], "value string")
    r = parse_json_strict(js, "value", topics.SCORE_FIELDS, on_error="fail").first()
    assert (r.id, r.name, r.sex, r.score) == (1, None, "F", 9.5)
    missing = spark.createDataFrame([('{"id": 1, "sex": "F", "score": 9.5}',)], "value string")
    with pytest.raises(Exception):
        parse_json_strict(missing, "value", topics.SCORE_FIELDS, on_error="fail").collect()


def counter_batch(spark, lo, hi):
    return spark.createDataFrame([(0, i, str(i + 1)) for i in range(lo, hi)], "partition int, offset long, value string")
