"""A log in several micro-batches gives what one batch gives, and databases keep the newest record."""

import pytest
from pyspark.sql import functions as F

from sluice.functions.numbers import strict_decimal, strict_integer
from sluice.functions.text import java_split
from sluice.plans import streams, topics
from sluice.session import scratch_path
from sluice.sources.tables import read_table


@pytest.fixture(scope="module")
def parted(spark, sf0001):
    """The tables with the log as a folder: one file per partition, then the oldest records once more."""
    folder = scratch_path(spark, "parted")
    log = read_table(spark, sf0001, "topic_records")
    for p in [r[0] for r in log.select("partition").distinct().orderBy("partition").collect()]:
        log.where(F.col("partition") == p).coalesce(1).write.mode("append").parquet(f"{folder}/topic_records.parquet")
    log.where("offset < 5").coalesce(1).write.mode("append").parquet(f"{folder}/topic_records.parquet")
    read_table(spark, sf0001, "group_offsets").write.parquet(f"{folder}/group_offsets.parquet")
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_relay_and_resume_lose_nothing_over_many_batches(spark, sf0001, parted):
    relay = streams.topic_suffix_relay_stream(spark, parted, max_files=1)
    assert rows(relay) == rows(topics.topic_suffix_relay(spark, sf0001))
    resumed = streams.topic_resume_stream(spark, parted, max_files=1)
    names = resumed.columns
    assert rows(resumed) == rows(topics.topic_resume_from_committed(spark, sf0001).select(names))


def test_a_final_line_break_is_content(spark):
    df = spark.createDataFrame([("a,b,,\n", "12\n"), ("a,,", "12")], "t string, n string")
    got = df.select(java_split("t"), strict_integer(F.col("n")), strict_decimal(F.col("n"))).collect()
    assert [tuple(r) for r in got] == [(["a", "b", "", "\n"], None, None), (["a"], 12, 12.0)]
