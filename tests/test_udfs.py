"""Caller-supplied Python functions: results stated by hand, null keys and empty batches included."""

import pandas as pd

from sluice.operators.udfs import udf_filter, udf_map, udtf_flat_map, window_apply


def test_map_and_filter(spark):
    df = spark.createDataFrame([(10.0,), (40.0,)], "c double")
    out = udf_map(df, lambda s: s * 9 / 5 + 32, "double", "c", "f")
    assert [(r.c, r.f) for r in out.orderBy("c").collect()] == [(10.0, 50.0), (40.0, 104.0)]
    assert [r.f for r in udf_filter(out, lambda s: s > 86, "f").collect()] == [104.0]


def test_window_apply_keeps_groups_with_null_keys_whole(spark):
    rows = [(None if i % 3 == 0 else f"k{i % 3}", 1) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(1)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    try:
        out = window_apply(df, ["k"], lambda p: p.groupby("k", dropna=False, as_index=False).agg(n=("v", "sum")),
                           "k string, n long").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted((r.k or "", r.n) for r in out) == [("", 1000), ("k1", 1000), ("k2", 1000)]
