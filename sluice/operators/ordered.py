"""Per-key ordered scans that do not put a hot key into one task.

A key's time series is cut into time buckets, and every window function runs
over ``(key, bucket)``. What a row needs from before its bucket (the previous
row, a running count, the last marker) comes from a small summary with one
row per non-empty ``(key, bucket)``: it is scanned per key in bucket order and
joined back on ``(key, bucket)``. The summary grows with the number of
buckets, not with rows per bucket, so a key holding a third of the data is
spread over as many tasks as it has buckets. Adaptive execution broadcasts
the summary when its measured size is small and shuffles it otherwise; the
large side keeps its ``(key, bucket)`` partitioning either way.

Order is ``(t, seq)``: ``t`` a numeric event time, ``seq`` a unique tiebreak.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def with_bucket(df: DataFrame, t: str, width: int, name: str = BUCKET) -> DataFrame:
    """Add the time bucket ``floor(t / width)``; an existing bucket column is
    kept, so chained scans share one ``(key, bucket)`` partitioning."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.floor(F.col(t) / F.lit(width)).cast("bigint"))


def _bucket_window(keys: list[str], t: str, seq: str):
    return Window.partitionBy(*keys, BUCKET).orderBy(t, seq)


def with_neighbours(df: DataFrame, key: str | Sequence[str], t: str, seq: str,
                    width: int, prev: Sequence[str] = (), next: Sequence[str] = ()
                    ) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>``: a column's value on the key's
    previous and next row in ``(t, seq)`` order (null at the ends).

    One window pass over ``(key, bucket)`` and one per-bucket summary serve
    both directions. The result keeps the bucket column.
    """
    keys = _keys(key)
    df = with_bucket(df, t, width)
    w = _bucket_window(keys, t, seq)
    cols = {}
    for c in prev:
        cols[f"prev_{c}"] = F.lag(c).over(w)
    for c in next:
        cols[f"next_{c}"] = F.lead(c).over(w)
    cols["_first"] = F.lag(F.lit(1)).over(w).isNull()
    cols["_last"] = F.lead(F.lit(1)).over(w).isNull()
    df = df.withColumns(cols)

    order = F.struct(F.col(t), F.col(seq))
    aggs = []
    if prev:
        aggs.append(F.max_by(F.struct(*prev), order).alias("_tail"))
    if next:
        aggs.append(F.min_by(F.struct(*next), order).alias("_head"))
    summary = df.groupBy(*keys, BUCKET).agg(*aggs)
    ws = Window.partitionBy(*keys).orderBy(BUCKET)
    carry = summary.select(
        *keys, BUCKET,
        *([F.lag("_tail").over(ws).alias("_before")] if prev else []),
        *([F.lead("_head").over(ws).alias("_after")] if next else []))
    df = df.join(carry, [*keys, BUCKET], "left")
    fix = {}
    for c in prev:
        fix[f"prev_{c}"] = F.when(F.col("_first"), F.col("_before")[c]).otherwise(F.col(f"prev_{c}"))
    for c in next:
        fix[f"next_{c}"] = F.when(F.col("_last"), F.col("_after")[c]).otherwise(F.col(f"next_{c}"))
    df = df.withColumns(fix)
    return df.drop("_first", "_last", *(["_before"] if prev else []), *(["_after"] if next else []))


def with_running_count(df: DataFrame, key: str | Sequence[str], t: str, seq: str,
                       flag: Column, width: int, name: str = "rank",
                       total: str | None = None) -> DataFrame:
    """Add the number of flagged rows up to and including each row, per key.

    With ``total``, also add the key's number of flagged rows.
    """
    keys = _keys(key)
    df = with_bucket(df, t, width).withColumn("_flag", flag.cast("int"))
    w = _bucket_window(keys, t, seq).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_inb", F.sum("_flag").over(w))
    summary = df.groupBy(*keys, BUCKET).agg(F.sum("_flag").alias("_n"))
    ws = Window.partitionBy(*keys).orderBy(BUCKET)
    carry = summary.select(
        *keys, BUCKET,
        F.coalesce(F.sum("_n").over(ws.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        *([F.sum("_n").over(Window.partitionBy(*keys)).alias(total)] if total else []))
    df = df.join(carry, [*keys, BUCKET], "left")
    return df.withColumn(name, F.col("_before") + F.col("_inb")).drop("_flag", "_inb", "_before")


def with_forward_fill(df: DataFrame, key: str | Sequence[str], t: str, seq: str,
                      value: Column, width: int, name: str) -> DataFrame:
    """Add the last non-null ``value`` at or before each row, per key."""
    keys = _keys(key)
    df = with_bucket(df, t, width).withColumn("_v", value)
    w = _bucket_window(keys, t, seq).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_inb", F.last("_v", ignorenulls=True).over(w))
    order = F.struct(F.col(t), F.col(seq))
    # One summary row per non-empty bucket; a bucket without a marker has null.
    summary = df.groupBy(*keys, BUCKET).agg(
        F.max_by("_v", F.when(F.col("_v").isNotNull(), order)).alias("_last"))
    ws = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, BUCKET, F.last("_last", ignorenulls=True).over(ws).alias("_carry"))
    df = df.join(carry, [*keys, BUCKET], "left")
    return df.withColumn(name, F.coalesce(F.col("_inb"), F.col("_carry"))).drop("_v", "_inb", "_carry")


def with_halo(df: DataFrame, t: str, width: int, lookback: int = 0,
              lookahead: int = 0) -> DataFrame:
    """Give each row its bucket, plus context copies (``_halo`` true) in the
    neighbouring buckets: rows in a bucket's last ``lookback`` units go to the
    next bucket, rows in its first ``lookahead`` units to the previous one.

    A window over ``(key, bucket)`` whose frame reaches at most ``lookback``
    back and ``lookahead`` ahead then sees every row it needs; the copies are
    a fraction ``(lookback + lookahead) / width`` of the input.
    """
    if lookback > width or lookahead > width:
        raise ValueError("lookback and lookahead must not exceed the bucket width")
    b = F.floor(F.col(t) / F.lit(width)).cast("bigint")
    off = F.col(t) - b * F.lit(width)

    def tag(bucket, halo):
        return F.struct(bucket.alias("b"), F.lit(halo).alias("h"))

    own = F.array(tag(b, False))
    back = F.when(F.lit(lookback > 0) & (off >= F.lit(width - lookback)),
                  F.array(tag(b + 1, True))).otherwise(F.array().cast("array<struct<b:bigint,h:boolean>>"))
    ahead = F.when(F.lit(lookahead > 0) & (off < F.lit(lookahead)),
                   F.array(tag(b - 1, True))).otherwise(F.array().cast("array<struct<b:bigint,h:boolean>>"))
    return (df.withColumn("_ids", F.explode(F.concat(own, back, ahead)))
            .withColumn(BUCKET, F.col("_ids.b")).withColumn("_halo", F.col("_ids.h"))
            .drop("_ids"))


def with_arrival_max(df: DataFrame, order: str | Sequence[str], value: str, width: int,
                     name: str = "arrival_max", fanout: int = 1024) -> DataFrame:
    """Add the greatest ``value`` among rows earlier in ``order`` (global, not
    per key), or null for the first row.

    ``order`` is one column or several (the first numeric). Rows are cut into
    ranges of ``width`` on the first order column and a running maximum runs
    inside each range. What came before a range is a prefix maximum over the
    per-range summary, itself computed in two levels: within groups of
    ``fanout`` ranges, and over one row per group. So no task scans more than
    ``fanout`` summary rows, plus one row per ``width * fanout`` arrivals.
    """
    order = _keys(order)
    rb, sb = "_range", "_super"
    df = df.withColumn(rb, F.floor(F.col(order[0]) / F.lit(width)).cast("bigint"))
    w = Window.partitionBy(rb).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_inr", F.max(value).over(w))
    summary = (df.groupBy(rb).agg(F.max(value).alias("_m"))
               .withColumn(sb, F.floor(F.col(rb) / F.lit(fanout)).cast("bigint")))
    within = summary.select(rb, sb, F.max("_m").over(
        Window.partitionBy(sb).orderBy(rb).rowsBetween(Window.unboundedPreceding, -1)).alias("_w"))
    groups = summary.groupBy(sb).agg(F.max("_m").alias("_g"))
    before_groups = groups.select(sb, F.max("_g").over(
        Window.orderBy(sb).rowsBetween(Window.unboundedPreceding, -1)).alias("_p"))
    carry = within.join(before_groups, [sb], "left").select(
        rb, F.greatest(F.col("_w"), F.col("_p")).alias("_before"))
    df = df.join(carry, [rb], "left")
    return df.withColumn(name, F.greatest(F.col("_inr"), F.col("_before"))).drop(rb, "_inr", "_before")
