"""Stateful per-key detectors in their batch form.

Each reproduces what a keyed event-time process function with value state,
list state and timers emits once all input has been seen, where a timer with
deadline ``d`` fires after the key's rows with ``t <= d`` and before any later
row, and pending timers fire at the end. All run on bucketed ordered scans
(``sluice.operators.ordered``), never one task per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.ordered import BUCKET, with_forward_fill, with_halo, with_neighbours


def value_jump(df: DataFrame, key: str, t: str, seq: str, col: str, threshold: float,
               width: int, name: str = "diff") -> DataFrame:
    """Rows whose ``col`` differs from the key's previous row by more than
    ``threshold``; adds ``diff``. The first row of a key never alerts, and every
    row becomes the previous row of the next."""
    d = with_neighbours(df, key, t, seq, width, prev=[col])
    return (d.withColumn(name, F.abs(F.col(col) - F.col(f"prev_{col}")))
            .filter(F.col(name) > F.lit(threshold)).drop(f"prev_{col}", BUCKET))


def sustained_rise(df: DataFrame, key: str, t: str, seq: str, col: str, horizon: int,
                   width: int) -> DataFrame:
    """Alerts of a rise timer: a rise arms ``t + horizon`` unless armed, a fall
    disarms, an equal value changes nothing, and a firing emits one alert.

    Output: ``key``, ``armed_seq`` (the arming row's ``seq``), ``deadline``.

    The chain of deadlines restarts at every fall and after every silence
    longer than ``horizon`` (an armed timer has fired by then), so rows are cut
    into such segments; inside one, the chain is a fold over its rises, and
    every deadline but the last has fired. The last fires unless the row after
    the segment is a fall at or before it.
    """
    d = with_neighbours(df, key, t, seq, width, prev=[col, t], next=[t])
    pc, pt = F.col(f"prev_{col}"), F.col(f"prev_{t}")
    rise = pc.isNotNull() & (F.col(col) > pc)
    start = pc.isNull() | (F.col(col) < pc) | (F.col(t) - pt > F.lit(horizon))
    d = d.withColumn("_rise", rise)
    d = with_forward_fill(d, key, t, seq, F.when(start, F.struct(F.col(t).alias("t"), F.col(seq).alias("s"))),
                          width, "_seg")
    seg = d.groupBy(key, "_seg").agg(
        F.sort_array(F.collect_list(F.when(F.col("_rise"), F.struct(F.col(t).alias("t"),
                                                                     F.col(seq).alias("s"))))).alias("_rises"),
        F.max_by(F.col(f"next_{t}"), F.struct(F.col(t), F.col(seq))).alias("_after"))
    init = F.struct(F.lit(None).cast("bigint").alias("d"),
                    F.array().cast("array<struct<s:bigint,d:bigint>>").alias("out"))

    def step(acc, x):
        fire = acc["d"].isNull() | (x["t"] > acc["d"])
        nd = (x["t"] + F.lit(horizon)).cast("bigint")
        return F.when(fire, F.struct(nd.alias("d"), F.concat(
            acc["out"], F.array(F.struct(x["s"].cast("bigint").alias("s"), nd.alias("d")))).alias("out"))
        ).otherwise(acc)

    seg = seg.withColumn("_chain", F.aggregate("_rises", init, step)["out"])
    n = F.size("_chain")
    last_fires = F.col("_after").isNull() | (F.col("_after") > F.element_at("_chain", -1)["d"])
    kept = F.when(n == 0, F.col("_chain")).when(last_fires, F.col("_chain")).otherwise(
        F.slice("_chain", 1, n - 1))
    return (seg.select(key, F.explode(kept).alias("_a"))
            .select(key, F.col("_a.s").alias("armed_seq"), F.col("_a.d").alias("deadline")))


def failure_burst(df: DataFrame, key: str, t: str, seq: str, is_fail: Column, horizon: int,
                  min_count: int, width: int, cols: Sequence[str]) -> DataFrame:
    """Failure bursts caught by a per-event timer.

    Every event sets a timer at ``t + horizon``; failures are buffered; a
    firing empties the buffer and, holding ``min_count`` or more failures,
    emits the earliest. A failure at ``t`` is emptied by the earliest pending
    deadline, ``min{e + horizon : e an event time in [t - horizon, t]}``. That
    is a range-frame minimum over ``(key, bucket)`` with a halo of
    ``horizon`` from the previous bucket. Output: ``cols`` of the emitted
    failure and ``fired_at``.
    """
    h = with_halo(df.withColumn("_fail", is_fail), t, width, lookback=horizon)
    w = Window.partitionBy(key, BUCKET).orderBy(t).rangeBetween(-horizon, 0)
    h = h.withColumn("_earliest", F.min(t).over(w))
    fails = h.filter(~F.col("_halo") & F.col("_fail")).withColumn(
        "fired_at", (F.col("_earliest") + F.lit(horizon)).cast("bigint"))
    g = fails.groupBy(key, "fired_at").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.struct(*[F.col(c) for c in cols if c != key]), F.struct(F.col(t), F.col(seq))).alias("_first"))
    return g.filter(F.col("_n") >= min_count).select(
        key, *[F.col("_first")[c].alias(c) for c in cols if c != key], "fired_at")
