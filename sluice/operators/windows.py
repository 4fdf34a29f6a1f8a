"""Event-time windows: tumbling, sliding, sessions, count windows, lateness.

Tumbling and sliding windows are grouping columns (``F.window``), so Spark
combines partial aggregates before the shuffle. Sessions in batch are built
from bucketed ordered scans rather than ``F.session_window`` so that a key
holding much of the data is not merged in one task; streams use
``F.session_window``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.ordered import (
    BUCKET, with_arrival_max, with_forward_fill, with_neighbours, with_running_count)


def tumbling_window(ts: Column | str, size: str) -> Column:
    """Epoch-aligned ``[start, end)`` windows of ``size``."""
    return F.window(ts, size)


def sliding_window(ts: Column | str, size: str, slide: str) -> Column:
    """Windows of ``size`` starting every ``slide``; a row lies in size/slide of them."""
    return F.window(ts, size, slide)


def session_window(ts: Column | str, gap: str) -> Column:
    """Per-key sessions closed by a silence longer than ``gap`` (streams)."""
    return F.session_window(ts, gap)


def window_agg(df: DataFrame, key: str | Sequence[str], window: Column,
               *aggs: Column) -> DataFrame:
    """Aggregate per key and window, with ``window_start`` and ``window_end``."""
    keys = [key] if isinstance(key, str) else list(key)
    return (df.groupBy(*keys, window.alias("_w")).agg(*aggs)
            .withColumn("window_start", F.col("_w.start"))
            .withColumn("window_end", F.col("_w.end")).drop("_w"))


def sessions(df: DataFrame, key: str, t: str, seq: str, gap: int, width: int,
             name: str = "session_start") -> DataFrame:
    """Tag each row with its session's first time.

    Each row spans ``[t, t + gap)``; spans that overlap or touch merge, so a
    new session starts where the previous row is more than ``gap`` earlier.
    """
    d = with_neighbours(df, key, t, seq, width, prev=[t])
    start = F.col(f"prev_{t}").isNull() | (F.col(t) - F.col(f"prev_{t}") > F.lit(gap))
    d = with_forward_fill(d, key, t, seq, F.when(start, F.col(t)), width, name)
    return d.drop(f"prev_{t}", BUCKET)


def count_window(df: DataFrame, key: str, order: str, n: int, width: int,
                 cols: Sequence[str]) -> DataFrame:
    """Group each ``n`` consecutive rows of a key (in ``order``) into one batch.

    Rows are numbered 0, 1, 2, ... per key; rows ``n*k .. n*k + n - 1`` form
    batch ``k``. A trailing incomplete batch never fires. Output: key,
    ``batch_no`` and one array per column in order.
    """
    d = with_running_count(df, key, order, order, F.lit(True), width, name="_rank", total="_total")
    d = d.withColumn("batch_no", F.floor((F.col("_rank") - 1) / n).cast("bigint"))
    d = d.filter((F.col("batch_no") + 1) * n <= F.col("_total"))
    agg = d.groupBy(key, "batch_no").agg(
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("_o"), *cols))).alias("_rows"))
    return agg.select(key, "batch_no", *[F.col("_rows")[c].alias(c) for c in cols])


def late_rows(df: DataFrame, order: str | Sequence[str], t_ms: str, size_ms: int, delay_ms: int,
              range_width: int = 1 << 16) -> DataFrame:
    """Flag rows whose tumbling window had closed when they arrived.

    Arrival order is ``order`` (global). The watermark before a row is the
    greatest earlier ``t_ms`` less ``delay_ms``; the row is late when the
    watermark has reached its window end less 1 ms. Adds ``window_end_ms``
    and ``late``.
    """
    d = with_arrival_max(df, order, t_ms, range_width, name="_seen")
    end = (F.floor(F.col(t_ms) / size_ms) + 1) * size_ms
    return (d.withColumn("window_end_ms", end.cast("bigint"))
            .withColumn("late", F.coalesce(F.col("_seen") - delay_ms >= F.col("window_end_ms") - 1,
                                           F.lit(False)))
            .drop("_seen"))


def drop_late_by_delay(df: DataFrame, order: str | Sequence[str], t: str, delay: int,
                       range_width: int = 1 << 16) -> DataFrame:
    """Drop rows more than ``delay`` behind the greatest earlier-arriving time."""
    d = with_arrival_max(df, order, t, range_width, name="_seen")
    return d.filter(F.col("_seen").isNull() | (F.col(t) >= F.col("_seen") - delay)).drop("_seen")


def punctuated_late_rows(df: DataFrame, order: str | Sequence[str], t_ms: str, marker: Column,
                         bound_ms: int, size_ms: int, range_width: int = 1 << 16) -> DataFrame:
    """Lateness under a watermark that only marker rows advance.

    The watermark before a row is the greatest ``t_ms - bound_ms`` over
    earlier-arriving marker rows. Adds ``window_end_ms``, ``watermark_ms`` and
    ``late`` (the watermark has reached the window end less 1 ms).
    """
    d = df.withColumn("_mark", F.when(marker, F.col(t_ms) - bound_ms))
    d = with_arrival_max(d, order, "_mark", range_width, name="watermark_ms")
    end = (F.floor(F.col(t_ms) / size_ms) + 1) * size_ms
    return (d.withColumn("window_end_ms", end.cast("bigint"))
            .withColumn("late", F.coalesce(F.col("watermark_ms") >= F.col("window_end_ms") - 1,
                                           F.lit(False)))
            .drop("_mark"))
