"""Caller-supplied functions, run vectorised through Arrow.

Built-in column expressions are always preferred; these are the fallback for
logic that has none. Scalar functions take and return a pandas Series; the
flat map and window functions take pandas DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def udf_map(df: DataFrame, fn: Callable[[pd.Series], pd.Series], return_type: str,
            col: str, name: str) -> DataFrame:
    """Add ``name = fn(col)`` computed batch-wise in a pandas UDF."""
    mapped = F.pandas_udf(fn, return_type)
    return df.withColumn(name, mapped(F.col(col)))


def udf_filter(df: DataFrame, predicate: Callable[[pd.Series], pd.Series], col: str) -> DataFrame:
    """Keep rows for which ``predicate(col)`` is true."""
    test = F.pandas_udf(predicate, "boolean")
    return df.filter(test(F.col(col)))


def udtf_flat_map(df: DataFrame, handler_factory: Callable[[], object], schema: str) -> DataFrame:
    """Zero or more rows per input row through a handler object.

    Each task builds one handler, calls ``open(task_index)``, then
    ``process(pdf)`` per Arrow batch (returning a DataFrame of any length),
    and finally ``close()``, which may return trailing rows.
    """

    def run(batches):
        from pyspark import TaskContext
        ctx = TaskContext.get()
        h = handler_factory()
        h.open(ctx.partitionId() if ctx else 0)
        for pdf in batches:
            out = h.process(pdf)
            if out is not None and len(out):
                yield out
        tail = h.close()
        if tail is not None and len(tail):
            yield tail

    return df.mapInPandas(run, schema)


def window_apply(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                 schema: str) -> DataFrame:
    """A whole-window Python function over groups of ``keys`` (such as key and
    window start).

    Rows are hash-partitioned by ``keys`` and sorted within partitions, then
    streamed through ``fn`` in Arrow batches: each call receives every row of
    one or more whole groups, so ``fn`` should aggregate per group (for example
    with ``pdf.groupby(keys)``). A group's size is bounded by its window, not
    by its key's share of the data, and Python is entered once per batch
    rather than once per group.
    """
    keys = list(keys)
    d = df.repartition(*keys).sortWithinPartitions(*keys)

    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if not len(pdf):
                continue
            tail = pdf.iloc[-1]
            same = (pdf[keys] == tail[keys]) | (pdf[keys].isna() & tail[keys].isna())
            in_last = same.all(axis=1)
            ready, carry = pdf[~in_last], pdf[in_last]
            if len(ready):
                yield fn(ready)
        if carry is not None and len(carry):
            yield fn(carry)

    return d.mapInPandas(run, schema)


def window_fold(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
                zero: Column, merge: Callable[[Column, Column], Column], name: str) -> DataFrame:
    """A fold of each group's values in ``order`` with a column-expression merge
    (``F.aggregate``), staying on the JVM."""
    rows = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order], value.alias("_v"))))
    return df.groupBy(*keys).agg(F.aggregate(rows, zero, lambda acc, x: merge(acc, x["_v"])).alias(name))
