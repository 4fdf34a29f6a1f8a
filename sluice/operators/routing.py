"""Projections, filters and routing of rows to named branches or channels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import is_blank, is_empty


def drop_empty(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose text is null or zero-length; white space is content."""
    return df.filter(~is_empty(col))


def drop_blank(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose text is null, empty or only Unicode white space."""
    return df.filter(~is_blank(col))


def filter_rows(df: DataFrame, predicates: dict[str, Column],
                name: str = "predicate") -> DataFrame:
    """One row per (predicate, matching row), tagged with the predicate name.

    All predicates are evaluated in one scan: each row gets the array of the
    names it matches, which is then exploded.
    """
    tags = F.filter(F.array(*[F.when(p, F.lit(n)) for n, p in predicates.items()]),
                    lambda x: x.isNotNull())
    return df.withColumn(name, F.explode(tags))


def route(df: DataFrame, routes: Sequence[tuple[str, Column]], name: str = "route") -> DataFrame:
    """Tag each row with the first route whose condition holds (null: none)."""
    expr = None
    for label, cond in routes:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.withColumn(name, expr)


def select_routes(df: DataFrame, *labels: str, name: str = "route") -> DataFrame:
    """Select the rows of one or more branches of ``route``; duplicates stay."""
    return df.filter(F.col(name).isin(*labels))


def side_outputs(df: DataFrame, channels: Sequence[tuple[str, Column | None, Column | None]],
                 name: str = "channel", message: str = "message") -> DataFrame:
    """Emit each row on every channel whose condition holds, from one read.

    ``channels`` lists ``(channel, condition, message)``; a null condition
    means every row. The rows are multiplied by an exploded array of the
    channels they reach, so the input is scanned once.
    """
    parts = []
    for label, cond, msg in channels:
        item = F.struct(F.lit(label).alias("c"),
                        (msg if msg is not None else F.lit(None).cast("string")).alias("m"))
        parts.append(item if cond is None else F.when(cond, item))
    hits = F.filter(F.array(*parts), lambda x: x.isNotNull())
    return (df.withColumn("_ch", F.explode(hits))
            .withColumn(name, F.col("_ch.c")).withColumn(message, F.col("_ch.m")).drop("_ch"))


def shard_filter(df: DataFrame, col: str, modulus: int, shard: int | Column,
                 name: str = "shard") -> DataFrame:
    """Keep rows whose ``col % modulus`` equals the shard index, tagged with it.

    ``shard`` is a literal, or a column such as ``F.spark_partition_id()`` to
    shard by the task that holds the row.
    """
    s = F.lit(shard) if isinstance(shard, int) else shard
    return df.filter(F.pmod(F.col(col), F.lit(modulus)) == s).withColumn(name, s.cast("int"))


def co_map(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two differently shaped streams into one; a union, not a join.

    Columns missing on one side are null there.
    """
    return left.unionByName(right, allowMissingColumns=True)
