"""Counts per key, word counts and retract changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import split_tokens

# Changelog rows of one key are generated in pieces of this many counts, so no
# single row ever holds an array as long as a hot key's count.
CHANGELOG_PIECE = 4096


def tokenize(df: DataFrame, col: str, name: str = "token", pos: str | None = "pos") -> DataFrame:
    """One row per token of ``col``, split on single spaces (see ``split_tokens``)."""
    parts = split_tokens(F.col(col))
    if pos:
        return df.select("*", F.posexplode(parts).alias(pos, name))
    return df.select("*", F.explode(parts).alias(name))


def word_count(df: DataFrame, col: str) -> DataFrame:
    """Occurrences of each token; partial counts are combined before the shuffle."""
    return (df.select(F.explode(split_tokens(F.col(col))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def group_count(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per key over the whole input (every row counts)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def changelog_from_counts(counts: DataFrame, key: str, count: str = "count",
                          piece: int = CHANGELOG_PIECE) -> DataFrame:
    """Retract changelog implied by final counts.

    For a key seen N times: ``(true, key, k)`` for k = 1..N and
    ``(false, key, k)`` for k = 1..N-1, the rows a running counter emits as
    each occurrence retracts the previous count and adds the new one. Rows are
    generated in pieces of ``piece`` counts, spread over tasks.
    """
    pieces = counts.select(
        key, count,
        F.explode(F.sequence(F.lit(0), F.floor((F.col(count) - 1) / piece).cast("bigint")))
        .alias("_piece"))
    pieces = pieces.repartition(key, "_piece")
    ks = pieces.select(
        key, count,
        F.explode(F.sequence(F.col("_piece") * piece + 1,
                             F.least(F.col(count), (F.col("_piece") + 1) * piece))).alias("k"))
    return ks.select(
        F.explode(F.when(F.col("k") < F.col(count),
                         F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True))))
        .alias("is_add"),
        F.col(key), F.col("k").cast("bigint").alias(count))


def count_changelog(df: DataFrame, key: str, count: str = "count") -> DataFrame:
    """Retract changelog of a running count per key (batch form)."""
    return changelog_from_counts(group_count(df, key, count), key, count)
