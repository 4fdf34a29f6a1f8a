"""Free-text jobs: tokens, word counts and a retract changelog of counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.aggregates import changelog_from_counts, tokenize, word_count as count_words
from sluice.sources.tables import read_table


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per single-space token of each line, with its position."""
    return tokenize(lines(spark, folder), "line").select("path", "line_no", "pos", "token")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each token over all lines (case and Unicode kept)."""
    return count_words(lines(spark, folder), "line")


def word_count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The retract changelog a running per-word counter emits."""
    counts = count_words(lines(spark, folder), "line")
    return changelog_from_counts(counts, "word").select("is_add", "word", "count")
