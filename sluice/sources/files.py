"""File readers: text lines with their file and line number, CSV by position,
literal rows, and a folder watched as a stream.

Spark cuts a large file into splits that several tasks read, and knows where a split
starts in bytes, not in lines. ``number_lines`` therefore counts the lines of each
split and adds up the counts before it, so no task has to read a file whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.session import scratch_path


def _lines(files: DataFrame) -> DataFrame:
    return files.select(F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, line`` from lines with their ``path`` and ``split`` as they were read.

    The lines are written once below the checkpoint folder, so that both the count
    and the numbering see the same splits.
    """
    spark, staged = lines.sparkSession, scratch_path(lines.sparkSession, "lines")
    # These ids rise along each split, as a task reads it from start to end.
    lines.withColumn("at", F.monotonically_increasing_id()).write.parquet(staged)
    lines = spark.read.schema("path string, split long, line string, at long").parquet(staged)
    splits = lines.groupBy("path", "split").agg(F.min("at").alias("first"), F.count("*").alias("held"))
    before = F.sum("held").over(Window.partitionBy("path").orderBy("split")) - F.col("held")
    splits = splits.select("path", "split", (before - F.col("first") + 1).alias("shift"))
    return lines.join(splits, ["path", "split"]).select("path", (F.col("at") + F.col("shift")).alias("line_no"), "line")


def scan_lines(spark: SparkSession, path: str, recursive: bool = True,
               glob: str | None = None) -> DataFrame:
    """``path, line_no, line`` for every line of every file under ``path``
    (nested folders included when ``recursive``); carriage returns stay in the line."""
    r = spark.read.option("recursiveFileLookup", recursive).option("lineSep", "\n")
    if glob:
        r = r.option("pathGlobFilter", glob)
    return number_lines(_lines(r.text(path)))


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a bounded file or folder (column ``value``)."""
    return spark.read.text(path)


def watch_lines(spark: SparkSession, path: str, max_files: int | None = None,
                glob: str | None = None) -> DataFrame:
    """Stream the lines of each new file under ``path``, as ``path, split, line``; each
    file is read once, when it first appears, and wholly in one micro-batch, which
    ``number_lines`` can number. The trigger interval sets the polling period."""
    r = spark.readStream.option("recursiveFileLookup", True).option("lineSep", "\n")
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if glob:
        r = r.option("pathGlobFilter", glob)
    return _lines(r.text(path))


def scan_csv(spark: SparkSession, path: str, schema: str, fields: Sequence[str],
             recursive: bool = False) -> DataFrame:
    """A CSV scan with a declared schema, keeping only the named fields (the
    scan reads only those columns)."""
    return (spark.read.schema(schema).option("recursiveFileLookup", recursive)
            .csv(path).select(*fields))


def from_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A typed table from literal records."""
    return spark.createDataFrame(list(rows), schema)


def sql_select(spark: SparkSession, df: DataFrame, view: str, query: str) -> DataFrame:
    """Run SQL over ``df`` registered as ``view`` (batch or streaming)."""
    df.createOrReplaceTempView(view)
    return spark.sql(query)
