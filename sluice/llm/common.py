"""Cutting lineage and finding connected components, shared by the operators here."""

from __future__ import annotations

import sys
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import scratch_path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it again.

    Later stages then depend on files every executor can read, not on shuffle
    files that go with a lost executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def worker_cache() -> dict:
    """A dictionary that a Python worker keeps from one task to the next.

    Functions of this package travel to workers by value, so the globals of their own
    modules start anew in each task.
    """
    return sys.modules.setdefault("sluice_worker_cache", ModuleType("sluice_worker_cache")).__dict__


class Scratch:
    """Tables of one operator in a folder of their own, removed when its result is written."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.path = spark, name, scratch_path(spark, name)
        self.tables: list[DataFrame] = []

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it again, as materialize does."""
        path = f"{self.path}/{len(self.tables)}"
        df.write.option("compression", "zstd").parquet(path)
        self.tables.append(self.spark.read.schema(df.schema).parquet(path))
        return self.tables[-1]

    def drop(self, table: DataFrame) -> None:
        """Remove a table that nothing reads any more."""
        self._remove(f"{self.path}/{next(i for i, t in enumerate(self.tables) if t is table)}")

    def result(self, df: DataFrame) -> DataFrame:
        """Write ``df`` outside the folder, then remove the folder."""
        out = materialize(df, self.name)
        self._remove(self.path)
        return out

    def _remove(self, path: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from each id over ``links`` (a, b).

    Alternates the large-star and small-star steps, which keep the edges linear
    in number whatever the size of a component, and stops when a round changes
    nothing. Ids without links are not in the result. Null ids are not allowed;
    self-links and repeated links do no harm.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    scratch = Scratch(links.sparkSession, "components")
    edges = scratch.table(edges)
    before = None
    while True:
        # Large star: every larger neighbour of a node points to the node's smallest neighbour.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        # Small star: every smaller neighbour, and the node itself, points to the smallest.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(least, "u")
        small = (joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        edges = scratch.table(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = edges.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "id")
    roots = edges.select(F.col("v").alias("id")).distinct().withColumn("component", F.col("id"))
    return scratch.result(nodes.unionByName(roots))
