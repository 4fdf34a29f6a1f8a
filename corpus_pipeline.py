"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.llm import jobs
from sluice.llm.common import materialize
from sluice.sources.tables import read_table

STAGES = [
    ("quality", jobs.without_junk),
    ("toxicity", jobs.without_toxic),
    ("near copies", jobs.without_copies),
    ("packing", jobs.packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
