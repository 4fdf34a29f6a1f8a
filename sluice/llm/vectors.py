"""Vectors as blocks: one row holds the ids and the matrix of some thousand vectors."""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyarrow import dataset, fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import scratch_path

BLOCK = "dims int, block int, ids binary, matrix binary"


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not empty and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def blocks(vectors: DataFrame, count: int) -> DataFrame:
    """(id, vector) rows as ``count`` blocks for each length of vector, spread by a hash of the id."""
    def gather(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        dims, block = table["dims"][0].as_py(), table["block"][0].as_py()
        flat = pa.concat_arrays([c.flatten() for c in table["vector"].chunks]).to_numpy()
        order = np.argsort(table["id"].to_numpy(), kind="stable")
        return pa.table({"dims": pa.array([dims], pa.int32()), "block": pa.array([block], pa.int32()),
                         "ids": pa.array([table["id"].to_numpy()[order].tobytes()]),
                         "matrix": pa.array([flat.reshape(-1, dims)[order].tobytes()])})
    keyed = vectors.select(F.size("vector").alias("dims"), F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("block"),
                           "id", F.col("vector").cast("array<double>").alias("vector"))
    return keyed.groupBy("dims", "block").applyInArrow(gather, BLOCK)


def each_pair(left: DataFrame, right: DataFrame, right_blocks: int) -> DataFrame:
    """Every left block beside every right block of the same dims: a stated search, in blocks."""
    left = left.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(right_blocks - 1))))
    right = right.select("dims", F.col("block").alias("other"), F.col("ids").alias("query_ids"),
                         F.col("matrix").alias("query_matrix"))
    # A pair is a task's worth of work, so pairs are spread one by one.
    return left.join(right, ["dims", "other"]).repartition(F.col("block"), F.col("other"))


class StoredBlocks:
    """Blocks written below the shared checkpoint folder, where a task reads the one it needs."""

    def __init__(self, rows: DataFrame, name: str):
        self.path = scratch_path(rows.sparkSession, name)
        rows.write.partitionBy("dims", "block").option("compression", "zstd").parquet(self.path)
        stored = rows.sparkSession.read.schema(rows.schema).parquet(self.path)
        self.keys = stored.select("dims", "block")

    def __getstate__(self) -> dict:
        return {"path": self.path}

    def load(self, dims: int, block: int) -> dict:
        files, root = fs.FileSystem.from_uri(f"{self.path}/dims={dims}/block={block}")
        return dataset.dataset(root, format="parquet", filesystem=files).to_table().to_pylist()[0]


def matrix(data: bytes, dims: int) -> np.ndarray:
    return np.frombuffer(data, np.float64).reshape(-1, dims)


def packed(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def unpacked(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data)) as f:
        return dict(f)
