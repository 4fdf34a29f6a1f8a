"""Exact top-k search by inner product with a pivot table.

The distances of every vector to a few dozen pivots are worked out once. By the
triangle inequality they bound the distance of a query to a candidate from
below, and so their inner product from above. Candidates near the same pivot
form groups with one bound each. A query is multiplied with its most promising
group first, then with those whose bound reaches the k-th best score found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import materialize
from sluice.llm.vectors import blocks, each_pair, matrix, usable

PIVOTS, PIVOT_SAMPLE = 48, 2_000
CANDIDATES, QUERIES, STEP, TOGETHER = 4096, 4096, 256, 256
FOUND = "query_id long, vec_id long, score long"


def choose_pivots(sample: np.ndarray) -> np.ndarray:
    """Vectors of the sample that lie far from each other, taken one after another."""
    chosen = [0]
    far = np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(PIVOTS, len(sample)):
        chosen.append(int(far.argmax()))
        far = np.minimum(far, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def pivot_table(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1)[None, :] - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(square, 0))


class Groups:
    """Candidates that lie near the same pivot, STEP together, with the range of their distances to every pivot."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        table = pivot_table(vectors, pivots)
        nearest = table.argmin(1)
        order = np.lexsort((table[np.arange(len(table)), nearest], nearest))
        self.ids, self.vectors, table = ids[order], vectors[order], table[order]
        self.starts = np.arange(0, len(order), STEP)
        self.low, self.high = np.minimum.reduceat(table, self.starts), np.maximum.reduceat(table, self.starts)
        self.norms = np.maximum.reduceat((self.vectors**2).sum(1), self.starts)

    def bounds(self, queries: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """No inner product of a query (row) with a group (column) is above this."""
        apart = np.zeros((len(queries), len(self.starts)))
        for low, high, own in zip(self.low.T, self.high.T, asked.T):
            np.maximum(apart, np.maximum(low - own[:, None], own[:, None] - high), out=apart)
        total = self.norms + (queries**2).sum(1)[:, None]
        # The margin covers the rounding of the distances.
        return (total - apart**2) / 2 + 1e-6 * total + 1e-3


def best(queries: np.ndarray, query_ids: np.ndarray, asked: np.ndarray, groups: Groups, k: int):
    """The k best candidates of each query, ties to smaller ids: places of the queries, ids and scores."""
    bound = groups.bounds(queries, asked)
    scores = np.full((len(queries), len(groups.ids)), -np.inf)
    least = np.full(len(queries), -np.inf)
    first = bound.argmax(1)
    # Each query meets its most promising group, then those that can still hold one of its k best.
    for begun in (False, True):
        for g, start in enumerate(groups.starts):
            rows = np.flatnonzero((first != g) & (bound[:, g] >= least) if begun else first == g)
            if len(rows):
                part = slice(start, start + STEP)
                found = queries[rows] @ groups.vectors[part].T
                found[query_ids[rows][:, None] == groups.ids[part]] = -np.inf
                scores[rows, part] = found
                if not begun and found.shape[1] >= k:
                    least[rows] = np.partition(found, -k, axis=1)[:, -k]
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
    query, at = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    found, ids = scores[query, at], groups.ids[at]
    order = np.lexsort((ids, -found, query))
    query, ids, found = query[order], ids[order], found[order]
    top = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[top], ids[top], found[top]


def _search(pivots: dict[int, np.ndarray], k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                dims = row["dims"]
                groups = Groups(np.frombuffer(row["ids"], np.int64), matrix(row["matrix"], dims), pivots[dims])
                query_ids, queries = np.frombuffer(row["query_ids"], np.int64), matrix(row["query_matrix"], dims)
                for a in range(0, len(queries), TOGETHER):
                    part = slice(a, a + TOGETHER)
                    query, ids, found = best(
                        queries[part], query_ids[part], pivot_table(queries[part], pivots[dims]), groups, k)
                    yield pa.RecordBatch.from_pydict({
                        "query_id": query_ids[part][query], "vec_id": ids,
                        "score": np.clip(found, -2.0**62, 2.0**62).astype(np.int64)})
    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
          vector_col: str = "vector") -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query with other rows.

    Components must be whole numbers; scores are exact below 2**53. Vectors that
    are null, empty or hold null or non-finite components take no part, and
    vectors meet only those of their own length. Ties go to the smaller id.
    Fewer candidates than k give fewer rows; an empty table gives none.
    """
    rows = vectors.where(usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asked"))
    asked, held = rows.agg(F.count(F.when(F.col("asked"), 1)), F.count("*")).first()
    parts = max(1, -(-asked // QUERIES))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).select("vector").collect()
    by_size: dict[int, list] = {}
    for (v,) in sample:
        by_size.setdefault(len(v), []).append(v)
    pivots = {n: choose_pivots(np.array(v, np.float64)) for n, v in by_size.items()}
    sizes = [r[0] for r in rows.select(F.size("vector")).distinct().limit(1000).collect()]
    pivots |= {n: np.zeros((1, n)) for n in sizes if n not in pivots}
    candidates = materialize(blocks(rows, max(1, -(-held // CANDIDATES))), "candidates")
    queries = materialize(blocks(rows.where("asked"), parts), "queries")
    found = each_pair(candidates, queries, parts).mapInArrow(_search(pivots, k), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
