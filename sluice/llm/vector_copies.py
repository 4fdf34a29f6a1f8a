"""Near copies among embeddings with a navigable small-world graph per shard.

Every shard builds a hierarchical graph of its vectors; vectors that are all but
equal share one node. Every vector then asks every shard. A beam that is full of
near enough nodes is widened, and so are all beams of a shard that fails an
audit. What the graphs find is verified by cosine in double precision.

A shard holds so many components at most, and tasks read the shard and the queries
they compare from the shared folder. So a task's memory does not grow with the table,
and the graphs are not shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import components, materialize
from sluice.llm.vectors import StoredBlocks, blocks, matrix, packed, unpacked, usable

# Components of the vectors of one shard and of one block of queries.
SHARDS, SHARD_SIZE, QUERY_SIZE = 8, 3_200_000, 1_048_576
# Queries searched together, and cosines held at a time.
PIECE, COSINES = 4096, 1 << 22
LINKS, BEAM, BATCH, WIDTH = 24, 32, 256, 4
AUDITED, AUDIT_RECALL = 64, 0.99


class Graph:
    """Layers of links between nodes; layer 0 has all nodes, each further one a sixteenth."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors = vectors
        self.layers = layers or []

    def beam(self, queries: np.ndarray, layer: int, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``size`` best nodes found for each query, best first; -1 where there are fewer."""
        links, n = self.layers[layer], len(queries)
        nodes, scores = np.full((n, size), -1), np.full((n, size), -np.inf, np.float32)
        starts = starts[:, :size]
        nodes[:, :starts.shape[1]] = starts
        scores[:, :starts.shape[1]] = np.where(starts >= 0, np.einsum("qd,qsd->qs", queries, self.vectors[starts]), -np.inf)
        seen = np.zeros((n, len(self.vectors) + 1), bool)
        np.put_along_axis(seen, starts, True, 1)
        waiting = nodes >= 0
        active = np.arange(n)
        while len(active):
            open_scores = np.where(waiting[active], scores[active], -np.inf)
            pick = np.argpartition(-open_scores, min(WIDTH, size) - 1, axis=1)[:, :WIDTH]
            valid = np.take_along_axis(open_scores, pick, 1) > -np.inf
            some = valid.any(1)
            active, pick, valid = active[some], pick[some], valid[some]
            if not len(active):
                break
            waiting[active[:, None], pick] = False
            near = np.where(valid[:, :, None], links[np.where(valid, nodes[active[:, None], pick], 0)], -1)
            near = np.sort(near.reshape(len(active), -1), axis=1)
            fresh = near >= 0
            fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
            fresh &= ~seen[active[:, None], near]
            row, column = np.nonzero(fresh)
            seen[active[row], near[row, column]] = True
            new = np.full(near.shape, -np.inf, np.float32)
            new[row, column] = np.einsum("nd,nd->n", self.vectors[near[row, column]], queries[active[row]])
            every = np.concatenate([scores[active], new], 1)
            keep = np.argpartition(-every, size - 1, axis=1)[:, :size]
            scores[active] = np.take_along_axis(every, keep, 1)
            nodes[active] = np.take_along_axis(np.concatenate([nodes[active], np.where(fresh, near, -1)], 1), keep, 1)
            waiting[active] = np.take_along_axis(np.concatenate([waiting[active], fresh], 1), keep, 1)
        order = np.argsort(-scores, axis=1, kind="stable")
        return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)

    def search(self, queries: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        starts = np.zeros((len(queries), 1), np.int64)
        for layer in range(len(self.layers) - 1, 0, -1):
            starts = self.beam(queries, layer, starts, 4)[0]
        return self.beam(queries, 0, starts, size)


def build(unit: np.ndarray, same: float) -> tuple[Graph, np.ndarray, np.ndarray]:
    """The graph, the row of each node and the node of each row.

    A row whose cosine with a node is ``same`` or more joins that node.
    """
    rows = len(unit)
    vectors = np.zeros_like(unit, np.float32)
    depth = max(1, int(math.log(max(rows, 2), 16)) + 1)
    graph = Graph(vectors[:0], [np.full((rows, LINKS), -1) for _ in range(depth)])
    closeness = [np.full((rows, LINKS), -np.inf, np.float32) for _ in range(depth)]
    node_row, row_node, nodes, a = [], np.zeros(rows, np.int64), 0, 0

    def link(layer: int, u: int, v: int, score: float) -> None:
        """Add v to the links of u; the older half of a full list stays, so that far parts stay joined."""
        at = int(np.argmin(closeness[layer][u])) if graph.layers[layer][u, -1] < 0 else \
            LINKS // 2 + int(np.argmin(closeness[layer][u, LINKS // 2:]))
        if closeness[layer][u, at] < score:
            graph.layers[layer][u, at], closeness[layer][u, at] = v, score
    while a < rows:
        part = unit[a:a + min(BATCH, max(16, nodes))].astype(np.float32)
        among = part @ part.T
        found = graph.search(part, BEAM) if nodes else (np.full((len(part), 1), -1), np.full((len(part), 1), -np.inf))
        added: list[int] = []
        first = nodes
        for i in range(len(part)):
            earlier = among[i, added] if added else np.zeros(0)
            if found[1][i, 0] >= same:
                row_node[a + i] = found[0][i, 0]
            elif len(earlier) and earlier.max() >= same:
                row_node[a + i] = first + int(earlier.argmax())
            else:
                vectors[nodes], row_node[a + i] = part[i], nodes
                node_row.append(a + i)
                added.append(i)
                nodes += 1
        graph.vectors = vectors[:nodes]
        for u, i in enumerate(added, first):
            old = found[0][i] >= 0
            near = np.concatenate([found[0][i][old], np.arange(first, u)])
            score = np.concatenate([found[1][i][old], among[i, added[:u - first]]])
            for layer in range(depth):
                if u % 16**layer:
                    break
                on = near % 16**layer == 0
                ids, close = near[on], score[on]
                if layer and not len(ids):
                    ids = np.arange(0, u, 16**layer)[:4096]
                    close = vectors[ids] @ vectors[u]
                for j in np.argsort(-close)[:LINKS // 2]:
                    link(layer, u, int(ids[j]), float(close[j]))
                    link(layer, int(ids[j]), u, float(close[j]))
        a += len(part)
    graph.layers = [x[:nodes] for x in graph.layers]
    return graph, np.array(node_row), row_node


def _graphs(same: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                unit = matrix(row["matrix"], row["dims"])
                unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
                graph, node_row, row_node = build(unit, same)
                order = np.argsort(row_node, kind="stable")
                yield pa.RecordBatch.from_pylist([{
                    "dims": row["dims"], "block": row["block"], "ids": np.frombuffer(row["ids"], np.int64)[order].tobytes(),
                    "matrix": unit[order].tobytes(),
                    "graph": packed(nodes=unit[node_row].astype(np.float32), layers=np.stack(graph.layers).astype(np.int32),
                                    first=np.searchsorted(row_node[order], np.arange(len(node_row) + 1)))}],
                    schema=pa.schema([("dims", pa.int32()), ("block", pa.int32()), ("ids", pa.binary()),
                                      ("matrix", pa.binary()), ("graph", pa.binary())]))
    return run


def audited_beam(graph: Graph) -> int:
    """The beam with which a sample of nodes, taken as queries, finds itself often enough."""
    sample = np.unique(np.linspace(0, len(graph.vectors) - 1, AUDITED).astype(int))
    size = BEAM
    while size < len(graph.vectors):
        if (graph.search(graph.vectors[sample], size)[0][:, 0] == sample).mean() >= AUDIT_RECALL:
            break
        size *= 2
    return size


def near_nodes(graph: Graph, queries: np.ndarray, least: float, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) with cosine ``least`` or more; full beams are widened."""
    query, node, rest = [], [], np.arange(len(queries))
    while len(rest):
        full = []
        step = max(1, BATCH * BEAM // size)
        for a in range(0, len(rest), step):
            part = rest[a:a + step]
            nodes, scores = graph.search(queries[part], size)
            near = (scores >= least) & (nodes >= 0)
            more = near.all(1) & (size < len(graph.vectors))
            full.append(part[more])
            i, j = np.nonzero(near & ~more[:, None])
            query.append(part[i])
            node.append(nodes[i, j])
        rest, size = np.concatenate(full), size * 4
    return np.concatenate(query), np.concatenate(node)


def _links(graphs: StoredBlocks, asking: StoredBlocks, threshold: float, reach: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                row, other = graphs.load(pair["dims"], pair["block"]), asking.load(pair["dims"], pair["other"])
                held = unpacked(row["graph"])
                graph, first = Graph(held["nodes"], list(held["layers"])), held["first"]
                ids, unit = np.frombuffer(row["ids"], np.int64), matrix(row["matrix"], pair["dims"])
                every, vectors = np.frombuffer(other["ids"], np.int64), matrix(other["matrix"], pair["dims"])
                size = audited_beam(graph)
                for at in range(0, len(every), PIECE):
                    queries = vectors[at:at + PIECE]
                    queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
                    query, node = near_nodes(graph, queries.astype(np.float32), reach, size)
                    yield linked(every[at:at + PIECE], queries, query, node, ids, unit, first, threshold)
    return run


def linked(asked: np.ndarray, queries: np.ndarray, query: np.ndarray, node: np.ndarray, ids: np.ndarray,
           unit: np.ndarray, first: np.ndarray, threshold: float) -> pa.RecordBatch:
    """How many members of the nodes found each query links with, and one link to each such node."""
    links, a, b = np.zeros(len(asked), np.int64), [], []
    order = np.argsort(node, kind="stable")
    query, node = query[order], node[order]
    for n, s, e in zip(*(x.tolist() for x in _runs(node))):
        # A node may have as many members as the shard has rows.
        members = slice(first[n], first[n + 1])
        step = max(1, COSINES // int(first[n + 1] - first[n]))
        for at in range(s, e, step):
            some = query[at:min(e, at + step)]
            near = (queries[some] @ unit[members].T >= threshold) & (asked[some][:, None] != ids[members][None, :])
            links[some] += near.sum(1)
            hit = near.any(1)
            a.append(asked[some[hit]])
            b.append(ids[members][near[hit].argmax(1)])
    return pa.RecordBatch.from_pydict({
        "a": np.concatenate([asked, *a]), "b": np.concatenate([asked, *b]),
        "n": np.concatenate([links, np.zeros(sum(map(len, a)), np.int64)])})


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each run of equal values: the value, its start and its stop."""
    start = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return values[start], start, np.append(start[1:], len(values)).astype(np.int64)[:len(start)]


def vector_copies(vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """(id_col, n_links, component_id, kept) for every row of ``vectors``.

    Rows link when their cosine is ``threshold`` or more; n_links counts the
    other rows linked directly, component_id is the smallest id reachable, and
    kept marks the row with that id. Vectors that are null, empty or zero, or hold
    null or non-finite components, link with nothing, and vectors of different
    length neither. Ids must be distinct and not null. An empty table gives none.

    Rows of one node are so close that all of them link with each other, so one
    link to any of them joins a vector to the whole node.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    good = rows.where(usable(F.col("vector"))).where(F.exists("vector", lambda x: x != 0))
    held, dims = good.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    angle = math.acos(threshold)
    same, reach = math.cos(angle * 0.49), math.cos(angle * 1.49) - 1e-5
    shards = materialize(blocks(good, max(SHARDS, -(-held * dims // SHARD_SIZE))), "shards")
    graphs = StoredBlocks(shards.repartition("dims", "block").mapInArrow(
        _graphs(same), "dims int, block int, ids binary, matrix binary, graph binary"), "graphs")
    queries = StoredBlocks(blocks(good, max(1, -(-held * dims // QUERY_SIZE))), "queries")
    # A pair is a task's worth of work, so pairs are spread one by one.
    pairs = graphs.keys.join(queries.keys.withColumnRenamed("block", "other"), "dims")
    pairs = pairs.repartition(max(1, pairs.count()), "dims", "block", "other")
    found = materialize(pairs.mapInArrow(_links(graphs, queries, threshold, reach), "a long, b long, n long"), "vector-links")
    counted = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    label = components(found.where("a <> b").select("a", "b"))
    return (rows.select("id").join(counted, "id", "left").join(label, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col) == F.col("component_id")))
