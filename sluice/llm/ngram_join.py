"""Similarity join on word n-grams by grouped prefixes, and the groups of near copies it finds.

The n-grams of every document are put in one order, rare ones first. Two sets
of n-grams with Jaccard similarity t or more must share some of their first
(1-t)*size n-grams, their prefixes. Documents with equal sets are collapsed to
one, and those with the same size and prefix form one group. Groups that share
enough of their prefixes become candidate pairs, which are then expanded to
their members and verified on the whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import Scratch, components
from sluice.llm.words import mix, shingles, words

BUCKETS = 1 << 18
# A candidate pair must share this many n-grams; prefixes are longer by SHARED - 1.
SHARED = 3
# So many pairs of texts are compared at a time.
COMPARED = 256

PROFILE = "id long, size int, set_1 long, set_2 long, prefix array<long>"


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def _bucket_counts(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for found in words(batch["text"]):
                grams, _ = shingles(found, size)
                total += np.bincount((grams >> np.uint64(46)).astype(np.int64), minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": at.astype(np.int32), "n": total[at]})
    return run


def gram_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """How many documents hold the n-grams of each of 2**18 hash buckets.

    It covers all documents but has a fixed size (2 MB). It only decides the
    order of n-grams, so sharing a bucket costs time, never a link.
    """
    counts = docs.select("text").mapInArrow(_bucket_counts(size), "bucket int, n long")
    out = np.zeros(BUCKETS, np.int64)
    table = counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return out


def _profiles(size: int, threshold: float, counts):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = counts.value
        for batch in batches:
            for found in words(batch["text"]):
                grams, offsets = shingles(found, size)
                n = np.diff(offsets)
                text = np.repeat(np.arange(len(n)), n)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(grams ^ np.uint64(k)))]) for k in (1, 2)]
                order = np.lexsort((grams, frequency[(grams >> np.uint64(46)).astype(np.int64)], text))
                keep = np.minimum(n, n - np.ceil(threshold * n - 1e-9).astype(np.int64) + SHARED)
                rank = np.arange(len(grams)) - np.repeat(offsets[:-1], n)
                prefix = grams[order][rank < keep[text]]
                yield pa.RecordBatch.from_arrays([
                    batch["id"].slice(found.first, found.texts), pa.array(n.astype(np.int32)),
                    *(pa.array((s[offsets[1:]] - s[offsets[:-1]]).view(np.int64)) for s in sums),
                    _lists(prefix, np.concatenate([[0], np.cumsum(keep)]))],
                    names=["id", "size", "set_1", "set_2", "prefix"])
    return run


def _sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The n-grams of each text."""
    out = []
    for found in words(texts):
        grams, offsets = shingles(found, size)
        out += np.split(grams, offsets[1:-1])
    return out


def _similar(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), COMPARED):
                part = batch.slice(start, COMPARED)
                # The pairs of one text follow each other, so its n-grams are found once.
                new = np.ones(len(part), bool)
                new[1:] = pc.not_equal(part["x"][1:], part["x"][:-1]).fill_null(True).to_numpy(zero_copy_only=False)
                left, right = _sets(part["x"].filter(pa.array(new)), size), _sets(part["y"], size)
                linked = np.zeros(len(part), bool)
                for i, (at, y) in enumerate(zip(np.cumsum(new) - 1, right)):
                    common = len(np.intersect1d(left[at], y, assume_unique=True))
                    linked[i] = common > 0 and 100 * common >= percent * (len(left[at]) + len(y) - common)
                yield part.select(["a", "b"]).filter(pa.array(linked))
    return run


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the similarity, compared in whole numbers.

    Texts are shuffled, as they are smaller than their sets, and that of ``a`` only once
    for all its pairs. ``pairs`` is a written table, so where Spark sees that it is small,
    it goes to the texts, and only those in a pair are shuffled.
    """
    left = docs.select(F.col("id").alias("a"), F.col("text").alias("x")).join(pairs.select("a"), "a", "left_semi")
    right = docs.select(F.col("id").alias("b"), F.col("text").alias("y"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "x", "y").mapInArrow(
        _similar(size, percent), "a long, b long")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                percent: int = 80) -> DataFrame:
    """(id_col, n_shingles, component_id) for every row of ``docs``.

    Two documents link when 100 * |A and B| >= percent * |A or B| for their sets
    of distinct ``size``-word n-grams; component_id is the smallest id reachable
    by links. A document with fewer words has them all as its one n-gram. Null
    or empty texts have no n-gram and link with nothing. Ids must be distinct
    and not null. An empty table gives an empty result.

    No pair is formed within a group of copies: equal sets are one row from the
    start; in a first pass, each document that shares an n-gram is compared with
    one leader only; a second pass compares what is still in different components.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-copies")
    threshold = percent / 100
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    counts = spark.sparkContext.broadcast(gram_frequencies(docs, size))
    profile = scratch.table(docs.mapInArrow(_profiles(size, threshold, counts), PROFILE)
                            .withColumn("group", F.xxhash64("size", "prefix")))

    whole_set = ["size", "set_1", "set_2"]
    distinct = scratch.table(profile.where("size > 0").groupBy(whole_set).agg(
        F.min("id").alias("id"), F.min("group").alias("group")))
    members = distinct.select("group", "id", "size")
    groups = scratch.table(members.groupBy("group").agg(
        F.first("size").alias("size"), F.min("id").alias("leader"), F.count("*").alias("held")))
    prefixes = scratch.table(profile.select("id", "group", "prefix").join(
        groups.select(F.col("leader").alias("id")), "id", "left_semi").select("group", "prefix"))
    postings = prefixes.select("group", F.posexplode("prefix").alias("at", "gram"))
    held = F.count("*").over(Window.partitionBy("gram"))
    repeated = scratch.table(postings.withColumn("held", held).where("held > 1").drop("held"))
    scratch.drop(prefixes)
    # Groups that share fewer n-grams than a pair must are in no pair.
    enough = repeated.groupBy("group").agg(F.count("*").alias("n")).where(F.col("n") >= SHARED).select("group")
    shared = scratch.table(repeated.join(enough, "group", "left_semi").join(groups.select("group", "size", "leader"), "group"))
    scratch.drop(repeated)
    # Deep positions can only meet shallow ones: what precedes them is not shared.
    heads = shared.groupBy("gram").agg(F.min(F.struct("at", "leader", "size", "group")).alias("head"))
    crowded = groups.where("held > 1").select("group", "leader")

    def reachable(s1, a1, s2, a2):
        """Whether sets of these sizes that share n-grams from these positions on can be similar enough."""
        need = F.ceil((s1 + s2) * (threshold / (1 + threshold)) - 1e-6)
        return F.least(s1 - a1, s2 - a2) + (SHARED - 1) >= need

    near_head = shared.join(heads, "gram").where(F.col("group") != F.col("head.group")).where(
        reachable(F.col("size"), F.col("at"), F.col("head.size"), F.col("head.at")))
    to_leader = (near_head.groupBy("group", F.col("head.leader").alias("a")).agg(F.count("*").alias("n"))
                 .where(F.col("n") >= SHARED).select("group", "a")
                 .unionByName(crowded.select("group", F.col("leader").alias("a"))))
    star = to_leader.join(members, "group").select("a", F.col("id").alias("b")).where("a <> b").distinct()

    first = scratch.table(_verified(scratch.table(star), docs, size, percent))
    found = components(first)

    # What remains: documents that share n-grams and are in different components.
    of = found.withColumnRenamed("id", "member")
    labelled = (members.select("group", "id").join(of, F.col("id") == F.col("member"), "left")
                .groupBy("group").agg(F.min(F.coalesce("component", "id")).alias("low"),
                                      F.max(F.coalesce("component", "id")).alias("high")))
    entries = shared.select("gram", "group", "size", "at").join(labelled, "group")
    mixed = entries.groupBy("gram").agg(F.min("low").alias("least"), F.max("high").alias("most")).where("least <> most")
    entries = scratch.table(entries.join(mixed.select("gram"), "gram", "left_semi"))
    x, y = entries.alias("x"), entries.alias("y")
    apart = ((F.col("x.low") != F.col("y.low")) | (F.col("x.high") != F.col("y.high"))
             | (F.col("x.low") != F.col("x.high")))
    pairs = (x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.group") < F.col("y.group")) & apart
                    & reachable(F.col("x.size"), F.col("x.at"), F.col("y.size"), F.col("y.at")))
             .groupBy(F.col("x.group").alias("g"), F.col("y.group").alias("h")).agg(F.count("*").alias("n"))
             .where(F.col("n") >= SHARED).select("g", "h"))
    own = labelled.where("low <> high").select(F.col("group").alias("g"), F.col("group").alias("h"))
    tagged = members.select("group", "id").join(of, F.col("id") == F.col("member"), "left").select(
        "group", "id", F.coalesce("component", "id").alias("component"))
    left = tagged.select(F.col("group").alias("g"), F.col("id").alias("a"), F.col("component").alias("c"))
    right = tagged.select(F.col("group").alias("h"), F.col("id").alias("b"), F.col("component").alias("d"))
    rest = (pairs.unionByName(own).join(left, "g").join(right, "h")
            .where("c <> d and (g <> h or a < b)").select("a", "b"))
    second = _verified(scratch.table(rest), docs, size, percent)

    label = components(first.unionByName(second)).withColumnRenamed("id", "leader")
    leaders = distinct.select(*whole_set, F.col("id").alias("leader")).join(label, "leader", "left").select(
        *whole_set, F.coalesce("component", "leader").alias("component"))
    return scratch.result(profile.select("id", *whole_set).join(leaders, whole_set, "left").select(
        F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id")))
