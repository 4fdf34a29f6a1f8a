"""A Merkle manifest of a dataset: digests from which a single row can be checked against the whole.

The leaves of each group form a binary tree in their order; the roots of the groups,
in the order of the groups, form one more tree. Every node covers an interval
[lo, hi) of leaf ranks. Levels are built six at a time: the nodes whose intervals start
in one bucket of ranks make up a small tree of at most 64 leaves, and its top goes on to
the next bucket size. On the way back, each node joins the small tree whose interval
contains it and takes over the proof of that tree's top. Within a parent, what the
interval of a node leaves over is the interval of its sibling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import Scratch

LEVELS = 6
WIDTH = 1 << LEVELS


def digest(*fields: Column) -> Column:
    """SHA-256 of a row, each field with its length in bytes; null differs from every text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the proof of its place lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """The digests in a proof, from the leaf to the root, as one text."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _ranked(scratch: Scratch, leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, place, digest, ...) with their rank in the tree as ``lo`` and the tree's size ``n``."""
    order = ["tree", "place", "digest"]
    lines = scratch.table(leaves.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("line")))
    # One row per partition and tree in it.
    held = lines.groupBy("tree", "part").agg(F.count("*").alias("held"), F.min("line").alias("first"))
    tree = Window.partitionBy("tree")
    starts = scratch.table(held.select(
        "tree", "part", F.sum("held").over(tree).alias("n"),
        (F.sum("held").over(tree.orderBy("part")) - F.col("held") - F.col("first")).alias("shift")))
    return lines.join(starts, ["tree", "part"]).withColumn("lo", F.col("line") + F.col("shift")).drop(
        "part", "line", "shift", "place")


SMALL_TREE = """
    aggregate(slice(sequence(1, {levels}), 1, greatest(least({levels}, length(bin(n - 1)) * int(n > 1) - {below}), 0)),
        array(members), (levels, k) -> array_append(levels, transform(
            sequence(0, size(levels[k - 1]) - 1, 2), i -> named_struct(
                'lo', levels[k - 1][i].lo,
                'hi', coalesce(get(levels[k - 1], i + 1).hi, levels[k - 1][i].hi),
                'digest', sha2(concat(levels[k - 1][i].digest, coalesce(get(levels[k - 1], i + 1).digest, '')), 256)))))"""

PROOFS = """
    transform(levels[0], (leaf, i) -> named_struct('lo', leaf.lo, 'proof', transform(
        slice(sequence(0, {levels}), 1, size(levels) - 1), k -> named_struct(
            'before', if(levels[k + 1][shiftright(i, k + 1)].lo < levels[k][shiftright(i, k)].lo,
                         get(levels[k], shiftright(i, k) - 1).digest, ''),
            'after', if(levels[k][shiftright(i, k)].hi < levels[k + 1][shiftright(i, k + 1)].hi,
                        get(levels[k], shiftright(i, k) + 1).digest, '')))))"""


def _climb(scratch: Scratch, leaves: DataFrame) -> list[DataFrame]:
    """Small trees (tree, bucket, n, levels, rows), from the leaves up to one per tree."""
    most = leaves.agg(F.max("n")).first()[0] or 0
    nodes, storeys = leaves.withColumn("hi", F.col("lo") + 1), []
    while not storeys or WIDTH ** len(storeys) < most:
        below = len(storeys) * LEVELS
        member = F.struct("lo", "hi", "digest", "row")
        groups = (nodes.groupBy("tree", "n", F.shiftright("lo", below + LEVELS).alias("bucket"))
                  .agg(F.sort_array(F.collect_list(member)).alias("found"))
                  .select("tree", "n", "bucket", F.col("found.row").alias("rows"),
                          F.transform("found", lambda m: F.struct(m["lo"], m["hi"], m["digest"])).alias("members")))
        storeys.append(scratch.table(groups.select(
            "tree", "n", "bucket", "rows", F.expr(SMALL_TREE.format(levels=LEVELS, below=below)).alias("levels"))))
        top = F.element_at("levels", -1)[0]
        nodes = storeys[-1].select("tree", "n", top["lo"].alias("lo"), top["hi"].alias("hi"),
                                   top["digest"].alias("digest"), F.lit(None).alias("row"))
    return storeys


def _descend(storeys: list[DataFrame], above: DataFrame) -> DataFrame:
    """(row, proof, and the columns of ``above``) of each leaf; ``above`` has the proof of each tree's root as ``rest``."""
    kept = [c for c in above.columns if c not in ("tree", "rest")]
    above = above.withColumn("bucket", F.lit(0).cast("long"))
    for k in reversed(range(len(storeys))):
        found = (storeys[k].join(above, ["tree", "bucket"])
                 .select("tree", "rest", *kept, F.inline(F.arrays_zip(F.expr(PROOFS.format(levels=LEVELS)).alias("at"), "rows"))))
        above = found.select("tree", *kept, "rows", F.shiftright("at.lo", k * LEVELS).alias("bucket"),
                             F.concat("at.proof", "rest").alias("rest"))
        if k:
            above = above.drop("rows")
    return above.select(F.col("rows").alias("row"), F.col("rest").alias("proof"), *kept)


def manifest(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add to each row its group's root, the root of all and the proof of its place.

    ``leaf`` names the column with each row's digest in hexadecimal (see
    ``digest``). Groups are ordered as UTF-8 bytes, null first; rows of a group by
    ``order``, null first, and rows with equal ``order`` by their digests. New
    columns: ``subroot``, ``root`` and ``proof``, an array from the leaf to the root
    of (before, after), the sibling's digest on its side and an empty text on the
    other, both empty for a node without sibling. An existing column of these names
    is replaced. All other columns travel with their leaf, so keep large ones out.
    An empty table stays empty.
    """
    scratch = Scratch(leaves.sparkSession, "manifest")
    rows = leaves.drop("subroot", "root", "proof")
    ranked = scratch.table(_ranked(scratch, rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("place"), F.col(leaf).alias("digest"), F.struct("*").alias("row"))))
    storeys = _climb(scratch, ranked)
    subroots = storeys[-1].select("tree", F.element_at("levels", -1)[0]["digest"].alias("digest"))
    over = _climb(scratch, scratch.table(_ranked(scratch, subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("place"), "digest", F.struct("tree", "digest").alias("row")))))
    root = over[-1].select("tree", F.element_at("levels", -1)[0]["digest"].alias("root"),
                           F.array().cast("array<struct<before:string,after:string>>").alias("rest"))
    tops = scratch.table(_descend(over, root).select(
        "row.tree", F.col("row.digest").alias("subroot"), "root", F.col("proof").alias("rest")))
    return scratch.result(_descend(storeys, tops).select("row.*", "subroot", "root", "proof"))
