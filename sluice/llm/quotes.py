"""Conversations from messages that quote each other.

Lines that begin with '>' are quotations, one level for each '>'. Every quoted
line is normalised, hashed and looked up in the messages before; the one it was
last written in is the parent. Following parents gives the order of replies;
the text is then free of quotations. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import materialize

MARKS = r"^\s*((?:>\s?)*)"


def _key(*columns: str) -> Column:
    return F.xxhash64(*[x for c in columns for x in (F.col(c).isNull(), F.col(c).cast("string"))])


def _split(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), r"\r?\n")


def _passages(text: str) -> Column:
    """(level, passage) for each line that holds words, and for each two such lines of one level in a row.

    A passage is the hash of the normalised text. Two lines tell messages apart that share a greeting.
    """
    plain = F.transform(_split(text), lambda x: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(x, MARKS, 1), r"\s", "")).alias("level"),
        F.trim(F.regexp_replace(F.lower(F.regexp_replace(x, MARKS, "")), r"\s+", " ")).alias("plain")))
    lines = F.transform(F.filter(plain, lambda x: x["plain"] != ""), lambda x: F.struct(
        x["level"].alias("level"), F.xxhash64(x["plain"], F.reverse(x["plain"])).alias("passage")))
    next_line = lambda x: F.struct(x["a"]["level"].alias("level"), F.xxhash64(x["a"]["passage"], x["b"]["passage"]).alias("passage"))
    return F.transform(F.array(lines), lambda all_: F.concat(all_, F.transform(F.filter(
        F.arrays_zip(all_.alias("a"), F.slice(all_, 2, F.greatest(F.size(all_), F.lit(1))).alias("b")),
        lambda x: x["a"]["level"] == x["b"]["level"]), next_line)))[0]


def _in_ranges(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` in ranges of ``columns``, with the number of each range as ``_part``: a large group is cut into several."""
    return materialize(rows.repartitionByRange(*columns).withColumn("_part", F.spark_partition_id()), "ranges")


def _sources(lines: DataFrame) -> DataFrame:
    """Quoted ``lines`` with ``source``, the latest earlier message of the scope that has the passage as its own."""
    written = F.col("level") == 0
    lines = _in_ranges(lines.where("_order is not null").withColumn("_written", written),
                       "_scope", "passage", "_order", "_written", "_key")
    lines = lines.withColumn("_own", F.when(F.col("_written"), F.struct("_order", "_key")))
    # Of equal order, quoted lines come first, so that only earlier messages are found.
    before = Window.partitionBy("_part", "_scope", "passage").orderBy("_order", "_written", "_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # Only the first passage of a range can have begun in an earlier one; each range is one row here.
    ends = lines.groupBy("_part").agg(F.min(F.struct("_scope", "passage")).alias("first"),
                                      F.max(F.struct("_scope", "passage", "_own")).alias("last"))
    ends = materialize(ends, "range-ends")
    earlier = ends.select(F.col("_part").alias("_from"), "last.*")
    carried = ends.select("_part", "first.*").join(F.broadcast(earlier), ["_scope", "passage"]).where("_from < _part").groupBy(
        "_part", "_scope", "passage").agg(F.max("_own").alias("_carried"))
    return (lines.withColumn("_last", F.last("_own", ignorenulls=True).over(before)).where("level > 0")
            .join(F.broadcast(carried), ["_part", "_scope", "passage"], "left")
            .select("_key", "level", F.coalesce("_last", "_carried").alias("source")).where("source is not null"))


def parents(messages: DataFrame) -> DataFrame:
    """(key, parent): for each reply the message that it quotes.

    A passage belongs to the latest earlier message of its scope that has it as
    its own. The parent is found by the least nested level that leads anywhere,
    there by the most passages, then the latest message. Repeated messages add to
    all their votes alike, so they change nothing.
    """
    lines = messages.select("_key", "_scope", "_order", F.inline("_passages"))
    votes = _sources(lines).groupBy("_key", "level", "source").agg(F.count("*").alias("n"))
    return votes.groupBy("_key").agg(F.max(F.struct(
        -F.col("level"), "n", F.col("source._order").alias("order"), F.col("source._key").alias("key")))["key"].alias("parent"))


def _depths(links: DataFrame) -> DataFrame:
    """(key, root, depth) of every message, doubling the distance looked back in each round.

    Messages whose conversation's first message is found take no part in later rounds.
    """
    state = materialize(links.select(
        "_key", F.coalesce("parent", "_key").alias("root"), F.col("parent").isNotNull().cast("int").alias("depth"),
        F.col("parent").isNull().alias("found")), "reply-depths")
    while not state.where("not found").isEmpty():
        above = state.select(F.col("_key").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), "found")
        looked = state.where("not found").drop("found").join(above, "root").select(
            "_key", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), "found")
        state = materialize(state.where("found").unionByName(looked), "reply-depths")
    return state.drop("found")


def _positions(messages: DataFrame) -> DataFrame:
    """``messages`` with their place in the conversation; each range of a large one is numbered by itself."""
    ranges = _in_ranges(messages, "root", "depth", "_order", "_key")
    # Only the first conversation of a range can have begun in an earlier one.
    first = ranges.groupBy("_part").agg(F.min("root").alias("root"))
    counts = ranges.groupBy(F.col("_part").alias("_from"), "root").agg(F.count("*").alias("n"))
    ahead = counts.join(F.broadcast(first), "root").where("_from < _part").groupBy("_part", "root").agg(F.sum("n").alias("_ahead"))
    within = F.row_number().over(Window.partitionBy("_part", "root").orderBy("depth", "_order", "_key"))
    return ranges.withColumn("position", within).join(F.broadcast(ahead), ["_part", "root"], "left").withColumn(
        "position", (F.col("position") + F.coalesce("_ahead", F.lit(0))).cast("int")).drop("_part", "_ahead")


def conversations(messages: DataFrame, scope: list[str], order_col: str, text_col: str = "text") -> DataFrame:
    """``messages`` as conversations: where each stands, what it replies to, and its text without quotes.

    ``scope`` names columns that a reply and its original share, such as a
    mailbox; ``order_col`` the time or number by which an original comes before
    its reply. own_text takes the place of text_col. Added columns: parent_order
    (null: no reply), thread (the key of the conversation's first message), depth
    and position (from 1; every message comes after the one it replies to). A
    message that quotes nothing known begins a conversation. Null texts have an
    empty own_text. Rows that are equal in scope, order and text are one message
    and share their place. Rows and other columns stay; an empty table gives an
    empty result.
    """
    own = F.filter(_split(text_col), lambda x: ~x.rlike(r"^\s*>"))
    added = {"parent_order", "thread", "depth", "position"} & set(messages.columns)
    # The input is read once; from here on only hashes of its lines are shuffled.
    read = materialize(messages.withColumns({
        "_key": _key(*scope, order_col, text_col), "_scope": _key(*scope) if scope else F.lit(0),
        "_order": F.col(order_col), "_passages": _passages(text_col), "own_text": F.trim(F.array_join(own, "\n"))})
        .drop(text_col, *added), "messages")
    links = materialize(read.select("_key", "_order").distinct().join(parents(read), "_key", "left"), "replies")
    placed = materialize(
        _positions(links.join(_depths(links), "_key"))
        .join(links.select(F.col("_key").alias("parent"), F.col("_order").alias("parent_order")), "parent", "left")
        .select("_key", "parent_order", F.col("root").alias("thread"), "depth", "position"), "reply-places")
    return read.drop("_scope", "_order", "_passages").join(placed, "_key").drop("_key")
