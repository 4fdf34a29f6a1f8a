"""Class-based bigram language model with classes from exchange clustering.

P(word | previous) = P(class | previous class) * P(word | class). Words move
between classes as long as this raises the likelihood of the training text;
in a round, half of them are moved against the counts of the round before, so
the moves are computed in parallel. Frequent words are clustered one by one,
all others together with those that end in the same byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import Scratch
from sluice.llm.words import Words, words

# Shares of the training tokens. A word at CLUSTERED or more (100,000 at most) is clustered by
# itself; the counts of words at LISTED or more (1,000,000 at most) are sent to every task.
CLUSTERED, LISTED, LEAST_COUNT = 1e-5, 1e-6, 3
CLASSES, ROUNDS = 64, 12
PRIOR = 20.0


class Units:
    """What is sent to the tasks: listed words (sorted hashes), their counts and their units."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, total: int):
        order = np.argsort(hashes)
        self.hashes, self.counts = hashes[order], counts[order]
        self.alone_from = max(CLUSTERED * total, LEAST_COUNT)
        alone = self.counts >= self.alone_from
        self.clustered = int(alone.sum())
        self.end = self.clustered + 256
        self.unit = np.where(alone, np.cumsum(alone) - 1, -1)

    def look_up(self, found: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place in the list (-1: not listed) and its unit."""
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, found.hashes), len(self.hashes) - 1)
            at = np.where(self.hashes[at] == found.hashes, at, -1)
            unit = np.where(at >= 0, self.unit[at], -1)
        else:
            at = unit = np.full(len(found.hashes), -1)
        return at, np.where(unit >= 0, unit, self.clustered + found.last_byte.astype(np.int64))

    def sequence(self, found: Words, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Units with an end after each text, and the places of the words among them."""
        at = np.arange(len(unit)) + found.text_of_word()
        out = np.full(len(unit) + found.texts, self.end)
        out[at] = unit
        return out, at


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for found in words(batch["text"]):
            word, first, n = np.unique(found.hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": word.view(np.int64), "n": n,
                                              "ending": found.last_byte[first].astype(np.int16)})


def _unit_pairs(units):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        u = units.value
        for batch in batches:
            for found in words(batch["text"]):
                now, _ = u.sequence(found, u.look_up(found)[1])
                before = np.concatenate([[u.end], now[:-1]])
                pair, n = np.unique(before * (u.end + 1) + now, return_counts=True)
                yield pa.RecordBatch.from_pydict({"a": pair // (u.end + 1), "b": pair % (u.end + 1), "n": n})
    return run


def _neighbours(row: dict, side: str, classes: np.ndarray) -> np.ndarray:
    near = row[side]
    return np.bincount(classes[near["u"]], near["n"], CLASSES) if near is not None else np.zeros(CLASSES)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Each unit with its neighbours as arrays."""
    for i in range(len(batch)):
        row = {"u": batch["u"][i].as_py()}
        for side in ("after", "before"):
            near = batch[side][i].values
            row[side] = None if near is None else {"u": near.field("u").to_numpy(), "n": near.field("n").to_numpy()}
        yield row


def _class_pairs(classes: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES, CLASSES))
        for batch in batches:
            for row in _rows(batch):
                total[classes[row["u"]]] += _neighbours(row, "after", classes)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": at, "n": total.ravel()[at].astype(np.int64)})
    return run


def _moves(classes: np.ndarray, pairs: np.ndarray, turn: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, best = [], []
            for row in _rows(batch):
                if row["u"] % 2 != turn % 2:
                    continue
                after, before = (_neighbours(row, side, classes) for side in ("after", "before"))
                rest, own = pairs.copy(), classes[row["u"]]
                rest[own] -= after
                rest[:, own] -= before
                rest = np.maximum(rest, 0) + 0.1
                fit = np.log(rest) - np.log(rest.sum(1))[:, None] - np.log(rest.sum(0))[None, :]
                unit.append(row["u"])
                best.append(int(np.argmax(fit @ after + before @ fit)))
            yield pa.RecordBatch.from_pydict({"u": pa.array(unit, pa.int64()), "best": pa.array(best, pa.int64())})
    return run


def exchange_classes(scratch: Scratch, pairs: DataFrame, units: int, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A class for each unit, and how often each class follows each.

    ``pairs`` (a, b, n) counts unit b after unit a. The neighbours of a unit are
    one row, which has as many entries as there are units at most.
    """
    near = lambda key, other, name: pairs.groupBy(F.col(key).alias("u")).agg(
        F.collect_list(F.struct(F.col(other).alias("u"), "n")).alias(name))
    table = scratch.table(near("a", "b", "after").join(near("b", "a", "before"), "u", "full"))
    classes = np.zeros(units, np.int64)
    classes[np.argsort(-frequency, kind="stable")] = np.arange(units) % CLASSES

    def counted() -> np.ndarray:
        out = np.zeros(CLASSES * CLASSES)
        got = (table.select("u", "after", "before").mapInArrow(_class_pairs(classes), "pair long, n long")
               .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
        out[got["pair"].to_numpy()] = got["n"].to_numpy()
        return out.reshape(CLASSES, CLASSES)
    follows = counted()
    for turn in range(ROUNDS):
        got = table.mapInArrow(_moves(classes, follows, turn), "u long, best long").toArrow()
        classes = classes.copy()
        classes[got["u"].to_numpy()] = got["best"].to_numpy()
        follows = counted()
    return classes, follows


SCORED = ("doc_id long, held_out boolean, n_tokens long, known long, base double, model double, "
          "rare array<struct<word: long, n: int>>")


def _scores(units, model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        u, m = units.value, model.value
        for batch in batches:
            for found in words(batch["text"]):
                at, unit = u.look_up(found)
                now, places = u.sequence(found, unit)
                before = np.concatenate([[u.end], now[:-1]])
                step = m["follow"][m["class"][before], m["class"][now]] + m["unit"][now]
                base = np.full(len(now), m["end"])
                listed = at >= 0
                base[places] = np.where(listed, m["count"][at], 0)
                step[places] += np.where(listed, m["shared"][at], 0)
                known = np.full(len(now), int(m["end_count"] > 0))
                known[places] = listed
                text = np.repeat(np.arange(found.texts), np.diff(found.offsets) + 1)
                total = lambda x: np.bincount(text, x, found.texts)
                # Words not listed wait for their counts: each once per text.
                rare = np.flatnonzero(~listed)
                owner = found.text_of_word()[rare]
                order = np.lexsort((found.hashes[rare], owner))
                rare, owner = rare[order], owner[order]
                new = np.ones(len(rare), bool)
                new[1:] = (owner[1:] != owner[:-1]) | (found.hashes[rare][1:] != found.hashes[rare][:-1])
                first = np.flatnonzero(new)
                entries = pa.StructArray.from_arrays([
                    pa.array(found.hashes[rare[first]].view(np.int64)),
                    pa.array(np.diff(np.append(first, len(rare))).astype(np.int32))], names=["word", "n"])
                offsets = np.searchsorted(owner[first], np.arange(found.texts + 1)).astype(np.int32)
                part = batch.slice(found.first, found.texts)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], part["held_out"], pa.array(np.diff(found.offsets) + 1),
                    pa.array(total(known).astype(np.int64)), pa.array(total(base - m["total"])), pa.array(total(step)),
                    pa.ListArray.from_arrays(pa.array(offsets), entries)],
                    names=["doc_id", "held_out", "n_tokens", "known", "base", "model", "rare"])
    return run


def score(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every text under a model learned from those not ``held_out``.

    Returns id_col, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (a unigram model with 0.5 added to every count) and
    score (the class model). Each text ends with one end token. A null text is
    empty and has only that. Unseen words share the mass of one word more. Ids
    must be distinct and not null. Without training texts every word is unseen.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "text-scores")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(held_out, F.lit(True)).alias("held_out"))
    training = docs.where(~F.col("held_out")).select("text")
    counts = scratch.table(training.mapInArrow(_word_counts, "word long, n long, ending short").groupBy("word").agg(
        F.sum("n").alias("n"), F.first("ending").alias("ending")))
    ends = training.count()
    seen, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = seen + ends, kinds + int(ends > 0)

    least = max(LISTED * total, LEAST_COUNT)
    listed = counts.where(F.col("n") >= least).toArrow()
    u = Units(listed["word"].to_numpy().view(np.uint64), listed["n"].to_numpy(), total)
    units = spark.sparkContext.broadcast(u)
    pairs = scratch.table(training.mapInArrow(_unit_pairs(units), "a long, b long, n long").groupBy("a", "b").agg(
        F.sum("n").alias("n")))
    frequency = np.zeros(u.end + 1)
    got = pairs.groupBy("b").agg(F.sum("n").alias("n")).toArrow()
    frequency[got["b"].to_numpy()] = got["n"].to_numpy()
    classes, follows = exchange_classes(scratch, pairs, u.end + 1, frequency)

    # A class follows by its counts after the previous class, drawn towards its share overall.
    share = (follows.sum(0) + 0.5) / (follows.sum() + 0.5 * CLASSES)
    follow = np.log10((follows + PRIOR * share) / (follows.sum(1, keepdims=True) + PRIOR))
    per_class = np.bincount(classes, frequency + 0.1, CLASSES)
    unit = np.log10((frequency + 0.1) / per_class[classes])
    # Among the words with one ending, 0.5 is added to every count, and one word stands for all unseen ones.
    alone = u.unit >= 0
    mass = np.full(256, 0.5)
    for row in counts.where(F.col("n") < u.alone_from).groupBy("ending").agg(
            (F.sum("n") + 0.5 * F.count("*")).alias("mass")).collect():
        mass[row["ending"]] += row["mass"]
    unit[u.clustered:u.end] -= np.log10(mass)
    logs = np.log10(np.append(u.counts, 1) + 0.5)  # the last entry is never used
    model = spark.sparkContext.broadcast({
        "class": classes, "follow": follow, "unit": unit, "end_count": ends, "end": np.log10(ends + 0.5),
        "total": np.log10(total + 0.5 * (kinds + 1)), "count": logs,
        "shared": np.where(np.append(alone, True), 0.0, logs)})

    scored = scratch.table(docs.mapInArrow(_scores(units, model), SCORED))
    unlisted = counts.where(F.col("n") < least).select("word", F.col("n").alias("seen"))
    waited = (scored.select("doc_id", F.inline("rare")).join(unlisted, "word", "left").groupBy("doc_id").agg(
        F.sum(F.when(F.col("seen") > 0, F.col("n")).otherwise(0)).alias("more"),
        F.sum(F.log10(F.coalesce("seen", F.lit(0)) + 0.5) * F.col("n")).alias("logs")))
    logs = F.coalesce("logs", F.lit(0.0))
    return scratch.result(scored.drop("rare").join(waited, "doc_id", "left").select(
        F.col("doc_id").alias(id_col), "held_out", "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + logs).alias("base_score"), (F.col("model") + logs).alias("score")))
