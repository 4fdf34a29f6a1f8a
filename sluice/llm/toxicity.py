"""Toxicity by a chain of linear classifiers over the words of a text.

Each category has a logistic model on hashed words and word beginnings. It also
sees the probabilities of the categories before it in the chain. In training,
these come from models that were fitted without the document, as they will for
documents never seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import materialize
from sluice.llm.words import Words, mix, words

# Labelled documents to fit on, chosen by a hash of their ids.
LABELLED = 10_000
BEGINNINGS = (4, 5, 6)
SPACE_BITS = 20
FOLDS, STEPS, PENALTY = 4, 120, 1e-4
# A feature must be in so many documents and stand out by so many standard errors; each category has so many at most.
LEAST_DOCUMENTS, STANDS_OUT, FEATURES = 4, 4.0, 1_000


def _hashed(found: Words) -> np.ndarray:
    """Feature numbers of all words, then of all their beginnings of each length."""
    kinds = [found.hashes, *found.prefixes]
    salts = mix(np.arange(len(kinds)))
    return np.concatenate([(h ^ k) >> np.uint64(64 - SPACE_BITS) for h, k in zip(kinds, salts)]).astype(np.int64)


def _features(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text, as (text, feature) in order."""
    text = found.text_of_word()
    feature = _hashed(found)
    both = np.unique(np.tile(text, 1 + len(found.prefixes)) << SPACE_BITS | feature)
    return both >> SPACE_BITS, both & ((1 << SPACE_BITS) - 1)


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for found in words(batch["text"], BEGINNINGS):
            text, feature = _features(found)
            offsets = np.searchsorted(text, np.arange(found.texts + 1)).astype(np.int32)
            part = batch.slice(found.first, found.texts)
            yield pa.RecordBatch.from_arrays(
                [part["labels"], part["fold"], pa.ListArray.from_arrays(pa.array(offsets), pa.array(feature.astype(np.int32)))],
                names=["labels", "fold", "features"])


def _probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Linear:
    """Logistic regression on a sparse 0/1 matrix and a few dense columns, fitted by Adam."""

    def __init__(self, size: int, dense: int):
        self.w, self.v, self.bias = np.zeros(size), np.zeros(dense), 0.0

    def margin(self, row: np.ndarray, column: np.ndarray, rows: int, dense: np.ndarray) -> np.ndarray:
        return np.bincount(row, self.w[column], rows) + dense @ self.v + self.bias

    def fit(self, row, column, dense, y) -> Linear:
        n, size = len(y), len(self.w)
        theta = np.concatenate([self.w, self.v, [np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3))]])
        m, s = np.zeros_like(theta), np.zeros_like(theta)
        for t in range(1, STEPS + 1):
            self.w, self.v, self.bias = theta[:size], theta[size:-1], theta[-1]
            off = (_probability(self.margin(row, column, n, dense)) - y) / max(n, 1)
            slope = np.concatenate([np.bincount(column, off[row], size), dense.T @ off, [off.sum()]])
            slope[:-1] += PENALTY * theta[:-1]
            m, s = 0.9 * m + 0.1 * slope, 0.99 * s + 0.01 * slope**2
            theta = theta - 0.1 * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.99**t)) + 1e-8)
        self.w, self.v, self.bias = theta[:size], theta[size:-1], theta[-1]
        return self


def telling_features(sample: DataFrame, categories: int) -> np.ndarray:
    """Features that are clearly more or less frequent among the documents of some category.

    ``sample`` has labels and features; the counts are made by Spark, and only
    the best FEATURES of each category reach the driver.
    """
    label = lambda c: F.col("labels")[c]
    rates = sample.agg(*[F.avg(label(c)) for c in range(categories)]).first()
    counts = materialize(
        sample.select("labels", F.explode("features").alias("feature")).groupBy("feature").agg(
            F.count("*").alias("held"), *[F.coalesce(F.sum(label(c)), F.lit(0.0)).alias(f"hits_{c}") for c in range(categories)])
        .where(F.col("held") >= LEAST_DOCUMENTS), "feature-counts")
    kept: set[int] = set()
    for c, rate in enumerate(rates):
        if rate is not None and 0 < rate < 1:
            score = F.abs(F.col(f"hits_{c}") - F.col("held") * rate) / F.sqrt(F.col("held") * rate * (1 - rate))
            best = counts.select("feature", score.alias("score")).where(F.col("score") >= STANDS_OUT)
            kept |= {r.feature for r in best.orderBy(F.desc("score"), "feature").limit(FEATURES).collect()}
    return np.array(sorted(kept), np.int64)


def _only(kept: np.ndarray):
    """Leaves the listed features of each row, by their places in the list."""
    place = np.full(1 << SPACE_BITS, -1, np.int32)
    place[kept] = np.arange(len(kept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["features"]
            at = place[lists.flatten().to_numpy()]
            ends = np.append(0, np.cumsum(at >= 0))[np.append(0, np.cumsum(lists.value_lengths().to_numpy()))]
            yield pa.RecordBatch.from_arrays([batch["labels"], batch["fold"], pa.ListArray.from_arrays(
                pa.array(ends.astype(np.int32)), pa.array(at[at >= 0]))], names=["labels", "fold", "features"])
    return run


def fit_chain(sample: pa.Table, categories: int, size: int) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """The models of a chain from rows of labels (null: unknown), fold and features below ``size``."""
    lists = sample["features"].combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks or [pa.array([], lists.type)])
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    column = lists.flatten().to_numpy()
    labels = np.array([[np.nan if x is None else x for x in r] for r in sample["labels"].to_pylist()], float)
    labels = labels.reshape(len(lists), categories)
    fold, known = sample["fold"].to_numpy(), ~np.isnan(labels)
    earlier, models = np.zeros((len(lists), 0)), []

    def fitted(use: np.ndarray, y: np.ndarray) -> Linear:
        place = np.cumsum(use) - 1
        some = use[row]
        return Linear(size, earlier.shape[1]).fit(place[row[some]], column[some], earlier[use], y[use])
    for c in range(categories):
        y = labels[:, c]
        if not known[:, c].any():
            models.append(Linear(size, c))
            models[-1].bias = -30.0
            earlier = np.column_stack([earlier, np.zeros(len(lists))])
            continue
        unseen = np.zeros(len(lists))
        for f in range(FOLDS):
            out = _probability(fitted(known[:, c] & (fold != f), y).margin(row, column, len(lists), earlier)) \
                if (known[:, c] & (fold != f)).any() else unseen
            unseen = np.where(fold == f, out, unseen)
        models.append(fitted(known[:, c], y))
        earlier = np.column_stack([earlier, unseen])
    return [(m.w, m.v, m.bias) for m in models]


def classify(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, a struct of a probability for each category, in chain order.

    ``labels`` has id_col and a 0/1 column per category, null where unknown. At
    most LABELLED labelled documents are used to fit. A category without any
    label gets probability 0. Null and empty texts are judged by the models'
    constants alone. Rows and all other columns stay as they are.
    """
    spark = docs.sparkSession
    # At most LABELLED rows, which are sent to every task.
    chosen = labels.select(F.col(id_col).alias("_id"), F.array(*[F.col(c).cast("double") for c in categories]).alias("labels"))
    chosen = chosen.where("_id is not null").dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(LABELLED)
    sample = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), F.col("_doc") == F.col("_id")).select(
        "text", "labels", F.pmod(F.xxhash64("_id", F.lit("fold")), F.lit(FOLDS)).cast("int").alias("fold"))
    schema = "labels array<double>, fold int, features array<int>"
    sample = materialize(sample.mapInArrow(_sample_features, schema), "labelled-features")
    kept = telling_features(sample, len(categories))
    models = fit_chain(sample.mapInArrow(_only(kept), schema).toArrow(), len(categories), len(kept))
    place = np.full(1 << SPACE_BITS, -1, np.int32)
    place[kept] = np.arange(len(kept))
    shared = spark.sparkContext.broadcast({"place": place, "models": models})

    @F.arrow_udf("array<double>")
    def chain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        place, models = shared.value["place"], shared.value["models"]
        for batch in batches:
            out = np.zeros((len(batch), len(models)))
            for found in words(batch, BEGINNINGS):
                # A listed feature is rare, so the texts' distinct features are sorted after the selection.
                text = np.tile(found.text_of_word(), 1 + len(found.prefixes))
                column = place[_hashed(found)]
                both = np.unique(text[column >= 0] << SPACE_BITS | column[column >= 0])
                row, column = both >> SPACE_BITS, both & ((1 << SPACE_BITS) - 1)
                part = out[found.first:found.first + found.texts]
                for c, (w, v, bias) in enumerate(models):
                    part[:, c] = _probability(np.bincount(row, w[column], found.texts) + part[:, :c] @ v + bias)
            yield pa.ListArray.from_arrays(pa.array(np.arange(0, out.size + 1, len(models)), pa.int32()), pa.array(out.ravel()))
    return docs.withColumn("_chain", chain(F.col(text_col))).withColumn("toxicity", F.struct(
        *[F.col("_chain")[i].alias(c) for i, c in enumerate(categories)])).drop("_chain")
