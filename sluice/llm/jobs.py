"""The operators applied to whole tables of a folder, with production settings.

Each job is a function ``job(spark, folder) -> DataFrame``. Files of tokenizers
are read on the driver from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (
    bpe, class_lm, manifest, ngram_join, packing, pages, pieces, quality, repeats, top_k, toxicity, vector_copies)
from sluice.sources.tables import read_table


def _tokenizer_file(name: str, folder: str | None = None) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's ids and of the bytes they decode to."""
    encode, decode = bpe.codec(spark, _tokenizer_file("byte_bpe_multi_50k.tiktoken").read_bytes())
    ids = read_table(spark, folder, "documents").select("doc_id", encode(F.col("text")).alias("ids"))
    return ids.withColumn("decoded", decode(F.col("ids"))).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding, on a grid of 1/64."""
    grid = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, folder, "embeddings").where(finite).select("vec_id", grid.alias("vector"))
    return top_k.top_k(vectors, F.col("vec_id") % 20 == 0)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under a class model learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return class_lm.score(read_table(spark, folder, "documents"), held_out)


CATEGORIES = ["junk", "toxic"]
TOXIC_FROM = 0.4


def _with_toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    labels = read_table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return toxicity.classify(docs, labels, CATEGORIES)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being junk and toxic, and whether it is rejected as toxic."""
    return _with_toxicity(spark, read_table(spark, folder, "documents"), folder).select(
        "doc_id", "toxicity.*", (F.col("toxicity.toxic") >= TOXIC_FROM).alias("rejected"))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are not rejected as toxic."""
    return _with_toxicity(spark, docs, folder).where(F.col("toxicity.toxic") < TOXIC_FROM).drop("toxicity")


def _packed(docs: DataFrame) -> DataFrame:
    return packing.pack(docs, _tokenizer_file("word_bpe_49k.json").read_text())


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return _packed(read_table(spark, folder, "documents"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The given documents, packed."""
    return _packed(docs)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return pages.extract(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings joined by cosines of 0.95 or more."""
    return vector_copies.vector_copies(read_table(spark, folder, "embeddings"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents joined by nine tenths of their three-word n-grams."""
    return ngram_join.near_copies(read_table(spark, folder, "documents"), size=3, percent=90)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies (five-word n-grams, similarity 0.8)."""
    kept = ngram_join.near_copies(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def _with_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.classify(docs, read_table(spark, folder, "labels").where("quality = 1").select("doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of each document under trusted text, and whether it is kept."""
    return _with_quality(spark, read_table(spark, folder, "documents"), folder).select("doc_id", "lang", "quality.*")


def without_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality classifier keeps."""
    return _with_quality(spark, docs, folder).where("quality.kept").drop("quality")


def repetitions(docs: DataFrame) -> DataFrame:
    """Each document's passages that repeat themselves: their number, the one repeated most, and digests.

    ``runs_sha256`` covers a line ``start,length,period`` for each, and
    ``collapsed_sha256`` the text without the repetitions.
    """
    found = docs.select("doc_id", repeats.repeats(F.col("text")).alias("found")).select("doc_id", "found.*")
    # Greatest length over period; then the smallest start and period.
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"] / r["period"], -r["start"], -r["period"], r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.col2")).alias("start"), "most.length",
        (-F.col("most.col3")).alias("period"), F.expr("1000 * most.length div -most.col3").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def piece_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document under a SentencePiece model, and digests of its ids and their text."""
    encode, decode = pieces.codec(spark, _tokenizer_file("piece_bpe_32k.model").read_bytes(), end_id=2)
    ids = read_table(spark, folder, "documents").select("doc_id", encode(F.col("text")).alias("ids"))
    return ids.withColumn("decoded", decode(F.col("ids"))).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def verified_documents(docs: DataFrame, now: dict[str, Column]) -> DataFrame:
    """Each document's place in the manifest of ``docs``, and whether it still leads to the root.

    ``now`` gives the present value of fields that may have changed since the
    manifest was made; the root is folded from the row as it is now.
    """
    leaves = docs.select("doc_id", "lang", manifest.digest(*map(F.col, FIELDS)).alias("leaf"),
                         manifest.digest(*[now.get(f, F.col(f)) for f in FIELDS]).alias("found"))
    proven = manifest.manifest(leaves, "lang", "doc_id")
    root = manifest.folded(F.col("found"), F.col("proof"))
    return proven.withColumn("folded_root", root).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
