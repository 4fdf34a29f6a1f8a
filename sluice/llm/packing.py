"""Packing documents into training sequences along a Hilbert curve.

Each document's tokens give a hashed count vector, which is projected to four
dimensions. The place of that point on a Hilbert curve orders the documents, so
those with similar words stand near each other. Cut freely, the documents then
fill one sequence after another, and only the last one needs padding.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.llm.common import Scratch, worker_cache

DIMENSIONS, BITS, HASHED = 4, 15, 1024
CACHED_WORDS = 500_000


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of integer points (rows), by Skilling's transposition."""
    x = points.astype(np.int64).T.copy()
    n, top = len(x), 1 << (bits - 1)
    q = top
    while q > 1:
        p = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(high, p, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = top
    while q > 1:
        turn ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


# Accents that can join the letter before them; a few join small letters only.
ACCENT = re.compile("[\u0300-\u036f]")


def _plain(text: str) -> str:
    """A text in which fewer words differ and which has the same ids: A-Z in lower case, spaces for line ends."""
    if text.isascii():
        text = text.lower()
    elif not ACCENT.search(text):
        text = text.encode().lower().decode()
    return text.replace("\n", " ")


class WordEncoder:
    """Encodes texts word by word, keeping the ids of words already met.

    The tokenizer ignores case and drops white space.
    """

    def __init__(self, model: str):
        # Spark runs a task per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        self.known: dict[str, bytes] = {}
        # The marks after a letter are a piece of their own, so 'word",' is 'word' and '",'. An apostrophe can begin
        # an ending, and the marks of an added token such as <|endoftext|> belong to it.
        added = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        self.marks = "".join(set(string.punctuation).difference("'", added))
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[str], end: bytes) -> list[bytes]:
        """Packed ids; a tokenizer that drops white space treats each word between spaces alone."""
        out = []
        for a in range(0, len(texts), 1000):
            if len(self.known) > CACHED_WORDS:
                # Frequent words come early, so the older half is the more useful one.
                self.known = dict(islice(self.known.items(), CACHED_WORDS // 2))
            cut = pc.split_pattern(pa.array([_plain(t) for t in texts[a:a + 1000]], pa.large_string()), " ")
            # Each different word is looked up once, and its ids are copied to all its places.
            coded = cut.flatten().dictionary_encode()
            words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
            marked = self._learn([w for w in words if w not in self.known])
            placed = pa.array([marked.get(w) or self.known[w] for w in words], pa.large_binary()).take(coded.indices)
            _, begins, data = placed.buffers()
            at = np.append(np.frombuffer(begins, np.int64, len(placed) + 1), 0)[cut.offsets.to_numpy()].tolist()
            data = memoryview(data or b"")
            out += [bytes(data[s:e]) + end for s, e in zip(at, at[1:])]
        return out

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Encode new words together, a thousand to a text, and cut the ids where words begin.

        Words with marks behind them are returned and not kept, as they are quickly put together again.
        """
        marks = frozenset(self.marks)
        stems = {w: w.rstrip(self.marks) for w in words if w[-1:] in marks}
        # The letter counts as the tokenizer sees it: "İ" in lower case ends in a combining dot.
        letters = {c for c in {stem[-1:] for stem in stems.values()} if self.tokenizer.normalizer.normalize_str(c)[-1:].isalpha()}
        stems = {w: stem for w, stem in stems.items() if stem[-1:] in letters}
        ends = {w: w[len(stem):] for w, stem in stems.items()}
        new = {*words, *stems.values(), *ends.values()}.difference(stems, self.known)
        letters_only = [w for w in new if w.isalpha()]
        mixed = [w for w in new if not w.isalpha()]
        parts = [letters_only[a:a + 1000] for a in range(0, len(letters_only), 1000)]
        for part, coded in zip(parts, self.tokenizer.encode_batch_fast([" ".join(p) for p in parts], add_special_tokens=False)):
            ids = np.array(coded.ids, "<u4")
            at = np.flatnonzero(self.ends[ids]) + 1
            # Each word has an end at least; with as many ends as words, they end where the words do.
            if len(at) == len(part):
                self._keep(part, ids, np.append(0, at))
            else:
                mixed += part
        parts = [mixed[a:a + 1000] for a in range(0, len(mixed), 1000)]
        for part, coded in zip(parts, self.tokenizer.encode_batch([" ".join(p) for p in parts], add_special_tokens=False)):
            begins = np.cumsum([0] + [len(w) + 1 for w in part])
            starts = np.fromiter((s for s, _ in coded.offsets), np.int64, len(coded.offsets))
            self._keep(part, np.array(coded.ids, "<u4"), np.searchsorted(starts, begins))
        return {w: self.known[stem] + self.known[ends[w]] for w, stem in stems.items()}

    def _keep(self, words: list[str], ids: np.ndarray, at: np.ndarray) -> None:
        packed, at = ids.tobytes(), (at * 4).tolist()
        self.known.update((w, packed[s:e]) for w, s, e in zip(words, at, at[1:]))


def _projection() -> np.ndarray:
    return np.random.default_rng(7).standard_normal((HASHED, DIMENSIONS))


def curve_keys(packed: list[bytes]) -> np.ndarray:
    """Hilbert keys of documents given as packed ids."""
    vectors = np.zeros((len(packed), HASHED))
    for i, p in enumerate(packed):
        ids = np.frombuffer(p, "<u4").astype(np.int64)
        vectors[i] = np.bincount((ids * 2654435761 >> 16) % HASHED, minlength=HASHED)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    unit = 1 / (1 + np.exp(-1.7 * (vectors @ _projection())))
    return hilbert_key(np.minimum(unit * (1 << BITS), (1 << BITS) - 1).astype(np.int64))


def tokenized(docs: DataFrame, model: str, end_id: int) -> DataFrame:
    """(doc_id, ids, place): packed ids with the end id, and the place on the curve."""
    shared, key = docs.sparkSession.sparkContext.broadcast(model), f"words-{hash(model)}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = worker_cache()
        if key not in kept:
            kept[key] = WordEncoder(shared.value)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for a in range(0, len(batch), 1000):
                part = batch.slice(a, 1000)
                packed = kept[key].encode([t or "" for t in part["text"].to_pylist()], end)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(packed, pa.binary()), pa.array(curve_keys(packed))],
                    names=["doc_id", "ids", "place"])
    return docs.mapInArrow(run, "doc_id long, ids binary, place long")


def pack(docs: DataFrame, model: str, end_id: int = 2, length: int = 4096, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts, how long it is and where it lies.

    ``model`` is the JSON of a tokenizer that drops white space; it is of a fixed
    size and is broadcast. Every id of every document, ``end_id`` after each,
    lies in exactly one piece. Sequences are filled one after another without
    gaps; the last alone may be short. A null text is empty and has only its end
    id. Ids must be distinct and not null; ties on the curve go by id. An empty
    table gives no pieces.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    scratch = Scratch(docs.sparkSession, "packed")
    tokens = scratch.table(tokenized(docs, model, end_id)).withColumn("n", F.length("ids") / F.lit(4))
    tokens = tokens.withColumn("n", F.col("n").cast("long"))
    ordered = scratch.table(tokens.select("doc_id", "place", "n").repartitionByRange("place", "doc_id")
                          .withColumn("part", F.spark_partition_id()))
    # One row per partition, so this window without keys stays small.
    parts = ordered.groupBy("part").agg(F.sum("n").alias("held")).select(
        "part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("base"))
    within = Window.partitionBy("part").orderBy("place", "doc_id")
    placed = ordered.withColumn("before", F.sum("n").over(within) - F.col("n")).join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("base") + F.col("before")).alias("first"))
    cut = F.expr(f"""
        transform(sequence(first div {length}, (first + n - 1) div {length}), s -> named_struct(
            'start', greatest(s * {length} - first, 0L),
            'length', least((s + 1) * {length}, first + n) - greatest(s * {length}, first),
            'ids_crc32', crc32(substring(ids, cast(4 * greatest(s * {length} - first, 0L) + 1 as int),
                cast(4 * (least((s + 1) * {length}, first + n) - greatest(s * {length}, first)) as int))),
            'doc_tokens', n, 'sequence_id', s, 'offset', greatest(first - s * {length}, 0L)))""")
    return scratch.result(tokens.join(placed, "doc_id").select(F.col("doc_id").alias(id_col), cut.alias("pieces"))
                          .select(id_col, F.inline("pieces")))
