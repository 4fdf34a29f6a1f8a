"""Byte-level BPE encoding and decoding of whole texts with recursive DuckDB queries.

Spark deals out the texts; each task cuts its texts into words by the split
pattern and encodes every word it has not met before in one recursive query:
rows of (word, position, token) are paired with their right neighbours and
joined to the table of merges, and each word contracts its leftmost pair of
lowest rank until no word has a pair left.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterable, Iterator
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# White space as Unicode defines it; Python's \s also holds 0x1C-0x1F.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Contractions, words, numbers and other runs with the space before them, and white space.
PATTERN = (f"'s|'t|'re|'ve|'m|'ll|'d| ?\\p{{L}}+| ?\\p{{N}}+| ?[^{SPACE}\\p{{L}}\\p{{N}}]+"
           f"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# No match of the pattern goes on from a character into white space or from a letter into a mark, so texts can be cut there.
CHUNK = re.compile(f"[{SPACE}]*+(?:[A-Za-zß-öø-ÿ]++(?![^{SPACE}.,])|[^{SPACE}]+)|[{SPACE}]+")
CACHED_CHUNKS = 450_000
# Words of more bytes take as many steps as they have merges, so they are contracted on a heap.
LONG_WORD = 256

MERGE = """
with recursive step(k, token, pending) as (
    select k, token, true from start
    union all (
        with pairs as (
            select k, token, lead(k) over (order by k) as next_k,
                   (token::bigint << 32) | lead(token) over (order by k) as pair
            from step where pending),
        lowest as (
            select k >> 32 as word, min((merged::bigint << 32) | (k & 4294967295)) as best,
                   arg_min(next_k, (merged::bigint << 32) | (k & 4294967295)) as gone
            from pairs join merges using (pair) where next_k >> 32 = k >> 32 group by all)
        select p.k, case when (p.k & 4294967295) = (l.best & 4294967295) then (l.best >> 32)::int else p.token end,
               l.word is not null
        from pairs p left join lowest l on p.k >> 32 = l.word
        where l.word is null or p.k <> l.gone))
select k, token from step where not pending order by k
"""
DECODE = """
select n, unhex(array_to_string(list_transform(ids, lambda id: bytes[id + 1]), '')) as decoded
from coded, vocabulary order by n
"""


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 text and a number."""
    return {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines if x.strip())}


class Coder:
    """Encodes and decodes with one DuckDB connection; ``ranks`` must hold every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.known: dict[str, bytes] = {}
        self.pattern = regex.compile(PATTERN)
        self.single = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        self._merges()

    def _merges(self) -> None:
        pairs = [(a << 32 | b, rank) for token, rank in self.ranks.items() for i in range(1, len(token))
                 if (a := self.ranks.get(token[:i])) is not None and (b := self.ranks.get(token[i:])) is not None]
        table = pa.table({"pair": pa.array([p for p, _ in pairs], pa.int64()),
                          "merged": pa.array([m for _, m in pairs], pa.int32())})
        self.db.register("pairs_in", table)
        self.db.execute("create table merges as select * from pairs_in")
        self.db.unregister("pairs_in")

    def _words(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of each non-empty word."""
        out: list[bytes] = [b""] * len(words)
        for a in range(0, len(words), 20_000):
            part = words[a:a + 20_000]
            short = [i for i, w in enumerate(part) if len(w) <= LONG_WORD]
            for i, w in enumerate(part):
                if len(w) > LONG_WORD:
                    out[a + i] = np.array(self._long_word(w), "<u4").tobytes()
            if not short:
                continue
            n = np.array([len(part[i]) for i in short])
            data = np.frombuffer(b"".join(part[i] for i in short), np.uint8)
            word = np.repeat(np.array(short, np.int64), n)
            k = word << 32 | (np.arange(len(data)) - np.repeat(np.cumsum(n) - n, n))
            self.db.register("start", pa.table({"k": k, "token": self.single[data]}))
            done = self.db.execute(MERGE).to_arrow_table()
            self.db.unregister("start")
            packed, of = done["token"].to_numpy().astype("<u4").tobytes(), done["k"].to_numpy() >> 32
            first = np.flatnonzero(np.diff(of, prepend=-1))
            offsets = (np.append(first, len(of)) * 4).tolist()
            for i, s, e in zip(of[first].tolist(), offsets, offsets[1:]):
                out[a + i] = packed[s:e]
        return out

    def _long_word(self, word: bytes) -> list[int]:
        """The same contraction for one long word, its pairs kept on a heap."""
        token = [bytes([x]) for x in word]
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        heap: list[tuple[int, int, bytes]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(token) and (rank := self.ranks.get(both := token[i] + token[after[i]])) is not None:
                heapq.heappush(heap, (rank, i, both))
        for i in range(len(token)):
            offer(i)
        while heap:
            _, i, both = heapq.heappop(heap)
            if not token[i] or after[i] >= len(token) or token[i] + token[after[i]] != both:
                continue
            gone = after[i]
            token[i], token[gone], after[i] = both, b"", after[gone]
            if after[i] < len(token):
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return [self.ranks[t] for t in token if t]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        cut = [CHUNK.findall(t) for t in texts]
        if len(self.known) > CACHED_CHUNKS:
            # Frequent chunks come early, so the older half is the more useful one.
            self.known = dict(islice(self.known.items(), CACHED_CHUNKS // 2))
        new = list(set().union(*cut).difference(self.known))
        parts = [self.pattern.findall(c) for c in new]
        # A word is a chunk too, with the same ids, so one met before is not encoded again.
        words = list({w for p in parts for w in p}.difference(self.known))
        self.known.update(zip(words, self._words([w.encode() for w in words])))
        self.known.update((c, b"".join([self.known[w] for w in p])) for c, p in zip(new, parts) if len(p) != 1)
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in cut]

    def decode(self, packed: list[bytes]) -> pa.Array:
        """The bytes that each list of packed ids stands for."""
        if not self.db.execute("select 1 from duckdb_tables() where table_name = 'vocabulary'").fetchall():
            size = max(self.ranks.values()) + 1
            spelled = [""] * size
            for token, rank in self.ranks.items():
                spelled[rank] = token.hex()
            self.db.execute("create table vocabulary (bytes varchar[])")
            self.db.execute("insert into vocabulary values (?)", [spelled])
        offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int64)
        values = pa.array(np.frombuffer(b"".join(packed), "<u4").astype(np.int32))
        self.db.register("coded", pa.table({"n": np.arange(len(packed)),
                                            "ids": pa.LargeListArray.from_arrays(pa.array(offsets), values)}))
        out = self.db.execute(DECODE).to_arrow_table()["decoded"].cast(pa.binary()).combine_chunks()
        self.db.unregister("coded")
        return out if isinstance(out, pa.Array) else pa.concat_arrays(out.chunks) if out.num_chunks else pa.array([], pa.binary())


_CODERS: dict[int, Coder] = {}


def _slices(sizes: list[int], limit: int) -> Iterator[slice]:
    """Consecutive slices of at most ``limit`` in total, or of one item."""
    a = total = 0
    for b, size in enumerate(sizes):
        if b > a and total + size > limit:
            yield slice(a, b)
            a, total = b, 0
        total += size
    if a < len(sizes):
        yield slice(a, len(sizes))


def codec(spark: SparkSession, ranks: bytes):
    """Two functions from Column to Column: encode(text) and decode(ids).

    ``ranks`` is the content of a rank file (base64 token, rank), which is of a
    fixed size and is broadcast. encode gives the ids as a binary of
    little-endian unsigned 32-bit integers, decode the bytes they stand for.
    Null is taken as empty. Special tokens are ordinary text.
    """
    shared = spark.sparkContext.broadcast(ranks)
    key = hash(ranks)

    def coder() -> Coder:
        if key not in _CODERS:
            _CODERS[key] = Coder(read_ranks(shared.value.splitlines()))
        return _CODERS[key]

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            yield pa.array([x for s in _slices([len(t) for t in texts], 2 << 20) for x in coder().encode(texts[s])],
                           pa.binary())

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            packed = [p or b"" for p in batch.to_pylist()]
            parts = [coder().decode(packed[s]) for s in _slices([len(p) for p in packed], 4 << 20)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    def encoded(text: Column) -> Column:
        return encode(text)

    def decoded(ids: Column) -> Column:
        return decode(ids)
    return encoded, decoded
