"""Words of an Arrow text column as 64-bit hashes, found on the UTF-8 bytes.

A word is a run of bytes other than space and 0x09-0x0D, with A-Z lower-cased.
All texts of a batch are handled together by array operations, so no Python
string is made per word. Two different words share a hash with probability
2**-64, which is neglected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b"\x09\x0a\x0b\x0c\x0d\x20"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    """A 64-bit value per byte; capital letters A-Z have those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


BYTE_VALUES = _byte_values()
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True


@dataclass
class Words:
    """The words of consecutive texts: text i has words offsets[i]:offsets[i+1]."""

    first: int              # position of the first text in the batch
    offsets: np.ndarray     # int64, one more than texts
    hashes: np.ndarray      # uint64 per word
    prefixes: list[np.ndarray]  # uint64 per word, for each prefix length asked for
    last_byte: np.ndarray   # uint8 per word

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), np.diff(self.offsets))


def words(texts: pa.Array, prefix_lengths: tuple[int, ...] = ()) -> Iterator[Words]:
    """Yield the words of all texts, some megabytes at a time; null is empty.

    ``prefix_lengths``: also hash the first n bytes of each word. A text is
    never split, so one longer than the slice size is handled on its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] + SLICE_BYTES, "right")) - 1)
        yield _slice_words(a, data[ends[a]:ends[b]], ends[a:b + 1] - ends[a], prefix_lengths)
        a = b


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def _slice_words(first: int, data: np.ndarray, ends: np.ndarray, prefix_lengths: tuple[int, ...]) -> Words:
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    starts = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    # A text that follows another without white space starts a new word.
    for edge in np.unique(ends[1:-1]):
        if 0 < edge < n and inside[edge] and inside[edge + 1]:
            starts[edge] = stops[edge] = True
    start, stop = np.flatnonzero(starts), np.flatnonzero(stops)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers(_BASE, n), out=sums[1:])
    back = _powers(_BASE_INVERSE, n + 1)[start]
    hashed = lambda stop: mix((sums[stop] - sums[start]) * back + (stop - start).astype(np.uint64))
    return Words(first, np.searchsorted(start, ends), hashed(stop),
                 [hashed(np.minimum(stop, start + k)) for k in prefix_lengths],
                 data[stop - 1] if len(stop) else np.zeros(0, np.uint8))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct runs of ``size`` words, sorted, and their offsets.

    A text with fewer words has one run, of all of them; one without words has none.
    """
    counts = np.diff(found.offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(found.texts), runs)
    at = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + found.offsets[text]
    value = np.zeros(len(text), np.uint64)
    stop = found.offsets[text + 1] if len(text) else at
    for k in range(size):
        there = at + k < stop
        word = found.hashes[np.minimum(at + k, max(len(found.hashes) - 1, 0))] if len(at) else value
        value = np.where(there, mix(value * _BASE + word), value)
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    value, text = value[new], text[new]
    return value, np.searchsorted(text, np.arange(found.texts + 1))
