"""Passages that repeat themselves within a text, found on diagonals of equal words.

A word that equals the one ``lag`` words before it lies on the diagonal of that
lag. The words of a text are met in order: each one on a diagonal adds to the
length of its match, and where a match ends it is a run if it is long enough for its
lag. Diagonals are sparse because only those are followed on which a run can lie.
For lags above K/2 and up to K, that is the one that leads to the latest earlier
occurrence of the K words ending here: within a run of period q, the last q or more
words occurred exactly q words before and not since. K doubles while its periods fit
the text four times, and only endings that occur more than once go on, which are few
in ordinary text after the first two steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.llm.words import SPACES

BLOCK_BYTES = 4 << 20
RUNS = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def split_words(texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The words of the texts one after another, and the number of words up to each text."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    letter = ~np.isin(data, np.frombuffer(SPACES, np.uint8))
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    edges = ends[:-1][np.diff(ends) > 0]
    begins[edges] = letter[edges]
    starts = np.flatnonzero(begins)
    packed = np.cumsum(letter) - letter     # where each byte goes once white space is left out
    offsets = np.append(packed[starts], letter.sum()).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[letter].tobytes()))
    return words, np.searchsorted(starts, ends)


def _ended(at: np.ndarray, lag: np.ndarray, size: int, text: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of the runs among matches of ``size`` words that end at ``at``."""
    if not len(at):
        return np.zeros((0, 3), np.int64)
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (np.diff(at) != 1) | (np.diff(lag) != 0) | (np.diff(text[at]) != 0)
    first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    start, period = at[first] - size + 1 - lag[first], lag[first]
    length = at[last] + 1 - start
    return np.stack([start, length, period], 1)[length >= np.maximum(6, 4 * period)]


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rows (start, length, period), sorted, of all runs in word numbers that ``text`` assigns to texts."""
    longest = (np.bincount(text) // 4)[text]   # the greatest period that fits a text four times
    at, found, size = np.arange(len(words)), [], 1
    key = text * (int(words.max(initial=0)) + 1) + words
    while len(at):
        order = np.argsort(key, kind="stable")
        where, again = at[order], np.zeros(len(at), bool)
        again[1:] = np.diff(key[order]) == 0
        gap = np.full(len(at), len(words))
        gap[1:][again[1:]] = np.diff(where)[again[1:]]
        met = gap <= longest[where]
        met[:-1] |= met[1:]
        lag, gram, kept = np.empty_like(gap), np.empty_like(gap), np.empty_like(met)
        lag[order], gram[order], kept[order] = gap, np.cumsum(~again), met
        hit = (lag > size // 2) & (lag <= size)
        found.append(_ended(at[hit], lag[hit], size, text))
        # Endings of twice as many words, as pairs of those that met again.
        at, gram = at[kept], gram[kept]
        half = np.searchsorted(at, at - size)
        whole = np.flatnonzero((at[half] == at - size) & (text[at[half]] == text[at]) & (size < longest[at]))
        key = gram[half[whole]] * (len(words) + 1) + gram[whole]
        at, size = at[whole], 2 * size
    runs = np.concatenate(found or [np.zeros((0, 3), np.int64)])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse_block(texts: pa.Array) -> pa.StructArray:
    words, upto = split_words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(upto))
    runs = find_runs(words.dictionary_encode().indices.to_numpy(), text)
    start, length, period = runs.T
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    offsets = np.append(0, np.cumsum(kept))[upto]
    left = pa.LargeListArray.from_arrays(pa.array(offsets), words.filter(pa.array(kept)))
    collapsed = pc.binary_join(left, pa.scalar(" ", pa.large_string()))
    listed = pa.StructArray.from_arrays(
        [pa.array(start - upto[text[start]]), pa.array(length), pa.array(period)], ["start", "length", "period"])
    held = np.searchsorted(start, upto)
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(held.astype(np.int32)), listed), collapsed.cast(pa.string())],
        ["runs", "collapsed"])


def _repeats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        texts, parts, a = texts.fill_null(""), [], 0
        total = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
        while a < len(texts):
            b = max(a + 1, int(np.searchsorted(total, total[a] + BLOCK_BYTES, "right")) - 1)
            parts.append(_collapse_block(texts.slice(a, b - a)))
            a = b
        yield pa.concat_arrays(parts) if parts else _collapse_block(texts)


def repeats(text: Column) -> Column:
    """The runs of a text and the text without their repetitions, as a struct (runs, collapsed).

    Words are what stands between white space (space and 0x09-0x0D); case counts. A
    run is a stretch of at least six words and four periods in which words one
    period apart are equal and which goes on in neither direction; its period is
    the smallest one. ``runs`` lists start (word number from 0), length and period
    in words, by start, then period. ``collapsed`` joins the words by single spaces,
    without those that lie in a run behind its first period. A null text is empty:
    no runs and an empty text.
    """
    return F.arrow_udf(_repeats, RUNS)(text)
