"""Encoding and decoding with a SentencePiece model, by tables of distinct words.

White space is part of a piece: each space becomes a marker, and a marker stands
before the text. Where no piece of the model goes on over a marker that follows
another character, a text falls apart before each such marker, and every marked
word is segmented alike wherever it stands. So a block of texts is cut into marked
words, each distinct one is segmented once, and its ids are joined back to all of
its positions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARKER = "▁"
BLOCK_BYTES = 4 << 20
SPACE = ord(" ")


def marked_words(texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray]:
    """All marked words of the texts one after another, and the number of words up to each text.

    A marked word is one or more markers, written as spaces, and what follows up
    to the next one. Empty texts have none.
    """
    spaced = pc.replace_substring(texts.cast(pa.large_string()), MARKER, " ")
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    spaced = pc.if_else(pc.equal(pc.binary_length(spaced), 0), nothing, pc.binary_join_element_wise(space, spaced, nothing))
    ends = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset:spaced.offset + len(spaced) + 1]
    data = np.frombuffer(spaced.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    space = data == SPACE
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[ends[:-1][np.diff(ends) > 0]] = True
    starts = np.flatnonzero(begins)
    words = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data.tobytes()))
    return words, np.searchsorted(starts, ends)


def encode_block(model: SentencePieceProcessor, texts: pa.Array, end_id: int | None) -> pa.LargeListArray:
    """The ids of each text, with ``end_id`` after them."""
    words, upto = marked_words(texts)
    table = words.dictionary_encode()
    distinct = table.dictionary.to_pylist()
    # The model puts a marker before what it is given, so each word comes without its first one.
    coded = model.encode([w[1:] for w in distinct], num_threads=1)
    if " " in distinct:
        coded[distinct.index(" ")] = [model.piece_to_id(MARKER)]
    coded.append([] if end_id is None else [end_id])
    sizes = np.fromiter(map(len, coded), np.int64, len(coded))
    first, ids = np.cumsum(sizes) - sizes, np.fromiter((i for c in coded for i in c), np.int32, int(sizes.sum()))
    # The end id is one more word, placed after the words of each text.
    at = np.insert(table.indices.to_numpy().astype(np.int64), upto[1:], len(distinct))
    held = sizes[at]
    stops = np.cumsum(held)
    flat = ids[np.repeat(first[at] - (stops - held), held) + np.arange(int(held.sum()))]
    offsets = np.append(0, stops)[upto + np.arange(len(upto))]
    return pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _blocks(column: pa.Array, sizes: np.ndarray) -> Iterator[pa.Array]:
    """Consecutive slices of some megabytes, or of one value that is larger."""
    total, a = np.append(0, np.cumsum(sizes)), 0
    while a < len(column):
        b = max(a + 1, int(np.searchsorted(total, total[a] + BLOCK_BYTES, "right")) - 1)
        yield column.slice(a, b - a)
        a = b


def _check(model: SentencePieceProcessor) -> None:
    for piece in map(model.id_to_piece, range(model.get_piece_size())):
        if re.search(f"[^{MARKER}]{MARKER}", piece):
            raise ValueError(f"words can't be segmented alone: piece {piece} goes on over a marker")
    if model.normalize("ﬁ  a ") != "▁ﬁ▁▁a▁":
        raise ValueError("words can't be segmented alone: the model changes texts before it segments them")


_MODELS: dict[int, SentencePieceProcessor] = {}


def codec(spark: SparkSession, model: bytes, end_id: int | None = None) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Two functions from Column to Column: encode(text) gives an array of ids, decode(ids) the text.

    ``model`` is the content of a model file, which is of a fixed size and is
    broadcast. ``end_id`` is put after the ids of each text. A null text is
    empty, and null ids decode to an empty text. A model whose pieces go on over
    a marker, or that changes characters before it segments, is refused.
    """
    _check(SentencePieceProcessor(model_proto=model))
    shared, key = spark.sparkContext.broadcast(model), hash(model)

    def loaded() -> SentencePieceProcessor:
        if key not in _MODELS:
            _MODELS[key] = SentencePieceProcessor(model_proto=shared.value)
        return _MODELS[key]

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            texts = texts.fill_null("")
            parts = [encode_block(loaded(), part, end_id) for part in _blocks(texts, pc.binary_length(texts).to_numpy())]
            yield pa.concat_arrays(parts).cast(pa.list_(pa.int32())) if parts else pa.array([], pa.list_(pa.int32()))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            sizes = pc.list_value_length(ids).fill_null(0).to_numpy() * 4
            yield pa.array([text for part in _blocks(ids, sizes)
                            for text in loaded().decode([i or [] for i in part.to_pylist()], num_threads=1)], pa.string())

    return (lambda text: encode(text)), (lambda ids: decode(ids))
