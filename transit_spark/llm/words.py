"""Splitting Arrow batches of texts into words, for whole batches at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text handled at once inside a task. A longer single text is handled alone.
CHUNK_BYTES = 4 << 20


class Words(NamedTuple):
    """The words of some texts: ``distinct[codes[starts[i]:starts[i + 1]]]`` are those of text i."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def text_chunks(batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches with a ``text`` column into slices of about ``limit`` bytes of text."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch["text"]), 0), dtype=np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < len(sizes):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> Words:
    """Split texts at ASCII white space (space and the characters 9 to 13).

    A NULL text has no words, and neither has one of white space alone.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    bounds = np.asarray(lists.offsets, dtype=np.int64)
    bounds = bounds - bounds[0]
    filled = np.asarray(pc.binary_length(words)) > 0
    before = np.concatenate([[0], np.cumsum(filled)])
    coded = words.filter(pa.array(filled)).dictionary_encode()
    return Words(coded.dictionary, np.asarray(coded.indices), before[bounds])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text begins, with the end."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``starts``; an empty stretch gives 0."""
    total = np.concatenate([np.zeros(1, dtype=values.dtype), np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]


#: Marks that are no part of a word at its ends.
PUNCTUATION = ".,;:!?\"'`()[]{}<>*$%&#|/\\-_=+~^@…«»“”„‘’¡¿"


def plain_words(distinct: pa.Array) -> pa.Array:
    """Words in lower case without the punctuation around them."""
    return pc.utf8_trim(pc.utf8_lower(distinct), characters=PUNCTUATION)


def word_hashes(distinct: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of every word."""
    of = xxhash.xxh64_intdigest
    return np.fromiter((of(w) for w in distinct.cast(pa.binary()).to_pylist()), dtype=np.uint64, count=len(distinct))


def presence(codes: np.ndarray, starts: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (text, kind) that occur, each once.  ``kinds`` gives each distinct word's kind, or -1."""
    found = kinds[codes]
    at = np.flatnonzero(found >= 0)
    rows = np.searchsorted(starts, at, side="right") - 1
    width = int(kinds.max(initial=0)) + 1
    pairs = np.unique(rows * width + found[at])
    return pairs // width, pairs % width
