"""Packing tokenized documents into sequences of one length."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_spark.llm.tokens import encoder
from transit_spark.llm.words import text_chunks

#: A window that is fuller than its capacity by more than this share makes the windows more.
OVERHANG_SHARE = 1 / 8
PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def difference_windows(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items into ``windows`` of nearly equal total size, by Karmarkar and Karp's differencing.

    Each item starts as a partition of its own that fills one window.  The two partial
    partitions with the largest imbalance are merged again and again, the fullest windows
    of one with the emptiest of the other.  Returns the places of each window's items.
    """
    if not sizes:
        return [[] for _ in range(windows)]
    order = count()
    # A partial partition: window totals, largest first, and what each holds; empty windows are left out.
    heap = [(-size, next(order), np.array([size]), np.array([i])) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    halves: list[tuple[int, int]] = []  # contents number len(sizes) + i are the two contents halves[i]
    while len(heap) > 1:
        _, _, a, in_a = heapq.heappop(heap)
        _, _, b, in_b = heapq.heappop(heap)
        met = max(0, len(a) + len(b) - windows)
        keep_a, keep_b = len(a) - met, len(b) - met
        joined = np.arange(len(halves), len(halves) + met) + len(sizes)
        halves += zip(in_a[keep_a:].tolist(), in_b[keep_b:][::-1].tolist(), strict=True)
        totals = np.concatenate([a[:keep_a], b[:keep_b], a[keep_a:] + b[keep_b:][::-1]])
        held = np.concatenate([in_a[:keep_a], in_b[:keep_b], joined])
        by_size = np.argsort(-totals, kind="stable")
        totals, held = totals[by_size], held[by_size]
        least = totals[-1] if len(totals) == windows else 0
        heapq.heappush(heap, (-(totals[0] - least), next(order), totals, held))
    result = []
    for top in heap[0][3].tolist():
        items, open_ = [], [top]
        while open_:
            x = open_.pop()
            if x < len(sizes):
                items.append(x)
            else:
                open_ += halves[x - len(sizes)]
        result.append(items)
    return result + [[] for _ in range(windows - len(result))]


def pack_lengths(lengths: np.ndarray, capacity: int) -> list[list[tuple[int, int, int]]]:
    """Pack documents of so many tokens into windows of at most ``capacity`` tokens.

    Returns for each window its pieces ``(document, start, length)``.  A document fills as
    many windows of its own as it can, and what is left is dealt out by differencing.  If
    the fullest window exceeds the capacity by much, there is one window more; what little
    still hangs over is cut off and moved to windows that have room.
    """
    full = [
        [(doc, part * capacity, capacity)] for doc, n in enumerate(lengths.tolist()) for part in range(n // capacity)
    ]
    rest = [(doc, n - n % capacity, n % capacity) for doc, n in enumerate(lengths.tolist()) if n % capacity]
    if not rest:
        return full
    sizes = [n for _, _, n in rest]
    windows = -(-sum(sizes) // capacity)
    while True:
        dealt = [[rest[i] for i in items] for items in difference_windows(sizes, windows)]
        if max(sum(n for _, _, n in w) for w in dealt) <= capacity * (1 + OVERHANG_SHARE):
            break
        windows += 1
    return full + [w for w in _level(dealt, capacity) if w]


def _level(windows: list[list[tuple[int, int, int]]], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Cut off what exceeds the capacity and put it where there is room."""
    room = [capacity - sum(n for _, _, n in w) for w in windows]
    loose = []
    for w, left in zip(windows, room, strict=True):
        while left < 0:
            doc, start, n = w.pop()
            cut = min(n, -left)
            if n > cut:
                w.append((doc, start, n - cut))
            loose.append((doc, start + n - cut, cut))
            left += cut
    for i in sorted(range(len(windows)), key=lambda i: -room[i]):
        while loose and room[i] > 0:
            doc, start, n = loose.pop()
            put = min(n, room[i])
            windows[i].append((doc, start, put))
            room[i] -= put
            if n > put:
                loose.append((doc, start + put, n - put))
    return windows


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Pack all texts of ``docs (doc_id, text)`` into token sequences of at most ``capacity``.

    ``tokenizer`` is the path of a ``tokenizers`` file; ``end_id`` follows every document.
    Returns one row for each piece of a document: ``start`` (its document's tokens before
    it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in that sequence), and with
    ``with_ids`` the ``ids`` themselves.  A NULL or empty text is one end id.  Repeated rows
    are packed each; columns of other names are left out; an empty table has no sequences.

    Documents are packed with others of their partition, some thousand at a time, so
    nothing is shuffled.  Each such group leaves less than one sequence unfilled.
    """

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence = encoder(tokenizer).encode, TaskContext.get().partitionId() << 36
        for part in text_chunks(batches):
            ids, starts = encode(part["text"], end_id)
            lengths = np.diff(starts)
            rows = []
            for window in pack_lengths(lengths, capacity):
                offset = 0
                for doc, start, n in window:
                    rows.append((doc, start, n, sequence, offset))
                    offset += n
                sequence += 1
            doc, start, n, sequences, offset = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            first = starts[doc] + start
            own = [ids[a : a + k] for a, k in zip(first.tolist(), n.tolist(), strict=True)]
            sums = np.fromiter((crc32(x) for x in own), dtype=np.int64, count=len(own))
            columns = [part["doc_id"].take(pa.array(doc)), *map(pa.array, (start, n, sums, lengths[doc], sequences, offset))]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if with_ids:
                bounds = pa.array(np.concatenate([[0], np.cumsum(n)]).astype(np.int32))
                flat = np.concatenate([*own, np.zeros(0, dtype=np.uint32)]).astype(np.int32)
                columns, names = [*columns, pa.ListArray.from_arrays(bounds, pa.array(flat))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(work, PIECE_SCHEMA + (", ids array<int>" if with_ids else ""))
