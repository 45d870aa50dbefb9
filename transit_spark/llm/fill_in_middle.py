"""Fill-in-the-middle training texts, put together from sorted pieces.

A text is cut between its lines into a prefix, a middle and a suffix, and these change
places, so that a model learns to fill a gap from what stands on both sides.  No task ever
holds a whole rearranged text: each text is emitted in small pieces that carry their place in
the output, Spark sorts the pieces by text and place, and whatever reads them does so one by one.

========  =============================================
form      output
========  =============================================
``psm``   ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
``spm``   ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
``plain`` the text itself
========  =============================================
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import md5, sha256
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The order of the marked parts in the original text.
ORIGINAL_ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
#: Longest piece.  Spark hands 10,000 rows at once to a task's Python process.
PIECE_BYTES = 16 << 10
#: Bytes of pieces or texts that a task gathers before it hands them on.
BATCH_BYTES = 4 << 20

#: ``row`` names a text; its facts are on the first piece alone.
PIECES = pa.schema(
    [
        ("row", pa.binary()),
        ("place", pa.int64()),
        ("piece", pa.binary()),
        ("doc_id", pa.int64()),
        ("n", pa.int64()),
        ("form", pa.string()),
        ("prefix_chars", pa.int64()),
        ("middle_chars", pa.int64()),
        ("output_sha256", pa.string()),
    ]
)
PIECES_DDL = (
    "row binary, place long, piece binary, doc_id long, n long, form string, "
    "prefix_chars long, middle_chars long, output_sha256 string"
)
FACTS_DDL = "doc_id long, n long, form string, prefix_chars long, middle_chars long"


class Facts(NamedTuple):
    """What is known of a text besides its pieces."""

    doc_id: int | None = None
    n: int | None = None
    form: str | None = None
    prefix_chars: int | None = None
    middle_chars: int | None = None
    output_sha256: str | None = None


class Choice(NamedTuple):
    """Shares, in percent, of texts that are rearranged and of these in ``spm`` form; and the seed."""

    rearranged: int = 100
    spm: int = 50
    seed: int = 7


def _characters(data: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(data, dtype=np.uint8) & 0xC0 != 0x80))


def _line_ends(data: bytes) -> np.ndarray:
    """Where each line ends; the last one may lack its line feed."""
    ends = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 10) + 1
    return ends if not data or data.endswith(b"\n") else np.append(ends, len(data))


def rearranged(doc_id: int | None, data: bytes, choice: Choice) -> tuple[Facts, list[tuple[bytes, int, int]]]:
    """The form of a text, and its parts in the order of the output: mark, begin and end in ``data``.

    Where the text is cut and which form it takes depends on its id and the seed alone.  An
    empty text, and one that holds a mark, stays plain.
    """
    ends = _line_ends(data)
    n = len(ends)
    drawn = sha256(f"{choice.seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    first, second, rate, order = (int.from_bytes(drawn[i : i + 4], "big") for i in range(0, 16, 4))
    if not data or any(m in data for m in ORIGINAL_ORDER) or rate % 100 >= choice.rearranged:
        return Facts(doc_id, n, "plain"), [(b"", 0, len(data))]
    low, high = sorted((first % (n + 1), second % (n + 1)))
    a, b = (int(ends[k - 1]) if k else 0 for k in (low, high))
    form = "spm" if order % 100 < choice.spm else "psm"
    outer = [(PREFIX, 0, a), (SUFFIX, b, len(data))]
    parts = [*(reversed(outer) if form == "spm" else outer), (MIDDLE, a, b)]
    return Facts(doc_id, n, form, _characters(data[:a]), _characters(data[a:b])), parts


def _chunks(data: bytes, ends: list[int], mark: bytes, begin: int, end: int) -> Iterator[bytes]:
    """One part in pieces of whole lines; a line that is too long for a piece is cut."""
    while True:
        stop = min(begin + PIECE_BYTES, end)
        if stop < end:
            last = bisect_right(ends, stop)
            stop = ends[last - 1] if last and ends[last - 1] > begin else stop
        yield mark + data[begin:stop]
        if stop == end:
            return
        mark, begin = b"", stop


def _in_batches(rows: Iterable[tuple], schema: pa.Schema, sized: int) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about ``BATCH_BYTES``; column ``sized`` holds most of the bytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row[sized] or b"")
        if size >= BATCH_BYTES:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def fill_in_middle(docs: DataFrame, choice: Choice = Choice()) -> DataFrame:
    """The rearranged texts of ``docs (doc_id, text)`` as pieces, sorted by text and place.

    All pieces of a text are in one partition.  A NULL text is empty and has one empty
    piece.  Rows that repeat a ``doc_id`` are texts of their own, equal ones too; rows
    without an id share their cuts.  Other columns are left out; no documents give no pieces.
    """

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, copies = TaskContext.get().partitionId(), Counter()

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                    doc_id, data = doc_id.as_py(), text.as_py() or b""
                    # A repeated task names its texts as before, in whatever order it meets them.
                    content = md5(b"%d:%s:" % (shard, str(doc_id).encode()) + data).digest()
                    row = content + copies[content].to_bytes(4, "big")
                    copies[content] += 1
                    facts, parts = rearranged(doc_id, data, choice)
                    ends = _line_ends(data).tolist() if len(data) > PIECE_BYTES else []
                    cut = chain.from_iterable(_chunks(data, ends, *part) for part in parts)
                    for place, piece in enumerate(cut):
                        yield row, place, piece, *(Facts() if place else facts)

        yield from _in_batches(pieces(), PIECES, 2)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(work, PIECES_DDL).repartition("row").sortWithinPartitions("row", "place")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, Iterator[tuple]]]:
    """The pieces of one text after the other, none held longer than it is read."""
    flat = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
    return groupby(flat, key=lambda r: r[0])


def whole_texts(pieces: DataFrame) -> DataFrame:
    """The rearranged texts, one row each: their facts and ``text``."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts() -> Iterator[tuple]:
            for _, parts in _rows(batches):
                first = next(parts)
                yield *first[3:8], b"".join(chain([first[2]], (p[2] for p in parts))).decode()

        yield from _in_batches(texts(), pa.schema([*list(PIECES)[3:8], pa.field("text", pa.string())]), 5)

    return pieces.mapInArrow(work, f"{FACTS_DDL}, text string")


def digests(pieces: DataFrame) -> DataFrame:
    """Check values of every rearranged text and of the text restored from it.

    The pieces are read in the order of the output, then sorted again, inside their
    partitions, in the order that the marks in the output imply.  Returns the facts of each
    text with ``output_sha256`` and ``restored_sha256``, in lower-case hexadecimal digits.
    """

    def outputs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def restorable() -> Iterator[tuple]:
            for row, parts in _rows(batches):
                digest, part, facts = sha256(), 0, None
                for _, place, piece, *told in parts:
                    digest.update(piece)
                    facts = facts or Facts(*told)
                    if facts.form != "plain" and piece[:3] in ORIGINAL_ORDER:
                        part, piece = ORIGINAL_ORDER[piece[:3]], piece[3:]
                    yield row, part << 48 | place, piece, *Facts()
                yield row, -1, b"", *facts._replace(output_sha256=digest.hexdigest())

        yield from _in_batches(restorable(), PIECES, 2)

    def originals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def checked() -> Iterator[tuple]:
            for _, parts in _rows(batches):
                facts, digest = next(parts)[3:], sha256()
                for part in parts:
                    digest.update(part[2])
                yield *facts, digest.hexdigest()

        yield from _in_batches(checked(), pa.schema([*list(PIECES)[3:], pa.field("restored_sha256", pa.string())]), 6)

    back = pieces.mapInArrow(outputs, PIECES_DDL).sortWithinPartitions("row", "place")
    return back.mapInArrow(originals, f"{FACTS_DDL}, output_sha256 string, restored_sha256 string")
