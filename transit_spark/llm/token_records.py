"""Binary files of token ids, with an index for reads in any order.

A file is a row of records, one for each document: the payload's length (8 bytes), the
checksum of these bytes (4), the payload, and its checksum (4).  The payload is the
document's id (8 bytes), the width of a token id (4) and the token ids, 2 bytes each if the
tokenizer's vocabulary allows it and 4 if not.  Numbers are little-endian.  A
checksum is a CRC-32, turned by 15 bits and raised by a constant, so that the checksum of
data that hold checksums stays sound.  Beside each file lies its index: document id, offset
of the record and number of tokens, 8 bytes each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_spark.llm.files import opened
from transit_spark.llm.tokens import encoder
from transit_spark.llm.words import text_chunks

MASK = 0xA282EAD8
INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("n_tokens", "<u8")])
#: Record bytes read at once where records are read in their order.
READ_BYTES = 16 << 20


class DamagedRecord(ValueError):
    """A record whose length or content doesn't fit its checksum or the index."""


def masked_checksum(data: bytes | memoryview) -> int:
    crc = crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def framed(doc_id: int, ids: np.ndarray) -> bytes:
    """One record; ``ids`` are little-endian and unsigned, as wide as they are to be stored."""
    payload = int(doc_id).to_bytes(8, "little", signed=True) + ids.itemsize.to_bytes(4, "little") + ids.tobytes()
    length = len(payload).to_bytes(8, "little")
    return b"".join([length, masked_checksum(length).to_bytes(4, "little"), payload, masked_checksum(payload).to_bytes(4, "little")])


def unframed(record: memoryview) -> tuple[int, np.ndarray]:
    """The document id and token ids of one whole record."""
    size = int.from_bytes(record[:8], "little")
    if masked_checksum(record[:8]) != int.from_bytes(record[8:12], "little") or len(record) != size + 16:
        raise DamagedRecord("a record's length is damaged")
    payload = record[12 : 12 + size]
    if masked_checksum(payload) != int.from_bytes(record[12 + size :], "little"):
        raise DamagedRecord("a record's content is damaged")
    width = int.from_bytes(payload[8:12], "little")
    return int.from_bytes(payload[:8], "little", signed=True), np.frombuffer(payload[12:], dtype=f"<u{width}").astype("<u4")


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Write the token ids of ``docs (doc_id, text)`` to files in ``folder``, in the order of ``doc_id``.

    ``folder`` must be one that all executors reach.  ``end_id`` follows every document; a
    NULL text has nothing else.  Rows that repeat a ``doc_id`` are written each, next to one
    another.  Returns the list of files, one row each: ``path``, ``n_docs``, ``n_tokens``
    and ``start``, the tokens in all files before it; an empty table gives no files.

    A task that runs twice writes files of other names; only those of the run that counted
    are in the list.
    """

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = encoder(tokenizer).encode, TaskContext.get().partitionId()
        width = "<u2" if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        path, index, at, out = f"{folder}/{shard:06d}-{uuid4().hex}.records", [], 0, None
        for part in text_chunks(batches):
            if not part.num_rows:
                continue
            if out is None:
                files, name = opened(path)
                files.create_dir(name.rpartition("/")[0], recursive=True)
                out = files.open_output_stream(name)
            ids, starts = encode(part["text"], end_id)
            ids = ids.astype(width)
            for doc_id, a, b in zip(part["doc_id"].to_pylist(), starts.tolist(), starts[1:].tolist(), strict=False):
                index.append((doc_id, at, b - a))
                at += out.write(framed(doc_id, ids[a:b]))
        if out is not None:
            out.close()
            table = np.array(index, dtype=INDEX)
            with files.open_output_stream(f"{name}.index") as side:
                side.write(table.tobytes())
            row = {"shard": [shard], "path": [path], "n_docs": [len(table)], "n_tokens": [int(table["n_tokens"].sum())]}
            yield pa.RecordBatch.from_pydict(row)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # One row for each file.
    written = ordered.mapInArrow(work, "shard long, path string, n_docs long, n_tokens long").collect()
    rows, start = [], 0
    for r in sorted(written, key=lambda r: r.shard):
        rows.append((r.path, r.n_docs, r.n_tokens, start))
        start += r.n_tokens
    return docs.sparkSession.createDataFrame(rows, "path string, n_docs long, n_tokens long, start long")


def _read_file(path: str, seed: int | None) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(place in the file, document id, token ids)`` of all records, or in an order drawn by ``seed``."""
    files, name = opened(path)
    with files.open_input_file(f"{name}.index") as side:
        index = np.frombuffer(side.read(), dtype=INDEX)
    offsets = index["offset"].astype(np.int64)
    with files.open_input_file(name) as data:
        sizes = np.diff(offsets, append=data.size())
        if seed is None:
            first = 0
            while first < len(index):
                last = max(first + 1, int(np.searchsorted(offsets + sizes, offsets[first] + READ_BYTES, side="right")))
                block = memoryview(data.read_at(int(offsets[last - 1] + sizes[last - 1] - offsets[first]), int(offsets[first])))
                for i in range(first, last):
                    at = int(offsets[i] - offsets[first])
                    yield i, *unframed(block[at : at + int(sizes[i])])
                first = last
        else:
            for i in np.random.default_rng(seed).permutation(len(index)).tolist():
                yield i, *unframed(memoryview(data.read_at(int(sizes[i]), int(offsets[i]))))


def read_records(spark: SparkSession, files: DataFrame, with_ids: bool = False, seed: int | None = None) -> DataFrame:
    """Read the ``files`` that ``write_records`` lists and check every record.

    Returns ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``,
    ``ids_crc32`` and, with ``with_ids``, the ``ids``.  With a ``seed`` the records of each
    file are read in random order by way of its index.  Damage raises ``DamagedRecord``.
    """

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                files, name = opened(path)
                with files.open_input_file(f"{name}.index") as side:
                    counts = np.frombuffer(side.read(), dtype=INDEX)["n_tokens"].astype(np.int64)
                begins = start + np.cumsum(counts) - counts
                rows, held = [], 0
                for i, doc_id, ids in _read_file(path, seed):
                    rows.append((doc_id, int(begins[i]), len(ids), crc32(ids), ids if with_ids else None))
                    held += len(ids) * 4 if with_ids else 64
                    if held >= READ_BYTES:
                        yield _record_rows(rows, with_ids)
                        rows, held = [], 0
                yield _record_rows(rows, with_ids)

    count = max(1, files.count())
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<long>" if with_ids else "")
    return files.select("path", "start").repartition(count).mapInArrow(work, schema)


def _record_rows(rows: list[tuple], with_ids: bool) -> pa.RecordBatch:
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    found = {n: pa.array([r[i] for r in rows], pa.int64()) for i, n in enumerate(names)}
    if with_ids:
        found["ids"] = pa.array([r[4] for r in rows], pa.list_(pa.int64()))
    return pa.RecordBatch.from_pydict(found)
