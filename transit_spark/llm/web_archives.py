"""WARC web archives: written without repeated payloads, and read even where they are damaged.

Writing: each page is one record in a gzip member of its own.  Of pages with equal payloads
only the first keeps it; the others are ``revisit`` records, which name that record and carry
the HTTP headers alone.

Reading: a record counts only if its member's checksum, its version line, its length and its
digests are right.  Where one is not, the reader looks for the next sound member or version
line and goes on from there.  The bytes between are reported as a gap, so that the stretches
of a file, records and gaps, always add up to the whole file.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from hashlib import new as new_hash
from hashlib import sha256
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_spark.llm.files import opened
from transit_spark.operators.lineage import checkpointed

#: Smaller payloads are always stored; a revisit record would save nothing.
LEAST_SHARED_BYTES = 100
#: An archive is closed, and the next begun, once it has this size.
ARCHIVE_BYTES = 1 << 30
#: So many of the most repeated payloads are joined by broadcast, the others by shuffle.
HOT_PAYLOADS = 1000
#: Bytes of an archive that the reader holds, and bytes that it unpacks at once.
BLOCK_BYTES, STEP_BYTES = 8 << 20, 32 << 10
#: A record's headers must end within so many bytes.
HEADER_BYTES = 64 << 10

VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
PAGE_URN = "urn:page:"

RECORDS_DDL = (
    "path string, offset long, length long, damage string, record_type string, record_id string, "
    "refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"
)
RECORDS = pa.schema(
    [(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in RECORDS_DDL.split(", "))]
)


class Damage(ValueError):
    """Bytes of an archive that are not a sound record."""


class Record(NamedTuple):
    record_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    payload: bytes | None = None


# Writing


def with_first_copies(pages: DataFrame) -> DataFrame:
    """Add to ``pages (page_id, url, html)`` the payload's ``digest`` and ``first_id``.

    ``first_id`` is the least page id among the pages with the same payload, or NULL if no
    other page has it or it is smaller than ``LEAST_SHARED_BYTES``.  One payload may belong to
    any share of all pages, so the most repeated ones are joined by broadcast, and rows that
    need no partner are spread evenly.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    shared = rows.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy("digest")
    copies = checkpointed(shared.agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    hot = copies.orderBy(F.desc("n"), "digest").limit(HOT_PAYLOADS).select("digest", F.col("first_id").alias("hot_id"))
    rows = rows.join(F.broadcast(hot), "digest", "left")
    alone = F.col("hot_id").isNotNull() | (F.octet_length("html") < LEAST_SHARED_BYTES)
    rows = rows.withColumn("key", F.when(alone, F.concat_ws(" ", "digest", "page_id", "url")).otherwise(F.col("digest")))
    rows = rows.join(copies.select(F.col("digest").alias("key"), "first_id"), "key", "left")
    return rows.select("page_id", "url", "html", "digest", F.coalesce("hot_id", "first_id").alias("first_id"))


def page_record(page_id: int | None, url: str | None, html: bytes, digest: str, first_id: int | None, date: str) -> bytes:
    """One record; a page whose payload another one keeps is a revisit of that one."""
    revisit = first_id is not None and page_id != first_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if revisit else http + html
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE_URN}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        # A control character would end the header line.
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url),
        "WARC-Refers-To": f"<{PAGE_URN}{first_id}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages (page_id, url, html)`` as ``.warc.gz`` files in ``folder``.

    All executors must reach the folder.  A NULL ``html`` is an empty payload.  Rows that
    repeat a ``page_id`` have a record each; if their payload is shared and their id the least,
    all of them keep it.  A page without an id never lends its payload to pages that have one.
    Returns the list of files, ``path`` and ``n_records``; no pages give no files.  A task
    that runs twice writes files of other names, and the list holds only those that count.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, out, done = TaskContext.get().partitionId(), None, []
        for batch in batches:
            for row in zip(*(c for c in batch.columns), strict=True):
                page_id, url, html, digest, first_id = (v.as_py() for v in row)
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    path = f"{folder}/{shard:06d}-{len(done):04d}-{uuid4().hex}.warc.gz"
                    files, name = opened(path)
                    files.create_dir(name.rpartition("/")[0], recursive=True)
                    out = files.open_output_stream(name, compression=None)
                    done.append([path, 0])
                member = zlib.compressobj(wbits=31)
                out.write(member.compress(page_record(page_id, url, html, digest, first_id, date)) + member.flush())
                done[-1][1] += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [p for p, _ in done], "n_records": [n for _, n in done]})

    rows = with_first_copies(pages).withColumn("html", F.col("html").cast("binary"))
    return checkpointed(rows.mapInArrow(work, "path string, n_records long"))


# Reading


class _Bytes:
    """A file's bytes at any place, read in blocks."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size, self.start, self.block = file, file.size(), 0, b""

    def at(self, offset: int, count: int) -> bytes:
        """Up to ``count`` bytes from ``offset`` on; fewer only at the end of the file."""
        count = max(0, min(count, self.size - offset))
        if offset < self.start or offset + count > self.start + len(self.block):
            self.start, self.block = offset, self.file.read_at(min(max(count, BLOCK_BYTES), self.size - offset), offset)
        return self.block[offset - self.start : offset - self.start + count]


def _headers(head: bytes, strict: bool = False) -> dict[str, str]:
    """Header lines by lower-case name; a line that begins with white space continues the one before.

    A record has each header but one at most once.  Where ``strict``, anything else is damage: the
    headers of a torn record may run into those of the next.
    """
    lines = re.sub(rb"\r\n[ \t]+", b" ", head).decode("utf-8", "replace").split("\r\n")[1:]
    fields = {}
    for name, colon, value in (line.partition(":") for line in lines):
        name = name.strip().lower()
        if strict and (not colon or (name in fields and name != "warc-concurrent-to")):
            raise Damage("headers that are torn")
        fields[name] = value.strip()
    return fields


def _fits(named: str | None, data: bytes) -> bool:
    """Whether a digest such as ``sha1:...`` fits, in hexadecimal or base-32 digits; unknown kinds do."""
    kind, _, value = (named or "").partition(":")
    if kind.lower() not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = new_hash(kind.lower(), data).digest()
    return value.lower() == digest.hex() or value.upper().rstrip("=") == b32encode(digest).decode().rstrip("=")


def _size(value: str | None) -> int:
    if value is None or not value.isascii() or not value.isdigit():
        raise Damage("a record without a length")
    return int(value)


def parsed(content: bytes) -> Record:
    """The record that ``content`` is from its version line to the two line ends behind its block."""
    head, _, rest = content.partition(b"\r\n\r\n")
    if not VERSION_LINE.match(content):
        raise Damage("no version line")
    fields = _headers(head, strict=True)
    size = _size(fields.get("content-length"))
    block = rest[:size]
    if rest[size:] != b"\r\n\r\n":
        raise Damage("a record of another length than it says")
    if not _fits(fields.get("warc-block-digest"), block):
        raise Damage("a block that does not fit its digest")
    kind, payload, payload_bytes, http = fields.get("warc-type"), block, len(block), {}
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        payload_bytes, http = len(payload), _headers(head)
        if kind == "revisit":
            length = http.get("content-length")
            payload, payload_bytes = None, None if length is None else _size(length)
    named = fields.get("warc-payload-digest")
    # Crawlers differ in whether they digest a payload with its transfer encoding.
    if payload is not None and "transfer-encoding" not in http and not _fits(named, payload):
        raise Damage("a payload that does not fit its digest")
    ids = (fields.get(n, "").strip("<>") or None for n in ("warc-record-id", "warc-refers-to"))
    return Record(kind, *ids, fields.get("warc-target-uri"), named, payload_bytes, payload)


def _record_at(data: _Bytes, offset: int) -> tuple[Record, int]:
    """The sound record at ``offset`` and its length in the file."""
    start = data.at(offset, STEP_BYTES)
    if start[:2] == b"\x1f\x8b":
        member, parts, at = zlib.decompressobj(wbits=31), [], offset
        while not member.eof:
            packed = data.at(at, STEP_BYTES)
            if not packed:
                raise Damage("a member that is cut off")
            try:
                parts.append(member.decompress(packed))
            except zlib.error:
                raise Damage("a member that does not unpack") from None
            if len(parts) == 1 and not parts[0].startswith(b"WARC/"[: len(parts[0])]):
                raise Damage("a member without a record")
            at += len(packed)
        return parsed(b"".join(parts)), at - len(member.unused_data) - offset
    if not VERSION_LINE.match(start):
        raise Damage("neither a member nor a version line")
    head, ended, _ = data.at(offset, HEADER_BYTES).partition(b"\r\n\r\n")
    length = len(head) + 4 + _size(_headers(head, strict=True).get("content-length")) + 4
    if not ended or offset + length > data.size:
        raise Damage("a record that is cut off")
    return parsed(data.at(offset, length)), length


def _next_sound(data: _Bytes, offset: int) -> int:
    """Where the next sound record begins, or the file ends."""
    while offset < data.size:
        window = data.at(offset, BLOCK_BYTES)
        for found in RECORD_START.finditer(window):
            try:
                _record_at(data, offset + found.start())
                return offset + found.start()
            except Damage:
                continue
        # A start may lie across two windows.
        offset += max(len(window) - 9, 1)
    return data.size


def stretches(file: pa.NativeFile) -> Iterator[tuple[int, int, str | None, Record]]:
    """A file's records and gaps in their order: offset, length, what is damaged, and the record."""
    data, at = _Bytes(file), 0
    while at < data.size:
        try:
            record, length = _record_at(data, at)
            yield at, length, None, record
        except Damage as damage:
            length = _next_sound(data, at + 1) - at
            yield at, length, str(damage), Record()
        at += length


def read_archives(files: DataFrame, with_payload: bool = False) -> DataFrame:
    """Read the archives that ``files (path)`` lists, gzip members and plain records alike.

    Returns one row for each record and for each gap between sound records, with its ``path``,
    ``offset`` and ``length``.  ``damage`` says what was wrong where a gap begins and is NULL for
    records; all other columns are NULL for gaps.  ``payload_bytes`` is the length of the full
    payload, also where a revisit record does not hold it (NULL if it doesn't say).  An empty
    file has no rows.  A task holds one record at a time besides a block of the file.
    """

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, name = opened(path)
                with store.open_input_file(name) as file:
                    rows, held = [], 0
                    for offset, length, damage, record in stretches(file):
                        record = record if with_payload else record._replace(payload=None)
                        rows.append((path, offset, length, damage, *record))
                        held += 500 + len(record.payload or b"")
                        if held >= BLOCK_BYTES:
                            yield _rows(rows)
                            rows, held = [], 0
                    if rows:
                        yield _rows(rows)

    count = max(1, files.count())
    return files.select("path").repartition(count).mapInArrow(work, RECORDS_DDL)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RECORDS, strict=True)], schema=RECORDS)


def page_number(urn: str) -> Column:
    """The page id in a record's name; NULL where it has none."""
    return F.regexp_extract(urn, f"^{PAGE_URN}(-?[0-9]+)$", 1).try_cast("long")


def listed_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The archives in a folder, as ``read_archives`` takes them."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.warc*")
    return found.load(folder).select("path")
