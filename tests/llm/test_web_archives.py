import gzip
import io
import os
import random
from hashlib import sha256

import pyarrow as pa

from transit_spark.llm import web_archives as wa

LONG = "<p>ä page that other pages repeat</p>\n" * 4
PAGES = [
    (5, "http://a.example/5", LONG),
    (3, "http://a.example/3", LONG),
    (9, None, LONG),
    (3, "http://a.example/3-again", LONG),
    (None, "http://a.example/no-id", LONG),
    (1, "http://a.example/1", "short"),
    (2, "http://a.example/2", "short"),
    (4, "http://a.example/4", None),
    (6, "http://a.example/6\r\nWARC-Type: metadata", ""),
    (7, "http://a.example/7", "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n" * 3),
    (8, "http://a.example/8", "Ж" * 400_000),
    (10, "x" * 3000, "b" * 100),
    (11, "http://a.example/11", "b" * 100),
]


def sequence(**changed):
    """A made-up archive of ten pages, as one list of gzip members."""
    records = [wa.page_record(i, f"http://a/{i}", b"%d " % i * 90, sha256(b"%d " % i * 90).hexdigest(), None, "2026-01-01T00:00:00Z") for i in range(10)]
    return [gzip.compress(r) for r in records] if changed.get("packed", True) else records


def read(data):
    found = list(wa.stretches(pa.PythonFile(io.BytesIO(data), mode="r")))
    # Records and gaps lie next to one another and cover the whole file.
    at = 0
    for offset, length, _, _ in found:
        assert offset == at and length > 0
        at += length
    assert at == len(data)
    return [r.record_id.rpartition(":")[2] if damage is None else damage for _, _, damage, r in found]


def test_pages_come_back_with_each_payload_stored_once(spark, scratch):
    # The last column bears a name that the operator uses itself.
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string").repartition(3)
    files = wa.write_archives(pages, scratch)
    assert sum(f.n_records for f in files.collect()) == len(PAGES)
    rows = wa.read_archives(files, with_payload=True).withColumn("page_id", wa.page_number("record_id")).collect()
    assert all(r.damage is None for r in rows)
    firsts = {LONG: 3, "b" * 100: 10}
    got, wanted = [], []
    for r in rows:
        got.append((r.page_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, r.payload and bytes(r.payload)))
    for page_id, _, html in PAGES:
        body, first = (html or "").encode(), firsts.get(html)
        revisit = first is not None and first != page_id
        named = f"urn:page:{first}" if revisit else None
        wanted.append((page_id, "revisit" if revisit else "response", named, f"sha256:{sha256(body).hexdigest()}", len(body), None if revisit else body))
    assert sorted(got, key=str) == sorted(wanted, key=str)
    urls = {r.page_id: r.target_uri for r in rows}
    assert urls[9] is None and urls[6] == "http://a.example/6%0D%0AWARC-Type:%20metadata"
    listed = wa.listed_archives(spark, scratch)
    assert wa.read_archives(listed).count() == len(PAGES)


def test_no_pages(spark, scratch):
    files = wa.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch)
    assert files.count() == 0 and wa.read_archives(files).count() == 0


def test_sound_archives_have_no_gaps():
    everything = [str(i) for i in range(10)]
    assert read(b"".join(sequence())) == everything
    assert read(b"".join(sequence(packed=False))) == everything
    assert read(b"") == []


def test_reading_goes_on_behind_damage():
    """The damage is made up: changed, missing and foreign bytes between sound records."""
    rng = random.Random(1)
    for packed in (True, False):
        parts = sequence(packed=packed)
        torn = parts[3][: len(parts[3]) // 2]
        assert read(b"".join([*parts[:3], torn, *parts[4:]]))[:3] == ["0", "1", "2"]
        assert read(b"".join([*parts[:3], torn, *parts[4:]]))[-6:] == ["4", "5", "6", "7", "8", "9"]
        assert len(read(b"".join([*parts[:3], torn, *parts[4:]]))) == 10
        noise = rng.randbytes(5000) + b"\x1f\x8b\x08 WARC/1.1\r\nContent-Length: 99999999\r\n\r\n" + bytes(3000)
        found = read(b"".join([noise, *parts[:5], noise, *parts[5:], torn]))
        assert [x for x in found if x.isdigit()] == [str(i) for i in range(10)] and len(found) == 13
        for _ in range(60):
            hurt = rng.randrange(10)
            body = bytearray(parts[hurt])
            # Behind the headers, where every byte is covered by a digest or checksum.
            body[rng.randrange(len(body) - 200, len(body) - 5)] ^= rng.randint(1, 255)
            found = read(b"".join([*parts[:hurt], bytes(body), *parts[hurt + 1 :]]))
            assert [x for x in found if x.isdigit()] == [str(i) for i in range(10) if i != hurt] and len(found) == 10


def test_gaps_longer_than_a_block_are_crossed():
    parts = sequence()
    # A start that lies across two blocks of the search.
    found = read(parts[0] + bytes(wa.BLOCK_BYTES + 1 - 5) + parts[1])
    assert found == ["0", "neither a member nor a version line", "1"]


def test_damaged_files_are_reported(spark, scratch):
    """One archive is cut off in its last record, as after a crash; made up for the test."""
    parts = sequence()
    for name, data in {"a.warc.gz": b"".join(parts)[:-20], "b.warc.gz": b""}.items():
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(data)
    rows = wa.read_archives(wa.listed_archives(spark, scratch)).collect()
    gap = [r for r in rows if r.damage]
    assert len(rows) == 10 and len(gap) == 1
    assert gap[0].damage == "a member that is cut off" and gap[0].length == len(parts[9]) - 20


def test_other_writers_digests_are_understood():
    block = b"hello"
    for digest in ("sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N", "sha1:aaf4c61ddcc5e8a2dabede0f3b482cd9aea9434d", "blake3:unknown"):
        record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Block-Digest: %s\r\nX-Long: one\r\n two\r\nContent-Length: 5\r\n\r\n%s\r\n\r\n"
        assert wa.parsed(record % (digest.encode(), block)).payload == block
