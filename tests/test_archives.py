import io
import os
import tracemalloc
import zipfile

from pyspark.sql import functions as F
from transit_spark.sources import archives as ar
from transit_spark.sources.feed_csv import member_rows, parse_rows


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def _archives(spark):
    # Made-up feed members for the test: BOM, CRLF, quoted commas and quotes, missing tokens.
    good = _zip({
        "stops.txt": "\ufeffstop_id,stop_name,start_date\r\n007,\"Main, \"\"North\"\"\",20260105\r\nA,NA,20260230\r\nB, ,\r\n",
        "trips.txt": "trip_id,route_id\nT1,R1\n",
        "shapes.TXT": "x\n1\n",
        "README.md": "hello",
        "extra/notes.txt": "a,b\n1,\"multi\nline\"\n",
        "fare_rules.txt": "",
        "feed_info.txt": "feed_publisher_name,feed_start_date\n",
    })
    rows = [("p/good.zip", good), ("p/copy.zip", good), ("p/bad.zip", b"<html>error</html>"), ("p/empty.zip", b""),
            ("p/cut.zip", good[: len(good) // 2])]
    return spark.createDataFrame(rows, "path string, content binary")


def test_parse_rows_rules():
    header, rows = parse_rows(b"\xef\xbb\xbfa,b\r\n1,\"x,\"\"y\"\"\"\r\n2,\r\n")
    assert header == ["a", "b"]
    assert list(rows) == [["1", 'x,"y"'], ["2", ""]]


def test_only_line_feeds_end_a_line():
    header, rows = parse_rows(b'a,b\r\n1\r2,"x\r\ny\rz"\n3,\r\r\n\r4,5\r')
    assert header == ["a", "b"]
    assert list(rows) == [["1\r2", "x\r\ny\rz"], ["3", "\r"], ["\r4", "5\r"]]


def test_large_members_are_parsed_while_they_are_unpacked():
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z, z.open("stop_times.txt", "w") as member:
        for _ in range(60):
            member.write(b"T1,08:00:00,08:00:00,S1,1\n" * 40_000)
    z = zipfile.ZipFile(buf)
    tracemalloc.start()
    _, rows = member_rows(z, "stop_times.txt")
    assert sum(len(r) for r in rows) == 5 * (60 * 40_000 - 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert z.getinfo("stop_times.txt").file_size > 60_000_000 and peak < 4_000_000


def test_members_and_cells(spark):
    a = _archives(spark)
    m = sorted((r.archive, r.member, r.status) for r in ar.feed_members(a).collect())
    assert ("p/bad.zip", None, "bad_archive") in m and ("p/empty.zip", None, "bad_archive") in m
    assert ("p/cut.zip", None, "bad_archive") in m
    good = [x[1:] for x in m if x[0] == "p/good.zip"]
    assert good == [("extra/notes.txt", "ok"), ("fare_rules.txt", "empty"), ("feed_info.txt", "ok"), ("stops.txt", "ok"), ("trips.txt", "ok")]
    cells = {(r.member, r.line, r.column_name): r.value for r in ar.read_feed_member(a).where(F.col("archive") == "p/good.zip").collect()}
    assert cells[("stops.txt", 1, "stop_id")] == "007"
    assert cells[("stops.txt", 1, "stop_name")] == 'Main, "North"'
    assert cells[("stops.txt", 2, "stop_name")] is None
    assert cells[("stops.txt", 3, "stop_name")] == " "
    assert cells[("stops.txt", 3, "start_date")] is None
    assert cells[("extra/notes.txt", 1, "b")] == "multi\nline"


def test_missing_report_and_export_round_trip(spark, scratch):
    a = _archives(spark)
    members = ar.clean_members(a, scratch)
    rep = {(r.archive, r.member, r.column_name): (r.missing_pct, r.flagged, r.status) for r in ar.missing_report(members).collect()}
    assert rep[("p/good.zip", "stops.txt", "stop_name")][0] == 100.0 / 3
    assert rep[("p/good.zip", "feed_info.txt", "feed_start_date")] == (None, False, "ok")
    assert rep[("p/bad.zip", None, None)] == (None, None, "bad_archive")
    out = ar.written_files(members)
    files = {(r.archive, r.member): (r.file_name, r.rows, r.columns) for r in out.collect()}
    name, rows, cols = files[("p/good.zip", "stops.txt")]
    assert name == "stops_cleaned.csv" and rows == 3 and cols == 3
    (folder,) = [x for x in os.listdir(scratch) if x.startswith("good.zip-")]
    with open(os.path.join(scratch, folder, name), "rb") as f:
        header, back = parse_rows(f.read())
    assert header == ["stop_id", "stop_name", "start_date"]
    assert [[None if v == "" else v for v in r] for r in back] == [["007", 'Main, "North"', "2026-01-05"], ["A", None, None], ["B", " ", None]]


def test_written_members_read_back_cell_for_cell(spark, scratch):
    # Made-up members: one column with gaps, line ends inside fields, and names that point outside.
    members = {"one.txt": 'note\nx\n\nNA\n"a\rb"\n" "\n', "sub/two.txt": 'a,b\n"1\n2",","\n,\n3\n', "../out.txt": "a\n1\n", "x..y.txt": "a\n1\n"}
    a = spark.createDataFrame([("z/m.zip", _zip(members))], "path string, content binary")
    files = {r.member: r for r in ar.written_files(ar.clean_members(a, scratch)).collect()}
    assert {m: (r.file_name, r.rows, r.columns) for m, r in files.items()} == {
        "one.txt": ("one_cleaned.csv", 5, 1), "sub/two.txt": ("sub/two_cleaned.csv", 3, 2)}
    (folder,) = os.listdir(scratch)
    back = {m: open(os.path.join(scratch, folder, r.file_name), "rb").read() for m, r in files.items()}
    again = spark.createDataFrame([("z/m.zip", _zip(back))], "path string, content binary")
    want = ar.read_feed_member(a).where(F.col("member").isin(*back)).collect()
    assert want and sorted(want, key=str) == sorted(ar.read_feed_member(again).collect(), key=str)


def test_archive_summary_and_copies(spark):
    got = {r.archive: r for r in ar.feed_archive_summary(_archives(spark)).collect()}
    g = got["p/good.zip"]
    assert (g.status, g.members, g.txt_members, g.empty_members, g.stops_rows, g.trips_rows, g.stop_times_rows) == ("ok", 7, 5, 1, 3, 1, None)
    assert g.copy_of == "p/copy.zip" and got["p/copy.zip"].copy_of == "p/good.zip"
    assert got["p/bad.zip"].status == "bad_archive" and got["p/bad.zip"].copy_of is None


def test_unpacked_csv_reader(spark, scratch):
    from transit_spark.sources.tables import read_gtfs_csv

    # A made-up stops.txt with a byte-order mark, CRLF line ends, quoted commas and missing tokens.
    with open(f"{scratch}/stops.txt", "wb") as f:
        f.write("\ufeffstop_id,stop_name,stop_lat,location_type\r\n007,\"Main, \"\"North\"\"\",47.5,1\r\nA,NA,x,\r\n".encode())
    rows = read_gtfs_csv(spark, f"{scratch}/stops.txt").orderBy("stop_id").collect()
    assert [tuple(r) for r in rows] == [("007", 'Main, "North"', 47.5, 1), ("A", None, None, None)]
