"""Landed GTFS feed archives: listing, parsing, profiling and cleaned CSV copies.

The ``feed_archives`` table holds one row per landed file (path, content, ...).
ZIP and CSV files are decoded and written in Python, inside ``mapInPandas`` tasks
spread over archives; whatever concerns several archives or tables is a DataFrame
operation.
"""

from __future__ import annotations

import csv
import hashlib
import io
import re
import uuid
from collections import deque
from itertools import batched

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_spark.operators.lineage import checkpointed
from transit_spark.sources.feed_csv import (
    BAD_MEMBER,
    UNREADABLE,
    BAD_ARCHIVE,
    cell_value,
    iso_date,
    is_text_member,
    member_rows,
    open_archive,
)
from transit_spark.sources.tables import TABLE_COLUMNS

MEMBER_SCHEMA = "archive string, member string, bytes bigint, status string"
CELL_SCHEMA = "archive string, member string, line bigint, col_idx int, column_name string, value string"
PROFILE_SCHEMA = (
    "archive string, member string, column_name string, missing bigint, data_rows bigint, file_name string, status string"
)
LINE_SCHEMA = "archive string, table string, line bigint, fields array<string>, status string"
SUMMARY_SCHEMA = (
    "archive string, status string, members int, txt_members int, empty_members int, "
    "stops_rows bigint, trips_rows bigint, stop_times_rows bigint"
)

# Cells per yielded chunk in the parsing tasks.
CHUNK_CELLS = 200_000
# Lines per yielded chunk when whole tables are read.
CHUNK_LINES = 20_000


def _spread(archives: DataFrame) -> DataFrame:
    """One archive per task where possible: ZIPs are not splittable."""
    n = archives.sparkSession.sparkContext.defaultParallelism
    return archives.select("path", "content").repartition(max(1, n * 4), "path")


def _list_members(batches):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            z = open_archive(content)
            if z is None:
                out.append((path, None, None, BAD_ARCHIVE))
                continue
            for info in z.infolist():
                if is_text_member(info.filename):
                    out.append((path, info.filename, info.file_size, "empty" if info.file_size == 0 else "ok"))
        yield pd.DataFrame(out, columns=["archive", "member", "bytes", "status"])


def feed_members(archives: DataFrame) -> DataFrame:
    """Text members of every readable archive; one ``bad_archive`` row for unreadable ones."""
    return _spread(archives).mapInPandas(_list_members, MEMBER_SCHEMA)


def _cells(batches):
    cols = ["archive", "member", "line", "col_idx", "column_name", "value"]
    for pdf in batches:
        buf = []
        for path, content in zip(pdf["path"], pdf["content"]):
            z = open_archive(content)
            if z is None:
                continue
            for info in z.infolist():
                if not is_text_member(info.filename) or info.file_size == 0:
                    continue
                try:
                    header, rows = member_rows(z, info)
                except UNREADABLE:
                    continue  # clean_members reports it
                if not header:
                    continue
                for line, fields in enumerate(rows, start=1):
                    for i, name in enumerate(header):
                        buf.append((path, info.filename, line, i, name, cell_value(fields[i] if i < len(fields) else None)))
                    if len(buf) >= CHUNK_CELLS:
                        yield pd.DataFrame(buf, columns=cols)
                        buf = []
        if buf:
            yield pd.DataFrame(buf, columns=cols)


def member_cells(archives: DataFrame) -> DataFrame:
    """Every cell of every non-empty text member, with its column position."""
    return _spread(archives).mapInPandas(_cells, CELL_SCHEMA)


def read_feed_member(archives: DataFrame) -> DataFrame:
    """(archive, member, line, column_name, value): cells as text, missing tokens as NULL."""
    return member_cells(archives).select("archive", "member", "line", "column_name", "value")


def _is_safe(member: str) -> bool:
    """Members that may become output paths: relative and without ``..`` anywhere."""
    return not member.startswith(("/", "\\")) and ".." not in member


def _archive_folder(archive: str) -> str:
    """A folder name per archive: its base name plus a short hash of the full path."""
    base = re.sub(r"[^A-Za-z0-9._-]", "_", archive.rsplit("/", 1)[-1])
    return f"{base}-{hashlib.sha256(archive.encode()).hexdigest()[:12]}"


def _write_csv(target: str, name: str, rows) -> None:
    """Write rows to ``target/name``.  The file appears whole, so a repeated task only replaces it."""
    files, folder = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", target))
    place = f"{folder}/{name}"
    part = f"{place}.{uuid.uuid4().hex}"
    files.create_dir(place.rsplit("/", 1)[0], recursive=True)
    with io.TextIOWrapper(files.open_output_stream(part), encoding="utf-8", newline="") as out:
        csv.writer(out, lineterminator="\r\n").writerows(rows)
    files.move(part, place)


def _clean_archive(path: str, content: bytes, target: str | None):
    """Profile rows of one archive; with a target, its cleaned members are written on the way."""
    z = open_archive(content)
    if z is None:
        yield path, None, None, None, None, None, BAD_ARCHIVE
        return
    for info in z.infolist():
        member = info.filename
        if not is_text_member(member) or info.file_size == 0:
            continue
        try:
            header, lines = member_rows(z, info)
        except UNREADABLE:
            yield path, member, None, None, None, None, BAD_MEMBER
            continue
        if not header:
            continue
        missing, count = [0] * len(header), 0
        dates = [i for i, name in enumerate(header) if "date" in name.lower()]

        def cleaned():
            nonlocal count
            yield header
            for fields in lines:
                row = [cell_value(fields[i]) if i < len(fields) else None for i in range(len(header))]
                count += 1
                for i, value in enumerate(row):
                    missing[i] += value is None
                for i in dates:
                    row[i] = iso_date(row[i])
                yield row

        file_name = f"{member.removesuffix('.txt')}_cleaned.csv" if target and _is_safe(member) else None
        try:
            if file_name:
                _write_csv(target, f"{_archive_folder(path)}/{file_name}", cleaned())
            else:
                deque(cleaned(), maxlen=0)
        except csv.Error:
            yield path, member, None, None, None, None, BAD_MEMBER
            continue
        for name, nulls in zip(header, missing):
            yield path, member, name, nulls, count, file_name, "ok"


def clean_members(archives: DataFrame, target: str | None = None) -> DataFrame:
    """Profile every column of every text member and write the members as cleaned CSV.

    Each archive is decoded once, by the task that also writes its files, as
    ``<target>/<archive folder>/<member without .txt>_cleaned.csv``.  The target must be a
    place that pyarrow can write to.  Unreadable archives and members have one row each.
    """
    columns = [field.split()[0] for field in PROFILE_SCHEMA.split(", ")]

    def clean(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                yield pd.DataFrame(list(_clean_archive(path, content, target)), columns=columns)

    return checkpointed(_spread(archives).mapInPandas(clean, PROFILE_SCHEMA))


def missing_report(members: DataFrame) -> DataFrame:
    """Percent missing per (archive, member, column) of :func:`clean_members`, before dates are rewritten."""
    percent = F.when(F.col("data_rows") > 0, F.col("missing") * F.lit(100.0) / F.col("data_rows"))
    return members.withColumn("missing_pct", percent).select(
        "archive", "member", "column_name", "missing_pct",
        F.when(F.col("status") == "ok", F.coalesce(F.col("missing_pct") > 10, F.lit(False))).alias("flagged"),
        "status",
    )


def written_files(members: DataFrame) -> DataFrame:
    """One row per file that :func:`clean_members` wrote."""
    return members.where(F.col("file_name").isNotNull()).groupBy("archive", "member", "file_name").agg(
        F.max("data_rows").alias("rows"), F.count(F.lit(1)).cast("int").alias("columns")
    )


def _table_lines(batches):
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            for chunk in batched(_archive_lines(path, content), CHUNK_LINES):
                yield pd.DataFrame(list(chunk), columns=["archive", "table", "line", "fields", "status"])


def _archive_lines(path: str, content: bytes):
    z = open_archive(content)
    if z is None:
        yield path, None, None, None, BAD_ARCHIVE
        return
    for table, columns in TABLE_COLUMNS.items():
        if f"{table}.txt" not in z.NameToInfo:
            continue
        try:
            header, lines = member_rows(z, f"{table}.txt")
            places = [header.index(c) if c in header else None for c in columns] if header else []
            for line, fields in enumerate(lines, start=1):
                yield path, table, line, [cell_value(fields[i]) if i is not None and i < len(fields) else None for i in places], None
        except UNREADABLE:
            yield path, table, None, None, BAD_MEMBER


def table_lines(archives: DataFrame) -> DataFrame:
    """Every line of the members that hold timetable tables, its fields in the order of the stored columns.

    An unreadable archive or member has a row with a ``status`` and no line.
    """
    return _spread(archives).mapInPandas(_table_lines, LINE_SCHEMA)


def typed_table(lines: DataFrame, table: str) -> DataFrame:
    """The rows of one table with their archive; values that do not fit their column's type become NULL."""
    numbered = {"source_row": F.col("line")}
    return lines.where((F.col("table") == table) & F.col("status").isNull()).select("archive", *[
        numbered.get(name, F.get("fields", F.lit(i)).try_cast(kind)).alias(name)
        for i, (name, kind) in enumerate(TABLE_COLUMNS[table].items())
    ])


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of ZIP files as archive rows."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", True)
    return files.load(folder).withColumnRenamed("modificationTime", "modification_time")


def feed_archive_summary(archives: DataFrame) -> DataFrame:
    """One line per archive: readability, member counts, core table rows and mirror copies."""
    summary = _spread(archives).mapInPandas(_summaries, SUMMARY_SCHEMA)
    digest = archives.select(F.col("path").alias("archive"), F.sha2("content", 256).alias("_h"))
    least = digest.join(digest.groupBy("_h").agg(F.min("archive").alias("_least")), "_h")
    second = least.where(F.col("archive") != F.col("_least")).groupBy("_h").agg(F.min("archive").alias("_second"))
    copies = least.join(second, "_h", "left").select(
        "archive", F.when(F.col("archive") == F.col("_least"), F.col("_second")).otherwise(F.col("_least")).alias("copy_of")
    )
    return summary.join(copies, "archive", "left")


def _summaries(batches):
    cols = ["archive", "status", "members", "txt_members", "empty_members", "stops_rows", "trips_rows", "stop_times_rows"]
    core = {"stops.txt": "stops_rows", "trips.txt": "trips_rows", "stop_times.txt": "stop_times_rows"}
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            z = open_archive(content)
            if z is None:
                out.append((path, BAD_ARCHIVE, None, None, None, None, None, None))
                continue
            infos = z.infolist()
            txt = [i for i in infos if is_text_member(i.filename)]
            counts = {}
            for i in infos:
                if i.filename in core:
                    try:
                        header, rows = member_rows(z, i)
                        counts[core[i.filename]] = sum(1 for _ in rows) if header else 0
                    except UNREADABLE:
                        counts[core[i.filename]] = None
            out.append((
                path, "ok", len(infos), len(txt), sum(1 for i in txt if i.file_size == 0),
                counts.get("stops_rows"), counts.get("trips_rows"), counts.get("stop_times_rows"),
            ))
        df = pd.DataFrame(out, columns=cols)
        for c in cols[2:]:
            df[c] = df[c].astype("Int64")
        yield df
