"""Parsing of GTFS text members (headed CSV) inside feed archives.

These helpers run inside Spark tasks (``mapInPandas``), one archive at a time:
a ZIP cannot be split, so an archive is the unit of parallelism.  Cells are
yielded in bounded chunks so a large member never sits whole in memory as a
DataFrame.
"""

from __future__ import annotations

import csv
import datetime
import io
import re
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import IO

# Field texts read as missing values (exact match, no trimming).
MISSING_TOKENS = frozenset(["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"])

BAD_ARCHIVE = "bad_archive"
BAD_MEMBER = "bad_member"
# What reading a damaged, encrypted or oddly packed member raises.
UNREADABLE = (zipfile.BadZipFile, zlib.error, csv.Error, OSError, EOFError, NotImplementedError, RuntimeError)


def open_archive(content: bytes | None) -> zipfile.ZipFile | None:
    """The archive, or None when the content is empty or not a complete ZIP."""
    if not content:
        return None
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, OSError, ValueError, EOFError):
        return None


def is_text_member(name: str) -> bool:
    """Timetable members end in ``.txt`` (case-sensitive), in any folder."""
    return name.endswith(".txt") and not name.endswith("/")


#: Stands for a carriage return that ends no line while a member is parsed.  No decoded text holds it.
LONE_CR = "\udc0d"


def parse_rows(data: bytes | IO[bytes]):
    """(header, iterator of field lists) of headed CSV text; a blank line has no fields.

    Lines end in LF or CRLF; any other carriage return belongs to its field.
    """
    csv.field_size_limit(sys.maxsize)
    data = io.BytesIO(data) if isinstance(data, bytes) else data
    rows = _rows(io.TextIOWrapper(data, encoding="utf-8-sig", errors="replace", newline="\n"))
    return next(rows, None), rows


def member_rows(archive: zipfile.ZipFile, member: str | zipfile.ZipInfo):
    """The rows of an archive's member, as ``parse_rows`` gives them.

    The member is unpacked twice, first to verify it and then to parse it, and never held as a whole.
    """
    with archive.open(member) as data:
        while data.read(1 << 20):
            pass
    return parse_rows(archive.open(member))


def _rows(lines: Iterable[str]) -> Iterator[list[str]]:
    found = False

    def marked():
        nonlocal found
        for line in lines:
            if "\r" in line and (plain := re.sub("\r(?!\n)", LONE_CR, line)) != line:
                line, found = plain, True
            yield line

    for fields in csv.reader(marked(), delimiter=",", quotechar='"', doublequote=True, strict=False):
        yield [f.replace(LONE_CR, "\r") for f in fields] if found else fields


def cell_value(text: str | None) -> str | None:
    return None if text is None or text in MISSING_TOKENS else text


def iso_date(text: str | None) -> str | None:
    """``YYYY-MM-DD`` for eight digits that form a real date, else None."""
    if text is None or not re.fullmatch("[0-9]{8}", text):
        return None
    try:
        return datetime.date(int(text[:4]), int(text[4:6]), int(text[6:])).isoformat()
    except ValueError:
        return None
