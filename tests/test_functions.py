import pytest
from pyspark.sql import functions as F

from transit_spark.functions import service_time_seconds

TIMES = [
    ("25:30:00", 91800),
    ("8:05:00", 29100),
    (" 08:05:00", 29100),
    ("08:05:00 ", 29100),
    ("-1:30:00", -1800),
    ("+08:00:00", 28800),
    ("08:05:00:99", 29100),
    ("08:05", None),
    ("08:05:00.5", None),
    ("bad", None),
    ("", None),
    ("1O:00:00", None),
    (None, None),
]


def test_service_time_seconds(spark):
    df = spark.createDataFrame(TIMES, "t string, want bigint")
    got = df.select("want", service_time_seconds(F.col("t")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


DATES = [
    ("20260105", "2026-01-05"),
    ("20240229", "2024-02-29"),
    ("20230229", None),
    ("20260230", None),
    ("99991231", "9999-12-31"),
    ("00000101", None),
    ("2026-01-05", None),
    ("2026015", None),
    (" 20260105", None),
    (None, None),
]


def test_members_keep_blank_lines_and_long_fields():
    from transit_spark.sources.feed_csv import parse_rows

    header, rows = parse_rows(b"note\n\nfirst\n" + b"x" * 200_000 + b"\n")
    assert header == ["note"] and [len("".join(r)) for r in rows] == [0, 5, 200_000]
