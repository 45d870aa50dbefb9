"""Stored timetable tables.

A feed folder holds one Parquet dataset per GTFS table (``stops.parquet``,
``stop_times.parquet``...).  Readers select only the columns a job needs so that
column pruning reaches the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from transit_spark.operators.lineage import hadoop_path

# The seven timetable tables of a feed, in the order they are profiled.
TIMETABLE_TABLES = ("stops", "routes", "trips", "stop_times", "transfers", "calendar", "calendar_dates")


# The stored columns of the tables that feed archives hold.
TABLE_COLUMNS = {
    "stops": {
        "stop_id": "string", "stop_code": "string", "stop_name": "string", "stop_desc": "string", "stop_lat": "double",
        "stop_lon": "double", "zone_id": "string", "location_type": "int", "parent_station": "string",
        "wheelchair_boarding": "int", "platform_code": "string", "source_row": "bigint",
    },
    "routes": {
        "route_id": "string", "agency_id": "string", "route_short_name": "string", "route_long_name": "string",
        "route_desc": "string", "route_type": "int", "route_color": "string", "route_sort_order": "int",
    },
    "trips": {
        "trip_id": "string", "route_id": "string", "service_id": "string", "trip_headsign": "string", "direction_id": "int",
        "block_id": "string", "shape_id": "string", "wheelchair_accessible": "int",
    },
    "calendar": {
        "service_id": "string", "monday": "int", "tuesday": "int", "wednesday": "int", "thursday": "int", "friday": "int",
        "saturday": "int", "sunday": "int", "start_date": "string", "end_date": "string",
    },
    "transfers": {
        "from_stop_id": "string", "to_stop_id": "string", "transfer_type": "int", "min_transfer_time": "bigint",
        "source_row": "bigint",
    },
    "stop_times": {
        "trip_id": "string", "arrival_time": "string", "departure_time": "string", "stop_id": "string",
        "stop_sequence": "int", "stop_headsign": "string", "pickup_type": "int", "drop_off_type": "int", "timepoint": "int",
        "shape_dist_traveled": "double", "loaded_at": "timestamp",
    },
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a feed folder."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one stored table, optionally only some columns."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def read_tables(spark: SparkSession, folder: str, names=TIMETABLE_TABLES) -> dict[str, DataFrame]:
    """Read several tables into a dict by name; absent tables are left out."""
    out = {}
    for name in names:
        path = table_path(folder, name)
        if exists(spark, path):
            out[name] = spark.read.parquet(path)
    return out


def counting_session(spark: SparkSession) -> SparkSession:
    """A session in which counts over Parquet tables are answered from the files' footers.

    The settings are the new session's own; the given one stays as it is.
    """
    session = spark.newSession()
    sources = session.conf.get("spark.sql.sources.useV1SourceList").split(",")
    session.conf.set("spark.sql.sources.useV1SourceList", ",".join(s for s in sources if s.strip() != "parquet"))
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return session


def exists(spark: SparkSession, path: str) -> bool:
    place, files = hadoop_path(spark, path)
    return files.exists(place)


# Columns of the GTFS tables that hold numbers; every other column stays text so
# ids such as ``007`` keep their leading zeros.
NUMERIC_COLUMNS = {
    "stop_lat": "double",
    "stop_lon": "double",
    "location_type": "int",
    "wheelchair_boarding": "int",
    "route_type": "int",
    "route_sort_order": "int",
    "direction_id": "int",
    "wheelchair_accessible": "int",
    "stop_sequence": "int",
    "pickup_type": "int",
    "drop_off_type": "int",
    "timepoint": "int",
    "shape_dist_traveled": "double",
    "transfer_type": "int",
    "min_transfer_time": "bigint",
    "monday": "int",
    "tuesday": "int",
    "wednesday": "int",
    "thursday": "int",
    "friday": "int",
    "saturday": "int",
    "sunday": "int",
    "exception_type": "int",
}


def read_gtfs_csv(spark: SparkSession, path: str, typed: bool = True) -> DataFrame:
    """Read one unpacked GTFS text file (or folder of them) as a DataFrame.

    Fields are read as text by header (quoted fields may hold commas, doubled
    quotes and line ends); a byte-order mark is dropped from the first column
    name; the missing-value tokens of the archive reader become NULL.  With
    ``typed``, known numeric columns are cast with ``try_cast`` (bad values
    become NULL instead of failing the job).
    """
    from pyspark.sql import functions as F

    from transit_spark.sources.feed_csv import MISSING_TOKENS

    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    renamed = {c: c.lstrip("\ufeff") for c in df.columns if c.startswith("\ufeff")}
    if renamed:
        df = df.withColumnsRenamed(renamed)
    tokens = sorted(MISSING_TOKENS - {""})
    cleaned = {c: F.when(F.col(f"`{c}`").isin(tokens) | (F.col(f"`{c}`") == ""), F.lit(None)).otherwise(F.col(f"`{c}`")) for c in df.columns}
    df = df.withColumns(cleaned)
    if typed:
        df = df.withColumns({c: F.col(f"`{c}`").try_cast(t) for c, t in NUMERIC_COLUMNS.items() if c in df.columns})
    return df
