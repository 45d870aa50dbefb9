"""Readers for stored timetable tables and landed feed archives."""

from transit_spark.sources.tables import TIMETABLE_TABLES, read_gtfs_csv, read_table, read_tables

__all__ = ["read_table", "read_tables", "read_gtfs_csv", "TIMETABLE_TABLES"]
