"""Spark-native analytics for public transit timetables (GTFS feeds).

The package turns raw timetable tables into stop-to-stop ride segments, a weighted
stop network, batch route answers and a travel-time model, using DataFrames,
Spark SQL and MLlib so that every step runs distributed.

Layout:
  functions/  Column expressions (time parsing, dates, distances, grades)
  sources/    readers for stored tables and landed feed archives
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs over a feed folder, including stored outputs
  streaming/  Structured Streaming variants of the landing and routing jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
