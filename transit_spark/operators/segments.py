"""Scheduled calls to stop-to-stop ride segments.

A *call* is one ``stop_times`` row.  Calls of a trip are ordered by
``stop_sequence`` and, to make ties deterministic, by stop id and times.  A
*segment* joins a call to the next call of its trip: it starts at this call's
departure and ends at the next call's arrival, so dwell time is excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transit_spark.functions.times import service_time_seconds

SEGMENT_COLUMNS = [
    "trip_id",
    "from_stop_id",
    "to_stop_id",
    "start_time_sec",
    "end_time_sec",
    "duration_sec",
    "route_id",
    "service_id",
    "direction_id",
]


def timed_stop_times(stop_times: DataFrame) -> DataFrame:
    """Append ``arrival_time_sec`` and ``departure_time_sec``; the texts are kept."""
    return stop_times.withColumns(
        {
            "arrival_time_sec": service_time_seconds(F.col("arrival_time")),
            "departure_time_sec": service_time_seconds(F.col("departure_time")),
        }
    )


def call_order() -> Window:
    """Order of calls within a trip (NULLs first on every tie breaker)."""
    return Window.partitionBy("trip_id").orderBy(
        F.col("stop_sequence").asc_nulls_first(),
        F.col("stop_id").asc_nulls_first(),
        F.col("arrival_time_sec").asc_nulls_first(),
        F.col("departure_time_sec").asc_nulls_first(),
    )


def next_stop(timed: DataFrame) -> DataFrame:
    """Add the next call's stop and arrival seconds within each trip (one window)."""
    w = call_order()
    return timed.withColumns(
        {
            "next_stop_id": F.lead("stop_id").over(w),
            "next_arrival_sec": F.lead("arrival_time_sec").over(w),
        }
    )


def next_stop_calls(stop_times: DataFrame) -> DataFrame:
    """Every call with the next call of its trip; NULLs for a trip's last call."""
    timed = timed_stop_times(
        by_trip(stop_times.select("trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time"))
    )
    return next_stop(timed).select(
        "trip_id",
        "stop_sequence",
        "stop_id",
        "departure_time_sec",
        "arrival_time_sec",
        "next_stop_id",
        "next_arrival_sec",
    )


def call_pairs(timed: DataFrame) -> DataFrame:
    """Consecutive call pairs whose next call has a stop: the segments without trip attributes."""
    return (
        next_stop(timed)
        .where(F.col("next_stop_id").isNotNull())
        .select(
            "trip_id",
            F.col("stop_id").alias("from_stop_id"),
            F.col("next_stop_id").alias("to_stop_id"),
            F.col("departure_time_sec").alias("start_time_sec"),
            F.col("next_arrival_sec").alias("end_time_sec"),
            (F.col("next_arrival_sec") - F.col("departure_time_sec")).alias("duration_sec"),
        )
    )


def attach_trip_attributes(pairs: DataFrame, trips: DataFrame) -> DataFrame:
    """Inner join on trip_id: orphan trips vanish, repeated trips rows fan out."""
    t = trips.select("trip_id", "route_id", "service_id", "direction_id")
    return pairs.join(t, "trip_id", "inner").select(*SEGMENT_COLUMNS)


def trip_segments_from_timed(timed: DataFrame, trips: DataFrame) -> DataFrame:
    """Segments from already-timed calls."""
    cols = ["trip_id", "stop_sequence", "stop_id", "arrival_time_sec", "departure_time_sec"]
    return attach_trip_attributes(call_pairs(timed.select(*cols)), trips)


def by_trip(stop_times: DataFrame) -> DataFrame:
    """Hash-partition calls by trip_id.

    This is the exchange the call-order window needs anyway; doing it before
    the time texts are parsed spreads the parsing over all shuffle partitions
    instead of leaving it to however many tasks the scan happens to have.
    """
    return stop_times.repartition("trip_id")


def trip_segments(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """The nine-column segment fact table from raw stop_times and trips."""
    cols = ["trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time"]
    return trip_segments_from_timed(timed_stop_times(by_trip(stop_times.select(*cols))), trips)


def preview_segments(segments: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` segments sorted by every column, NULLs first (top-k, no global sort)."""
    order = [F.col(c).asc_nulls_first() for c in SEGMENT_COLUMNS]
    return segments.orderBy(*order).limit(n)
