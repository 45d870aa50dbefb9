"""The current timetable: the latest landed version of every scheduled call.

``stop_times`` lands in batches and corrections re-send a call
(``trip_id``, ``stop_sequence``) with other values and a later ``loaded_at``.
The current timetable keeps one row per call: the latest ``loaded_at``, ties
broken by the greatest arrival text, departure text and stop id (NULL lowest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transit_spark.operators.segments import timed_stop_times, trip_segments_from_timed

CALL_KEY = ["trip_id", "stop_sequence"]

# Precedence of a call's versions: later landing first, then the text columns.
VERSION_ORDER = ["loaded_at", "arrival_time", "departure_time", "stop_id"]


def latest_calls(stop_times: DataFrame) -> DataFrame:
    """One row per (trip_id, stop_sequence): its winning version, columns unchanged."""
    rest = [c for c in stop_times.columns if c not in CALL_KEY and c not in VERSION_ORDER]
    ranked = F.struct(*[F.col(c) for c in VERSION_ORDER + rest])
    # Partitioning by trip_id alone satisfies this grouping and every later
    # per-trip window or aggregate, so the current timetable costs one exchange.
    return (
        stop_times.repartition("trip_id")
        .groupBy(*CALL_KEY)
        .agg(F.max(ranked).alias("v"))
        .select(*CALL_KEY, *[F.col("v").getField(c).alias(c) for c in VERSION_ORDER + rest])
        .select(*stop_times.columns)
    )


def current_timetable(stop_times: DataFrame) -> DataFrame:
    """Latest version of every call, with the two seconds columns."""
    return timed_stop_times(latest_calls(stop_times))


def current_segments(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Segments built from the current timetable instead of every landed row."""
    cols = ["trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time", "loaded_at"]
    return trip_segments_from_timed(current_timetable(stop_times.select(*cols)), trips)


def interpolate_times(timetable: DataFrame) -> DataFrame:
    """Give untimed calls between two timed calls of a trip a time, by distance where it is usable.

    A call with one of its two times takes it for both.  Distances count only if they are
    finite from one timed call to the next, never fall and grow in total; otherwise the
    calls in between share the time evenly.  Calls before a trip's first or after its last
    timed call stay without times.
    """
    forward = Window.partitionBy("trip_id").orderBy("stop_sequence")
    backward = Window.partitionBy("trip_id").orderBy(F.desc("stop_sequence"))
    distance = F.col("shape_dist_traveled")
    calls = timetable.select(
        "trip_id", "stop_sequence", "stop_id",
        F.coalesce("arrival_time_sec", "departure_time_sec").cast("double").alias("arrives"),
        F.coalesce("departure_time_sec", "arrival_time_sec").cast("double").alias("departs"),
        F.when(F.abs(distance) < F.lit(float("inf")), distance).alias("distance"),
    )
    advances = F.coalesce(F.col("distance") >= F.lag("distance").over(forward), F.lit(False))
    calls = calls.withColumns({"position": F.row_number().over(forward), "advances": advances})
    calls = calls.withColumn("breaks", F.count_if(~F.col("advances")).over(forward))
    timed = F.when(F.col("arrives").isNotNull(), F.struct("arrives", "departs", "distance", "position", "breaks"))
    calls = calls.withColumns({
        "before": F.last(timed, ignorenulls=True).over(forward), "after": F.last(timed, ignorenulls=True).over(backward)
    })
    way = F.col("after.distance") - F.col("before.distance")
    by_distance = (F.col("after.breaks") == F.col("before.breaks")) & (way > 0)
    share = F.when(by_distance, (F.col("distance") - F.col("before.distance")) / way).otherwise(
        (F.col("position") - F.col("before.position")) / (F.col("after.position") - F.col("before.position"))
    )
    between = F.col("before.departs") + share * (F.col("after.arrives") - F.col("before.departs"))
    untimed = F.col("arrives").isNull()
    return calls.select(
        "trip_id", "stop_sequence", "stop_id",
        F.when(untimed, between).otherwise(F.col("arrives")).alias("arrival_sec"),
        F.when(untimed, between).otherwise(F.col("departs")).alias("departure_sec"),
        (untimed & between.isNotNull()).alias("filled"),
    )
