"""Profiling, quality and service-analytics reports over a feed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_spark.operators import calendar as cal
from transit_spark.operators import quality as q
from transit_spark.operators import schedule as sch
from transit_spark.operators.routing import dedupe_requests
from transit_spark.operators.segments import timed_stop_times
from transit_spark.operators.timetable import current_timetable, interpolate_times
from transit_spark.plans.network import current_feed_segments
from transit_spark.plans.storage import feed_key, store_path, write_table
from transit_spark.sources.tables import counting_session, TIMETABLE_TABLES, read_table, read_tables


# What the reports need of a call, and what tells its latest version.
CALL_COLUMNS = ["trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time", "loaded_at"]


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return current_timetable(read_table(spark, folder, "stop_times", CALL_COLUMNS))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values in every column of the stored tables, counted from file footers alone."""
    return q.null_profile(read_tables(counting_session(spark), folder, TIMETABLE_TABLES))


def high_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    return q.high_missing_columns(null_profile(spark, folder))


def standardize_dates(spark: SparkSession, folder: str) -> DataFrame:
    return q.standardize_dates(read_table(spark, folder, "calendar"))


def time_text_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct time text of stop_times, its seconds and how often it is used."""
    from transit_spark.functions.times import service_time_seconds

    st = read_table(spark, folder, "stop_times", ["arrival_time", "departure_time"])
    texts = st.select(F.explode(F.array("arrival_time", "departure_time")).alias("time_text")).where(
        F.col("time_text").isNotNull()
    )
    g = texts.groupBy("time_text").agg(F.count(F.lit(1)).alias("uses"))
    return g.select("time_text", service_time_seconds(F.col("time_text")).alias("seconds"), "uses")


def validate_stop_times(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Check every call; store ``ok`` rows under ``table=clean`` and the rest under ``table=quarantine``."""
    target = target or store_path(spark, feed_key(folder), "stop_times_checked")
    checked = q.validate_stop_times(
        read_table(spark, folder, "stop_times"), read_table(spark, folder, "trips", ["trip_id"]),
        read_table(spark, folder, "stops", ["stop_id"]),
    )
    place = F.when(F.col("status") == "ok", F.lit("clean")).otherwise(F.lit("quarantine"))
    checked = checked.withColumn("table", place)
    checked.write.mode("overwrite").partitionBy("table").parquet(target)
    stored = spark.read.schema(checked.schema).parquet(target)
    return stored.select("trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time", "loaded_at", "status")


def orphan_stop_times_trips(spark: SparkSession, folder: str) -> DataFrame:
    return q.orphan_stop_times_trips(
        read_table(spark, folder, "stop_times", ["trip_id", "stop_id", "loaded_at"]),
        read_table(spark, folder, "trips", ["trip_id"]),
    )


def unknown_stop_references(spark: SparkSession, folder: str) -> DataFrame:
    return q.unknown_stop_references(
        read_table(spark, folder, "stop_times", ["stop_id"]),
        read_table(spark, folder, "transfers", ["from_stop_id", "to_stop_id"]),
        read_table(spark, folder, "stops", ["stop_id"]),
    )


def duplicate_stop_ids(spark: SparkSession, folder: str) -> DataFrame:
    return q.duplicate_stop_ids(read_table(spark, folder, "stops"))


def conflicting_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    return q.conflicting_trip_rows(read_table(spark, folder, "trips"))


def transfer_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return q.transfer_quality_report(read_table(spark, folder, "transfers"), read_table(spark, folder, "stops", ["stop_id"]))


def non_monotonic_trips(spark: SparkSession, folder: str) -> DataFrame:
    return q.non_monotonic_trips(_current(spark, folder))


def missing_coordinate_stops(spark: SparkSession, folder: str) -> DataFrame:
    return q.missing_coordinate_stops(read_table(spark, folder, "stops"), _current(spark, folder))


def trip_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return sch.trip_summaries(_current(spark, folder))


def route_run_times(spark: SparkSession, folder: str) -> DataFrame:
    return sch.route_run_times(trip_summaries(spark, folder), read_table(spark, folder, "trips"))


def trip_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Which stop patterns each route really runs."""
    return sch.trip_patterns(_current(spark, folder), read_table(spark, folder, "trips"))


def stop_hourly_departures(spark: SparkSession, folder: str) -> DataFrame:
    return sch.stop_hourly_departures(_current(spark, folder))


def route_headways(spark: SparkSession, folder: str) -> DataFrame:
    return sch.route_headways(_current(spark, folder), read_table(spark, folder, "trips"))


def busiest_stop_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return sch.busiest_stop_pairs(current_feed_segments(spark, folder))


def shared_corridors(spark: SparkSession, folder: str) -> DataFrame:
    return sch.shared_corridors(current_feed_segments(spark, folder))


def stop_pair_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    return sch.stop_pair_duration_stats(current_feed_segments(spark, folder))


def segment_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sch.segment_duration_quantiles(current_feed_segments(spark, folder))


def approx_trips_per_stop(spark: SparkSession, folder: str) -> DataFrame:
    return sch.approx_trips_per_stop(read_table(spark, folder, "stop_times", ["trip_id", "stop_id"]))


def segment_duration_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return sch.segment_duration_by_hour(current_feed_segments(spark, folder))


def popular_od_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return sch.popular_od_pairs(dedupe_requests(read_table(spark, folder, "route_requests")))


def stop_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    return sch.stop_dwell_times(_current(spark, folder))


def stop_service_span(spark: SparkSession, folder: str) -> DataFrame:
    return sch.stop_service_span(_current(spark, folder), read_table(spark, folder, "trips"))


def active_service_dates(spark: SparkSession, folder: str) -> DataFrame:
    return cal.active_service_dates(read_table(spark, folder, "calendar"), read_table(spark, folder, "calendar_dates"))


def trips_per_service_date(spark: SparkSession, folder: str) -> DataFrame:
    return cal.trips_per_service_date(
        active_service_dates(spark, folder), read_table(spark, folder, "trips"),
        read_table(spark, folder, "stop_times", ["trip_id"]),
    )


def service_day_departures(spark: SparkSession, folder: str, date: str | None = None) -> DataFrame:
    """Departures at every stop on each calendar date, or on one ISO ``date`` only."""
    active = active_service_dates(spark, folder)
    if date is not None:
        active = active.where(F.col("service_date") == F.lit(date).cast("date"))
    return cal.service_day_departures(active, read_table(spark, folder, "trips", ["trip_id", "service_id"]), _current(spark, folder))


def peak_trips_in_service(spark: SparkSession, folder: str) -> DataFrame:
    """How many vehicles each route needs on each date."""
    trips = read_table(spark, folder, "trips", ["trip_id", "route_id", "service_id"])
    return cal.peak_trips_in_service(active_service_dates(spark, folder), trips, trip_summaries(spark, folder))


def interpolate_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    """The current timetable with times filled in between timed calls."""
    return interpolate_times(current_timetable(read_table(spark, folder, "stop_times", [*CALL_COLUMNS, "shape_dist_traveled"])))
