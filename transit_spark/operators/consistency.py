"""Checking that every reference between timetable tables resolves.

Each check adds a ``reason`` to the rows of a table: why the row has to be left out, or NULL.
Stops, routes and service dates depend on nothing.  A trip depends on these and on its calls'
stops; a call depends on its stop and its trip.  So trips are judged first, by calls at known
stops, and no row has to be judged twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_lines(table: DataFrame, *keys: str) -> DataFrame:
    """The whole row with the largest ``source_row`` for each combination of keys."""
    row = F.max_by(F.struct(*table.columns), F.col("source_row")).alias("row")
    return table.groupBy(*[F.col(k).alias(f"key_{k}") for k in keys]).agg(row).select("row.*")


def _with_known(rows: DataFrame, column: str, ids: DataFrame, name: str) -> DataFrame:
    """Add ``name``: whether ``column`` is exactly one of ``ids``, a table of one column."""
    known = ids.toDF(column).dropna().distinct().withColumn(name, F.lit(True))
    return rows.join(known, column, "left").withColumn(name, F.col(name).isNotNull())


def _first_reason(**reasons: Column) -> Column:
    return F.coalesce(*[F.when(wrong, F.lit(reason)) for reason, wrong in reasons.items()]).alias("reason")


def check_trips(trips: DataFrame, calls: DataFrame, stops: DataFrame, routes: DataFrame, dates: DataFrame) -> DataFrame:
    """One row for each trip id, with the ``reason`` to leave it out.

    A trip whose lines differ is ``conflicting``; equal lines count as one.  It also needs a known
    route, a service that runs on some date, and two calls at known stops.
    """
    columns = trips.columns
    line = F.struct(*columns)
    ids = trips.groupBy(F.col("trip_id").alias("id")).agg(F.min(line).alias("line"), F.max(line).alias("other"))
    ids = ids.select("line.*", (~F.col("line").eqNullSafe(F.col("other"))).alias("conflicting"))
    usable = _with_known(calls.select("trip_id", "stop_id"), "stop_id", stops.select("stop_id"), "stop_known").where("stop_known")
    usable = usable.groupBy("trip_id").agg(F.count("*").alias("usable_calls"))
    checked = _with_known(ids, "route_id", routes.select("route_id"), "route_known")
    checked = _with_known(checked, "service_id", dates.select("service_id"), "runs").join(usable, "trip_id", "left")
    reason = _first_reason(
        conflicting=F.col("conflicting"), unknown_route=~F.col("route_known"), never_runs=~F.col("runs"),
        too_few_calls=F.coalesce("usable_calls", F.lit(0)) < 2,
    )
    return checked.select(*columns, reason)


def check_calls(calls: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """All calls with the ``reason`` to leave them out; ``trips`` and ``stops`` are those that stay."""
    checked = _with_known(calls, "trip_id", trips.select("trip_id"), "trip_known")
    checked = _with_known(checked, "stop_id", stops.select("stop_id"), "stop_known")
    return checked.select(*calls.columns, _first_reason(trip_left_out=~F.col("trip_known"), unknown_stop=~F.col("stop_known")))


def check_transfers(transfers: DataFrame, stops: DataFrame) -> DataFrame:
    """The last line of every ordered pair of stops, with the ``reason`` to leave it out."""
    lines = last_lines(transfers.dropna(subset=["from_stop_id", "to_stop_id"]), "from_stop_id", "to_stop_id")
    checked = _with_known(lines, "from_stop_id", stops.select("stop_id"), "from_known")
    checked = _with_known(checked, "to_stop_id", stops.select("stop_id"), "to_known")
    return checked.select(*transfers.columns, _first_reason(unknown_stop=~(F.col("from_known") & F.col("to_known"))))
