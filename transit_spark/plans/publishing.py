"""Publishing a timetable in which every reference resolves.

Every publication is a folder of its own under the target.  Its report is written last, so a
folder with a finished report is a whole timetable, and readers take the latest one.  A job
that is stopped midway leaves the earlier publication in force.
"""

from __future__ import annotations

import os
import time
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_spark.operators.calendar import active_service_dates
from transit_spark.operators.consistency import check_calls, check_transfers, check_trips, last_lines
from transit_spark.operators.lineage import hadoop_path
from transit_spark.operators.timetable import CALL_KEY, VERSION_ORDER, current_timetable, latest_calls
from transit_spark.plans.storage import feed_key, store_path
from transit_spark.sources.tables import exists, read_table

PUBLISHED_TABLES = ("stops", "routes", "service_dates", "trips", "stop_times", "transfers")
_REPORT = "report"


def latest_publication(spark: SparkSession, target: str) -> str | None:
    """The folder of the latest whole timetable under ``target``."""
    pattern, files = hadoop_path(spark, os.path.join(target, "*", _REPORT, "_SUCCESS"))
    finished = [str(f.getPath().getParent().getParent()) for f in files.globStatus(pattern) or []]
    return max(finished, key=os.path.basename, default=None)


def _rows(spark: SparkSession, version: str, name: str, published: bool) -> DataFrame:
    """Part of a stored table.  A part without rows has no folder, so the columns are stored on their own."""
    schema = spark.read.parquet(os.path.join(version, name, "columns")).schema
    path = os.path.join(version, name, "rows", f"published={str(published).lower()}")
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def published_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """One of ``PUBLISHED_TABLES`` as it was last published."""
    return _rows(spark, latest_publication(spark, target), name, True).drop("reason")


def left_out(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The rows that the last publication had to leave out of a table, each with its ``reason``."""
    return _rows(spark, latest_publication(spark, target), name, False)


def publish_timetable(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish the largest consistent part of the landed tables, and count what was left out of each."""
    target = target or store_path(spark, feed_key(folder), "published")
    version = os.path.join(target, f"{time.time_ns():020d}-{uuid4().hex}")
    landed = {name: read_table(spark, folder, name) for name in ("stops", "routes", "trips", "stop_times", "transfers", "calendar", "calendar_dates")}
    return spark.read.parquet(_publish(spark, landed, version))


def _publish(spark: SparkSession, landed: dict[str, DataFrame], version: str) -> str:
    def put(name: str, checked: DataFrame) -> DataFrame:
        """Store a table's checked rows, and return those that are published."""
        checked.limit(0).write.parquet(os.path.join(version, name, "columns"))
        rows = checked.withColumn("published", F.col("reason").isNull())
        rows.write.partitionBy("published").parquet(os.path.join(version, name, "rows"))
        return _rows(spark, version, name, True)

    sound = F.lit(None).cast("string")
    stops = put("stops", last_lines(landed["stops"], "stop_id").withColumn("reason", sound))
    routes = put("routes", landed["routes"].withColumn("reason", sound))
    dates = put("service_dates", active_service_dates(landed["calendar"], landed["calendar_dates"]).withColumn("reason", sound))
    calls = latest_calls(landed["stop_times"].select(*CALL_KEY, *VERSION_ORDER))
    trips = put("trips", check_trips(landed["trips"], calls, stops, routes, dates))
    put("stop_times", check_calls(current_timetable(landed["stop_times"]), trips, stops))
    put("transfers", check_transfers(landed["transfers"], stops))
    counts = [_counts(spark, version, name) for name in PUBLISHED_TABLES]
    report = counts[0]
    for more in counts[1:]:
        report = report.union(more)
    path = os.path.join(version, _REPORT)
    report.coalesce(1).write.parquet(path)
    return path


def _counts(spark: SparkSession, version: str, name: str) -> DataFrame:
    rows = spark.read.schema("published boolean").parquet(os.path.join(version, name, "rows"))
    return rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("candidates"), F.count_if("published").alias("published"))
