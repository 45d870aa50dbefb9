"""Service analytics over the current timetable and its segments.

All statistics are grouped aggregations with map-side partial aggregation.
Ordered neighbour differences (headways) are computed inside time buckets plus
one boundary gap per pair of consecutive buckets, so a hot stop's departures
are spread over many tasks instead of one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["from_stop_id", "to_stop_id"]

# Width in seconds of the time buckets that split a group's ordered values.
GAP_BUCKET_SEC = 300


def trip_summaries(current: DataFrame) -> DataFrame:
    """Per trip: calls, first and last stop, first departure, last arrival, running time."""
    g = current.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.min(F.struct("stop_sequence", "stop_id", "departure_time_sec")).alias("_first"),
        F.max(F.struct("stop_sequence", "stop_id", "arrival_time_sec")).alias("_last"),
    )
    return g.select(
        "trip_id",
        "calls",
        F.col("_first.stop_id").alias("first_stop_id"),
        F.col("_last.stop_id").alias("last_stop_id"),
        F.col("_first.departure_time_sec").alias("first_departure_sec"),
        F.col("_last.arrival_time_sec").alias("last_arrival_sec"),
        (F.col("_last.arrival_time_sec") - F.col("_first.departure_time_sec")).alias("run_sec"),
    )


def route_run_times(summaries: DataFrame, trips: DataFrame) -> DataFrame:
    """End-to-end running time per (route, direction) over distinct trips."""
    t = trips.select("trip_id", "route_id", "direction_id").distinct()
    j = summaries.select("trip_id", "run_sec").join(t, "trip_id")
    return j.groupBy("route_id", "direction_id").agg(
        F.count_distinct("trip_id").alias("trips"),
        F.min("run_sec").alias("min_run_sec"),
        F.avg("run_sec").alias("avg_run_sec"),
        F.max("run_sec").alias("max_run_sec"),
    )


def trip_patterns(current: DataFrame, trips: DataFrame) -> DataFrame:
    """The lists of stops that the trips of each route and direction call at, the commonest first.

    ``within_main`` tells whether a pattern only leaves out stops of the commonest one.  Trips are
    counted for each distinct list before anything is ranked.
    """
    calls = current.where(F.col("stop_id").isNotNull()).groupBy("trip_id")
    listed = calls.agg(F.array_sort(F.collect_list(F.struct("stop_sequence", "stop_id"))).getField("stop_id").alias("stops"))
    lines = trips.select("trip_id", "route_id", "direction_id").distinct()
    patterns = listed.join(lines, "trip_id").groupBy("route_id", "direction_id", "stops").agg(F.count(F.lit(1)).alias("trips"))
    rank = Window.partitionBy("route_id", "direction_id").orderBy(F.desc("trips"), "stops")
    patterns = patterns.withColumns({"pattern_rank": F.row_number().over(rank), "main": F.first("stops").over(rank)})
    # Walk along the main pattern and count how many stops were met in their order.
    met = F.aggregate("main", F.lit(0), lambda n, stop: n + F.coalesce((F.get("stops", n) == stop).cast("int"), F.lit(0)))
    return patterns.select("route_id", "direction_id", "pattern_rank", "stops", "trips", (met == F.size("stops")).alias("within_main"))


def stop_hourly_departures(current: DataFrame) -> DataFrame:
    """Departures per stop and service-day hour (hours may pass 23 or go negative)."""
    d = current.where(F.col("stop_id").isNotNull() & F.col("departure_time_sec").isNotNull())
    return d.groupBy("stop_id", F.floor(F.col("departure_time_sec") / 3600).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("departures"), F.count_distinct("trip_id").alias("trips")
    )


def neighbour_gaps(df: DataFrame, keys: list[str], value: str, bucket: int = GAP_BUCKET_SEC) -> DataFrame:
    """Per group: count of values and min/avg/max gap between sorted neighbours.

    Values are split into buckets of ``bucket`` units.  Gaps inside a bucket use
    a window over (group, bucket); gaps across buckets use the small table of
    bucket minima and maxima.  The mean gap telescopes to (max - min)/(n - 1).
    """
    v = F.col(value)
    b = df.select(*keys, v.alias("_v")).withColumn("_b", F.floor(F.col("_v") / bucket))
    kb = keys + ["_b"]
    w_in = Window.partitionBy(*kb).orderBy("_v")
    inner = (
        b.withColumn("_gap", F.col("_v") - F.lag("_v").over(w_in))
        .groupBy(*kb)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("_v").alias("_lo"),
            F.max("_v").alias("_hi"),
            F.min("_gap").alias("_gmin"),
            F.max("_gap").alias("_gmax"),
        )
    )
    w_b = Window.partitionBy(*keys).orderBy("_b")
    across = inner.withColumn("_cross", F.col("_lo") - F.lag("_hi").over(w_b))
    g = across.groupBy(*keys).agg(
        F.sum("_n").alias("n"),
        F.min("_lo").alias("_lo"),
        F.max("_hi").alias("_hi"),
        F.least(F.min("_gmin"), F.min("_cross")).alias("min_gap"),
        F.greatest(F.max("_gmax"), F.max("_cross")).alias("max_gap"),
    )
    return g.select(
        *keys,
        "n",
        "min_gap",
        F.when(F.col("n") >= 2, (F.col("_hi") - F.col("_lo")) / (F.col("n") - 1)).alias("avg_gap"),
        "max_gap",
    )


def route_headways(current: DataFrame, trips: DataFrame) -> DataFrame:
    """Gaps between consecutive departures per route, direction, service and stop."""
    groups = ["route_id", "direction_id", "service_id", "stop_id"]
    calls = current.where(F.col("stop_id").isNotNull() & F.col("departure_time_sec").isNotNull()).select(
        "trip_id", "stop_id", "departure_time_sec"
    )
    t = trips.select("trip_id", "route_id", "direction_id", "service_id").distinct()
    deps = calls.join(t, "trip_id").select(*groups, "trip_id", "departure_time_sec").distinct()
    g = neighbour_gaps(deps, groups, "departure_time_sec")
    return g.select(
        *groups,
        F.col("n").alias("departures"),
        F.col("min_gap").cast("bigint").alias("min_headway_sec"),
        F.col("avg_gap").cast("double").alias("avg_headway_sec"),
        F.col("max_gap").cast("bigint").alias("max_headway_sec"),
    )


def _ranked_top(df: DataFrame, order: list, n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _pairs(segments: DataFrame) -> DataFrame:
    return segments.where(F.col("from_stop_id").isNotNull() & F.col("to_stop_id").isNotNull())


def busiest_stop_pairs(segments: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` ordered stop pairs served by the most distinct trips."""
    g = _pairs(segments).groupBy(*PAIR).agg(F.count_distinct("trip_id").alias("trips"))
    order = [F.col("trips").desc(), F.col("from_stop_id").asc(), F.col("to_stop_id").asc()]
    return _ranked_top(g, order, n).select("rank", *PAIR, "trips")


def shared_corridors(segments: DataFrame) -> DataFrame:
    """Stop pairs served by two or more routes."""
    g = _pairs(segments).groupBy(*PAIR).agg(
        F.count_distinct("route_id").alias("n_routes"),
        F.array_sort(F.collect_set("route_id")).alias("routes"),
        F.count_distinct("trip_id").alias("trips"),
    )
    return g.where(F.col("n_routes") >= 2)


def stop_pair_duration_stats(segments: DataFrame) -> DataFrame:
    """Ride-time statistics per ordered stop pair."""
    return _pairs(segments).groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.count_if(F.col("duration_sec").isNull()).alias("n_null"),
        F.min("duration_sec").alias("min_sec"),
        F.max("duration_sec").alias("max_sec"),
        F.avg("duration_sec").alias("avg_sec"),
    )


def segment_duration_quantiles(segments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per stop pair (rank error ~1/accuracy)."""
    d = _pairs(segments).where(F.col("duration_sec").isNotNull())
    q = F.percentile_approx("duration_sec", [0.5, 0.9], accuracy)
    return d.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *PAIR, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_trips_per_stop(stop_times: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Exact call count and a HyperLogLog estimate of distinct trips per stop.

    With 2^14 buckets the estimate is off by less than 1% as a rule; the sketch of a stop
    with few trips stays small.
    """
    return stop_times.where(F.col("stop_id").isNotNull()).groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("calls"), F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("trip_id", log_buckets)), F.lit(0)).alias("approx_trips")
    )


def segment_duration_by_hour(segments: DataFrame) -> DataFrame:
    """Mean and maximum ride time per route and service-day hour of departure."""
    s = segments.where(
        (F.col("duration_sec") > 0) & (F.col("duration_sec") < 3600) & F.col("start_time_sec").isNotNull()
    )
    return s.groupBy("route_id", F.floor(F.col("start_time_sec") / 3600).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("segments"), F.avg("duration_sec").alias("avg_sec"), F.max("duration_sec").alias("max_sec")
    )


def popular_od_pairs(requests: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most requested (origin, destination) pairs."""
    r = requests.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
    g = r.groupBy("origin", "destination").agg(F.count_distinct("request_id").alias("requests"))
    order = [F.col("requests").desc(), F.col("origin").asc(), F.col("destination").asc()]
    return _ranked_top(g, order, n).select("rank", "origin", "destination", "requests")


def stop_dwell_times(current: DataFrame) -> DataFrame:
    """Scheduled wait between arrival and departure, per stop."""
    c = current.where(
        F.col("stop_id").isNotNull() & F.col("arrival_time_sec").isNotNull() & F.col("departure_time_sec").isNotNull()
    ).withColumn("_dwell", F.col("departure_time_sec") - F.col("arrival_time_sec"))
    return c.groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.avg("_dwell").alias("avg_dwell_sec"),
        F.max("_dwell").alias("max_dwell_sec"),
        F.count_if(F.col("_dwell") == 0).alias("zero_dwell"),
    )


def stop_service_span(current: DataFrame, trips: DataFrame) -> DataFrame:
    """First and last departure per stop and service, with the number of trips."""
    c = current.where(F.col("stop_id").isNotNull() & F.col("departure_time_sec").isNotNull()).select(
        "trip_id", "stop_id", "departure_time_sec"
    )
    t = trips.select("trip_id", "service_id").distinct()
    return c.join(t, "trip_id").groupBy("stop_id", "service_id").agg(
        F.min("departure_time_sec").alias("first_departure_sec"),
        F.max("departure_time_sec").alias("last_departure_sec"),
        F.count_distinct("trip_id").alias("trips"),
    )
