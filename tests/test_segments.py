from pyspark.sql import functions as F

from transit_spark.operators import network as net
from transit_spark.operators import segments as seg
from transit_spark.operators.timetable import interpolate_times, latest_calls

ST = "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int, loaded_at timestamp"
TRIPS = "trip_id string, route_id string, service_id string, direction_id int"


def _ts(spark, rows):
    import datetime as dt

    base = dt.datetime(2026, 1, 5, 4, 0, 0)
    return spark.createDataFrame([r + (base,) if len(r) == 5 else r for r in rows], ST)


def test_segments_order_gaps_nulls_and_fan_out(spark):
    st = _ts(spark, [
        # written backwards, sequence gaps of 10
        ("T1", "08:20:00", "08:20:30", "C", 30),
        ("T1", "08:10:00", "08:10:30", "B", 20),
        ("T1", "08:00:00", "08:00:00", "A", 10),
        # a NULL stop in the middle: the segment into it is dropped, out of it kept
        ("T2", "09:00:00", "09:00:00", "A", 1),
        ("T2", "09:05:00", "09:05:00", None, 2),
        ("T2", "09:10:00", "bad", "C", 3),
        ("T2", "09:20:00", "09:20:00", "D", 4),
        # trip absent from trips
        ("T9", "10:00:00", "10:00:00", "A", 1),
        ("T9", "10:05:00", "10:05:00", "B", 2),
        # one-call trip
        ("T3", "11:00:00", "11:00:00", "A", 1),
    ])
    trips = spark.createDataFrame(
        [("T1", "R1", "WKD", 0), ("T2", "R2", "WKD", 1), ("T2", "R2", "WKD", 1), ("T3", "R1", "WKD", 0)], TRIPS
    )
    rows = sorted((tuple(r) for r in seg.trip_segments(st, trips).collect()), key=repr)
    assert rows == sorted([
        ("T1", "A", "B", 28800, 29400, 600, "R1", "WKD", 0),
        ("T1", "B", "C", 29430, 30000, 570, "R1", "WKD", 0),
        ("T2", None, "C", 32700, 33000, 300, "R2", "WKD", 1),
        ("T2", None, "C", 32700, 33000, 300, "R2", "WKD", 1),
        ("T2", "C", "D", None, 33600, None, "R2", "WKD", 1),
        ("T2", "C", "D", None, 33600, None, "R2", "WKD", 1),
    ], key=repr)


def test_travel_edges_rule(spark):
    segs = spark.createDataFrame(
        [
            ("t1", "A", "B", 0, 0, 120, "R2", "S", 0),
            ("t2", "A", "B", 0, 0, 120, "R1", "S", 0),
            ("t3", "A", "B", 0, 0, 300, "R0", "S", 0),
            ("t4", "A", "B", 0, 0, None, "Q", "S", 0),
            ("t5", "B", "C", 0, 0, None, "R9", "S", 0),
            ("t6", "B", "C", 0, 0, None, "R3", "S", 0),
            ("t7", "C", "C", 0, 0, -5, "R3", "S", 0),
            ("t8", None, "C", 0, 0, 1, "R3", "S", 0),
        ],
        ",".join(f"{c} {t}" for c, t in zip(seg.SEGMENT_COLUMNS, ["string"] * 3 + ["bigint"] * 3 + ["string"] * 2 + ["int"])),
    )
    got = {(r.from_stop_id, r.to_stop_id): (r.weight, r.route_id, r.n_segments) for r in net.travel_edges(segs).collect()}
    assert got == {("A", "B"): (120, "R1", 4), ("B", "C"): (None, "R3", 2), ("C", "C"): (-5, "R3", 1)}


def test_latest_calls_prefers_later_landing_then_text(spark):
    import datetime as dt

    d1, d2 = dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 9)
    st = spark.createDataFrame([
        ("T", "08:00:00", "08:00:00", "A", 1, d1),
        ("T", "08:01:00", "08:01:00", "A", 1, d2),
        ("T", "08:02:00", "08:02:00", None, 1, d2),
        ("T", "08:02:00", "08:02:00", "B", 2, d1),
        ("T", "08:02:00", "08:02:00", "B", 2, d1),
    ], ST)
    got = sorted((tuple(r) for r in latest_calls(st).select("stop_sequence", "arrival_time", "stop_id").collect()), key=repr)
    assert got == [(1, "08:02:00", None), (2, "08:02:00", "B")]


def test_preview_is_sorted_top_five(spark):
    segs = spark.createDataFrame(
        [(f"t{i % 7}", "A", "B", i, i, 0, "R", "S", None) for i in range(20)],
        ",".join(f"{c} {t}" for c, t in zip(seg.SEGMENT_COLUMNS, ["string"] * 3 + ["bigint"] * 3 + ["string"] * 2 + ["int"])),
    )
    got = [(r.trip_id, r.start_time_sec) for r in seg.preview_segments(segs).collect()]
    assert got == [("t0", 0), ("t0", 7), ("t0", 14), ("t1", 1), ("t1", 8)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_segment_plan_has_one_window_one_exchange_and_no_python(spark, data_dir):
    import os

    folder = os.path.join(data_dir, "sf0.001")
    st = spark.read.parquet(os.path.join(folder, "stop_times.parquet"))
    trips = spark.read.parquet(os.path.join(folder, "trips.parquet"))
    plan = _plan(seg.trip_segments(st, trips))
    assert plan.count("Window [") == 1
    assert plan.count("hashpartitioning(trip_id") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "stop_times" in line]
    assert scan and "shape_dist_traveled" not in scan[0]


def test_current_segments_share_one_exchange(spark, data_dir):
    import os

    from transit_spark.operators.timetable import current_segments

    folder = os.path.join(data_dir, "sf0.001")
    st = spark.read.parquet(os.path.join(folder, "stop_times.parquet"))
    trips = spark.read.parquet(os.path.join(folder, "trips.parquet"))
    plan = _plan(current_segments(st, trips))
    assert plan.count("hashpartitioning(trip_id") == 1


def test_untimed_calls_between_timed_ones_get_times(spark):
    # Made-up trips: D has usable distances, E a falling one, N none; S starts and ends untimed.
    nan = float("nan")
    calls = [
        ("D", 1, 0, 100, 0.0), ("D", 2, None, None, 1.0), ("D", 3, None, None, 1.0), ("D", 4, 200, None, 4.0),
        ("E", 1, 0, 0, 0.0), ("E", 2, None, None, 3.0), ("E", 3, None, None, 2.0), ("E", 9, 90, 95, 4.0),
        ("N", 1, 0, 0, nan), ("N", 2, None, None, 3.0), ("N", 3, 10, 10, 9.0),
        ("S", 1, None, None, 0.0), ("S", 2, None, 7, 1.0), ("S", 3, None, None, 2.0),
    ]
    table = spark.createDataFrame(
        [(t, s, "X", a, d, x) for t, s, a, d, x in calls],
        "trip_id string, stop_sequence int, stop_id string, arrival_time_sec bigint, departure_time_sec bigint, shape_dist_traveled double",
    )
    got = {(r.trip_id, r.stop_sequence): (r.arrival_sec, r.departure_sec, r.filled) for r in interpolate_times(table).collect()}
    assert got == {
        ("D", 1): (0, 100, False), ("D", 2): (125, 125, True), ("D", 3): (125, 125, True), ("D", 4): (200, 200, False),
        ("E", 1): (0, 0, False), ("E", 2): (30, 30, True), ("E", 3): (60, 60, True), ("E", 9): (90, 95, False),
        ("N", 1): (0, 0, False), ("N", 2): (5, 5, True), ("N", 3): (10, 10, False),
        ("S", 1): (None, None, False), ("S", 2): (7, 7, False), ("S", 3): (None, None, False),
    }


def test_fastest_rides_are_found_without_sorting_all_rides(spark):
    rides = [("A", "B", None, "R1"), ("A", "B", 90, "R3"), ("A", "B", 90, "R2"), ("A", "B", 95, "R0"), ("B", "C", None, "R5"), ("B", "C", None, "R4")]
    edges = net.travel_edges(spark.createDataFrame(rides, "from_stop_id string, to_stop_id string, duration_sec bigint, route_id string"))
    assert {tuple(row) for row in edges.collect()} == {("A", "B", 90, "R2", 4), ("B", "C", None, "R4", 2)}
    first = [line for line in edges._jdf.queryExecution().executedPlan().toString().splitlines() if "Aggregate" in line][-1]
    assert "HashAggregate" in first
