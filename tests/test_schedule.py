import math
import random

from pyspark.sql import functions as F
from transit_spark.operators import schedule as sch


def test_neighbour_gaps_match_sorted_differences(spark):
    rnd = random.Random(5)
    rows = []
    for g in ["hot", "cold", "one"]:
        n = {"hot": 400, "cold": 12, "one": 1}[g]
        rows += [(g, rnd.randint(-100, 100_000)) for _ in range(n)]
    rows += [("hot", 5000), ("hot", 5000)]
    df = spark.createDataFrame(rows, "k string, v bigint")
    got = {r.k: (r.n, r.min_gap, r.avg_gap, r.max_gap) for r in sch.neighbour_gaps(df, ["k"], "v", bucket=300).collect()}
    for g in ["hot", "cold", "one"]:
        vals = sorted(v for k, v in rows if k == g)
        gaps = [b - a for a, b in zip(vals, vals[1:])]
        want = (len(vals), min(gaps), sum(gaps) / len(gaps), max(gaps)) if gaps else (1, None, None, None)
        n, mn, avg, mx = got[g]
        assert (n, mn, mx) == (want[0], want[1], want[3])
        assert (avg is None and want[2] is None) or math.isclose(avg, want[2])


def test_quantiles_exact_for_small_groups(spark):
    rnd = random.Random(2)
    rows = [("A", "B", rnd.randint(0, 500)) for _ in range(57)] + [("A", "C", 7)]
    segs = spark.createDataFrame(
        [("t", a, b, 0, 0, d, "R", "S", 0) for a, b, d in rows],
        "trip_id string, from_stop_id string, to_stop_id string, start_time_sec bigint, end_time_sec bigint, "
        "duration_sec bigint, route_id string, service_id string, direction_id int",
    )
    got = {(r.from_stop_id, r.to_stop_id): (r.n, r.p50, r.p90) for r in sch.segment_duration_quantiles(segs).collect()}
    vals = sorted(d for a, b, d in rows if b == "B")
    def exact(q):
        return vals[max(1, math.ceil(q * len(vals))) - 1]

    assert got[("A", "B")] == (57, exact(0.5), exact(0.9))
    assert got[("A", "C")] == (1, 7, 7)


def test_approx_trips_within_tolerance(spark):
    rows = [(f"S{s}", f"T{t}") for s in range(5) for t in range(2000 * (s + 1)) if t % (s + 1) == 0]
    df = spark.createDataFrame(rows, "stop_id string, trip_id string")
    for r in sch.approx_trips_per_stop(df).collect():
        exact = sum(1 for s, _ in rows if s == r.stop_id)
        assert r.calls == exact
        assert abs(r.approx_trips - exact) <= 0.05 * exact


def test_patterns_that_only_leave_out_stops_lie_within_the_main_one(spark):
    trips = {1: "ABCAD", 2: "ABCAD", 3: "AAD", 4: "ACBD", 5: "AD", 6: "ADA", 7: "AD"}
    calls = [(str(t), 10 * n, stop) for t, stops in trips.items() for n, stop in enumerate(stops)]
    calls += [("1", 5, None), ("8", 1, None)]
    current = spark.createDataFrame(calls, "trip_id string, stop_sequence int, stop_id string").repartition(3)
    # Trip 7 runs on another route too, and trip 1 was sent twice.
    lines = [(str(t), "R", None) for t in [*trips, 1, 8] if t != 5] + [("7", "S", 1), ("5", "S", 1)]
    rows = sch.trip_patterns(current, spark.createDataFrame(lines, "trip_id string, route_id string, direction_id int")).collect()
    got = {(r.route_id, r.pattern_rank): ("".join(r.stops), r.trips, r.within_main) for r in rows}
    assert got == {
        ("R", 1): ("ABCAD", 2, True), ("R", 2): ("AAD", 1, True), ("R", 3): ("ACBD", 1, False), ("R", 4): ("AD", 1, True),
        ("R", 5): ("ADA", 1, False), ("S", 1): ("AD", 2, True),
    }
