"""Reference SQL (DuckDB) for the profiling, quality and analytics reports."""

from transit_spark.plans.sql_common import (
    CURRENT_CTE,
    CURRENT_SEGMENTS_CTES,
    NETWORK_CTES,
    TIMED_CTE,
    compact_date_sql,
    seconds_sql,
)

STANDARDIZE_DATES_SQL = f"""
SELECT service_id, monday, tuesday, wednesday, thursday, friday, saturday, sunday,
       strftime({compact_date_sql('start_date')}, '%Y-%m-%d') AS start_date,
       strftime({compact_date_sql('end_date')}, '%Y-%m-%d') AS end_date
FROM calendar"""

ORPHAN_STOP_TIMES_TRIPS_SQL = """
SELECT trip_id, count(*) AS calls, count(DISTINCT stop_id) AS distinct_stops, min(loaded_at) AS first_loaded_at
FROM stop_times WHERE trip_id NOT IN (SELECT trip_id FROM trips) GROUP BY trip_id"""

UNKNOWN_STOP_REFERENCES_SQL = """
WITH refs AS (
  SELECT 'stop_times' AS source, stop_id FROM stop_times
  UNION ALL SELECT 'transfer_from', from_stop_id FROM transfers
  UNION ALL SELECT 'transfer_to', to_stop_id FROM transfers)
SELECT source, stop_id, count(*) AS uses FROM refs
WHERE stop_id IS NOT NULL AND stop_id NOT IN (SELECT stop_id FROM stops)
GROUP BY source, stop_id"""

DUPLICATE_STOP_IDS_SQL = """
SELECT stop_id, count(*) AS lines, arg_max_null(stop_name, source_row) AS kept_name,
       list(stop_name ORDER BY source_row) AS names,
       count(DISTINCT (stop_lat, stop_lon)) > 1 AS moved
FROM stops GROUP BY stop_id HAVING count(*) >= 2"""

CONFLICTING_TRIP_ROWS_SQL = """
SELECT trip_id, count(*) AS rows, count(DISTINCT t) AS distinct_rows, count(DISTINCT t) > 1 AS conflicting,
       list(DISTINCT route_id ORDER BY route_id) FILTER (WHERE route_id IS NOT NULL) AS route_ids,
       count(*) AS segment_copies
FROM trips t GROUP BY trip_id HAVING count(*) >= 2"""

TRANSFER_QUALITY_REPORT_SQL = """
WITH t AS (SELECT *, max(source_row) OVER (PARTITION BY from_stop_id, to_stop_id) AS latest FROM transfers),
s AS (
  SELECT *, CASE WHEN from_stop_id IS NULL OR to_stop_id IS NULL THEN 'null_end'
                 WHEN from_stop_id = to_stop_id THEN 'self'
                 WHEN from_stop_id NOT IN (SELECT stop_id FROM stops) OR to_stop_id NOT IN (SELECT stop_id FROM stops) THEN 'dangling'
                 WHEN source_row < latest THEN 'superseded'
                 WHEN min_transfer_time IS NULL OR min_transfer_time <= 0 THEN 'defaulted'
                 ELSE 'ok' END AS status
  FROM t)
SELECT source_row, from_stop_id, to_stop_id, min_transfer_time,
       CAST(CASE WHEN status IN ('superseded', 'defaulted', 'ok')
            THEN CASE WHEN min_transfer_time > 0 THEN min_transfer_time ELSE 180 END END AS BIGINT) AS weight,
       status
FROM s"""

POPULAR_OD_PAIRS_SQL = """
WITH g AS (
  SELECT origin, destination, count(DISTINCT request_id) AS requests FROM route_requests
  WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY origin, destination)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, origin, destination) AS INTEGER) AS rank, origin, destination, requests
FROM g ORDER BY requests DESC, origin, destination LIMIT 20"""

STOP_DWELL_TIMES_SQL = f"""WITH {CURRENT_CTE}
SELECT stop_id, count(*) AS calls, avg(departure_time_sec - arrival_time_sec) AS avg_dwell_sec,
       max(departure_time_sec - arrival_time_sec) AS max_dwell_sec,
       count(*) FILTER (WHERE departure_time_sec = arrival_time_sec) AS zero_dwell
FROM cur WHERE stop_id IS NOT NULL AND arrival_time_sec IS NOT NULL AND departure_time_sec IS NOT NULL
GROUP BY stop_id"""

STOP_SERVICE_SPAN_SQL = f"""WITH {CURRENT_CTE}
SELECT c.stop_id, t.service_id, min(c.departure_time_sec) AS first_departure_sec,
       max(c.departure_time_sec) AS last_departure_sec, count(DISTINCT c.trip_id) AS trips
FROM cur c JOIN (SELECT DISTINCT trip_id, service_id FROM trips) t ON c.trip_id = t.trip_id
WHERE c.stop_id IS NOT NULL AND c.departure_time_sec IS NOT NULL
GROUP BY c.stop_id, t.service_id"""

_TRIP_SUMMARIES = """
SELECT trip_id, count(*) AS calls,
       arg_min_null(stop_id, stop_sequence) AS first_stop_id, arg_max_null(stop_id, stop_sequence) AS last_stop_id,
       arg_min_null(departure_time_sec, stop_sequence) AS first_departure_sec,
       arg_max_null(arrival_time_sec, stop_sequence) AS last_arrival_sec,
       arg_max_null(arrival_time_sec, stop_sequence) - arg_min_null(departure_time_sec, stop_sequence) AS run_sec
FROM cur GROUP BY trip_id"""

TRIP_SUMMARIES_SQL = f"WITH {CURRENT_CTE} {_TRIP_SUMMARIES}"

ROUTE_RUN_TIMES_SQL = f"""WITH {CURRENT_CTE}, s AS ({_TRIP_SUMMARIES})
SELECT t.route_id, t.direction_id, count(DISTINCT s.trip_id) AS trips, min(s.run_sec) AS min_run_sec,
       avg(s.run_sec) AS avg_run_sec, max(s.run_sec) AS max_run_sec
FROM s JOIN (SELECT DISTINCT trip_id, route_id, direction_id FROM trips) t ON s.trip_id = t.trip_id
GROUP BY t.route_id, t.direction_id"""

# A pattern lies within the main one if it matches that with any stops in between.
TRIP_PATTERNS_SQL = f"""WITH RECURSIVE {CURRENT_CTE},
s AS (SELECT trip_id, list(stop_id ORDER BY stop_sequence) AS stops FROM cur WHERE stop_id IS NOT NULL GROUP BY trip_id),
p AS (
  SELECT t.route_id, t.direction_id, s.stops, count(*) AS trips
  FROM s JOIN (SELECT DISTINCT trip_id, route_id, direction_id FROM trips) t ON t.trip_id = s.trip_id GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER w AS pattern_rank, first_value(stops) OVER w AS main
  FROM p WINDOW w AS (PARTITION BY route_id, direction_id ORDER BY trips DESC, stops)),
walk(route_id, direction_id, pattern_rank, stops, rest) AS (
  SELECT route_id, direction_id, pattern_rank, stops, main FROM r
  UNION ALL
  SELECT route_id, direction_id, pattern_rank, CASE WHEN stops[1] = rest[1] THEN stops[2:] ELSE stops END, rest[2:]
  FROM walk WHERE len(stops) > 0 AND len(rest) > 0),
inside AS (SELECT DISTINCT route_id, direction_id, pattern_rank FROM walk WHERE len(stops) = 0)
SELECT r.route_id, r.direction_id, CAST(r.pattern_rank AS INTEGER) AS pattern_rank, r.stops, r.trips,
       i.pattern_rank IS NOT NULL AS within_main
FROM r LEFT JOIN inside i ON i.route_id IS NOT DISTINCT FROM r.route_id AND i.direction_id IS NOT DISTINCT FROM r.direction_id
  AND i.pattern_rank = r.pattern_rank"""

STOP_HOURLY_DEPARTURES_SQL = f"""WITH {CURRENT_CTE}
SELECT stop_id, CAST(floor(departure_time_sec / 3600) AS INTEGER) AS hour, count(*) AS departures,
       count(DISTINCT trip_id) AS trips
FROM cur WHERE stop_id IS NOT NULL AND departure_time_sec IS NOT NULL GROUP BY ALL"""

ROUTE_HEADWAYS_SQL = f"""WITH {CURRENT_CTE},
d AS (
  SELECT DISTINCT t.route_id, t.direction_id, t.service_id, c.stop_id, c.trip_id, c.departure_time_sec AS dep
  FROM cur c JOIN trips t ON c.trip_id = t.trip_id
  WHERE c.stop_id IS NOT NULL AND c.departure_time_sec IS NOT NULL),
g AS (
  SELECT *, dep - lag(dep) OVER (PARTITION BY route_id, direction_id, service_id, stop_id ORDER BY dep) AS gap FROM d)
SELECT route_id, direction_id, service_id, stop_id, count(*) AS departures, min(gap) AS min_headway_sec,
       avg(gap) AS avg_headway_sec, max(gap) AS max_headway_sec
FROM g GROUP BY route_id, direction_id, service_id, stop_id"""

BUSIEST_STOP_PAIRS_SQL = f"""WITH {CURRENT_SEGMENTS_CTES},
g AS (
  SELECT from_stop_id, to_stop_id, count(DISTINCT trip_id) AS trips FROM segments
  WHERE from_stop_id IS NOT NULL AND to_stop_id IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, from_stop_id, to_stop_id) AS INTEGER) AS rank, from_stop_id, to_stop_id, trips
FROM g ORDER BY trips DESC, from_stop_id, to_stop_id LIMIT 100"""

SHARED_CORRIDORS_SQL = f"""WITH {CURRENT_SEGMENTS_CTES}
SELECT from_stop_id, to_stop_id, count(DISTINCT route_id) AS n_routes,
       list(DISTINCT route_id ORDER BY route_id) FILTER (WHERE route_id IS NOT NULL) AS routes,
       count(DISTINCT trip_id) AS trips
FROM segments WHERE from_stop_id IS NOT NULL AND to_stop_id IS NOT NULL
GROUP BY from_stop_id, to_stop_id HAVING count(DISTINCT route_id) >= 2"""

STOP_PAIR_DURATION_STATS_SQL = f"""WITH {CURRENT_SEGMENTS_CTES}
SELECT from_stop_id, to_stop_id, count(*) AS n_segments, count(*) FILTER (WHERE duration_sec IS NULL) AS n_null,
       min(duration_sec) AS min_sec, max(duration_sec) AS max_sec, avg(duration_sec) AS avg_sec
FROM segments WHERE from_stop_id IS NOT NULL AND to_stop_id IS NOT NULL GROUP BY ALL"""

SEGMENT_DURATION_BY_HOUR_SQL = f"""WITH {CURRENT_SEGMENTS_CTES}
SELECT route_id, CAST(floor(start_time_sec / 3600) AS INTEGER) AS hour, count(*) AS segments,
       avg(duration_sec) AS avg_sec, max(duration_sec) AS max_sec
FROM segments WHERE duration_sec > 0 AND duration_sec < 3600 AND start_time_sec IS NOT NULL GROUP BY ALL"""

NON_MONOTONIC_TRIPS_SQL = f"""WITH {CURRENT_CTE},
c AS (SELECT *, lead(arrival_time_sec) OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS next_arr FROM cur),
g AS (
  SELECT trip_id, count(*) AS calls, count(*) FILTER (WHERE next_arr < departure_time_sec) AS backward_steps,
         count(*) FILTER (WHERE departure_time_sec < arrival_time_sec) AS negative_dwells
  FROM c GROUP BY trip_id)
SELECT * FROM g WHERE backward_steps + negative_dwells > 0"""

MISSING_COORDINATE_STOPS_SQL = f"""WITH {NETWORK_CTES}, {CURRENT_CTE},
calls AS (SELECT stop_id, count(*) AS calls FROM cur WHERE stop_id IS NOT NULL GROUP BY stop_id)
SELECT s.stop_id, s.stop_name,
       CASE WHEN s.stop_lat IS NULL OR s.stop_lon IS NULL THEN 'missing' ELSE 'zero' END AS problem,
       coalesce(c.calls, 0) AS calls
FROM snodes s LEFT JOIN calls c ON c.stop_id = s.stop_id
WHERE s.stop_lat IS NULL OR s.stop_lon IS NULL OR (s.stop_lat = 0 AND s.stop_lon = 0)"""

# The dates on which each service runs.
ACTIVE_SERVICE_CTES = f"""
weekly AS (
  SELECT service_id, CAST(d AS DATE) AS service_date
  FROM (SELECT *, {compact_date_sql('start_date')} AS s, {compact_date_sql('end_date')} AS e FROM calendar) c,
       generate_series(c.s, c.e, INTERVAL 1 DAY) g(d)
  WHERE c.s IS NOT NULL AND c.e IS NOT NULL
    AND [sunday, monday, tuesday, wednesday, thursday, friday, saturday][dayofweek(d) + 1] = 1),
ex AS (
  SELECT service_id, {compact_date_sql('date')} AS service_date,
         bool_or(exception_type = 1) AS added_ex, bool_or(exception_type = 2) AS removed
  FROM calendar_dates WHERE {compact_date_sql('date')} IS NOT NULL AND exception_type IN (1, 2) GROUP BY ALL),
active AS (
  SELECT coalesce(w.service_id, x.service_id) AS service_id, coalesce(w.service_date, x.service_date) AS service_date,
         w.service_id IS NULL AS added
  FROM weekly w FULL OUTER JOIN ex x ON w.service_id = x.service_id AND w.service_date = x.service_date
  WHERE (w.service_id IS NOT NULL OR coalesce(x.added_ex, false)) AND NOT coalesce(x.removed, false))"""

ACTIVE_SERVICE_DATES_SQL = f"WITH {ACTIVE_SERVICE_CTES} SELECT * FROM active"

TRIPS_PER_SERVICE_DATE_SQL = f"""WITH {ACTIVE_SERVICE_CTES},
tc AS (SELECT DISTINCT t.service_id, t.trip_id, t.trip_id IN (SELECT trip_id FROM stop_times) AS has_calls FROM trips t)
SELECT a.service_date, count(DISTINCT a.service_id) AS services, count(DISTINCT tc.trip_id) AS trips,
       count(DISTINCT tc.trip_id) FILTER (WHERE tc.has_calls) AS trips_with_calls
FROM active a LEFT JOIN tc ON tc.service_id = a.service_id GROUP BY a.service_date"""

VALIDATE_STOP_TIMES_SQL = f"""WITH {TIMED_CTE},
n AS (SELECT *, row_number() OVER (PARTITION BY trip_id, arrival_time, departure_time, stop_id, stop_sequence, stop_headsign,
  pickup_type, drop_off_type, timepoint, shape_dist_traveled, loaded_at) AS copy FROM timed)
SELECT trip_id, stop_sequence, stop_id, arrival_time, departure_time, loaded_at,
  CASE WHEN stop_id IS NULL THEN 'null_stop'
       WHEN trip_id NOT IN (SELECT trip_id FROM trips) THEN 'orphan_trip'
       WHEN stop_id NOT IN (SELECT stop_id FROM stops) THEN 'unknown_stop'
       WHEN (arrival_time IS NOT NULL AND arrival_time_sec IS NULL) OR (departure_time IS NOT NULL AND departure_time_sec IS NULL) THEN 'bad_time'
       WHEN departure_time_sec < arrival_time_sec THEN 'departs_before_arrival'
       WHEN copy > 1 THEN 'duplicate'
       ELSE 'ok' END AS status
FROM n"""

TRAINING_ROWS_SQL = f"""WITH {NETWORK_CTES}
SELECT trip_id, route_id, direction_id, start_time_sec, from_stop_id, to_stop_id, duration_sec
FROM segments WHERE duration_sec > 0 AND duration_sec < 3600"""

ENCODE_ROUTES_SQL = f"""WITH {NETWORK_CTES},
tr AS (SELECT * FROM segments WHERE duration_sec > 0 AND duration_sec < 3600)
SELECT route_id, CAST(row_number() OVER (ORDER BY route_id) - 1 AS INTEGER) AS route_code
FROM (SELECT DISTINCT route_id FROM tr WHERE route_id IS NOT NULL)"""

ENCODE_STOPS_SQL = f"""WITH {NETWORK_CTES},
tr AS (SELECT * FROM segments WHERE duration_sec > 0 AND duration_sec < 3600)
SELECT stop_id, CAST(row_number() OVER (ORDER BY stop_id) - 1 AS INTEGER) AS stop_code
FROM (SELECT from_stop_id AS stop_id FROM tr UNION SELECT to_stop_id FROM tr) WHERE stop_id IS NOT NULL"""


def _null_counts(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS rows, nulls
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE nulls)"""


NULL_PROFILE_SQL = "WITH p AS (" + "\nUNION ALL\n".join(
    _null_counts(t) for t in ("stops", "routes", "trips", "stop_times", "transfers", "calendar", "calendar_dates")
) + ") SELECT table_name, column_name, rows, nulls, 100.0 * nulls / rows AS missing_pct FROM p"

HIGH_MISSING_COLUMNS_SQL = f"""WITH q AS ({NULL_PROFILE_SQL})
SELECT table_name, column_name, missing_pct FROM q WHERE missing_pct > 10"""

PEAK_TRIPS_IN_SERVICE_SQL = f"""WITH {CURRENT_CTE}, s AS ({_TRIP_SUMMARIES}), {ACTIVE_SERVICE_CTES},
r AS (
  SELECT DISTINCT a.service_date, t.route_id, s.trip_id, s.first_departure_sec AS b, s.last_arrival_sec AS e
  FROM s JOIN trips t ON t.trip_id = s.trip_id JOIN active a ON a.service_id = t.service_id WHERE s.run_sec > 0),
m AS (
  SELECT x.service_date, x.route_id, x.b, count(DISTINCT y.trip_id) AS n
  FROM (SELECT DISTINCT service_date, route_id, b FROM r) x
  JOIN r y ON x.service_date = y.service_date AND x.route_id IS NOT DISTINCT FROM y.route_id AND y.b <= x.b AND y.e > x.b
  GROUP BY ALL),
p AS (SELECT service_date, route_id, max(n) AS peak_trips, arg_min(b, (-n, b)) AS peak_start_sec FROM m GROUP BY ALL),
c AS (SELECT service_date, route_id, count(*) AS trips FROM r GROUP BY ALL)
SELECT p.service_date, p.route_id, c.trips, p.peak_trips, p.peak_start_sec
FROM p JOIN c ON p.service_date = c.service_date AND p.route_id IS NOT DISTINCT FROM c.route_id"""

# Each untimed call looks up its timed neighbours and the distances between them.
INTERPOLATE_STOP_TIMES_SQL = f"""WITH {CURRENT_CTE},
c AS (
  SELECT trip_id, stop_sequence, stop_id, coalesce(arrival_time_sec, departure_time_sec) AS a,
         coalesce(departure_time_sec, arrival_time_sec) AS d,
         CASE WHEN isfinite(shape_dist_traveled) THEN shape_dist_traveled END AS x,
         row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS i FROM cur),
g AS (
  SELECT u.trip_id, u.i, max(b.i) FILTER (WHERE b.i < u.i) AS i0, min(b.i) FILTER (WHERE b.i > u.i) AS i1
  FROM c u JOIN c b ON u.trip_id = b.trip_id AND b.a IS NOT NULL WHERE u.a IS NULL GROUP BY ALL),
s AS (
  SELECT g.trip_id, g.i, g.i0, g.i1, list(m.x ORDER BY m.i) AS xs
  FROM g JOIN c m ON g.trip_id = m.trip_id AND m.i BETWEEN g.i0 AND g.i1 GROUP BY ALL),
f AS (
  SELECT s.trip_id, s.i, p.d + (n.a - p.d) * CASE
      WHEN len(list_filter(xs, lambda v: v IS NULL)) = 0 AND xs = list_sort(xs) AND xs[-1] > xs[1]
      THEN (xs[s.i - i0 + 1] - xs[1]) / (xs[-1] - xs[1]) ELSE (s.i - i0) / (i1 - i0) END AS t
  FROM s JOIN c p ON p.trip_id = s.trip_id AND p.i = s.i0 JOIN c n ON n.trip_id = s.trip_id AND n.i = s.i1)
SELECT c.trip_id, c.stop_sequence, c.stop_id, coalesce(c.a, f.t)::DOUBLE AS arrival_sec,
       coalesce(c.d, f.t)::DOUBLE AS departure_sec, f.t IS NOT NULL AS filled
FROM c LEFT JOIN f ON f.trip_id = c.trip_id AND f.i = c.i"""

# Calls at known stops decide about trips, and these about calls.
PUBLISH_TIMETABLE_SQL = f"""WITH {CURRENT_CTE}, {ACTIVE_SERVICE_CTES},
placed AS (SELECT trip_id, stop_id IN (SELECT stop_id FROM stops WHERE stop_id IS NOT NULL) AS known FROM cur),
sound AS (
  SELECT trip_id FROM (SELECT DISTINCT * FROM trips) GROUP BY trip_id
  HAVING count(*) = 1 AND any_value(route_id) IN (SELECT route_id FROM routes WHERE route_id IS NOT NULL)
     AND any_value(service_id) IN (SELECT service_id FROM active WHERE service_id IS NOT NULL)
     AND trip_id IN (SELECT trip_id FROM placed WHERE known AND trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) >= 2)),
pairs AS (SELECT DISTINCT from_stop_id AS a, to_stop_id AS b FROM transfers WHERE from_stop_id IS NOT NULL AND to_stop_id IS NOT NULL)
SELECT 'stops' AS table_name, count(*) AS candidates, count(*) AS published FROM (SELECT DISTINCT stop_id FROM stops)
UNION ALL SELECT 'routes', count(*), count(*) FROM routes
UNION ALL SELECT 'service_dates', count(*), count(*) FROM active
UNION ALL SELECT 'trips', count(*), (SELECT count(*) FROM sound) FROM (SELECT DISTINCT trip_id FROM trips)
UNION ALL SELECT 'stop_times', count(*), count(*) FILTER (WHERE known AND trip_id IN (SELECT trip_id FROM sound)) FROM placed
UNION ALL SELECT 'transfers', count(*), count(*) FILTER (WHERE a IN (SELECT stop_id FROM stops) AND b IN (SELECT stop_id FROM stops)) FROM pairs"""
