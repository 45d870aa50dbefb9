"""Reference SQL (DuckDB) for the segment, network and request-check jobs."""

from transit_spark.plans.sql_common import (
    CURRENT_CTE,
    CURRENT_SEGMENTS_CTES,
    NETWORK_CTES,
    NEXT_CTE,
    SEGMENTS_CTES,
    TIMED_CTE,
    haversine_sql,
    seconds_sql,
)

TRAVEL_EDGES_SQL = f"WITH {NETWORK_CTES} SELECT * FROM travel"

STOP_NODES_SQL = f"WITH {NETWORK_CTES} SELECT * FROM snodes"

TRANSFER_EDGES_SQL = """
SELECT source_row, from_stop_id, to_stop_id,
       CAST(CASE WHEN min_transfer_time > 0 THEN min_transfer_time ELSE 180 END AS BIGINT) AS weight
FROM transfers
WHERE from_stop_id IS NOT NULL AND to_stop_id IS NOT NULL AND from_stop_id <> to_stop_id"""

GRAPH_NODES_SQL = f"WITH {NETWORK_CTES} SELECT * FROM gnodes"

VALID_TRANSFERS_SQL = f"""WITH {NETWORK_CTES}
SELECT source_row, from_stop_id, to_stop_id,
       CAST(CASE WHEN status IN ('kept', 'dangling') THEN w END AS BIGINT) AS weight, status
FROM tchk"""

BUILD_STOP_NETWORK_SQL = f"WITH {NETWORK_CTES} SELECT * FROM edges"

GRAPH_STATS_SQL = f"""WITH {NETWORK_CTES}
SELECT (SELECT count(*) FROM gnodes) AS n_nodes, count(*) AS n_edges,
       count(*) FILTER (WHERE edge_type = 'travel') AS n_travel,
       count(*) FILTER (WHERE edge_type = 'transfer') AS n_transfer,
       count(*) FILTER (WHERE weight IS NULL) AS n_null_weight
FROM edges"""

OVERRIDDEN_RIDES_SQL = f"""WITH {NETWORK_CTES}
SELECT r.from_stop_id, r.to_stop_id, r.weight AS ride_sec, t.weight AS transfer_sec, r.route_id,
       (r.weight IS NOT NULL AND r.weight < t.weight) AS slower
FROM travel r JOIN tlatest t ON r.from_stop_id = t.from_stop_id AND r.to_stop_id = t.to_stop_id"""

TRANSFER_DISTANCES_SQL = f"""WITH {NETWORK_CTES},
te AS ({TRANSFER_EDGES_SQL})
SELECT te.source_row, te.from_stop_id, te.to_stop_id, te.weight,
       {haversine_sql('a.stop_lat', 'a.stop_lon', 'b.stop_lat', 'b.stop_lon')} AS distance_m,
       {haversine_sql('a.stop_lat', 'a.stop_lon', 'b.stop_lat', 'b.stop_lon')} / te.weight AS speed_mps
FROM te LEFT JOIN snodes a ON a.stop_id = te.from_stop_id LEFT JOIN snodes b ON b.stop_id = te.to_stop_id"""

# One row per request_id (re-deliveries are identical rows).
_REQUESTS_CTE = """reqs AS (SELECT DISTINCT ON (request_id) * FROM route_requests)"""

STRAIGHT_LINE_SECONDS_SQL = f"""WITH {NETWORK_CTES}, {_REQUESTS_CTE}
SELECT r.request_id, r.origin, r.destination,
       {haversine_sql('a.stop_lat', 'a.stop_lon', 'b.stop_lat', 'b.stop_lon')} AS distance_m,
       coalesce({haversine_sql('a.stop_lat', 'a.stop_lon', 'b.stop_lat', 'b.stop_lon')} / 10.0, 0.0) AS estimate_sec
FROM reqs r LEFT JOIN gnodes a ON a.stop_id = r.origin LEFT JOIN gnodes b ON b.stop_id = r.destination"""

VALIDATE_REQUESTS_SQL = f"""WITH {NETWORK_CTES}, {_REQUESTS_CTE},
chk AS (
  SELECT r.request_id, r.origin, r.destination,
         coalesce(r.origin IN (SELECT stop_id FROM gnodes), false) AS origin_known,
         coalesce(r.destination IN (SELECT stop_id FROM gnodes), false) AS destination_known
  FROM reqs r)
SELECT request_id, origin, destination, origin_known, destination_known,
       (origin_known AND destination_known AND origin = destination) AS same_stop,
       CASE WHEN origin_known AND destination_known THEN 'valid' ELSE 'unknown_stop' END AS status
FROM chk"""

NEXT_STOP_CALLS_SQL = f"""WITH {TIMED_CTE}, {NEXT_CTE.format(src='timed')}
SELECT trip_id, stop_sequence, stop_id, departure_time_sec, arrival_time_sec, next_stop_id, next_arrival_sec FROM nxt"""

TIME_TEXT_SECONDS_SQL = f"""
WITH texts AS (SELECT arrival_time AS t FROM stop_times UNION ALL SELECT departure_time FROM stop_times)
SELECT t AS time_text, {seconds_sql('t')} AS seconds, count(*) AS uses
FROM texts WHERE t IS NOT NULL GROUP BY t"""

BUILD_TRIP_SEGMENTS_SQL = f"WITH {SEGMENTS_CTES} SELECT * FROM segments"

PREVIEW_SEGMENTS_SQL = f"""WITH {SEGMENTS_CTES}
SELECT * FROM segments
ORDER BY trip_id NULLS FIRST, from_stop_id NULLS FIRST, to_stop_id NULLS FIRST, start_time_sec NULLS FIRST,
         end_time_sec NULLS FIRST, duration_sec NULLS FIRST, route_id NULLS FIRST, service_id NULLS FIRST,
         direction_id NULLS FIRST
LIMIT 5"""

LOAD_FEED_TABLES_SQL = f"WITH {TIMED_CTE} SELECT * FROM timed"

CLUSTER_STOP_TIMES_SQL = f"""WITH {TIMED_CTE}
SELECT trip_id, stop_sequence, stop_id, arrival_time, departure_time, arrival_time_sec, departure_time_sec, loaded_at
FROM timed"""

MERGE_STOP_TIME_UPDATES_SQL = f"""WITH {CURRENT_CTE}
SELECT trip_id, stop_sequence, arrival_time, departure_time, stop_id, stop_headsign, pickup_type, drop_off_type,
       timepoint, shape_dist_traveled, loaded_at, arrival_time_sec, departure_time_sec
FROM cur"""

INGEST_DISTINCT_STOP_TIMES_SQL = f"WITH {TIMED_CTE} SELECT DISTINCT * FROM timed"

CURRENT_SEGMENTS_SQL = f"WITH {CURRENT_SEGMENTS_CTES} SELECT * FROM segments"

# Every version of each call; states of one moment are ranked as versions of a call are.
TIMETABLE_HISTORY_SQL = """WITH states AS (
  SELECT trip_id, stop_sequence, loaded_at, arrival_time, departure_time, stop_id FROM stop_times
  QUALIFY row_number() OVER (PARTITION BY trip_id, stop_sequence, loaded_at ORDER BY arrival_time DESC NULLS LAST,
    departure_time DESC NULLS LAST, stop_id DESC NULLS LAST) = 1),
changes AS (
  SELECT * FROM states WINDOW landings AS (PARTITION BY trip_id, stop_sequence ORDER BY loaded_at)
  QUALIFY row_number() OVER landings = 1 OR arrival_time IS DISTINCT FROM lag(arrival_time) OVER landings
    OR departure_time IS DISTINCT FROM lag(departure_time) OVER landings OR stop_id IS DISTINCT FROM lag(stop_id) OVER landings)
SELECT trip_id, stop_sequence, CAST(row_number() OVER landings AS INTEGER) AS version, arrival_time, departure_time, stop_id,
       loaded_at AS valid_from, lead(loaded_at) OVER landings AS valid_to
FROM changes WINDOW landings AS (PARTITION BY trip_id, stop_sequence ORDER BY loaded_at)"""

# Every stop compared with all stops at nearly the same latitude.
SUGGEST_TRANSFERS_SQL = f"""WITH {NETWORK_CTES}, {CURRENT_CTE},
served AS (
  SELECT DISTINCT c.stop_id, t.route_id FROM cur c JOIN trips t ON t.trip_id = c.trip_id
  WHERE c.stop_id IS NOT NULL AND t.route_id IS NOT NULL),
placed AS (
  SELECT stop_id, stop_lat AS lat, stop_lon AS lon FROM snodes
  WHERE stop_lat BETWEEN -90 AND 90 AND stop_lon BETWEEN -180 AND 180 AND (stop_lat <> 0 OR stop_lon <> 0)
    AND stop_id IN (SELECT stop_id FROM served)),
near AS (
  SELECT a.stop_id AS from_stop_id, b.stop_id AS to_stop_id, {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance_m
  FROM placed a JOIN placed b ON b.lat BETWEEN a.lat - 0.002 AND a.lat + 0.002 AND a.stop_id <> b.stop_id)
SELECT n.from_stop_id, n.to_stop_id, any_value(n.distance_m) AS distance_m, count(*) AS new_lines
FROM near n JOIN served s ON s.stop_id = n.to_stop_id
WHERE n.distance_m <= 200 AND NOT EXISTS (FROM served h WHERE h.stop_id = n.from_stop_id AND h.route_id = s.route_id)
  AND NOT EXISTS (FROM transfers t WHERE t.from_stop_id = n.from_stop_id AND t.to_stop_id = n.to_stop_id)
GROUP BY n.from_stop_id, n.to_stop_id"""
