"""Reference SQL (DuckDB) for journeys that begin at a wished time."""

from transit_spark.plans.reports_sql import ACTIVE_SERVICE_CTES
from transit_spark.plans.sql_common import CURRENT_CTE, NETWORK_CTES, NEXT_CTE, SEGMENTS_SELECT, compact_date_sql, seconds_sql

# Status and least duration of every journey; the stops of a journey are not determined.
TIMED_JOURNEY_SECONDS_SQL = f"""WITH RECURSIVE {NETWORK_CTES}, {ACTIVE_SERVICE_CTES}, {CURRENT_CTE},
current_segments AS (WITH {NEXT_CTE.format(src='cur')} {SEGMENTS_SELECT}),
links AS (
  SELECT s.from_stop_id AS a, s.to_stop_id AS b, epoch(a.service_date)::BIGINT + s.start_time_sec AS starts, s.duration_sec AS took
  FROM current_segments s JOIN active a ON a.service_id = s.service_id WHERE s.duration_sec >= 0
  UNION ALL
  SELECT from_stop_id, to_stop_id, NULL, weight FROM edges WHERE edge_type = 'transfer'),
wishes AS (
  SELECT DISTINCT ON (request_id) request_id, origin, destination,
         epoch({compact_date_sql('travel_date')})::BIGINT + {seconds_sql('depart_after')} AS departs
  FROM departure_requests),
known AS (
  SELECT *, CASE WHEN departs IS NULL THEN 'bad_time'
                 WHEN origin IN (SELECT stop_id FROM gnodes) AND destination IN (SELECT stop_id FROM gnodes) THEN 'ok'
                 ELSE 'unknown_stop' END AS checked
  FROM wishes),
lab(id, node, arrives, departs) USING KEY (id, node) AS (
  SELECT request_id, origin, departs, departs FROM known WHERE checked = 'ok'
  UNION
  SELECT x.id, x.node, x.arrives, x.departs FROM (
    SELECT lab.id, l.b AS node, min(coalesce(l.starts, lab.arrives) + l.took) AS arrives, any_value(lab.departs) AS departs
    FROM lab JOIN links l ON l.a = lab.node AND coalesce(l.starts, lab.arrives) >= lab.arrives
      AND coalesce(l.starts, lab.arrives) + l.took <= lab.departs + 86400
    GROUP BY lab.id, l.b) x
  LEFT JOIN recurring.lab AS old ON old.id = x.id AND old.node = x.node
  WHERE old.node IS NULL OR x.arrives < old.arrives)
SELECT k.request_id, k.origin, k.destination,
       CASE WHEN checked = 'ok' AND l.id IS NULL THEN 'no_path' ELSE checked END AS status, l.arrives - k.departs AS total_seconds
FROM known k LEFT JOIN lab l ON l.id = k.request_id AND l.node = k.destination"""

# Every departure on every date, compared with every wish at its stop.
NEXT_DEPARTURES_SQL = f"""WITH {ACTIVE_SERVICE_CTES}, {CURRENT_CTE},
last_calls AS (SELECT trip_id, max(stop_sequence) AS last_sequence FROM cur GROUP BY trip_id),
wishes AS (
  SELECT DISTINCT request_id, origin, epoch({compact_date_sql('travel_date')})::BIGINT + {seconds_sql('depart_after')} AS departs
  FROM departure_requests),
found AS (
  SELECT w.request_id, t.route_id, t.direction_id, c.trip_id,
         epoch(a.service_date)::BIGINT + c.departure_time_sec - w.departs AS wait_sec
  FROM wishes w JOIN cur c ON c.stop_id = w.origin JOIN last_calls l ON l.trip_id = c.trip_id AND c.stop_sequence < l.last_sequence
  JOIN trips t ON t.trip_id = c.trip_id JOIN active a ON a.service_id = t.service_id
  WHERE epoch(a.service_date)::BIGINT + c.departure_time_sec - w.departs BETWEEN 0 AND 86400)
SELECT request_id, route_id, direction_id, min(wait_sec) AS wait_sec, arg_min(trip_id, (wait_sec, trip_id)) AS trip_id
FROM found GROUP BY request_id, route_id, direction_id"""
