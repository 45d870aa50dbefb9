"""SQL fragments shared by the reference queries (DuckDB dialect).

The reference queries restate each job's result in plain SQL over the same
tables, registered as views under their table names; tests compare the Spark
jobs with them.
"""


def seconds_sql(x: str) -> str:
    """Seconds of an ``H:M:S`` text: three trimmed signed integers, else NULL."""
    parts = [f"regexp_replace(string_split({x}, ':')[{i}], '^\\s+|\\s+$', '', 'g')" for i in (1, 2, 3)]
    ok = " AND ".join(f"regexp_full_match({p}, '[+-]?[0-9]+')" for p in parts)
    val = f"TRY_CAST({parts[0]} AS BIGINT) * 3600 + TRY_CAST({parts[1]} AS BIGINT) * 60 + TRY_CAST({parts[2]} AS BIGINT)"
    return f"(CASE WHEN {x} IS NOT NULL AND len(string_split({x}, ':')) >= 3 AND {ok} THEN {val} END)"


def compact_date_sql(x: str) -> str:
    """DATE of exactly eight digits forming a real date, else NULL."""
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') AND substr({x}, 1, 4) <> '0000' THEN TRY_STRPTIME({x}, '%Y%m%d')::DATE END)"


# stop_times with the two seconds columns.
TIMED_CTE = f"""timed AS (
  SELECT *, {seconds_sql('arrival_time')} AS arrival_time_sec, {seconds_sql('departure_time')} AS departure_time_sec
  FROM stop_times)"""

# Every call with the next call of its trip.
NEXT_CTE = """nxt AS (
  SELECT *, lead(stop_id) OVER w AS next_stop_id, lead(arrival_time_sec) OVER w AS next_arrival_sec
  FROM {src}
  WINDOW w AS (PARTITION BY trip_id ORDER BY stop_sequence ASC NULLS FIRST, stop_id ASC NULLS FIRST,
               arrival_time_sec ASC NULLS FIRST, departure_time_sec ASC NULLS FIRST))"""

SEGMENTS_SELECT = """SELECT n.trip_id, n.stop_id AS from_stop_id, n.next_stop_id AS to_stop_id,
         n.departure_time_sec AS start_time_sec, n.next_arrival_sec AS end_time_sec,
         n.next_arrival_sec - n.departure_time_sec AS duration_sec, t.route_id, t.service_id, t.direction_id
  FROM nxt n JOIN trips t ON n.trip_id = t.trip_id
  WHERE n.next_stop_id IS NOT NULL"""

# The segment fact table over every landed call.
SEGMENTS_CTES = f"""{TIMED_CTE},
{NEXT_CTE.format(src='timed')},
segments AS ({SEGMENTS_SELECT})"""

# The current timetable: latest version of each (trip_id, stop_sequence).
CURRENT_CTE = f"""current_raw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id, stop_sequence ORDER BY loaded_at DESC NULLS LAST,
      arrival_time DESC NULLS LAST, departure_time DESC NULLS LAST, stop_id DESC NULLS LAST,
      stop_headsign DESC NULLS LAST, pickup_type DESC NULLS LAST, drop_off_type DESC NULLS LAST,
      timepoint DESC NULLS LAST, shape_dist_traveled DESC NULLS LAST) AS rn
    FROM stop_times) WHERE rn = 1),
cur AS (
  SELECT *, {seconds_sql('arrival_time')} AS arrival_time_sec, {seconds_sql('departure_time')} AS departure_time_sec
  FROM current_raw)"""

# Segments over the current timetable.
CURRENT_SEGMENTS_CTES = f"""{CURRENT_CTE},
{NEXT_CTE.format(src='cur')},
segments AS ({SEGMENTS_SELECT})"""

# Travel edges, current stop nodes, graph nodes and the merged network.
NETWORK_CTES = f"""{SEGMENTS_CTES},
travel AS (
  SELECT from_stop_id, to_stop_id, min(duration_sec) AS weight,
         arg_min(route_id, (duration_sec IS NULL, duration_sec, route_id)) AS route_id, count(*) AS n_segments
  FROM segments WHERE from_stop_id IS NOT NULL AND to_stop_id IS NOT NULL
  GROUP BY from_stop_id, to_stop_id),
snodes AS (
  SELECT stop_id, arg_max_null(stop_name, source_row) AS stop_name, arg_max_null(stop_lat, source_row) AS stop_lat,
         arg_max_null(stop_lon, source_row) AS stop_lon, count(*) AS lines
  FROM stops GROUP BY stop_id),
gnodes AS (
  SELECT i.stop_id, s.stop_name, s.stop_lat, s.stop_lon, s.stop_id IS NOT NULL AS in_stops
  FROM (SELECT stop_id FROM stops UNION SELECT from_stop_id FROM travel UNION SELECT to_stop_id FROM travel) i
  LEFT JOIN snodes s ON s.stop_id = i.stop_id),
tchk AS (
  SELECT t.source_row, t.from_stop_id, t.to_stop_id,
         CASE WHEN t.from_stop_id IS NULL OR t.to_stop_id IS NULL THEN 'null_end'
              WHEN t.from_stop_id = t.to_stop_id THEN 'self'
              WHEN t.from_stop_id NOT IN (SELECT stop_id FROM gnodes) OR t.to_stop_id NOT IN (SELECT stop_id FROM gnodes) THEN 'dangling'
              ELSE 'kept' END AS status,
         CASE WHEN t.min_transfer_time > 0 THEN t.min_transfer_time ELSE 180 END AS w
  FROM transfers t),
tlatest AS (
  SELECT from_stop_id, to_stop_id, arg_max(w, source_row) AS weight
  FROM tchk WHERE status = 'kept' GROUP BY from_stop_id, to_stop_id),
edges AS (
  SELECT coalesce(r.from_stop_id, t.from_stop_id) AS from_stop_id, coalesce(r.to_stop_id, t.to_stop_id) AS to_stop_id,
         CASE WHEN t.weight IS NOT NULL THEN t.weight ELSE r.weight END AS weight,
         CASE WHEN t.weight IS NOT NULL THEN 'transfer' ELSE 'travel' END AS edge_type, r.route_id
  FROM travel r FULL OUTER JOIN tlatest t ON r.from_stop_id = t.from_stop_id AND r.to_stop_id = t.to_stop_id)"""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )
    a = f"(CASE WHEN {a} < 0 THEN 0.0 WHEN {a} > 1 THEN 1.0 ELSE {a} END)"
    return f"(2 * 6371000.0 * atan2(sqrt({a}), sqrt(1 - {a})))"
