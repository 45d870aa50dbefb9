"""Reference SQL (DuckDB) for the routing jobs, using keyed recursive CTEs.

Each label (origin, node) keeps the least (cost, hops, path); a recursion step
extends the labels that changed and keeps a candidate only when it beats the
label already held.
"""

from transit_spark.plans.sql_common import NETWORK_CTES, haversine_sql

_USABLE = "ue AS (SELECT from_stop_id AS a, to_stop_id AS b, weight AS w FROM edges WHERE weight IS NOT NULL AND weight >= 0)"

_REQS = """reqs AS (SELECT DISTINCT ON (request_id) request_id, origin, destination FROM route_requests),
valid AS (
  SELECT * FROM reqs
  WHERE origin IN (SELECT stop_id FROM gnodes) AND destination IN (SELECT stop_id FROM gnodes))"""


def _labels(origins: str, edges: str = "ue") -> str:
    """Least (cost, hops, path) per (origin, node) from the origins query."""
    return f"""lab(origin, node, cost, hops, path) USING KEY (origin, node) AS (
  SELECT o, o, 0::BIGINT, 0, [o] FROM ({origins}) s(o)
  UNION
  SELECT x.origin, x.node, c.cost, c.hops, c.path FROM (
    SELECT lab.origin, e.b AS node,
           min({{'cost': lab.cost + e.w, 'hops': lab.hops + 1, 'path': list_append(lab.path, e.b)}}) AS c
    FROM lab JOIN {edges} e ON e.a = lab.node
    GROUP BY lab.origin, e.b) x(origin, node, c)
  LEFT JOIN recurring.lab AS old ON old.origin = x.origin AND old.node = x.node
  WHERE old.node IS NULL OR c < {{'cost': old.cost, 'hops': old.hops, 'path': old.path}})"""


HOPS_FROM_HUB_SQL = f"""WITH RECURSIVE {NETWORK_CTES},
ue AS (SELECT from_stop_id AS a, to_stop_id AS b, 1::BIGINT AS w FROM edges WHERE weight IS NOT NULL AND weight >= 0),
{_labels("SELECT stop_id FROM gnodes WHERE stop_id = 'CTRL'")}
SELECT node AS stop_id, CAST(cost AS INTEGER) AS hops FROM lab"""

HUB_TRAVEL_TIMES_SQL = f"""WITH RECURSIVE {NETWORK_CTES}, {_USABLE},
back AS (SELECT b AS a, a AS b, w FROM ue),
{_labels("SELECT stop_id FROM gnodes WHERE stop_id = 'CTRL'")},
lab_back(origin, node, cost, hops, path) USING KEY (origin, node) AS (
  SELECT o, o, 0::BIGINT, 0, [o] FROM (SELECT stop_id FROM gnodes WHERE stop_id = 'CTRL') s(o)
  UNION
  SELECT x.origin, x.node, c.cost, c.hops, c.path FROM (
    SELECT lab_back.origin, e.b AS node,
           min({{'cost': lab_back.cost + e.w, 'hops': lab_back.hops + 1, 'path': list_append(lab_back.path, e.b)}}) AS c
    FROM lab_back JOIN back e ON e.a = lab_back.node
    GROUP BY lab_back.origin, e.b) x(origin, node, c)
  LEFT JOIN recurring.lab_back AS old ON old.origin = x.origin AND old.node = x.node
  WHERE old.node IS NULL OR c < {{'cost': old.cost, 'hops': old.hops, 'path': old.path}})
SELECT coalesce(f.node, t.node) AS stop_id, f.cost AS from_hub_sec, t.cost AS to_hub_sec
FROM lab f FULL OUTER JOIN lab_back t ON f.node = t.node"""

TRAVEL_TIMES_SQL = f"""WITH RECURSIVE {NETWORK_CTES}, {_USABLE}, {_REQS},
{_labels("SELECT DISTINCT origin FROM valid")}
SELECT v.request_id, v.origin, v.destination, l.cost AS total_seconds, l.hops
FROM valid v LEFT JOIN lab l ON l.origin = v.origin AND l.node = v.destination"""

SHORTEST_PATHS_SQL = f"""WITH RECURSIVE {NETWORK_CTES}, {_USABLE}, {_REQS},
{_labels("SELECT DISTINCT origin FROM valid")}
SELECT v.request_id, v.origin, v.destination, CASE WHEN l.cost IS NULL THEN 'no_path' ELSE 'ok' END AS status, l.path
FROM valid v LEFT JOIN lab l ON l.origin = v.origin AND l.node = v.destination"""

REACHABLE_WITHIN_MINUTES_SQL = f"""WITH RECURSIVE {NETWORK_CTES}, {_USABLE},
{_labels("SELECT DISTINCT origin FROM route_requests WHERE origin IN (SELECT stop_id FROM gnodes)")}
SELECT origin, count(*) FILTER (WHERE cost <= 900) AS within_15, count(*) FILTER (WHERE cost <= 1800) AS within_30,
       count(*) FILTER (WHERE cost <= 3600) AS within_60, count(*) AS reachable
FROM lab GROUP BY origin"""

_ANSWER_CTES = f"""{NETWORK_CTES}, {_USABLE}, {_REQS},
{_labels("SELECT DISTINCT origin FROM valid")},
ans AS (
  SELECT r.request_id, r.origin, r.destination,
         CASE WHEN r.request_id NOT IN (SELECT request_id FROM valid) THEN 'unknown_stop'
              WHEN l.cost IS NULL THEN 'no_path' ELSE 'ok' END AS status, l.cost, l.path
  FROM reqs r LEFT JOIN lab l ON l.origin = r.origin AND l.node = r.destination),
answers AS (
  SELECT a.request_id, a.origin, a.destination, a.status,
         CASE WHEN a.status = 'ok' THEN a.cost END AS total_seconds,
         CASE WHEN a.status = 'ok' THEN floor((a.cost + 3) / 6) / 10 END AS minutes,
         CASE WHEN a.status = 'ok' THEN CAST(len(a.path) - 1 AS INTEGER) END AS stops,
         CASE WHEN a.status = 'ok' THEN a.path END AS path,
         CASE WHEN a.status = 'ok' THEN coalesce(o.stop_name, a.origin) END AS origin_name,
         CASE WHEN a.status = 'ok' THEN coalesce(d.stop_name, a.destination) END AS destination_name
  FROM ans a LEFT JOIN gnodes o ON o.stop_id = a.origin LEFT JOIN gnodes d ON d.stop_id = a.destination)"""

ANSWER_ROUTE_REQUESTS_SQL = f"WITH RECURSIVE {_ANSWER_CTES} SELECT * FROM answers"

ROUTE_LEGS_SQL = f"""WITH RECURSIVE {_ANSWER_CTES},
legs AS (
  SELECT request_id, CAST(i AS INTEGER) AS leg, path[i] AS from_stop_id, path[i + 1] AS to_stop_id
  FROM answers, range(1, 6) t(i)
  WHERE status = 'ok' AND i <= len(path) - 1)
SELECT l.request_id, l.leg, l.from_stop_id, l.to_stop_id, coalesce(a.stop_name, l.from_stop_id) AS from_name,
       coalesce(b.stop_name, l.to_stop_id) AS to_name, e.weight AS seconds,
       CASE WHEN e.edge_type = 'transfer' THEN 'Transfer/Walk' ELSE 'Take ' || e.route_id || ' line' END AS mode
FROM legs l
LEFT JOIN edges e ON e.from_stop_id = l.from_stop_id AND e.to_stop_id = l.to_stop_id
LEFT JOIN gnodes a ON a.stop_id = l.from_stop_id LEFT JOIN gnodes b ON b.stop_id = l.to_stop_id"""

DETOUR_RATIOS_SQL = f"""WITH RECURSIVE {_ANSWER_CTES},
est AS (
  SELECT r.request_id,
         coalesce({haversine_sql('a.stop_lat', 'a.stop_lon', 'b.stop_lat', 'b.stop_lon')} / 10.0, 0.0) AS estimate_sec
  FROM reqs r LEFT JOIN gnodes a ON a.stop_id = r.origin LEFT JOIN gnodes b ON b.stop_id = r.destination)
SELECT x.request_id, x.origin, x.destination, x.total_seconds, e.estimate_sec, x.total_seconds / e.estimate_sec AS ratio
FROM answers x JOIN est e ON e.request_id = x.request_id
WHERE x.status = 'ok' AND e.estimate_sec > 0"""


NETWORK_COMPONENTS_SQL = f"""WITH RECURSIVE {NETWORK_CTES},
und AS (
  SELECT from_stop_id AS a, to_stop_id AS b FROM edges WHERE from_stop_id IS NOT NULL AND to_stop_id IS NOT NULL
  UNION SELECT to_stop_id, from_stop_id FROM edges WHERE from_stop_id IS NOT NULL AND to_stop_id IS NOT NULL),
comp(node, label) USING KEY (node) AS (
  SELECT stop_id, stop_id FROM gnodes
  UNION
  SELECT x.node, x.label FROM (
    SELECT und.b AS node, min(comp.label) AS label FROM comp JOIN und ON und.a = comp.node GROUP BY und.b) x
  JOIN recurring.comp AS old ON old.node = x.node
  WHERE x.label < old.label)
SELECT node AS stop_id, label AS component, count(*) OVER (PARTITION BY label) AS component_size FROM comp"""
