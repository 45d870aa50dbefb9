import itertools
import random

import pytest
from pyspark.sql import functions as F

from transit_spark.operators import routing as rt

EDGES = "from_stop_id string, to_stop_id string, weight bigint, edge_type string, route_id string"


def brute_force(edges, origin, dest):
    """Least (cost, hops, path) over simple paths, using only weights >= 0."""
    adj = {}
    for a, b, w in edges:
        if w is not None and w >= 0:
            adj.setdefault(a, []).append((b, w))
    best = None

    def walk(node, cost, path):
        nonlocal best
        if node == dest:
            cand = (cost, len(path) - 1, path)
            if best is None or cand < best:
                best = cand
            return
        for b, w in adj.get(node, []):
            if b not in path:
                walk(b, cost + w, path + [b])

    walk(origin, 0, [origin])
    return best


def random_graph(seed, n=7, m=18):
    rnd = random.Random(seed)
    nodes = [f"S{i}" for i in range(n)]
    pairs = rnd.sample([p for p in itertools.permutations(nodes, 2)], m)
    weights = [0, 1, 2, 2, 3, 5, None, -1]
    return nodes, [(a, b, rnd.choice(weights)) for a, b in pairs]


@pytest.mark.parametrize("seed", [1, 7])
def test_shortest_paths_match_brute_force(spark, seed):
    nodes, edges = random_graph(seed)
    e = spark.createDataFrame([(a, b, w, "travel", "R") for a, b, w in edges], EDGES)
    n = spark.createDataFrame([(x, x, None, None, True) for x in nodes], "stop_id string, stop_name string, stop_lat double, stop_lon double, in_stops boolean")
    reqs = [(i, a, b) for i, (a, b) in enumerate(itertools.product(nodes, nodes))]
    r = spark.createDataFrame(reqs, "request_id bigint, origin string, destination string")
    checked = rt.validate_requests(r, n)
    got = {row.request_id: row for row in rt.answer_requests(checked, e, n).collect()}
    for i, a, b in reqs:
        want = brute_force(edges, a, b)
        row = got[i]
        if want is None:
            assert row.status == "no_path" and row.path is None
        else:
            assert row.status == "ok"
            assert (row.total_seconds, row.stops, row.path) == want


def test_statuses_names_and_legs(spark):
    e = spark.createDataFrame(
        [("A", "B", 60, "travel", "R1"), ("B", "C", 30, "transfer", "R1"), ("C", "D", 600, "travel", "R2"),
         ("D", "E", 5, "travel", "R2"), ("E", "F", 5, "travel", "R2"), ("F", "G", 5, "travel", "R2"), ("G", "H", 5, "travel", "R2")],
        EDGES,
    )
    n = spark.createDataFrame(
        [(x, None if x == "B" else f"Stop {x}", None, None, True) for x in "ABCDEFGHZ"],
        "stop_id string, stop_name string, stop_lat double, stop_lon double, in_stops boolean",
    )
    # Requests made up for the test: a NULL end, a lower-case id, a padded id, a twice-delivered request.
    r = spark.createDataFrame(
        [(1, "A", "H"), (2, "A", "Z"), (3, "A", "A"), (4, None, "A"), (5, "a", "B"), (6, " A", "B"), (1, "A", "H")],
        "request_id bigint, origin string, destination string",
    )
    checked = rt.validate_requests(r, n)
    ans = {x.request_id: x for x in rt.answer_requests(checked, e, n).collect()}
    assert len(ans) == 6
    assert ans[1].status == "ok" and ans[1].total_seconds == 710 and ans[1].stops == 7 and ans[1].minutes == 11.8
    assert ans[1].origin_name == "Stop A" and ans[1].destination_name == "Stop H"
    assert ans[2].status == "no_path" and ans[2].total_seconds is None
    assert ans[3].status == "ok" and ans[3].path == ["A"] and ans[3].total_seconds == 0 and ans[3].stops == 0
    assert {ans[i].status for i in (4, 5, 6)} == {"unknown_stop"}
    legs = rt.route_legs(rt.answer_requests(checked, e, n), e, n).orderBy("request_id", "leg").collect()
    assert [(x.request_id, x.leg) for x in legs] == [(1, i) for i in range(1, 6)]
    assert legs[0].to_name == "B" and legs[0].mode == "Take R1 line"
    assert legs[1].mode == "Transfer/Walk" and legs[1].seconds == 30


def test_search_limit_raises(spark):
    e = spark.createDataFrame([("A", "B", 1, "travel", "R"), ("B", "C", 1, "travel", "R"), ("C", "D", 1, "travel", "R")], EDGES)
    o = spark.createDataFrame([("A",)], "origin string")
    with pytest.raises(rt.SearchLimitReached):
        rt.shortest_path_labels(e, o, max_rounds=2).collect()


def test_stops_beyond_the_requested_ones_get_no_label(spark):
    # A line A-B-C-D-E-F with a slow direct edge from A to C.
    line = [(a, b, 10, "travel", "R") for a, b in itertools.pairwise("ABCDEF")]
    e = spark.createDataFrame(line + [("A", "C", 50, "travel", "R")], EDGES)
    targets = spark.createDataFrame([("A", "C"), ("D", "D")], "origin string, node string")
    got = {(r.origin, r.node): (r.cost, r.hops) for r in rt.shortest_path_labels(e, targets, targets).collect()}
    assert got == {("A", "A"): (0, 0), ("A", "B"): (10, 1), ("A", "C"): (20, 2), ("D", "D"): (0, 0)}


def test_equally_fast_paths_over_edges_without_weight(spark):
    # All edges weigh nothing, in a ring as well; fewest edges win, then the least stop ids.
    e = spark.createDataFrame([(a, b, 0, "travel", "R") for a, b in ["AC", "AB", "CA", "BD", "CD", "DE", "BE", "EB", "CE"]], EDGES)
    pairs = spark.createDataFrame([("A", "E"), ("A", "D"), ("E", "D"), ("E", "A")], "origin string, destination string")
    labels = rt.shortest_path_labels(e, pairs)
    got = {(r.origin, r.destination): "".join(r.path) for r in rt.least_paths(pairs, labels, e).collect()}
    assert got == {("A", "E"): "ABE", ("A", "D"): "ABD", ("E", "D"): "EBD"}


def test_components_and_hops(spark):
    e = spark.createDataFrame(
        [("A", "B", None, "travel", "R"), ("C", "B", 3, "travel", "R"), ("D", "E", 1, "travel", "R"), ("E", "F", -1, "travel", "R")],
        EDGES,
    )
    n = spark.createDataFrame([(x,) for x in "ABCDEFG"], "stop_id string")
    comp = {r.stop_id: (r.component, r.component_size) for r in rt.weakly_connected_components(n, e).collect()}
    assert comp == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 3), "E": ("D", 3), "F": ("D", 3), "G": ("G", 1)}
    hops = {r.stop_id: r.hops for r in rt.hops_from(e, "D").collect()}
    assert hops == {"D": 0, "E": 1}
    hub = {r.stop_id: (r.from_hub_sec, r.to_hub_sec) for r in rt.hub_travel_times(e, "B").collect()}
    assert hub == {"B": (0, 0), "C": (None, 3)}


def test_hub_missing_from_nodes_gives_nothing(spark):
    e = spark.createDataFrame([("A", "B", 1, "travel", "R")], EDGES)
    n = spark.createDataFrame([("A",), ("B",)], "stop_id string")
    assert rt.hops_from(e, "CTRL", n).count() == 0
    assert rt.hub_travel_times(e, "CTRL", n).count() == 0
    assert {r.stop_id: r.hops for r in rt.hops_from(e, "A", n).collect()} == {"A": 0, "B": 1}


def test_search_from_a_busy_stop_does_not_return_to_it(spark, monkeypatch):
    # Every return would lead to all neighbours again: their number squared.
    neighbours = [f"{i:02}" for i in range(60)]
    links = [link for stop in neighbours for link in (("hub", stop, 5), (stop, "hub", 5))]
    edges = spark.createDataFrame(links, "from_stop_id string, to_stop_id string, weight bigint")
    compared, least = [], rt._least_labels

    def counted(labels):
        compared.append(labels.count())
        return least(labels)

    monkeypatch.setattr(rt, "_least_labels", counted)
    times = {tuple(row) for row in rt.travel_times_from(edges, "hub").collect()}
    assert times == {("hub", 0), *[(stop, 5) for stop in neighbours]}
    assert max(compared) < 10 * len(neighbours)
