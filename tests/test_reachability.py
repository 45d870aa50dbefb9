import random

import pytest

from transit_spark.operators.reachability import reachable_within


def least_times(edges, origin):
    best, changed = {origin: 0}, True
    while changed:
        changed = False
        for a, b, w in edges:
            if w is not None and w >= 0 and a in best and best[a] + w < best.get(b, best[a] + w + 1):
                best[b], changed = best[a] + w, True
    return best


@pytest.mark.parametrize("n_edges", [0, 26, 45])
def test_counts_match_a_plain_search(spark, n_edges):
    """One-way links around a well connected middle, with dead ends, sources and separate parts."""
    rng, stops = random.Random(n_edges), [f"S{i:02}" for i in range(30)]
    edges = [(*rng.sample(stops, 2), rng.choice([0, 300, 700, 1500, None, -5])) for _ in range(n_edges)]
    network = spark.createDataFrame(edges, "from_stop_id string, to_stop_id string, weight long")
    origins = spark.createDataFrame([(s,) for s in [*stops, stops[0], None]], "origin string")
    got = {r.origin: tuple(r)[1:] for r in reachable_within(network, origins).collect()}
    times = {s: least_times(edges, s).values() for s in stops}
    assert got == {s: (*[sum(t <= limit for t in found) for limit in (900, 1800, 3600)], len(found)) for s, found in times.items()}
