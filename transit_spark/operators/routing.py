"""Batch routing over the stop network.

Requests for single journeys are answered over shortcuts (see ``shortcuts``).  Searches that need
all stops around an origin, and the paths behind their labels, are two loops of joins:

1. The search spreads labels (cost, hops) from every origin.  Each round extends only the
   labels that changed in the round before, by up to two edges, and keeps the least label of each origin and
   node; an old label wins ties, so the loop ends.  Once all requested destinations of an
   origin have a label, whatever costs more than the worst of them is dropped: weights are
   never negative, so nothing beyond can still shorten a requested journey.
2. The walk follows the labels back from each requested destination, over the edges that
   fit them, and keeps the least path of every node it passes.  Only requested journeys
   carry paths.

Both loops store their state after every round and raise when they use up their rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transit_spark.functions.times import minutes_one_decimal
from transit_spark.operators.components import connected_components
from transit_spark.operators.lineage import LoopState
from transit_spark.operators.shortcuts import SearchLimitReached, fastest_ways

# Upper bound of rounds before a search is declared unfinished.
DEFAULT_MAX_ROUNDS = 2000
# Edges followed between two writes of the state: each write costs as much as the whole state.
SEARCH_HOPS, WALK_HOPS = 2, 4
# Cost of a requested destination that no path has reached yet.
NOT_REACHED = (1 << 63) - 1


def usable_edges(edges: DataFrame) -> DataFrame:
    """Edges the search may use: non-NULL weight of at least zero."""
    return edges.where(F.col("weight").isNotNull() & (F.col("weight") >= 0)).select(
        F.col("from_stop_id").alias("src"), F.col("to_stop_id").alias("dst"), F.col("weight").alias("w")
    )


def _least_labels(labels: DataFrame) -> DataFrame:
    """The least label of each origin and node; an unchanged one wins ties."""
    least = F.min(F.struct("cost", "hops", "fresh")).alias("least")
    return labels.groupBy("origin", "node").agg(least, F.max("wanted").alias("wanted")).select(
        "origin", "node", "least.cost", "least.hops", "least.fresh", "wanted"
    )


def _cost_limits(labels: DataFrame) -> DataFrame:
    """Per origin, the cost of its farthest requested destination."""
    return labels.where("wanted").groupBy("origin").agg(F.max("cost").alias("limit"))


def _extended(front: DataFrame, links: DataFrame) -> DataFrame:
    """Labels one edge further than ``front``, within the cost limit of their origin.

    None returns to its origin: from a busy stop, each such return would reach all its neighbours again.
    """
    cost = F.col("cost") + F.col("w")
    onward = front.join(links, F.col("node") == F.col("src")).where((cost <= F.col("limit")) & (F.col("dst") != F.col("origin")))
    return onward.select(
        "origin", F.col("dst").alias("node"), cost.alias("cost"), (F.col("hops") + 1).alias("hops"),
        F.lit(True).alias("fresh"), F.lit(False).alias("wanted"), "limit",
    )


def shortest_path_labels(
    edges: DataFrame, origins: DataFrame, targets: DataFrame | None = None, max_rounds: int = DEFAULT_MAX_ROUNDS,
    farthest: int = NOT_REACHED,
) -> DataFrame:
    """Least (cost, hops) from every origin to every reachable node.

    ``edges`` has (from_stop_id, to_stop_id, weight); ``origins`` a column ``origin``.
    ``targets (origin, node)`` names the only nodes that matter: nodes farther from an
    origin than all of its targets then have no label.  Without targets, nodes that cost
    more than ``farthest`` have none.  Returns (origin, node, cost, hops).
    """
    spark = edges.sparkSession
    links = LoopState(spark).put(usable_edges(edges))
    zero = {"cost": F.lit(0).cast("bigint"), "hops": F.lit(0), "fresh": F.lit(True), "wanted": F.lit(False)}
    labels = origins.where(F.col("origin").isNotNull()).select("origin", F.col("origin").alias("node")).distinct()
    labels = labels.withColumns(zero)
    if targets is not None:
        open_ends = {**zero, "cost": F.lit(NOT_REACHED), "fresh": F.lit(False), "wanted": F.lit(True)}
        labels = _least_labels(labels.unionByName(targets.select("origin", "node").withColumns(open_ends)))
    state = LoopState(spark)
    labels = state.put(labels)
    for _ in range(max_rounds):
        front = labels.where("fresh")
        if targets is None:
            front = front.withColumn("limit", F.lit(farthest))
        else:
            front = front.join(_cost_limits(labels), "origin")
        reached = labels.withColumn("fresh", F.lit(False))
        for _ in range(SEARCH_HOPS):
            front = _extended(front, links)
            reached = reached.unionByName(front.drop("limit"))
        labels = state.put(_least_labels(reached))
        if labels.where("fresh").isEmpty():
            break
    else:
        raise SearchLimitReached(f"shortest-path search did not settle within {max_rounds} rounds")
    found = labels.where(F.col("cost") < NOT_REACHED)
    if targets is not None:
        # A label beyond the limit may not be the least one.
        found = found.join(_cost_limits(labels), "origin").where(F.col("cost") <= F.col("limit"))
    return found.select("origin", "node", "cost", "hops")


def least_paths(pairs: DataFrame, labels: DataFrame, edges: DataFrame, max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """The path behind the label of each ``(origin, destination)`` pair that has one.

    Of several paths with the least cost and hops, the one with the least stop ids in
    order.  They are equally long, so the least path of a node is the node followed by the
    least path among its next stops.  Returns (origin, destination, path).
    """
    spark = labels.sparkSession
    reached = labels.select("origin", F.col("node").alias("previous"), "cost", "hops")
    steps = reached.join(usable_edges(edges), F.col("previous") == F.col("src")).select(
        "origin", "previous", F.col("dst").alias("node"), (F.col("cost") + F.col("w")).alias("cost"), (F.col("hops") + 1).alias("hops")
    )
    fitting = LoopState(spark).put(steps.join(labels, ["origin", "node", "cost", "hops"]).select("origin", "node", "previous"))
    ends = pairs.join(labels.select("origin", F.col("node").alias("destination")), ["origin", "destination"])
    state = LoopState(spark)
    walks = state.put(ends.select("origin", "destination", F.col("destination").alias("node"), F.array("destination").alias("path")))
    for _ in range(max_rounds):
        if walks.where(F.col("node") != F.col("origin")).isEmpty():
            return walks.select("origin", "destination", "path")
        for _ in range(WALK_HOPS):  # nothing precedes an origin, so finished paths stay as they are
            walks = walks.join(fitting, ["origin", "node"], "left").select(
                "origin", "destination", F.coalesce("previous", "node").alias("node"),
                F.when(F.col("previous").isNull(), F.col("path")).otherwise(F.concat(F.array("previous"), "path")).alias("path"),
            )
        walks = state.put(walks.groupBy("origin", "destination", "node").agg(F.min("path").alias("path")))
    raise SearchLimitReached(f"paths did not reach their origins within {max_rounds} rounds")


def reversed_edges(edges: DataFrame) -> DataFrame:
    """The same edges pointing the other way (for searches towards a node)."""
    return edges.select(
        F.col("to_stop_id").alias("from_stop_id"), F.col("from_stop_id").alias("to_stop_id"), "weight"
    )


def unit_edges(edges: DataFrame) -> DataFrame:
    """Usable edges with weight 1, for least-hop searches."""
    return edges.where(F.col("weight").isNotNull() & (F.col("weight") >= 0)).select(
        "from_stop_id", "to_stop_id", F.lit(1).cast("bigint").alias("weight")
    )


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (re-deliveries are identical rows)."""
    return requests.dropDuplicates(["request_id"])


def validate_requests(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """Flag request ends that are not exactly a node id."""
    ids = nodes.select("stop_id").distinct()
    r = dedupe_requests(requests).select("request_id", "origin", "destination")
    r = r.join(ids.select(F.col("stop_id").alias("origin"), F.lit(True).alias("ok_o")), "origin", "left").join(
        ids.select(F.col("stop_id").alias("destination"), F.lit(True).alias("ok_d")), "destination", "left"
    )
    ok_o = F.col("ok_o").isNotNull()
    ok_d = F.col("ok_d").isNotNull()
    return r.select(
        "request_id",
        "origin",
        "destination",
        ok_o.alias("origin_known"),
        ok_d.alias("destination_known"),
        (ok_o & ok_d & (F.col("origin") == F.col("destination"))).alias("same_stop"),
        F.when(ok_o & ok_d, F.lit("valid")).otherwise(F.lit("unknown_stop")).alias("status"),
    )


def solve_requests(checked: DataFrame, edges: DataFrame, with_paths: bool = True, **search) -> DataFrame:
    """Valid requests with the cost, hops and (if asked for) path of their journey; NULL: no path."""
    valid = checked.where(F.col("status") == "valid").select("request_id", "origin", "destination")
    solved = fastest_ways(valid, usable_edges(edges), with_paths, **search)
    return valid.join(solved if with_paths else solved.drop("path"), ["origin", "destination"], "left")


def shortest_paths(checked: DataFrame, edges: DataFrame, **search) -> DataFrame:
    """Fastest path of every valid request, or status ``no_path``."""
    return solve_requests(checked, edges, **search).select(
        "request_id",
        "origin",
        "destination",
        F.when(F.col("cost").isNull(), F.lit("no_path")).otherwise(F.lit("ok")).alias("status"),
        "path",
    )


def travel_times(checked: DataFrame, edges: DataFrame, **search) -> DataFrame:
    """Least total time and its least hop count for every valid request."""
    r = solve_requests(checked, edges, with_paths=False, **search)
    return r.select("request_id", "origin", "destination", F.col("cost").alias("total_seconds"), "hops")


def _name_or_id(nodes: DataFrame, id_col: str, name_col: str) -> DataFrame:
    return nodes.select(F.col("stop_id").alias(id_col), F.col("stop_name").alias(f"_{name_col}"))


def answer_requests(checked: DataFrame, edges: DataFrame, nodes: DataFrame, **search) -> DataFrame:
    """Answer every request: status, path, total time, minutes, stop count and end names."""
    solved = solve_requests(checked, edges, **search).select("request_id", "cost", "hops", "path")
    r = checked.select("request_id", "origin", "destination", "status").join(solved, "request_id", "left")
    status = (
        F.when(F.col("status") != "valid", F.col("status"))
        .when(F.col("cost").isNull(), F.lit("no_path"))
        .otherwise(F.lit("ok"))
    )
    ok = status == "ok"
    r = r.join(_name_or_id(nodes, "origin", "origin_name"), "origin", "left").join(
        _name_or_id(nodes, "destination", "destination_name"), "destination", "left"
    )
    return r.select(
        "request_id",
        "origin",
        "destination",
        status.alias("status"),
        F.when(ok, F.col("cost")).alias("total_seconds"),
        F.when(ok, minutes_one_decimal(F.col("cost"))).alias("minutes"),
        F.when(ok, (F.size("path") - 1)).alias("stops"),
        F.when(ok, F.col("path")).alias("path"),
        F.when(ok, F.coalesce("_origin_name", "origin")).alias("origin_name"),
        F.when(ok, F.coalesce("_destination_name", "destination")).alias("destination_name"),
    )


def route_legs(answers: DataFrame, edges: DataFrame, nodes: DataFrame, first: int = 5) -> DataFrame:
    """The first legs of each answered journey with names, seconds and ride/walk mode."""
    ok = answers.where((F.col("status") == "ok") & (F.size("path") > 1))
    legs = ok.select(
        "request_id",
        "path",
        F.explode(F.sequence(F.lit(1), F.least(F.size("path") - 1, F.lit(first)))).alias("leg"),
    ).select(
        "request_id",
        F.col("leg").cast("int").alias("leg"),
        F.element_at("path", F.col("leg")).alias("from_stop_id"),
        F.element_at("path", F.col("leg") + 1).alias("to_stop_id"),
    )
    e = edges.select("from_stop_id", "to_stop_id", F.col("weight").alias("seconds"), "edge_type", "route_id")
    legs = legs.join(e, ["from_stop_id", "to_stop_id"], "left")
    legs = legs.join(_name_or_id(nodes, "from_stop_id", "from_name"), "from_stop_id", "left").join(
        _name_or_id(nodes, "to_stop_id", "to_name"), "to_stop_id", "left"
    )
    mode = F.when(F.col("edge_type") == "transfer", F.lit("Transfer/Walk")).otherwise(
        F.concat(F.lit("Take "), F.col("route_id"), F.lit(" line"))
    )
    return legs.select(
        "request_id",
        "leg",
        "from_stop_id",
        "to_stop_id",
        F.coalesce("_from_name", "from_stop_id").alias("from_name"),
        F.coalesce("_to_name", "to_stop_id").alias("to_name"),
        "seconds",
        mode.alias("mode"),
    )


def _source(edges: DataFrame, source: str, nodes: DataFrame | None) -> DataFrame:
    """The search origin as a one-row table, empty when ``nodes`` does not hold it."""
    if nodes is not None:
        return nodes.where(F.col("stop_id") == source).select(F.col("stop_id").alias("origin")).distinct()
    return edges.sparkSession.createDataFrame([(source,)], "origin string")


def hops_from(edges: DataFrame, source: str, nodes: DataFrame | None = None, **search) -> DataFrame:
    """Least number of usable edges from ``source`` to every reachable node."""
    lab = shortest_path_labels(unit_edges(edges), _source(edges, source, nodes), **search)
    return lab.select(F.col("node").alias("stop_id"), F.col("cost").cast("int").alias("hops"))


def travel_times_from(edges: DataFrame, source: str, nodes: DataFrame | None = None, **search) -> DataFrame:
    """Least total weight from ``source`` to every reachable node."""
    lab = shortest_path_labels(edges, _source(edges, source, nodes), **search)
    return lab.select(F.col("node").alias("stop_id"), F.col("cost").alias("seconds"))


def hub_travel_times(edges: DataFrame, hub: str, nodes: DataFrame | None = None, **search) -> DataFrame:
    """Fastest time from the hub to each node and from each node back to the hub."""
    out = travel_times_from(edges, hub, nodes, **search).withColumnRenamed("seconds", "from_hub_sec")
    back = travel_times_from(reversed_edges(edges), hub, nodes, **search).withColumnRenamed("seconds", "to_hub_sec")
    return out.join(back, "stop_id", "full").select("stop_id", "from_hub_sec", "to_hub_sec")


def transfer_counts(answers: DataFrame, edges: DataFrame) -> DataFrame:
    """Rides, line changes and walks of every answered journey, and the seconds spent on each.

    A ride is a longest run of neighbouring travel edges of one route.  A line change is
    a ride on another route than the ride before it, whether or not a walk lies between.
    """
    ok = answers.where(F.col("status") == "ok").select("request_id", "origin", "destination", "path")
    steps = F.expr("CASE WHEN size(path) > 1 THEN sequence(1, size(path) - 1) END")
    legs = ok.select("request_id", "path", F.explode(steps).alias("leg")).select(
        "request_id",
        "leg",
        F.element_at("path", F.col("leg")).alias("from_stop_id"),
        F.element_at("path", F.col("leg") + 1).alias("to_stop_id"),
    )
    legs = legs.join(edges.select("from_stop_id", "to_stop_id", "weight", "edge_type", "route_id"), ["from_stop_id", "to_stop_id"])
    order = Window.partitionBy("request_id").orderBy("leg")
    rides = F.col("edge_type") == "travel"
    legs = legs.withColumn("ride", F.when(rides, F.struct("route_id")))
    before = F.last("ride", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    legs = legs.withColumns({"last_ride": before, "next_to": F.lag("ride").over(order)})
    other = ~F.col("last_ride.route_id").eqNullSafe(F.col("route_id"))
    counted = legs.groupBy("request_id").agg(
        F.count_if(rides & (F.col("next_to").isNull() | other)).alias("rides"),
        F.count_if(rides & F.col("last_ride").isNotNull() & other).alias("line_changes"),
        F.count_if(~rides).alias("walks"),
        F.sum(F.when(rides, F.col("weight"))).alias("ride_seconds"),
        F.sum(F.when(~rides, F.col("weight"))).alias("walk_seconds"),
    )
    kinds = {"rides": "int", "line_changes": "int", "walks": "int", "ride_seconds": "bigint", "walk_seconds": "bigint"}
    return ok.drop("path").join(counted, "request_id", "left").select(
        "request_id", "origin", "destination", *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in kinds.items()]
    )


def detour_ratios(answers: DataFrame, estimates: DataFrame) -> DataFrame:
    """Scheduled time over straight-line estimate for answered journeys."""
    a = answers.where(F.col("status") == "ok").select("request_id", "origin", "destination", "total_seconds")
    s = estimates.where(F.col("estimate_sec") > 0).select("request_id", "estimate_sec")
    return a.join(s, "request_id").select(
        "request_id",
        "origin",
        "destination",
        "total_seconds",
        "estimate_sec",
        (F.col("total_seconds") / F.col("estimate_sec")).alias("ratio"),
    )


def stop_betweenness(answers: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rank stops by how many answered fastest journeys pass through them.

    A journey passes through the inner stops of its path (its two ends are not
    counted); journeys counts distinct requests.  rank is the competition rank
    (1 + stops with more journeys), computed from a small histogram of journey
    counts so no single task has to sort every stop.
    """
    inner = answers.where((F.col("status") == "ok") & (F.size("path") > 2)).select(
        "request_id", F.explode(F.slice("path", 2, F.size("path") - 2)).alias("stop_id")
    )
    counts = inner.groupBy("stop_id").agg(F.countDistinct("request_id").alias("journeys"))
    hist = counts.groupBy("journeys").agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.col("journeys").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select("journeys", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).alias("rank"))
    return (
        counts.join(F.broadcast(ranks), "journeys")
        .join(nodes.select("stop_id", "stop_name"), "stop_id", "left")
        .select(F.col("rank").cast("int").alias("rank"), "stop_id", "stop_name", "journeys")
    )


def weakly_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least node id of its component, ignoring direction.

    All edges count, NULL weights included.
    """
    part = connected_components(edges.select(F.col("from_stop_id").alias("a"), F.col("to_stop_id").alias("b")))
    labels = nodes.select(F.col("stop_id").alias("node")).distinct().join(part, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("stop_id"), "component", "component_size")
