"""How far riders get from each stop of the network.

Most stops that an origin reaches are reached over the hub, the busiest stop of its part of the
network.  How many are within a time limit that way follows from the time to the hub and
the number of stops within what is left of the limit from there.  So only stops that are reached
faster around the hub are searched for each origin.

The same holds for the number of stops reached at all: origins that reach the hub share what lies
behind it, which is counted once.  Only what an origin reaches besides is searched for it alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transit_spark.operators.lineage import LoopState
from transit_spark.operators.routing import DEFAULT_MAX_ROUNDS, shortest_path_labels, unit_edges, usable_edges
from transit_spark.operators.shortcuts import network_links, ways_around_hubs, ways_of_hubs

# Two searches share one loop: a mark before each stop id keeps them apart.
_FORWARD, _BACK = "+", "-"


def _marked(links: DataFrame, mark: str, start: str = "from_stop_id", end: str = "to_stop_id") -> DataFrame:
    ends = {"from_stop_id": start, "to_stop_id": end}
    return links.select(*[F.concat(F.lit(mark), F.col(c)).alias(name) for name, c in ends.items()], "weight")


def reachable_stops(edges: DataFrame, starts: DataFrame, ahead: DataFrame, behind: DataFrame, **search) -> DataFrame:
    """``(origin, reachable)``: how many stops each of ``starts (origin, hub)`` reaches, itself included.

    ``hub`` is NULL for origins that reach none.  ``ahead (hub, stop_id)`` are the stops that hubs
    reach, ``behind (stop_id)`` those that reach a hub.
    """
    links = unit_edges(edges)
    shared = ahead.groupBy("hub").agg(F.count("*").alias("shared"))
    # Who reaches a hub looks for stops not ahead of it; the others never meet a stop behind one.
    beside = _marked(links.join(ahead.select(F.col("stop_id").alias("to_stop_id")), "to_stop_id", "left_anti"), _FORWARD)
    apart = _marked(links.join(behind.select(F.col("stop_id").alias("from_stop_id")), "from_stop_id", "left_anti"), _BACK)
    mark = F.when(F.col("hub").isNotNull(), F.lit(_FORWARD)).otherwise(F.lit(_BACK))
    among = starts.where("hub IS NOT NULL").join(ahead.select(F.col("stop_id").alias("origin")), "origin", "left_semi")
    alone = starts.join(among.select("origin"), "origin", "left_anti").select(F.concat(mark, "origin").alias("origin"))
    own = shortest_path_labels(beside.union(apart), alone, **search)
    own = own.groupBy(F.expr("substring(origin, 2)").alias("origin")).agg(F.count("*").alias("own"))
    total = F.coalesce("own", F.lit(0)) + F.coalesce("shared", F.lit(0))
    return starts.join(own, "origin", "left").join(shared, "hub", "left").select("origin", total.cast("bigint").alias("reachable"))


def reached_over_hubs(starts: DataFrame, ahead: DataFrame, limits) -> DataFrame:
    """``(origin, limit, stops)``: how many stops each of ``starts (origin, hub, to_hub)`` reaches over its hub in time.

    A hub has one row for each second up to the longest limit at most, however many stops it reaches.
    """
    asked = starts.select("origin", "hub", "to_hub", F.explode(F.array(*map(F.lit, limits))).alias("limit"))
    asked = asked.select("origin", "hub", "limit", (F.col("limit") - F.col("to_hub")).alias("left")).where(F.col("left") >= 0)
    found = ahead.where(F.col("from_hub") <= max(limits)).groupBy("hub", F.col("from_hub").alias("left")).agg(F.count("*").alias("n"))
    seconds = found.union(asked.select("hub", "left", F.lit(0)).distinct()).groupBy("hub", "left").agg(F.sum("n").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("hub").orderBy("left")).alias("stops")
    return asked.join(seconds.select("hub", "left", so_far), ["hub", "left"]).select("origin", "limit", "stops")


def reachable_within(edges: DataFrame, origins: DataFrame, limits=(900, 1800, 3600), max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """Per origin, how many stops are reachable within each time limit in seconds, and at all."""
    links = network_links(usable_edges(edges), with_paths=False)
    ways = ways_of_hubs(links, max_rounds)
    ahead = ways.where("NOT back").select(F.col("origin").alias("hub"), F.col("node").alias("stop_id"), F.col("cost").alias("from_hub"))
    behind = ways.where("back").select(F.col("node").alias("stop_id"), F.col("origin").alias("hub"), F.col("cost").alias("to_hub"))
    starts = origins.select("origin").dropna().distinct().join(behind.withColumnRenamed("stop_id", "origin"), "origin", "left")
    starts = LoopState(edges.sparkSession).put(starts)

    around = ways_around_hubs(starts, links, ways, max(limits), max_rounds).select("origin", F.col("node").alias("stop_id"), "cost")
    around = around.join(starts, "origin").join(ahead.drop("hub"), "stop_id", "left")
    over_hub = F.col("to_hub") + F.col("from_hub")
    late = [F.when((F.col("cost") <= limit) & (over_hub.isNull() | (over_hub > limit)), limit) for limit in limits]
    around = around.select("origin", F.explode(F.array(*late)).alias("limit")).where("limit IS NOT NULL")
    around = around.groupBy("origin", "limit").agg(F.count("*").alias("stops"))
    both = around.unionByName(reached_over_hubs(starts.where("hub IS NOT NULL"), ahead, limits))
    counts = [F.coalesce(F.sum(F.when(F.col("limit") == limit, F.col("stops"))), F.lit(0)).alias(f"within_{limit // 60}") for limit in limits]
    return both.groupBy("origin").agg(*counts).join(reachable_stops(edges, starts, ahead, behind, max_rounds=max_rounds), "origin")
