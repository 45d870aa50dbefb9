"""The directed, weighted stop network.

Nodes are stops; edges are the fastest scheduled ride between consecutive stops
and walking transfers.  Each ordered stop pair carries at most one edge: a
transfer rule replaces a ride on the same pair, even when it is slower.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_spark.functions.geo import haversine_m

# Walking time in seconds used when a transfer rule gives no positive time.
DEFAULT_TRANSFER_SEC = 180

PAIR = ["from_stop_id", "to_stop_id"]


def stop_nodes(stops: DataFrame) -> DataFrame:
    """One node per stop id: name and coordinates from the line with the largest source_row."""
    latest = F.max_by(F.struct("stop_name", "stop_lat", "stop_lon"), F.col("source_row"))
    return (
        stops.groupBy("stop_id")
        .agg(latest.alias("s"), F.count(F.lit(1)).alias("lines"))
        .select(
            "stop_id",
            F.col("s.stop_name").alias("stop_name"),
            F.col("s.stop_lat").alias("stop_lat"),
            F.col("s.stop_lon").alias("stop_lon"),
            "lines",
        )
    )


def travel_edges(segments: DataFrame) -> DataFrame:
    """Fastest ride per ordered stop pair and the least route_id running it.

    NULL durations lose to any number; when every duration of a pair is NULL the
    weight is NULL and the least route_id of the pair is kept.  Rides are first
    reduced to one row for each pair and route, with numbers only: that needs no
    sorting of all rides, and hot pairs cost no more than others.
    """
    rides = segments.where(F.col("from_stop_id").isNotNull() & F.col("to_stop_id").isNotNull())
    by_route = rides.groupBy(*PAIR, "route_id").agg(F.min("duration_sec").alias("duration_sec"), F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct(F.col("duration_sec").isNull(), F.col("duration_sec"), F.col("route_id")))
    return by_route.groupBy(*PAIR).agg(
        F.min("duration_sec").alias("weight"), best.getField("route_id").alias("route_id"), F.sum("n").alias("n_segments")
    )


def transfer_weight(min_transfer_time, default: int = DEFAULT_TRANSFER_SEC):
    """Transfer time if positive, else the default (NULL, zero and negative alike)."""
    return F.when(min_transfer_time > 0, min_transfer_time).otherwise(F.lit(default)).cast("bigint")


def transfer_edges(transfers: DataFrame, default: int = DEFAULT_TRANSFER_SEC) -> DataFrame:
    """One one-way walking edge per usable transfer row (self-transfers and NULL ends dropped)."""
    return transfers.where(
        F.col("from_stop_id").isNotNull()
        & F.col("to_stop_id").isNotNull()
        & (F.col("from_stop_id") != F.col("to_stop_id"))
    ).select(
        "source_row",
        "from_stop_id",
        "to_stop_id",
        transfer_weight(F.col("min_transfer_time"), default).alias("weight"),
    )


def graph_nodes(stops: DataFrame, travel: DataFrame) -> DataFrame:
    """Every stop plus every travel-edge end, with stop attributes where known."""
    ids = (
        travel.select(F.col("from_stop_id").alias("stop_id"))
        .union(travel.select(F.col("to_stop_id").alias("stop_id")))
        .distinct()
    )
    nodes = stop_nodes(stops).drop("lines").withColumn("in_stops", F.lit(True))
    return nodes.join(ids, "stop_id", "full").select(
        "stop_id", "stop_name", "stop_lat", "stop_lon", F.coalesce("in_stops", F.lit(False)).alias("in_stops")
    )


def _node_flags(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    ids = nodes.select("stop_id").distinct()
    return (
        edges.join(ids.select(F.col("stop_id").alias("from_stop_id"), F.lit(True).alias("from_known")), "from_stop_id", "left")
        .join(ids.select(F.col("stop_id").alias("to_stop_id"), F.lit(True).alias("to_known")), "to_stop_id", "left")
        .withColumn("both_known", F.col("from_known").isNotNull() & F.col("to_known").isNotNull())
        .drop("from_known", "to_known")
    )


def valid_transfers(transfers: DataFrame, nodes: DataFrame, default: int = DEFAULT_TRANSFER_SEC) -> DataFrame:
    """Every transfer row with a status: ``null_end``, ``self``, ``dangling`` or ``kept``."""
    flagged = _node_flags(transfers.select("source_row", *PAIR, "min_transfer_time"), nodes)
    status = (
        F.when(F.col("from_stop_id").isNull() | F.col("to_stop_id").isNull(), F.lit("null_end"))
        .when(F.col("from_stop_id") == F.col("to_stop_id"), F.lit("self"))
        .when(~F.col("both_known"), F.lit("dangling"))
        .otherwise(F.lit("kept"))
    )
    return flagged.withColumn("status", status).select(
        "source_row",
        "from_stop_id",
        "to_stop_id",
        F.when(F.col("status").isin("kept", "dangling"), transfer_weight(F.col("min_transfer_time"), default))
        .alias("weight"),
        "status",
    )


def latest_transfer_per_pair(kept: DataFrame) -> DataFrame:
    """For a repeated ordered pair the transfer row with the largest source_row counts."""
    return kept.groupBy(*PAIR).agg(
        F.max_by(F.col("weight"), F.col("source_row")).alias("weight"),
        F.max("source_row").alias("source_row"),
    )


def network_edges(travel: DataFrame, transfers: DataFrame) -> DataFrame:
    """Merge ride and transfer edges: one edge per pair, a transfer replacing a ride."""
    t = transfers.select(*PAIR, F.col("weight").alias("t_weight"))
    r = travel.select(*PAIR, F.col("weight").alias("r_weight"), "route_id")
    return r.join(t, PAIR, "full").select(
        *PAIR,
        F.when(F.col("t_weight").isNotNull(), F.col("t_weight")).otherwise(F.col("r_weight")).alias("weight"),
        F.when(F.col("t_weight").isNotNull(), F.lit("transfer")).otherwise(F.lit("travel")).alias("edge_type"),
        "route_id",
    )


def stop_network(stops: DataFrame, segments: DataFrame, transfers: DataFrame | None,
                 default: int = DEFAULT_TRANSFER_SEC) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(nodes, edges, travel) of the network; a feed without transfers gets none."""
    return stop_network_from_travel(stops, travel_edges(segments), transfers, default)


def stop_network_from_travel(stops: DataFrame, travel: DataFrame, transfers: DataFrame | None,
                             default: int = DEFAULT_TRANSFER_SEC) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(nodes, edges, travel) from already computed travel edges."""
    nodes = graph_nodes(stops, travel)
    if transfers is None:
        edges = network_edges(travel, travel.limit(0).select(*PAIR, F.lit(None).cast("bigint").alias("weight")))
        return nodes, edges, travel
    kept = valid_transfers(transfers, nodes, default).where(F.col("status") == "kept")
    return nodes, network_edges(travel, latest_transfer_per_pair(kept)), travel


def graph_stats(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One row of node and edge counts, split by edge type."""
    e = edges.agg(
        F.count(F.lit(1)).alias("n_edges"),
        F.count(F.when(F.col("edge_type") == "travel", 1)).alias("n_travel"),
        F.count(F.when(F.col("edge_type") == "transfer", 1)).alias("n_transfer"),
        F.count(F.when(F.col("weight").isNull(), 1)).alias("n_null_weight"),
    )
    n = nodes.agg(F.count(F.lit(1)).alias("n_nodes"))
    return n.crossJoin(e).select("n_nodes", "n_edges", "n_travel", "n_transfer", "n_null_weight")


def overridden_rides(travel: DataFrame, kept_latest: DataFrame) -> DataFrame:
    """Pairs where a kept transfer replaced a ride, and whether the ride was faster."""
    t = kept_latest.select(*PAIR, F.col("weight").alias("transfer_sec"))
    return travel.select(*PAIR, F.col("weight").alias("ride_sec"), "route_id").join(t, PAIR, "inner").select(
        *PAIR,
        "ride_sec",
        "transfer_sec",
        "route_id",
        (F.col("ride_sec").isNotNull() & (F.col("ride_sec") < F.col("transfer_sec"))).alias("slower"),
    )


def with_end_coordinates(df: DataFrame, nodes: DataFrame, a: str, b: str) -> DataFrame:
    """Attach coordinates of columns ``a`` and ``b`` from a node table (left joins)."""
    c = nodes.select("stop_id", "stop_lat", "stop_lon")
    return (
        df.join(c.select(F.col("stop_id").alias(a), F.col("stop_lat").alias("_lat1"), F.col("stop_lon").alias("_lon1")), a, "left")
        .join(c.select(F.col("stop_id").alias(b), F.col("stop_lat").alias("_lat2"), F.col("stop_lon").alias("_lon2")), b, "left")
    )


def transfer_distances(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Great-circle length of each transfer edge and the walking speed it implies."""
    d = haversine_m(F.col("_lat1"), F.col("_lon1"), F.col("_lat2"), F.col("_lon2"))
    return with_end_coordinates(edges, nodes, "from_stop_id", "to_stop_id").select(
        "source_row",
        "from_stop_id",
        "to_stop_id",
        "weight",
        d.alias("distance_m"),
        F.try_divide(d, F.col("weight")).alias("speed_mps"),
    )


def straight_line_seconds(requests: DataFrame, nodes: DataFrame, speed_mps: float = 10.0) -> DataFrame:
    """Distance between request ends over a fixed speed; 0 when it cannot be measured."""
    d = haversine_m(F.col("_lat1"), F.col("_lon1"), F.col("_lat2"), F.col("_lon2"))
    return with_end_coordinates(requests, nodes, "origin", "destination").select(
        "request_id",
        "origin",
        "destination",
        d.alias("distance_m"),
        F.coalesce(d / F.lit(speed_mps), F.lit(0.0)).alias("estimate_sec"),
    )
