"""Segment, network and routing jobs over a feed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_spark.operators import network as net
from transit_spark.operators import routing as rt
from transit_spark.operators import segments as seg
from transit_spark.operators.interchange import suggest_transfers as missing_transfers
from transit_spark.operators.lineage import checkpointed
from transit_spark.operators.reachability import reachable_within
from transit_spark.operators.timetable import current_segments, latest_calls
from transit_spark.plans.storage import feed_key, store_path, write_table
from transit_spark.sources.tables import read_table, read_tables

# The central interchange that most routes pass.
HUB_STOP = "CTRL"

_ST_COLS = ["trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time"]
_TRIP_COLS = ["trip_id", "route_id", "service_id", "direction_id"]


def segments(spark: SparkSession, folder: str) -> DataFrame:
    """The segment fact table of a feed (lazy)."""
    return seg.trip_segments(read_table(spark, folder, "stop_times", _ST_COLS), read_table(spark, folder, "trips", _TRIP_COLS))


def current_feed_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segments over the current timetable (latest version of each call)."""
    st = read_table(spark, folder, "stop_times", _ST_COLS + ["loaded_at"])
    return current_segments(st, read_table(spark, folder, "trips", _TRIP_COLS))


def next_stop_calls(spark: SparkSession, folder: str) -> DataFrame:
    return seg.next_stop_calls(read_table(spark, folder, "stop_times"))


def build_trip_segments(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build the segment table and store it, replacing the previous copy."""
    target = target or store_path(spark, feed_key(folder), "trip_segments")
    return write_table(segments(spark, folder), target)


def preview_segments(spark: SparkSession, folder: str) -> DataFrame:
    return seg.preview_segments(segments(spark, folder))


def travel_edges(spark: SparkSession, folder: str) -> DataFrame:
    return net.travel_edges(segments(spark, folder))


def stop_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return net.stop_nodes(read_table(spark, folder, "stops"))


def transfer_edges(spark: SparkSession, folder: str) -> DataFrame:
    return net.transfer_edges(read_table(spark, folder, "transfers"))


def graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return net.graph_nodes(read_table(spark, folder, "stops"), travel_edges(spark, folder))


def valid_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return net.valid_transfers(read_table(spark, folder, "transfers"), graph_nodes(spark, folder))


def network(spark: SparkSession, folder: str, materialize_travel: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(nodes, edges, travel) of a feed's stop network.

    With ``materialize_travel`` the travel edges are checkpointed first, so the
    segment table is computed once for both the node and the edge table.
    """
    tables = read_tables(spark, folder, ("stops", "transfers"))
    segs = segments(spark, folder)
    if materialize_travel:
        travel = checkpointed(net.travel_edges(segs))
        return net.stop_network_from_travel(tables["stops"], travel, tables.get("transfers"))
    return net.stop_network(tables["stops"], segs, tables.get("transfers"))


def stored_network(spark: SparkSession, folder: str, target: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Build the network once and store nodes and edges; returns the stored copies."""
    target = target or store_path(spark, feed_key(folder), "network")
    nodes, edges, _ = network(spark, folder, materialize_travel=True)
    return write_table(nodes, f"{target}/nodes"), write_table(edges, f"{target}/edges")


def network_snapshot(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Nodes and edges materialised once for a job (checkpointed, so later jobs never share files)."""
    nodes, edges, _ = network(spark, folder, materialize_travel=True)
    return checkpointed(nodes), checkpointed(edges)


def build_stop_network(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the node and edge tables and return the edges."""
    _, edges = stored_network(spark, folder, target)
    return edges


def graph_stats(spark: SparkSession, folder: str) -> DataFrame:
    nodes, edges = network_snapshot(spark, folder)
    return net.graph_stats(nodes, edges)


def overridden_rides(spark: SparkSession, folder: str) -> DataFrame:
    travel = travel_edges(spark, folder)
    kept = valid_transfers(spark, folder).where(F.col("status") == "kept")
    return net.overridden_rides(travel, net.latest_transfer_per_pair(kept))


def transfer_distances(spark: SparkSession, folder: str) -> DataFrame:
    return net.transfer_distances(transfer_edges(spark, folder), stop_nodes(spark, folder))


def suggest_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Near stops between which riders could change to another line, but which no transfer rule connects."""
    calls = latest_calls(read_table(spark, folder, "stop_times", _ST_COLS + ["loaded_at"]))
    trips, transfers = read_table(spark, folder, "trips", _TRIP_COLS), read_table(spark, folder, "transfers", net.PAIR)
    return missing_transfers(stop_nodes(spark, folder), calls, trips, transfers)


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return rt.dedupe_requests(read_table(spark, folder, "route_requests"))


def straight_line_seconds(spark: SparkSession, folder: str) -> DataFrame:
    return net.straight_line_seconds(_requests(spark, folder), graph_nodes(spark, folder))


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    return rt.validate_requests(_requests(spark, folder), graph_nodes(spark, folder))


def _checked(spark: SparkSession, folder: str):
    nodes, edges = network_snapshot(spark, folder)
    return rt.validate_requests(_requests(spark, folder), nodes), nodes, edges


def shortest_paths(spark: SparkSession, folder: str) -> DataFrame:
    checked, _, edges = _checked(spark, folder)
    return rt.shortest_paths(checked, edges)


def travel_times(spark: SparkSession, folder: str) -> DataFrame:
    checked, _, edges = _checked(spark, folder)
    return rt.travel_times(checked, edges)


def answer_route_requests(spark: SparkSession, folder: str) -> DataFrame:
    checked, nodes, edges = _checked(spark, folder)
    return rt.answer_requests(checked, edges, nodes)


def route_legs(spark: SparkSession, folder: str) -> DataFrame:
    checked, nodes, edges = _checked(spark, folder)
    return rt.route_legs(rt.answer_requests(checked, edges, nodes), edges, nodes)


def route_transfer_counts(spark: SparkSession, folder: str) -> DataFrame:
    checked, nodes, edges = _checked(spark, folder)
    return rt.transfer_counts(rt.answer_requests(checked, edges, nodes), edges)


def detour_ratios(spark: SparkSession, folder: str) -> DataFrame:
    checked, nodes, edges = _checked(spark, folder)
    answers = rt.answer_requests(checked, edges, nodes)
    estimates = net.straight_line_seconds(_requests(spark, folder), nodes)
    return rt.detour_ratios(answers, estimates)


def stop_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    checked, nodes, edges = _checked(spark, folder)
    return rt.stop_betweenness(rt.answer_requests(checked, edges, nodes), nodes)


def hops_from_hub(spark: SparkSession, folder: str, hub: str = HUB_STOP) -> DataFrame:
    nodes, edges = network_snapshot(spark, folder)
    return rt.hops_from(edges, hub, nodes)


def hub_travel_times(spark: SparkSession, folder: str, hub: str = HUB_STOP) -> DataFrame:
    nodes, edges = network_snapshot(spark, folder)
    return rt.hub_travel_times(edges, hub, nodes)


def reachable_within_minutes(spark: SparkSession, folder: str) -> DataFrame:
    nodes, edges = network_snapshot(spark, folder)
    origins = _requests(spark, folder).select("origin").distinct()
    known = origins.join(nodes.select(F.col("stop_id").alias("origin")), "origin", "left_semi")
    return reachable_within(edges, known)


def network_components(spark: SparkSession, folder: str) -> DataFrame:
    nodes, edges = network_snapshot(spark, folder)
    return rt.weakly_connected_components(nodes, edges)
