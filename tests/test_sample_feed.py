"""Whole-feed checks on the smallest sample feed."""

import os

from pyspark.sql import functions as F

from transit_spark.operators import routing as rt
from transit_spark.plans import network, reports


def test_network_counts_are_consistent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    s = network.graph_stats(spark, folder).first()
    assert s.n_edges == s.n_travel + s.n_transfer
    assert s.n_nodes == network.graph_nodes(spark, folder).count()
    assert network.travel_edges(spark, folder).count() == s.n_travel + network.overridden_rides(spark, folder).count()


def test_answers_are_valid_paths_and_legs_add_up(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    nodes, edges = network.network_snapshot(spark, folder)
    answers = network.answer_route_requests(spark, folder)
    reqs = spark.read.parquet(os.path.join(folder, "route_requests.parquet"))
    assert answers.count() == reqs.select("request_id").distinct().count()
    ok = answers.where("status = 'ok'").cache()
    assert ok.count() > 0
    e = {(r.from_stop_id, r.to_stop_id): r.weight for r in edges.collect()}
    for r in ok.collect():
        assert r.path[0] == r.origin and r.path[-1] == r.destination
        legs = list(zip(r.path, r.path[1:]))
        assert all(e.get(leg) is not None and e[leg] >= 0 for leg in legs)
        assert sum(e[leg] for leg in legs) == r.total_seconds
    legs = rt.route_legs(ok, edges, nodes).groupBy("request_id").agg(F.sum("seconds").alias("s"), F.count(F.lit(1)).alias("n"))
    short = ok.where(F.col("stops") <= 5).join(legs, "request_id")
    assert short.where((F.col("s") != F.col("total_seconds")) | (F.col("n") != F.col("stops"))).count() == 0


def test_reports_run_on_the_feed(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    prof = reports.null_profile(spark, folder)
    assert prof.where("table_name = 'stop_times' AND column_name = 'trip_id'").first().nulls == 0
    assert reports.busiest_stop_pairs(spark, folder).count() <= 100
    assert reports.popular_od_pairs(spark, folder).agg(F.max("rank")).first()[0] <= 20
