import datetime as dt
from transit_spark.operators.routing import transfer_counts


def test_rides_changes_and_walks(spark):
    edges = spark.createDataFrame(
        [("A", "B", 60, "travel", "R1"), ("B", "C", 70, "travel", "R1"), ("C", "D", 30, "transfer", None),
         ("D", "E", 50, "travel", "R1"), ("E", "F", 40, "travel", "R2"), ("F", "G", 20, "transfer", None)],
        "from_stop_id string, to_stop_id string, weight long, edge_type string, route_id string",
    )
    answers = spark.createDataFrame(
        [(1, "A", "G", "ok", list("ABCDEFG")), (2, "A", "A", "ok", ["A"]), (3, "A", "X", "no_path", None), (4, "C", "D", "ok", ["C", "D"])],
        "request_id long, origin string, destination string, status string, path array<string>",
    )
    got = sorted(tuple(r) for r in transfer_counts(answers, edges).collect())
    # The walk from C to D ends the first ride, but boarding R1 again is no line change.
    assert got == [(1, "A", "G", 3, 1, 2, 220, 50), (2, "A", "A", 0, 0, 0, 0, 0), (4, "C", "D", 0, 0, 1, 0, 30)]
