"""A made-up timetable, small enough to work out every report by hand.

::

    T1  R1  A 08:00      B 08:10/08:12  C 08:20
    T2  R2  A 08:30      B 08:36        X 08:50      X is no stop of the feed
    T3  --  A 09:00      B 09:09                     T3 has no trip record
    T4  R1  B 10:00      C 09:58                     runs backwards
    T5  R1  A 25:00      B 25:07                     after midnight
"""

import datetime as dt

LANDED = dt.datetime(2026, 1, 5, 3)

TABLES = {
    "stops": (
        "stop_id string, stop_name string, stop_lat double, stop_lon double, source_row long",
        [("A", "Old name", 9.0, 9.0, 1), ("B", "Beta", 0.0, 1.0, 2), ("C", None, None, None, 3), ("A", "Alpha", 0.0, 2.0, 4), ("D", "Delta", 0.0, 0.0, 5)],
    ),
    "routes": ("route_id string, route_short_name string", [("R1", "1"), ("R2", "2")]),
    "trips": (
        "trip_id string, route_id string, service_id string, direction_id int",
        [("T1", "R1", "WK", 0), ("T2", "R2", "WK", 1), ("T4", "R1", "WK", 0), ("T5", "R1", "SU", 0), ("T9", "R2", "SU", 0)],
    ),
    "stop_times": (
        "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int, "
        "stop_headsign string, pickup_type int, drop_off_type int, timepoint int, shape_dist_traveled double, loaded_at timestamp",
        [
            (trip, arrives, departs, stop, n, None, None, None, None, None, LANDED)
            for trip, arrives, departs, stop, n in [
                ("T1", "08:20:00", "08:20:00", "C", 3), ("T1", "08:00:00", "08:00:00", "A", 1), ("T1", "08:10:00", "08:12:00", "B", 2),
                ("T2", "08:30:00", "08:30:00", "A", 1), ("T2", "08:36:00", "08:36:00", "B", 5), ("T2", "08:50:00", "08:50:00", "X", 9),
                ("T3", "09:00:00", "09:00:00", "A", 1), ("T3", "09:09:00", "09:09:00", "B", 2),
                ("T4", "10:00:00", "10:00:00", "B", 1), ("T4", "09:58:00", "09:58:00", "C", 2),
                ("T5", "25:00:00", "25:00:00", "A", 1), ("T5", "25:07:00", "25:07:00", "B", 2),
            ]
        ],
    ),
    "transfers": (
        "from_stop_id string, to_stop_id string, transfer_type int, min_transfer_time long, source_row long",
        [
            ("A", "B", 2, 60, 1), ("A", "B", 2, 700, 2), ("B", "A", 2, None, 3), ("C", "C", 2, 5, 4), ("C", "Z", 2, -1, 5),
            ("B", None, 2, 5, 6), ("C", "D", 2, 0, 7),
        ],
    ),
    "calendar": (
        "service_id string, monday int, tuesday int, wednesday int, thursday int, friday int, saturday int, sunday int, "
        "start_date string, end_date string",
        [("WK", 1, 1, 1, 1, 1, 0, 0, "20260105", "20260111"), ("SU", 0, 0, 0, 0, 0, 0, 1, "20260105", "20260111")],
    ),
    "calendar_dates": ("service_id string, date string, exception_type int", [("SU", "20260106", 1)]),
    "route_requests": (
        "request_id long, requested_at timestamp, origin string, destination string, channel string",
        [
            (1, LANDED, "A", "D", "app"), (1, LANDED, "A", "D", "app"), (2, LANDED, "A", "C", "web"), (3, LANDED, "C", "A", "web"),
            (4, LANDED, "A", "D", "api"), (5, LANDED, "Z", "A", "api"), (6, LANDED, "B", "B", "app"), (7, LANDED, None, "A", "app"),
            (8, LANDED, "A", "X", "app"), (9, LANDED, "B", "A", "app"),
        ],
    ),
}


def write_feed(spark, folder):
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
