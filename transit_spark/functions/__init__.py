"""Column-level expressions used throughout the library."""

from transit_spark.functions.times import service_time_seconds, minutes_one_decimal

__all__ = [
    "service_time_seconds",
    "minutes_one_decimal",
]
