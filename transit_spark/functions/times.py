"""Service-day time parsing.

GTFS writes times of day as ``HH:MM:SS`` text measured from the service day's
noon-minus-12h, so hours may pass 24 for service after midnight.  Times are kept
as whole seconds (``LongType``), never as timestamps.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three colon-separated parts, each an optionally signed run of ASCII digits with
# optional surrounding white space; anything after a third colon is ignored.
_HMS = r"(?s)^\s*[+-]?[0-9]+\s*:\s*[+-]?[0-9]+\s*:\s*[+-]?[0-9]+\s*(:.*)?$"


def service_time_seconds(text: Column) -> Column:
    """Seconds after service-day midnight for an ``H:M:S`` text, or NULL.

    The text is split on ``:``; fewer than three parts gives NULL.  Each of the
    first three parts, trimmed of white space, must be an optionally signed
    integer.  The value is ``h*3600 + m*60 + s`` with no range check; parts after
    the third are ignored.  Anything else (``08:05``, ``bad``, ``''``) is NULL.
    One regular-expression test validates the text; the parts are then cast
    (the cast trims white space itself).
    """
    parts = F.split(text, ":", 4)
    h, m, s = (F.get(parts, i).try_cast("bigint") for i in range(3))
    total = F.try_add(F.try_add(F.try_multiply(h, F.lit(3600)), F.try_multiply(m, F.lit(60))), s)
    return F.when(text.rlike(_HMS), total).cast("bigint")


def minutes_one_decimal(seconds: Column) -> Column:
    """Minutes rounded half up to one decimal: ``floor((s + 3) / 6) / 10``."""
    return (F.floor((seconds + F.lit(3)) / F.lit(6)) / F.lit(10)).cast("double")
