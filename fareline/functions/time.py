"""Wall-clock time arithmetic that never consults the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes_crossed(start, end) -> Column:
    """Number of minute boundaries crossed between two wall-clock timestamps.

    10:00:59 -> 10:01:00 is one minute, 10:00:00 -> 10:00:59 is zero.  Built from
    the calendar day difference and the hour/minute fields, all of which read a
    ``timestamp_ntz`` value without a zone, so a daylight-saving gap in the
    session zone cannot change the result.  NULL if either side is NULL.
    """
    s, e = _col(start), _col(end)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("bigint")
    hours = (F.hour(e) - F.hour(s)).cast("bigint")
    minutes = (F.minute(e) - F.minute(s)).cast("bigint")
    return days * 1440 + hours * 60 + minutes
