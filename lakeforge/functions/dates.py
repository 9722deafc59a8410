"""Date and time expressions on wall-clock (TIMESTAMP_NTZ) values.

Every helper here is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros_to_timestamp(c) -> Column:
    """Microseconds since 1970-01-01 00:00:00 as a wall-clock timestamp (NULL stays NULL)."""
    return F.timestamp_add("MICROSECOND", _col(c), F.expr(EPOCH_NTZ))


def timestamp_to_epoch_micros(c) -> Column:
    """Inverse of :func:`epoch_micros_to_timestamp`."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), _col(c))


def minute_index(c) -> Column:
    """Number of whole minutes between the epoch and the minute that holds ``c``."""
    return F.floor(timestamp_to_epoch_micros(c) / F.lit(60_000_000))


def minute_boundaries(start, end) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (10:00:59 to 10:01:01 is 1)."""
    return (minute_index(end) - minute_index(start)).cast("double")


def date_key(c) -> Column:
    """A date as the integer YYYYMMDD."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def time_key(c) -> Column:
    """Hour * 100 + minute of a timestamp."""
    c = _col(c)
    return (F.hour(c) * 100 + F.minute(c)).cast("int")


def weekday_from_monday(c) -> Column:
    """Day of week numbered Monday 0 to Sunday 6."""
    return F.weekday(_col(c)).cast("int")


def iso_weekday(c) -> Column:
    """Day of week numbered Monday 1 to Sunday 7."""
    return (F.weekday(_col(c)) + 1).cast("int")


def time_of_day_text(hour, minute) -> Column:
    """Time of day as HH:mm:00 text."""
    return F.format_string("%02d:%02d:00", _col(hour), _col(minute))


def iso_date_prefix(c) -> Column:
    """The calendar date written in the first ten characters of an ISO-8601 string.

    The offset is ignored on purpose: 2025-01-01T23:30:00-05:00 is 2025-01-01.
    A malformed prefix gives NULL instead of failing the job.
    """
    return F.substring(_col(c), 1, 10).try_cast("date")
