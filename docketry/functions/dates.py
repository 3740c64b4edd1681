"""Parsing of epoch strings such as ``/Date(1737428400000)/``, and date and time formatting.

All functions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.functions.numbers import first_integer

_MILLIS_PER_HOUR = 3_600_000
_MILLIS_PER_DAY = 24 * _MILLIS_PER_HOUR
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def millis_or_zero(text: Column | str) -> Column:
    """Extract epoch milliseconds, defaulting to 0 so that undated rows sort among the oldest."""
    return F.coalesce(first_integer(text), F.lit(0))


def epoch_millis_to_date(millis: Column, utc_offset_hours: int = 0) -> Column:
    """Convert epoch milliseconds to a date at a fixed UTC offset.

    Return null for zero and negative values, which the source system uses for missing dates, and
    for values past the year 9999, which are in the wrong unit.
    """
    epoch_days = F.floor(
        (millis + utc_offset_hours * _MILLIS_PER_HOUR) / _MILLIS_PER_DAY
    )
    return F.when(
        millis.between(1, _MAX_EPOCH_MILLIS),
        F.date_from_unix_date(epoch_days.cast("int")),
    )


def seconds_of_time(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to exact epoch seconds, as a decimal."""
    return (timestamp - F.lit("1970-01-01").cast("timestamp_ntz")).cast("decimal(18,6)")


def month_text(day: Column) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyy-MM``."""
    return F.substring(day.cast("string"), 1, 7)


def month_index(day: Column | str) -> Column:
    """Return a sequential month index, so that range windows account for months with no rows."""
    return F.year(day) * 12 + F.month(day) - 1


def day_first_date(day: Column) -> Column:
    """Format a date as ``dd/MM/yyyy``."""
    return F.array_join(F.reverse(F.split(day.cast("date").cast("string"), "-")), "/")


def day_first_time(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``dd/MM/yyyy HH:mm:ss``."""
    return F.concat(
        day_first_date(timestamp), F.lit(" "), _format_time_of_day(timestamp)
    )


def iso_utc_time(timestamp: Column) -> Column:
    """A zoneless UTC timestamp in whole seconds, like ``2025-01-31T09:05:00+00:00``."""
    return F.concat(
        timestamp.cast("date").cast("string"),
        F.lit("T"),
        _format_time_of_day(timestamp),
        F.lit("+00:00"),
    )


def _format_time_of_day(timestamp: Column) -> Column:
    # date_format would convert via the session time zone and shift times in a DST transition.
    return F.substring(timestamp.cast("string"), 12, 8)
