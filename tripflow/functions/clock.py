"""Date and wall-clock time expressions.

All timestamps are ``timestamp_ntz``. Spark's ``timestampdiff``, ``date_trunc`` and
``unix_timestamp`` interpret these in the session time zone, which shifts values that fall in a
daylight saving time (DST) transition, so this module avoids those functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofweek,
    element_at,
    expr,
    from_utc_timestamp,
    lit,
    substring,
    timestamp_seconds,
    trunc,
    try_add,
    unix_seconds,
    when,
)

from tripflow.functions.logic import as_column, first_matching_label

HOUR = 3600
DAY = 24 * HOUR

# Ordered to match Spark's dayofweek, which is 1-based.
WEEKDAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def add_seconds(timestamp: Column | str, seconds: Column | str) -> Column:
    """Add wall-clock seconds, ignoring DST transitions; return null on overflow."""
    return try_add(timestamp, as_column(seconds).try_cast("interval second"))


def clock_seconds(timestamp: Column | str) -> Column:
    """Return whole wall-clock seconds since the epoch, counting every day as 86,400 seconds."""
    return (as_column(timestamp) - _epoch()).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)").cast("double")


def from_clock_seconds(seconds: Column | str) -> Column:
    return add_seconds(_epoch(), seconds)


def to_wall_clock(utc: Column | str, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``time_zone``.

    ``convert_timezone`` gives the same result at three times the cost, as it looks up the zone for every row.
    """
    seconds = clock_seconds(utc)
    return add_seconds(
        utc,
        unix_seconds(from_utc_timestamp(timestamp_seconds(seconds), time_zone))
        - seconds,
    )


def parse_date(text: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date; return null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def parse_leading_date(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` date that may be followed by a time."""
    return parse_date(substring(text, 1, 10))


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(as_column(timestamp).cast("date"), "month")


def is_weekend(date: Column | str) -> Column:
    return dayofweek(date).isin(1, 7)


def weekday_name(date: Column | str) -> Column:
    return element_at(lit(list(WEEKDAY_NAMES)), dayofweek(date))


def day_class(date: Column | str, is_holiday: Column | str) -> Column:
    """Classify a date as 'Holiday', 'Weekend' or 'Weekday', in that order of precedence."""
    return first_matching_label(
        {"Holiday": as_column(is_holiday), "Weekend": is_weekend(date)},
        otherwise="Weekday",
    )
