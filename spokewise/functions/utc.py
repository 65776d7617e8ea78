"""UTC date and time functions, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
)

from spokewise.schemas import UNKNOWN

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
DAYS_PER_WEEK = 7


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_seconds(epoch_hour(timestamp) * SECONDS_PER_HOUR)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return pmod(epoch_hour(timestamp), lit(24)).cast("int")


def day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def iso_weekday(timestamp: Column | str) -> Column:
    """Return the ISO weekday, from 1 for Monday to 7 for Sunday."""
    return weekday(day(timestamp)) + 1


def is_weekend(timestamp: Column | str) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday."""
    return iso_weekday(timestamp) >= 6


def month(timestamp: Column | str) -> Column:
    """Return the first day of the month, a cheaper grouping key than the month label."""
    return trunc(day(timestamp), "month")


def month_label(date: Column | str) -> Column:
    """Format a date as ``YYYY-MM``, or return ``unknown`` if it is null."""
    return coalesce(date_format(date, "yyyy-MM"), lit(UNKNOWN))


def shift_timestamp(timestamp: Column | str, by: timedelta) -> Column:
    """Shift a timestamp by an exact duration. Adding an interval would be affected by DST."""
    return timestamp_micros(unix_micros(timestamp) + by // timedelta.resolution)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return fractional seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (unix_micros(end).cast("double") - unix_micros(start)) / MICROS_PER_SECOND
