"""UTC time arithmetic on epoch values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_YEAR_2100 = 4_102_444_800


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer floor division, including for negative values."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def sent_time(epoch_seconds: Column) -> Column:
    """Convert an envelope's epoch time to a whole-second timestamp; null outside [1970, 2100)."""
    is_in_range = (epoch_seconds >= 0) & (epoch_seconds < _YEAR_2100)
    return F.timestamp_seconds(F.floor(F.when(is_in_range, epoch_seconds)))


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the epoch."""
    return floor_div(F.unix_micros(timestamp), bucket_seconds * MICROS_PER_SECOND)


def period_start(timestamp: Column, bucket_seconds: int) -> Column:
    """Truncate the timestamp to the start of its time bucket, such as the UTC hour."""
    return F.timestamp_seconds(time_bucket(timestamp, bucket_seconds) * bucket_seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    day = utc_date(timestamp)
    return F.date_sub(day, F.weekday(day))


def subtract_seconds(timestamp: Column, seconds: int) -> Column:
    """Subtract the given number of seconds from the timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) - seconds * MICROS_PER_SECOND)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), 1000)
