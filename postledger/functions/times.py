"""Date and time arithmetic on UTC timestamps.

Spark's built-in date functions interpret timestamps in the session time zone. These helpers use
epoch values instead, so a job returns the same result in every session.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
SECOND = timedelta(seconds=1)

# Default time zone for dates and hours in reports.
REPORT_ZONE = "Asia/Tokyo"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def midnight(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime.combine(day, time.min, UTC)


def utc_day(timestamp: datetime) -> date:
    """Return the UTC date of a datetime, which must be timezone-aware."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return timestamp.astimezone(UTC).date()


def date_range_inclusive(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return [start + offset * DAY for offset in range((end - start).days + 1)]


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def local_date(timestamp: Column | str, zone: Column | str = REPORT_ZONE) -> Column:
    """Return the date of a timestamp in the given time zone, accounting for daylight saving."""
    return utc_date(from_utc_timestamp(timestamp, zone))


def local_hour(timestamp: Column | str, zone: str = REPORT_ZONE) -> Column:
    """Return the hour (0 to 23) of a timestamp in the given time zone."""
    hours = floor(unix_seconds(from_utc_timestamp(timestamp, zone)) / (HOUR // SECOND))
    return pmod(hours, 24).cast("int")


def day_start(day: Column | str) -> Column:
    """Convert a date to its start-of-day timestamp in UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * (DAY // SECOND))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp; a day is always 24 hours."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def floor_to(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, to_micros(interval)))


def time_between(
    start: Column | str, end: Column | str, unit: timedelta = SECOND
) -> Column:
    """Return ``end - start`` as a fractional number of ``unit``."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(unit)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, rounded down, with no precision loss on long intervals."""
    return unix_seconds(timestamp_micros(unix_micros(end) - unix_micros(start)))
