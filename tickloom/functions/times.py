"""UTC time arithmetic on epoch microseconds, so that results are independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def to_epoch_micros(timestamp: datetime) -> int:
    """Convert a datetime to epoch microseconds, treating naive datetimes as UTC."""
    return to_micros(
        (timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc))
        - _EPOCH
    )


def timestamp_or_now(timestamp: datetime | None) -> Column:
    """Return ``timestamp`` as a literal, or the query's current timestamp if it is None."""
    return (
        F.current_timestamp()
        if timestamp is None
        else F.timestamp_micros(F.lit(to_epoch_micros(timestamp)))
    )


def shift(timestamp: Column | str, offset: timedelta) -> Column:
    """Add ``offset`` to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def window_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``timestamp``."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(duration)))
    )


def window_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned window containing ``timestamp``; adjacent windows differ by one."""
    return F.call_function(
        "div",
        F.unix_micros(window_start(timestamp, duration)),
        F.lit(to_micros(duration)),
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(window_index(timestamp, DAY).cast("int"))


def time_sequence(start: Column | str, end: Column | str, step: timedelta) -> Column:
    """Build the array ``start, start + step, ...`` up to and including ``end``."""
    micros_array = F.sequence(
        F.unix_micros(start), F.unix_micros(end), F.lit(to_micros(step))
    )
    return F.transform(
        micros_array, lambda epoch_micros: F.timestamp_micros(epoch_micros)
    )
