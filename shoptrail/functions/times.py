"""Helpers for timestamps, UTC dates and durations. All results are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{micros(duration)} microseconds"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Malformed input returns null and never raises."""
    # A plain cast would also accept a year alone, or a time alone (using today's date).
    has_date_and_seconds = F.substring(text, len("yyyy-MM-ddTHH:mm:"), 1) == ":"
    has_offset = (
        text.endswith("Z")
        | text.contains("+")
        | (F.locate("-", text, len("yyyy-MM-ddT")) > 0)
    )
    # The time zone lookup is the expensive part of the cast, so strip the most common offset when it is redundant.
    offset_is_redundant = F.current_timezone().isin("UTC", "Etc/UTC") & text.endswith(
        "+00:00"
    )
    normalized = (
        F.when(offset_is_redundant, F.substring_index(text, "+", 1))
        .when(has_offset, text)
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(has_date_and_seconds, normalized).try_cast("timestamp")


def floor_to(timestamp: Column | str, period: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned period."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(micros(period)))
    )


def shift(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(duration))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / micros(SECOND)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def utc_date_text(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp as a ``yyyy-MM-dd`` string."""
    return utc_date(timestamp).cast("string")


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(
        F.floor(F.unix_seconds(timestamp) / HOUR.total_seconds()), F.lit(24)
    ).cast("int")


def period_starts(start: Column | str, count: int, period: timedelta) -> Column:
    """Return an array of ``count`` timestamps, spaced ``period`` apart and beginning at ``start``."""
    indices = F.sequence(F.lit(0).cast("long"), F.lit(count - 1))
    return F.transform(
        indices,
        lambda index: F.timestamp_micros(F.unix_micros(start) + index * micros(period)),
    )
