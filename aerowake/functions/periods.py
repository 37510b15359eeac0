"""Epoch-aligned time periods and UTC formatting, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The monitor's micro-batch interval, event-time window size and allowed lateness, in seconds.
BATCH_SECONDS = 10
WINDOW_SECONDS = 2 * MINUTE
LATENESS_SECONDS = MINUTE

# Timestamps are stored as 64-bit microseconds and overflow slightly above this many seconds.
_MAX_SECONDS = 9 * 10**12


def period_number(value: Column, length: int) -> Column:
    """Return the floor of ``value / length`` using exact integer arithmetic."""
    return F.call_function("div", value, F.lit(length)) - (value % length < 0).cast(
        "int"
    )


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate the timestamp to the start of its epoch-aligned period."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(period_seconds))
    )


def event_time() -> Column:
    """Convert ``position_time`` to a timestamp, or null if it is out of range."""
    seconds = F.col("position_time")
    return F.when(
        seconds.between(-_MAX_SECONDS, _MAX_SECONDS), F.timestamp_seconds(seconds)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return _utc_wall_time(timestamp).cast("date")


def utc_text(timestamp: Column | str) -> Column:
    """Format the timestamp in UTC as ``2025-03-14 18:00:01.5``."""
    return _utc_wall_time(timestamp).cast("string")


def utc_hour_label(timestamp: Column | str) -> Column:
    """Format the UTC hour as ``2025-03-14T18``, which sorts chronologically and is path-safe."""
    return F.replace(F.substring(utc_text(timestamp), 1, 13), F.lit(" "), F.lit("T"))


def utc_clock(timestamp: Column | str) -> Column:
    """Format the UTC time of day as ``18:00:01``."""
    return F.substring(F.substring_index(utc_text(timestamp), " ", -1), 1, 8)


def _utc_wall_time(timestamp: Column | str) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
