"""Time arithmetic on TIMESTAMP_NTZ values in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, lit, unix_micros

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal in UTC. Naive datetimes are assumed to be UTC."""
    utc_timestamp = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return lit(utc_timestamp.isoformat()).cast("timestamp_ntz")


def hours_interval(hours: int) -> Column:
    """Return an interval literal for a whole number of hours."""
    return expr(f"INTERVAL {hours:d} HOURS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return (seconds_between(timestamp_ntz_literal(EPOCH), timestamp) * 1_000_000).cast(
        "bigint"
    )


def start_of_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour, avoiding `date_trunc` because it uses the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + hours_interval(1) * hour(
        timestamp
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return timestamp_ntz_literal(EPOCH) + expr("INTERVAL 1 SECOND") * (
        unix_micros(timestamp).cast("decimal(20,0)") / 1_000_000
    )
