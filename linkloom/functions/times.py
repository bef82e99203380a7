"""UTC timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC_TIME = r"(?!0000)([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})Z"

# Durations in microseconds, the resolution of a timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def parse_cutoff(cutoff: str | datetime | None) -> datetime:
    """Return the instant named by a zoned datetime or by text like `2006-01-31T23:59:59Z`."""
    if isinstance(cutoff, datetime) and cutoff.tzinfo is not None:
        return cutoff
    match = re.fullmatch(UTC_TIME, cutoff) if isinstance(cutoff, str) else None
    if match is None:
        raise ValueError(
            f"cutoff must be written like 2006-01-31T23:59:59Z, not {cutoff!r}"
        )
    try:
        return datetime(*map(int, match.groups()), tzinfo=timezone.utc)
    except ValueError as error:
        raise ValueError(f"cutoff {cutoff!r} is not a real time: {error}") from None


def cutoff_literal(cutoff: str | datetime) -> Column:
    """Return a cutoff as a timestamp literal, bypassing the JVM's calendar and time zone conversion."""
    since_epoch = parse_cutoff(cutoff) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(since_epoch // timedelta(microseconds=1)))


def parse_utc_timestamp(text: Column) -> Column:
    """Read a real time written exactly like `2006-01-31T23:59:59Z`; null for anything else."""
    return F.when(text.rlike(rf"^{UTC_TIME}\z"), text.try_cast("timestamp"))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp to second precision, in the form that `parse_utc_timestamp` accepts."""
    modulus_by_unit = {HOUR: 24, MINUTE: 60, SECOND: 60}
    time_parts = [
        F.pmod(time_bucket(timestamp, unit), F.lit(modulus))
        for unit, modulus in modulus_by_unit.items()
    ]
    return F.format_string(
        "%sT%02d:%02d:%02dZ", utc_date(timestamp).cast("string"), *time_parts
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from `start` to `end`, rounded towards negative infinity."""
    return _floor_div(micros_between(start, end), SECOND)


def add_micros(timestamp: Column | str, micros: int) -> Column:
    """Add a fixed number of microseconds to a timestamp, regardless of daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def time_bucket(timestamp: Column | str, micros: int) -> Column:
    """Return a timestamp's bucket index. Buckets are `micros` wide, and bucket 0 starts at the Unix epoch."""
    return _floor_div(F.unix_micros(timestamp), micros)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def _floor_div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))
