"""Epoch-aligned time bucketing, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

from metricloom.functions import ColumnOrName, as_column

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_time(timestamp: ColumnOrName, interval_micros: int) -> Column:
    """Round `timestamp` down to a multiple of `interval_micros`."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, interval_micros))


def ceil_time(timestamp: ColumnOrName, interval_micros: int) -> Column:
    """Round `timestamp` up to a multiple of `interval_micros`."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros + pmod(-micros, interval_micros))


def next_tick(timestamp: ColumnOrName, interval_micros: int) -> Column:
    """Return the first multiple of `interval_micros` strictly after `timestamp`."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, interval_micros) + interval_micros)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (unix_micros(end) - unix_micros(start)) / SECOND


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def on_utc_date(timestamp: ColumnOrName, day: date) -> Column:
    """Check whether `timestamp` falls on `day` in UTC. Uses a range so that predicate pushdown can skip row groups."""
    timestamp = as_column(timestamp)
    midnight = datetime.combine(day, time(), UTC)
    return (timestamp >= midnight) & (timestamp < midnight + timedelta(days=1))
