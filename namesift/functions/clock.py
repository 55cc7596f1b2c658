"""Column expressions over packet timestamps. Days and hours are UTC in any session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Arrival delays above this threshold are treated as clock errors.
MAX_ARRIVAL_DELAY = timedelta(hours=720)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket(ts: Column | str, interval: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of width ``interval`` that contains ``ts``."""
    micros = unix_micros(ts)
    width = lit(to_micros(interval))
    return call_function("div", micros - pmod(micros, width), width)


def time_bucket_start(bucket_index: Column, interval: timedelta) -> Column:
    """Return the start timestamp of a time bucket."""
    return timestamp_micros(bucket_index * to_micros(interval))


def utc_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return time_bucket_start(time_bucket(ts, HOUR), HOUR)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def add_duration(ts: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to a timestamp."""
    return timestamp_micros(unix_micros(ts) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def arrived_within(max_delay: timedelta) -> Column:
    """Check whether ``arrived_at`` is between zero and ``max_delay`` after ``ts``, inclusive."""
    return micros_between("ts", "arrived_at").between(0, to_micros(max_delay))
