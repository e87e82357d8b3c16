"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, greatest, hour, least, lit

_FIRST_PARTITION_DAY = date(2000, 1, 1)
_LAST_PARTITION_DAY = date(2099, 12, 31)


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Convert ``dt`` to a UTC ``timestamp_ntz`` literal. Naive datetimes are assumed to be UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def add_hours(timestamp: Column, hours: Column | int) -> Column:
    return timestamp + lit(hours) * expr("INTERVAL 1 HOUR")


def data_hour_start() -> Column:
    """Return the start timestamp of the row's hourly partition."""
    return add_hours(col("data_date").cast("timestamp_ntz"), col("data_hour"))


def data_hour_end() -> Column:
    return add_hours(data_hour_start(), 1)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its hour."""
    return add_hours(timestamp.cast("date").cast("timestamp_ntz"), hour(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, as an exact decimal."""
    return (end - start).cast("decimal(20,6)")


def partition_day(time_col: Column) -> Column:
    """Derive the partition date from a date or timestamp column.

    Dates are clamped to the years 2000-2099, and nulls map to the lower bound. This preserves date
    order and prevents invalid timestamps from creating more than 36,525 partitions.
    """
    day = greatest(time_col.cast("date"), lit(_FIRST_PARTITION_DAY))
    return least(day, lit(_LAST_PARTITION_DAY))


def clamp_partition_date(day: date) -> date:
    """Clamp a Python date to the same range as ``partition_day``."""
    return min(max(day, _FIRST_PARTITION_DAY), _LAST_PARTITION_DAY)
