"""Hourly partitions, hour ranges, and hour filters that push down to the Parquet scan."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, col, expr, lit

from hourlake.fields import HOUR_KEYS

# Maximum number of hours (one month) that a job processes per batch.
BATCH_HOURS = 744
# Jobs that write log rows checkpoint after about this many rows, roughly 30 GB of Parquet.
BATCH_ROWS = 200_000_000
# Maximum number of a table's hours to collect or broadcast. Larger sets use a shuffle.
MAX_LISTED_HOURS = 10_000

# SQL expression for a row's partition hour, in hours since the Unix epoch.
HOUR_NUMBER = "unix_date(data_date) * 24L + data_hour"


class Hour(NamedTuple):
    day: date
    hour: int

    @classmethod
    def parse(cls, text: str) -> "Hour":
        """Parse a string such as 2024-04-08T20."""
        start = datetime.strptime(text, "%Y-%m-%dT%H")
        return cls(start.date(), start.hour)

    @classmethod
    def of(cls, row: Row) -> "Hour":
        return cls(row.data_date, row.data_hour)

    @property
    def number(self) -> int:
        """Hours since the Unix epoch, matching ``HOUR_NUMBER``."""
        return (self.day - date(1970, 1, 1)).days * 24 + self.hour

    @property
    def folder(self) -> str:
        return f"date={self.day.isoformat()}/hour={self.hour:d}"

    def __str__(self) -> str:
        return f"{self.day.isoformat()}T{self.hour:02d}"


@dataclass(frozen=True)
class HourRange:
    """An inclusive range of hours from ``first`` to ``last``. None leaves that end unbounded."""

    first: Hour | None = None
    last: Hour | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.last < self.first:
            raise ValueError(
                f"the range ends at {self.last}, before its start at {self.first}"
            )

    @classmethod
    def parse(cls, text: str) -> "HourRange":
        """Parse one hour or a range like 2024-04-08T20..2024-04-08T23; both bounds are optional."""
        first, separator, last = text.partition("..")
        bounds = (first, last if separator else first)
        if not separator and not first:
            raise ValueError("no hour was given; '..' stands for all hours")
        return cls(*(Hour.parse(bound) if bound else None for bound in bounds))

    def __contains__(self, hour: Hour) -> bool:
        return (self.first or hour) <= hour <= (self.last or hour)

    def touches(self, day: date) -> bool:
        return any(Hour(day, hour) in self for hour in range(24))

    def condition(self) -> Column:
        day, hour = col("data_date"), col("data_hour")
        in_range = lit(True)
        if self.first:
            in_range &= (day >= self.first.day) & (
                (day > self.first.day) | (hour >= self.first.hour)
            )
        if self.last:
            in_range &= (day <= self.last.day) & (
                (day < self.last.day) | (hour <= self.last.hour)
            )
        return in_range


ALL_HOURS = HourRange()

HourSelection = HourRange | Sequence[Hour]


def in_hours(hours: Iterable[Hour]) -> Column:
    """Return a predicate matching rows whose partition hour is in ``hours``.

    Unlike a join, literals prune partitions and row groups and are pushed down to database sources.
    """
    hours_by_day = defaultdict(list)
    for day, hour in hours:
        hours_by_day[day].append(f"{hour:d}")
    day_predicates = (
        f"(data_date = DATE'{day.isoformat()}' AND data_hour IN ({', '.join(hour_literals)}))"
        for day, hour_literals in hours_by_day.items()
    )
    return expr(" OR ".join(day_predicates) or "false")


def get_earliest_hours(df: DataFrame, count: int) -> list[Hour]:
    """Return the earliest ``count`` distinct hours in ``df``, in ascending order."""
    earliest_df = df.select(HOUR_KEYS).distinct().orderBy(HOUR_KEYS).limit(count)
    return [Hour.of(row) for row in earliest_df.collect()]


def iter_hour_batches(
    df: DataFrame, batch_size: int = BATCH_HOURS
) -> Iterator[list[Hour]]:
    """Yield all distinct hours in ``df``, ascending, in batches of at most ``batch_size``."""
    if batch_size < 1:
        raise ValueError("a batch must hold at least one hour")
    remaining_df = df
    while hours := get_earliest_hours(remaining_df, batch_size + 1):
        yield hours[:batch_size]
        if len(hours) <= batch_size:
            return
        remaining_df = df.filter(HourRange(first=hours[batch_size]).condition())


def count_rows_by_hour(df: DataFrame) -> dict[Hour, int]:
    return {
        Hour.of(row): row["count"] for row in df.groupBy(HOUR_KEYS).count().collect()
    }


def batch_hours_by_size(
    row_counts: Mapping[Hour, int],
    max_rows: int = BATCH_ROWS,
    max_hours: int = BATCH_HOURS,
    by_date: bool = False,
) -> Iterator[dict[Hour, int]]:
    """Yield ``row_counts`` in hour order, in batches of at most ``max_rows`` and ``max_hours``.

    An hour exceeding ``max_rows`` gets its own batch. With ``by_date``, no batch spans two dates.
    """
    batch, batch_rows, day = {}, 0, None
    for hour, row_count in sorted(row_counts.items()):
        is_full = batch_rows + row_count > max_rows or len(batch) >= max_hours
        if batch and (is_full or (by_date and hour.day != day)):
            yield batch
            batch, batch_rows = {}, 0
        batch[hour], batch_rows, day = row_count, batch_rows + row_count, hour.day
    if batch:
        yield batch


def group_small_batches(
    batches: Iterable[dict[Hour, int]],
    max_rows: int = BATCH_ROWS,
    max_hours: int = BATCH_HOURS,
) -> Iterator[list[dict[Hour, int]]]:
    """Yield all ``batches`` in order, grouping small ones up to ``max_rows`` and ``max_hours``."""
    group, group_rows, group_hours = [], 0, 0
    for batch in batches:
        batch_rows = sum(batch.values())
        if group and (
            group_rows + batch_rows > max_rows or group_hours + len(batch) > max_hours
        ):
            yield group
            group, group_rows, group_hours = [], 0, 0
        group.append(batch)
        group_rows = group_rows + batch_rows
        group_hours = group_hours + len(batch)
    if group:
        yield group


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, max_broadcast_rows: int = MAX_LISTED_HOURS
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``, whose columns are the hour keys and optionally a run id.

    Up to ``max_broadcast_rows`` keys are applied as a pushed-down filter and a broadcast to avoid
    shuffling ``df``. Larger key sets fall back to a regular join.
    """
    collected_hours = keys_df.select(HOUR_KEYS).take(max_broadcast_rows + 1)
    if len(collected_hours) > max_broadcast_rows:
        return df.join(keys_df, keys_df.columns, "left_semi")
    df = df.filter(in_hours({Hour.of(row) for row in collected_hours}))
    if keys_df.columns == HOUR_KEYS:
        return df
    return df.join(broadcast(keys_df), keys_df.columns, "left_semi")


def join_hourly_values(
    df: DataFrame, hourly_df: DataFrame, max_broadcast_rows: int = MAX_LISTED_HOURS
) -> DataFrame:
    """Left-join ``hourly_df``, which must have at most one row per hour, on the hour keys.

    Up to ``max_broadcast_rows`` hours are broadcast to avoid shuffling ``df``.
    """
    can_broadcast = (
        hourly_df.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows
    )
    return df.join(
        broadcast(hourly_df) if can_broadcast else hourly_df, HOUR_KEYS, "left"
    )
