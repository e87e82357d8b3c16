"""Read the raw log for the hours of one unload, from Parquet files or a warehouse table."""

import logging
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, unix_millis
from pyspark.sql.types import StructType

from hourlake.fields import HOUR_KEYS
from hourlake.operators.hours import Hour, count_rows_by_hour, in_hours
from hourlake.operators.transform import missing_fields, to_stage_schema
from hourlake.scratch import store, temporary_folder
from hourlake.sources.files import FileSystem, read_folders
from hourlake.sources.tables import (
    AD_LOG_SCHEMA,
    HOUR_COLUMNS,
    read_source,
    get_source_path,
)

logger = logging.getLogger(__name__)

# Default number of concurrent warehouse queries.
DEFAULT_CONNECTIONS = 8


class RawHours(NamedTuple):
    """Rows to unload, expected row counts for valid hours, and missing fields for invalid ones."""

    rows: DataFrame
    sizes: dict[Hour, int]
    missing_fields: dict[Hour, list[str]]


class SourceFileRowCounts:
    """A cache of row counts per source file and hour, shared by successive unloads of ``hours``.

    A file can span several unloads, so the first unload counts rows for all of them. Later unloads
    reuse cached counts only for unchanged files, so they still pick up newly loaded data.
    """

    def __init__(self, hours: Sequence[Hour]):
        self.hours = hours
        self._feeds: list[Row] | None = None

    def of(self, spark: SparkSession, path: str, hours: Sequence[Hour]) -> list[Row]:
        """Return row counts by hour and file for ``hours``, using the current files at ``path``."""
        keys_df = spark.read.schema(StructType(HOUR_COLUMNS)).parquet(path)
        requested = set(hours)
        if self._feeds is None:
            try:
                self._feeds = _count_feeds(keys_df, self.hours)
                return [row for row in self._feeds if Hour.of(row) in requested]
            except Exception:
                # A corrupt file belonging to other hours must not fail the requested ones.
                logger.warning(
                    "the hours from %s could not be counted together", self.hours[0]
                )
                self._feeds = []
        cached = {row.file_path: (row.file_size, row.modified) for row in self._feeds}
        versions = FileSystem(spark, path).versions(map(unquote, cached))
        unchanged = {
            file for file, version in zip(cached, versions) if version == cached[file]
        }
        reusable = [
            r
            for r in self._feeds
            if r.file_path in unchanged and Hour.of(r) in requested
        ]
        uncounted_df = keys_df.filter(~col("_metadata.file_path").isin(unchanged))
        return reusable + _count_feeds(uncounted_df, hours)


def read_raw_hours(
    spark: SparkSession,
    location: str,
    logged: Mapping[Hour, int],
    connections: int = DEFAULT_CONNECTIONS,
    feed_counts: SourceFileRowCounts | None = None,
) -> RawHours:
    """Read the hours in ``logged`` from ``location``, a Parquet path or ``table:NAME``.

    For a table, the logged row counts serve as estimates so that it is queried only once.
    For files, rows are counted. Calls can share a ``feed_counts`` cache that covers their hours.
    """
    if path := get_source_path(location):
        return _read_raw_files(
            spark, path, list(logged), feed_counts or SourceFileRowCounts(list(logged))
        )
    source_df = read_source(spark, location)
    if missing := missing_fields(source_df.columns):
        return RawHours(source_df, {}, dict.fromkeys(logged, missing))
    # Spark already reads file splits in parallel, and each extra query would decode them again.
    filtered_df = source_df.filter(in_hours(logged))
    if filtered_df.inputFiles() and filtered_df.select().rdd.getNumPartitions() > 1:
        return RawHours(filtered_df, dict(logged), {})
    # Each database query runs as one task. Assign hours round-robin by size to balance the load.
    by_size = sorted(logged, key=logged.get, reverse=True)
    hour_groups = [
        by_size[i::connections] for i in range(min(connections, len(by_size)))
    ]
    df = reduce(
        DataFrame.union, [source_df.filter(in_hours(group)) for group in hour_groups]
    )
    return RawHours(df, dict(logged), {})


@contextmanager
def counted_hours(
    spark: SparkSession,
    location: str,
    logged: Mapping[Hour, int],
    connections: int = DEFAULT_CONNECTIONS,
    feed_counts: SourceFileRowCounts | None = None,
) -> Iterator[RawHours]:
    """Like ``read_raw_hours``, but as a context manager that always yields actual row counts.

    Row counts determine the number of tasks, so logged counts that are too low would leave task
    size unbounded. A table is still queried only once: its rows are materialized in a temporary
    directory and counted there.
    """
    raw = read_raw_hours(spark, location, logged, connections, feed_counts)
    if get_source_path(location) or not raw.sizes:
        yield raw
        return
    with temporary_folder(spark, "fetched") as folder:
        df = store(to_stage_schema(raw.rows), f"{folder}/rows")
        row_counts = count_rows_by_hour(df)
        yield raw._replace(
            rows=df, sizes={hour: row_counts.get(hour, 0) for hour in raw.sizes}
        )


def _count_feeds(keys: DataFrame, hours: Sequence[Hour]) -> list[Row]:
    modified = unix_millis("_metadata.file_modification_time").alias("modified")
    file_columns = ("_metadata.file_path", "_metadata.file_size", modified)
    return (
        keys.filter(in_hours(hours))
        .groupBy(*HOUR_KEYS, *file_columns)
        .count()
        .collect()
    )


def _read_raw_files(
    spark: SparkSession,
    path: str,
    hours: Sequence[Hour],
    feed_counts: SourceFileRowCounts,
) -> RawHours:
    """Read ``hours``, validating their files' footers. Other files do not affect the schema."""
    file_counts = feed_counts.of(spark, path, hours)
    files = sorted({row.file_path for row in file_counts})
    file_schemas = FileSystem(spark, path).parquet_layouts(map(unquote, files))
    missing = {file: missing_fields(s.columns) for file, s in zip(files, file_schemas)}

    row_counts, missing_by_hour = Counter(), {}
    for row in file_counts:
        row_counts[Hour.of(row)] += row["count"]
        if missing[row.file_path]:
            seen = missing_by_hour.get(Hour.of(row), [])
            missing_by_hour[Hour.of(row)] = list(
                dict.fromkeys([*seen, *missing[row.file_path]])
            )
    valid_counts = {
        hour: row_counts[hour] for hour in hours if hour not in missing_by_hour
    }
    valid_files = [row.file_path for row in file_counts if Hour.of(row) in valid_counts]
    if not valid_files:
        return RawHours(
            read_folders(spark, AD_LOG_SCHEMA, []), valid_counts, missing_by_hour
        )
    fields = spark.read.parquet(unquote(min(valid_files))).schema
    schema = StructType(
        [*HOUR_COLUMNS, *(c for c in fields if c.name.lower() not in HOUR_KEYS)]
    )
    return RawHours(
        spark.read.schema(schema).parquet(path), valid_counts, missing_by_hour
    )
