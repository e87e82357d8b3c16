"""Compact hourly partitions that contain many small files or an oversized file.

New files are staged and validated under the lake's ``_compaction/`` directory, which readers ignore.
Each partition is then swapped with two renames: old directory out, new one in. The old directory is
kept as a backup, so a complete copy of the hour always exists and the swap can be rolled back.

The data is already partitioned by hour, so files are rewritten without a shuffle or a sort.
"""

import logging
import math
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from hourlake.fields import HOUR_KEYS
from hourlake.operators.hours import (
    ALL_HOURS,
    Hour,
    HourRange,
    iter_hour_batches,
    count_rows_by_hour,
    in_hours,
)
from hourlake.operators.totals import with_lake_totals
from hourlake.scratch import materialize
from hourlake.sources.hour_folders import MAX_FILE_BYTES, HourFolders, HourReader

logger = logging.getLogger(__name__)

_MAX_CONCURRENT_HOURS = 64


class _CompactionWriter(HourFolders):
    """Writes each hour in a separate Spark job, running jobs concurrently to use all cores."""

    def _write_hours(
        self, read_hours: HourReader, hours: Sequence[Hour], rows_per_file: int
    ) -> None:
        def write_hour(hour: Hour) -> None:
            self.replace(read_hours([hour]), [hour], rows_per_file)

        # Each job gets its own copy of the caller's job group and scheduler pool.
        jobs = [inheritable_thread_target(self.spark)(write_hour) for _ in hours]
        max_workers = min(
            self.spark.sparkContext.defaultParallelism, _MAX_CONCURRENT_HOURS
        )
        with ThreadPoolExecutor(max_workers) as pool:
            list(pool.map(lambda job, hour: job(hour), jobs, hours))


def file_health(files: DataFrame, max_file_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Return each hour's file count, total bytes, largest file size and whether it needs compaction.

    The target file size is half of ``max_file_bytes``. An hour needs compaction if it has multiple
    files that total less than the target or average under a quarter of it, or if any file exceeds
    ``max_file_bytes``.
    """
    target_bytes = max_file_bytes // 2
    fragmented_expr = f"files > 1 AND (bytes < {target_bytes:d} OR bytes / files < {target_bytes // 4:d})"
    return (
        files.groupBy(HOUR_KEYS)
        .agg(
            count("*").alias("files"),
            F.sum("bytes").alias("bytes"),
            F.max("bytes").alias("largest_file_bytes"),
        )
        .withColumn(
            "needs_compaction",
            expr(f"({fragmented_expr}) OR largest_file_bytes > {max_file_bytes:d}"),
        )
    )


def compact(
    table: HourFolders,
    hours: HourRange = ALL_HOURS,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Compact the hours in the range that need it and return per-hour file counts before and after.

    Run one compaction at a time, on hours that no other job is writing. If interrupted, rerun it
    before any other writer starts.
    """
    recover_interrupted_swaps(table)
    stats_before = materialize(
        file_health(table.files(hours), max_file_bytes), "file-health"
    )
    hours_to_compact = stats_before.filter("needs_compaction")
    for batch in iter_hour_batches(hours_to_compact):
        bytes_by_hour = {
            Hour.of(row): row.bytes
            for row in hours_to_compact.filter(in_hours(batch)).collect()
        }
        _compact_hours(table, bytes_by_hour, max_file_bytes)
    stats_after = file_health(table.files(hours))
    return stats_before.selectExpr(*HOUR_KEYS, "files AS files_before").join(
        stats_after.selectExpr(
            *HOUR_KEYS, "files AS files_after", "largest_file_bytes"
        ),
        HOUR_KEYS,
    )


def build_compaction_report(lake: HourFolders, file_counts: DataFrame) -> DataFrame:
    """Join the result of ``compact`` with hourly control totals from the compacted lake."""
    total_columns = ["lake_rows", "impressions", "revenue"]
    return with_lake_totals(file_counts, lake.read(), *total_columns).select(
        *HOUR_KEYS, *total_columns, "files_before", "files_after", "largest_file_bytes"
    )


def recover_interrupted_swaps(table: HourFolders) -> None:
    """Complete partition swaps that were interrupted after the old directory was moved out."""
    compaction_dir = f"{table.path}/_compaction"
    for work_dir in (
        f"{compaction_dir}/{name}" for name in table.fs.names(compaction_dir)
    ):
        if table.fs.exists(f"{work_dir}/_finished"):
            continue
        for hour in map(Hour.parse, table.fs.names(f"{work_dir}/old")):
            staged_dir = f"{work_dir}/new/{hour.folder}"
            if not table.fs.exists(staged_dir):
                continue
            if table.fs.exists(table.folder(hour)):
                raise RuntimeError(
                    f"{hour} was written while its earlier rows were waiting in {staged_dir}; "
                    f"restore or export the hour, then create {work_dir}/_finished"
                )
            table.fs.rename(staged_dir, table.folder(hour))
        table.fs.write_text(f"{work_dir}/_finished", "")


def _compact_hours(
    table: HourFolders, bytes_by_hour: dict[Hour, int], max_file_bytes: int
) -> None:
    spark = table.spark
    fs = table.fs
    hours = sorted(bytes_by_hour)
    work_dir = f"{table.path}/_compaction/{uuid.uuid4().hex}"
    bytes_before = {hour: fs.total_bytes(table.folder(hour)) for hour in hours}
    source_table = table.as_stored(hours)
    df = source_table.read(hours)
    staging_table = _CompactionWriter(spark, f"{work_dir}/new", source_table.schema)

    def read_coalesced(batch: Sequence[Hour]) -> DataFrame:
        (hour,) = batch
        hour_df = spark.read.schema(source_table.schema).parquet(
            source_table.folder(hour)
        )
        # Spark sorts by the partition columns on write unless they are constants.
        return hour_df.coalesce(
            math.ceil(bytes_by_hour[hour] / (max_file_bytes // 2))
        ).selectExpr(
            "*",
            f"DATE'{hour.day.isoformat()}' AS data_date",
            f"{hour.hour:d} AS data_hour",
        )

    hours_by_size_desc = sorted(hours, key=bytes_by_hour.get, reverse=True)
    written_counts = staging_table.replace_capped(
        read_coalesced, hours_by_size_desc, max_file_bytes
    )
    if written_counts != count_rows_by_hour(df):
        raise RuntimeError(
            f"the copy in {work_dir} does not have the rows of its source"
        )

    fs.make_folder(f"{work_dir}/old")
    for hour in written_counts:
        if fs.total_bytes(table.folder(hour)) != bytes_before[hour]:
            logger.warning("%s changed during compaction and is left as it is", hour)
            continue
        fs.rename(table.folder(hour), f"{work_dir}/old/{hour}")
        fs.rename(staging_table.folder(hour), table.folder(hour))
    fs.write_text(f"{work_dir}/_finished", "")
