"""Streaming jobs driven by the job log: load-triggered exports and a live progress table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from hourlake.fields import HOUR_KEYS
from hourlake.functions.measures import total
from hourlake.operators.hours import iter_hour_batches
from hourlake.operators.job_log import (
    DONE,
    MIN_ROWS,
    RUNNING,
    STARTED,
    has_status,
    is_claimable,
)
from hourlake.operators.totals import with_lake_totals
from hourlake.plans.publish import backfill_source
from hourlake.scratch import create_scratch_folder
from hourlake.sources.batch_folders import BatchPartitionedTable
from hourlake.sources.day_table import DayPartitionedTable
from hourlake.sources.hour_folders import Lake
from hourlake.sources.job_log import JobLog
from hourlake.sources.tables import (
    HOUR_COLUMNS,
    read_table,
    stream_table,
    get_table_path,
)
from hourlake.streaming.batches import start_foreach_batch

_PROGRESS_COUNT_COLUMNS = (
    "waiting_loads",
    "started_loads",
    "running_loads",
    "done_loads",
    "open_rows",
)


def get_processed_loads_table(spark: SparkSession, path: str) -> BatchPartitionedTable:
    schema = StructType([StructField("log_id", LongType()), *HOUR_COLUMNS])
    return BatchPartitionedTable(spark, path, schema, col("data_date"))


def start_triggered_export(
    loads: DataFrame,
    raw_location: str,
    lake: Lake,
    processed_loads: BatchPartitionedTable,
    min_rows: int = MIN_ROWS,
    every: str | None = None,
) -> StreamingQuery:
    """Re-export an entire hour whenever a claimable load for it arrives on the ``loads`` stream.

    A load is recorded in ``processed_loads`` once its hour is written, and skipped afterwards. The
    raw log is re-read for each batch, since a DataFrame does not see files added after its creation.
    A raw file with a missing column fails the query, and the batch is retried on restart.
    """

    def export_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_loads = processed_loads.earlier_near(batch_df, batch_id)
        new_loads = batch_df.distinct().join(previous_loads, "log_id", "left_anti")
        for hours in iter_hour_batches(new_loads):
            backfill_source(raw_location, lake, hours)
        processed_loads.append(new_loads, batch_id)

    claimable_loads = loads.filter(is_claimable(min_rows)).select(
        processed_loads.schema.names
    )
    return start_foreach_batch(
        claimable_loads, export_batch, processed_loads.path, "triggers", every
    )


def compute_hourly_progress(job_log_df: DataFrame) -> DataFrame:
    """For each hour, count loads by status and sum the row counts of unfinished loads."""
    counts = (
        count_if(~has_status(STARTED, RUNNING, DONE)),
        *(count_if(has_status(status)) for status in (STARTED, RUNNING, DONE)),
        total(when(~has_status(DONE), col("row_count"))),
    )
    return job_log_df.groupBy(HOUR_KEYS).agg(
        *(count.alias(name) for count, name in zip(counts, _PROGRESS_COUNT_COLUMNS))
    )


def board_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    count_fields = [StructField(name, LongType()) for name in _PROGRESS_COUNT_COLUMNS]
    return DayPartitionedTable(
        spark, path, StructType([*HOUR_COLUMNS, *count_fields]), col("data_date")
    )


def refresh_progress_table(
    job_log: JobLog, progress_table: DayPartitionedTable
) -> None:
    """Recompute progress for the job log days that changed since ``progress_table`` was last updated.

    The table records the job log version it reflects, so a crash between updating the log and
    refreshing the table loses no changes.
    """
    changes = job_log.table.changes_since(progress_table.last_batch_id())
    progress_table.update(
        lambda _: compute_hourly_progress(changes.rows),
        changes.days,
        batch_id=changes.version,
    )


def start_progress_updates(
    changes: DataFrame,
    job_log: JobLog,
    progress_table: DayPartitionedTable,
    every: str | None = None,
) -> StreamingQuery:
    """Merge incoming changes into the stored job log and keep ``progress_table`` in sync with it."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        job_log.merge(batch_df)
        refresh_progress_table(job_log, progress_table)

    refresh_progress_table(job_log, progress_table)
    return start_foreach_batch(
        changes, merge_batch, progress_table.path, "board", every
    )


def stream_triggered_export_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigger exports from the job log stream and return the lake totals for each triggered hour."""
    scratch_dir = create_scratch_folder(spark, "triggered-export")
    lake = Lake(spark, f"{scratch_dir}/lake")
    processed_loads = get_processed_loads_table(spark, f"{scratch_dir}/handled")
    loads = stream_table(spark, data_dir, "job_log")
    start_triggered_export(
        loads, get_table_path(data_dir, "ad_log"), lake, processed_loads
    ).awaitTermination()
    hours = (
        processed_loads.read()
        .groupBy(HOUR_KEYS)
        .agg(F.count("*").alias("trigger_loads"))
    )
    return with_lake_totals(hours, lake.read(), "lake_rows", "revenue")


def stream_job_log_state_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into the job log and return the hourly progress table."""
    scratch_dir = create_scratch_folder(spark, "progress")
    job_log = JobLog(spark, f"{scratch_dir}/job_log").add_loads(
        read_table(spark, data_dir, "job_log")
    )
    progress_table = board_table(spark, f"{scratch_dir}/board")
    changes = stream_table(spark, data_dir, "job_log_changes")
    start_progress_updates(changes, job_log, progress_table).awaitTermination()
    return progress_table.read()
