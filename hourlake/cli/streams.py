"""Streaming commands. Each resumes where it left off when restarted with the same paths."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from hourlake.operators.job_log import MIN_ROWS
from hourlake.sources.hour_folders import Lake
from hourlake.sources.job_log import JobLog
from hourlake.sources.tables import (
    AD_LOG_SCHEMA,
    JOB_LOG_SCHEMA,
    JOB_LOG_CHANGES_SCHEMA,
    read_stream,
)
from hourlake.streaming import publish, redeliveries, site_totals, visits
from hourlake.streaming.batches import GRACE_HOURS
from hourlake.streaming.job_log import (
    board_table,
    get_processed_loads_table,
    start_progress_updates,
    start_triggered_export,
)


def stream_publish(
    spark: SparkSession,
    arrivals: str,
    lake: str,
    promote: Sequence[str] = (),
    every: str | None = None,
) -> None:
    """Cast raw rows to the lake schema and publish them as their files arrive."""
    raw_df = read_stream(spark, arrivals, AD_LOG_SCHEMA)
    publish.start_publishing(
        raw_df, Lake(spark, lake, promote), every
    ).awaitTermination()


def stream_routing(
    spark: SparkSession,
    arrivals: str,
    lake: str,
    late: str,
    grace_hours: int = GRACE_HOURS,
    promote: Sequence[str] = (),
    every: str | None = None,
) -> None:
    """Publish on-time rows and route late-arriving rows to a separate table."""
    raw_df = read_stream(spark, arrivals, AD_LOG_SCHEMA)
    sinks = Lake(spark, lake, promote), publish.get_late_rows_table(spark, late)
    publish.start_late_routing(raw_df, *sinks, grace_hours, every).awaitTermination()


def stream_export(
    spark: SparkSession,
    loads: str,
    raw: str,
    lake: str,
    handled: str,
    min_rows: int = MIN_ROWS,
    promote: Sequence[str] = (),
    every: str | None = None,
) -> None:
    """Re-export an hour whenever an incoming job-log row reports a load for it."""
    loads_df = read_stream(spark, loads, JOB_LOG_SCHEMA)
    sinks = Lake(spark, lake, promote), get_processed_loads_table(spark, handled)
    start_triggered_export(loads_df, raw, *sinks, min_rows, every).awaitTermination()


def stream_board(
    spark: SparkSession,
    changes: str,
    job_log: str,
    output: str,
    every: str | None = None,
) -> None:
    """Merge incoming changes into the job log and maintain a per-hour progress table."""
    changes_df = read_stream(spark, changes, JOB_LOG_CHANGES_SCHEMA)
    sinks = JobLog(spark, job_log), board_table(spark, output)
    start_progress_updates(changes_df, *sinks, every).awaitTermination()


def stream_distinct(
    spark: SparkSession, arrivals: str, output: str, every: str | None = None
) -> None:
    """Deduplicate the incoming stream by dropping redelivered rows."""
    raw_df = read_stream(spark, arrivals, AD_LOG_SCHEMA)
    deduplicated_table = redeliveries.passed_rows_table(spark, output)
    redeliveries.start_deduplication(
        raw_df, deduplicated_table, every
    ).awaitTermination()


def stream_totals(
    spark: SparkSession,
    arrivals: str,
    output: str,
    grace_hours: int = GRACE_HOURS,
    every: str | None = None,
) -> None:
    """Maintain hourly totals per site, based on request time."""
    raw_df = read_stream(spark, arrivals, AD_LOG_SCHEMA, site_totals.INPUT_COLUMNS)
    totals_table = site_totals.site_totals_table(spark, output)
    site_totals.start_site_totals(
        raw_df, totals_table, grace_hours, every
    ).awaitTermination()


def stream_visits(
    spark: SparkSession, arrivals: str, output: str, every: str | None = None
) -> None:
    """Sessionize incoming rows into per-user visits."""
    raw_df = read_stream(spark, arrivals, AD_LOG_SCHEMA, visits.INPUT_COLUMNS)
    visits.start_visits(
        raw_df, visits.visits_table(spark, output), every
    ).awaitTermination()


COMMANDS = (
    stream_publish,
    stream_routing,
    stream_export,
    stream_board,
    stream_distinct,
    stream_totals,
    stream_visits,
)
