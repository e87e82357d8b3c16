"""Commands for the hourly export, the job log and trial runs."""

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from hourlake.audits.job_log import export_backlog, stalled_runs
from hourlake.cli.output import write_or_print, print_report
from hourlake.fields import HOUR_KEYS
from hourlake.functions.times import utc_now
from hourlake.operators.hours import ALL_HOURS, BATCH_HOURS, BATCH_ROWS, Hour, HourRange
from hourlake.operators.job_log import MIN_ROWS
from hourlake.plans.export import DebugCopyConfig, ExportRun, ExportSettings, Locations
from hourlake.plans.job_log import requeue_stale_hours
from hourlake.plans.sql_trial import run_sql_trial
from hourlake.plans.trial import run_trial, sample_sessions
from hourlake.sources.hour_folders import MAX_FILE_BYTES
from hourlake.sources.job_log import JobLog
from hourlake.sources.raw_log import DEFAULT_CONNECTIONS
from hourlake.sources.tables import read_source


def export(
    spark: SparkSession,
    raw: str,
    job_log: str,
    stage: str,
    lake: str,
    lake_table: str | None = None,
    run_id: str | None = None,
    now: datetime | None = None,
    recover: Sequence[str] = (),
    recover_all: bool = False,
    min_rows: int = MIN_ROWS,
    batch_hours: int = BATCH_HOURS,
    batch_rows: int = BATCH_ROWS,
    batch_by_date: bool = False,
    connections: int = DEFAULT_CONNECTIONS,
    max_file_bytes: int = MAX_FILE_BYTES,
    promote: Sequence[str] = (),
    rejects: str | None = None,
    debug_copy: str | None = None,
    debug_hours: HourRange = ALL_HOURS,
) -> bool:
    """Claim the due hours, stage their raw rows, cast them and publish them to the lake."""
    settings = ExportSettings(
        min_rows=min_rows,
        batch_hours=batch_hours,
        batch_rows=batch_rows,
        batch_by_date=batch_by_date,
        connections=connections,
        max_file_bytes=max_file_bytes,
        promoted_keys=promote,
        debug_copy=DebugCopyConfig(debug_copy, debug_hours) if debug_copy else None,
    )
    export_run = ExportRun(
        spark,
        Locations(raw, job_log, stage, lake, rejects, lake_table),
        run_id or f"run_{uuid.uuid4().hex}",
        settings,
        clock=lambda: now or utc_now(),
    )
    stopped_run_ids = None if recover_all else recover
    report = (
        export_run.recover(stopped_run_ids)
        if recover or recover_all
        else export_run.run()
    )
    print_report(report)
    return bool(report.failed)


def add_loads(spark: SparkSession, job_log: str, loads: str) -> None:
    """Insert loads with a new log_id into the job log, creating it if needed."""
    JobLog(spark, job_log).add_loads(read_source(spark, loads))


def merge_changes(spark: SparkSession, job_log: str, changes: str) -> None:
    """Upsert a change feed into the job log, keeping the highest version of each load."""
    JobLog.open(spark, job_log).merge(read_source(spark, changes))


def status(
    spark: SparkSession,
    job_log: str,
    now: datetime | None = None,
    output: str | None = None,
) -> None:
    """Show the export backlog with each hour's state, and the runs that appear stalled.

    With --output, the two tables are written to its backlog and stalled_runs subdirectories.
    """
    job_log_df = JobLog.open(spark, job_log).read()
    stalled_df = stalled_runs(job_log_df, now or utc_now()).orderBy("last_activity")
    write_or_print(
        export_backlog(job_log_df).orderBy(HOUR_KEYS), output and f"{output}/backlog"
    )
    write_or_print(stalled_df, output and f"{output}/stalled_runs")


def requeue(
    spark: SparkSession, job_log: str, hours: HourRange, raw: str | None = None
) -> None:
    """Requeue completed hours so that the next run re-exports them.

    With --raw, only hours that received rows after their latest export are requeued.
    """
    log = JobLog.open(spark, job_log)
    if raw is None:
        log.requeue(log.read().filter(hours.condition()))
    else:
        requeue_stale_hours(log, read_source(spark, raw).filter(hours.condition()))


def job_log_sql(
    spark: SparkSession, job_log: str, sql: str, output: str | None = None
) -> None:
    """Run a SQL query on the job log, referenced in the query as {job_log}."""
    write_or_print(JobLog.open(spark, job_log).sql(sql), output)


def trial(
    spark: SparkSession,
    staged: str,
    output: str,
    hour: Hour | None = None,
    variant: str = "orig",
) -> None:
    """Cast saved staging rows and write to a test directory; the lake and job log are unchanged."""
    run_trial(spark, staged, output, hour, variant)


def trial_sql(
    spark: SparkSession,
    staged: str,
    sql: str,
    output: str,
    hours: HourRange = ALL_HOURS,
) -> None:
    """Test a SQL transform against the trial_input view, and show what it would change."""
    write_or_print(
        run_sql_trial(spark, staged, output, sql, hours).orderBy("field"), None
    )


def sample(
    spark: SparkSession, raw: str, output: str, fraction: float = 0.1, seed: int = 0
) -> None:
    """Save a deterministic sample of whole sessions, in raw form, as input for trial runs."""
    write_or_print(sample_sessions(read_source(spark, raw), fraction, seed), output)


COMMANDS = (
    export,
    add_loads,
    merge_changes,
    status,
    requeue,
    job_log_sql,
    trial,
    trial_sql,
    sample,
)
