"""Audit export progress using the job log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lit,
    struct,
    when,
)

from hourlake.fields import HOUR_KEYS
from hourlake.functions.measures import total
from hourlake.functions.times import (
    data_hour_end,
    add_hours,
    seconds_between,
    timestamp_literal,
)
from hourlake.operators.hours import HOUR_NUMBER
from hourlake.operators.job_log import (
    DONE,
    MIN_ROWS,
    RUN_ID_COLUMN,
    RUN_HOUR_KEY,
    RUNNING,
    STARTED,
    has_status,
    is_blocking,
    is_claimable,
    get_run_hours,
)
from hourlake.plans.job_log import QUERY_TIME
from hourlake.sources.tables import read_table

# Status transitions made by the export. None means the row is pending or was rolled back.
ALLOWED_TRANSITIONS = (
    (None, STARTED),
    (STARTED, RUNNING),
    (RUNNING, DONE),
    (STARTED, None),
    (RUNNING, None),
)


def export_backlog(job_log_df: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Classify each hour that has unfinished loads as blocked, due, claimed or stranded.

    No run will ever claim a stranded hour: its loads are too small or were edited manually.
    """
    is_open = ~has_status(DONE)
    state = (
        when(bool_or(is_blocking()), "blocked")
        .when(bool_or(is_claimable(min_rows)), "due")
        .when(bool_or(has_status(STARTED)), "claimed")
        .otherwise("stranded")
    )
    hourly_df = job_log_df.groupBy(HOUR_KEYS).agg(
        state.alias("state"),
        count_if(is_open).alias("open_loads"),
        total(when(is_open, col("row_count"))).alias("open_rows"),
        F.min(when(is_blocking(), col("process_started_at"))).alias("blocked_since"),
        bool_or(~is_open).alias("exported_before"),
    )
    return hourly_df.filter("open_loads > 0")


def find_unexported_hour_ranges(job_log_df: DataFrame) -> DataFrame:
    """Return contiguous ranges of hours with no completed load, within the job log's time span.

    Ranges are the gaps between exported hours, so hours without rows are counted, not generated.
    The window is partitioned by year and falls back to the last export of the preceding years.
    """
    hourly_df = job_log_df.groupBy(
        expr("year(data_date) AS year"), expr(f"{HOUR_NUMBER} AS number")
    ).agg(
        bool_or(has_status(DONE)).alias("exported"),
        F.sum("row_count").alias("logged_rows"),
    )
    max_exported_hour = expr("max(if(exported, number, NULL))")
    yearly_last_exports = (
        hourly_df.groupBy("year")
        .agg(max_exported_hour.alias("end"))
        .agg(collect_list("end"))
        .scalar()
    )
    year_window = Window.partitionBy("year").orderBy("number")
    last_export = coalesce(
        max_exported_hour.over(year_window.rowsBetween(Window.unboundedPreceding, -1)),
        expr("array_max(filter(year_ends, export -> export < number))"),
    )
    gaps_df = (
        hourly_df.withColumn("year_ends", yearly_last_exports)
        .withColumn("last_export", last_export)
        .groupBy("last_export")
        .agg(
            expr("coalesce(last_export + 1, min(number)) AS first"),
            expr("max(if(exported, number - 1, number)) AS last"),
            expr("count_if(NOT exported) AS logged_hours"),
            total(expr("if(exported, NULL, logged_rows)")).alias("logged_rows"),
        )
        .filter("first <= last")
    )
    epoch = expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return gaps_df.select(
        add_hours(epoch, col("first")).alias("first_hour"),
        add_hours(epoch, col("last")).alias("last_hour"),
        expr("last - first + 1 AS hours"),
        expr("last - first + 1 - logged_hours AS silent_hours"),
        "logged_rows",
    )


def compute_export_run_statistics(job_log_df: DataFrame) -> DataFrame:
    """Compute each run's completed and re-exported hour counts, processing time and maximum lag."""
    exports_df = (
        job_log_df.filter(col("status") == DONE)
        .dropna(subset=[RUN_ID_COLUMN, "process_started_at", "process_completed_at"])
        .groupBy(RUN_HOUR_KEY)
        .agg(
            F.min("process_started_at").alias("began"),
            F.max("process_completed_at").alias("ended"),
            F.sum("row_count").alias("logged_rows"),
        )
    )
    first_exports_df = exports_df.groupBy(HOUR_KEYS).agg(
        F.min("ended").alias("first_ended")
    )
    started_at = col("began")
    ended_at = col("ended")
    return (
        exports_df.join(first_exports_df, HOUR_KEYS)
        .groupBy(RUN_ID_COLUMN)
        .agg(
            count("*").alias("hours"),
            count_if(col("first_ended") < ended_at).alias("repeat_hours"),
            total("logged_rows").alias("logged_rows"),
            F.sum(seconds_between(started_at, ended_at))
            .cast("double")
            .alias("busy_seconds"),
            F.max(seconds_between(data_hour_end(), ended_at))
            .cast("double")
            .alias("max_lag_seconds"),
        )
    )


def stalled_runs(
    job_log_df: DataFrame, now: datetime, idle_timeout: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Return runs that hold claimed hours but have been inactive for longer than ``idle_timeout``.

    ``waiting_loads`` counts the claimable loads in the hours that the run blocks. The job log can't
    distinguish a slow run from a crashed one, so confirm a run has terminated before recovering it.
    """
    activity_time = greatest("process_started_at", "process_completed_at")
    run_hours_df = job_log_df.groupBy(RUN_HOUR_KEY).agg(
        bool_or(has_status(STARTED, RUNNING)).alias("held"),
        bool_or(is_blocking()).alias("blocked"),
        count_if(is_claimable()).alias("claimable"),
        F.max(activity_time).alias("last_activity"),
    )
    pending_counts_df = run_hours_df.groupBy(HOUR_KEYS).agg(
        F.sum("claimable").alias("waiting")
    )
    is_active = col("last_activity") >= timestamp_literal(now - idle_timeout)
    return (
        run_hours_df.join(pending_counts_df, HOUR_KEYS)
        .groupBy(RUN_ID_COLUMN)
        .agg(
            count_if("held").alias("held_hours"),
            count_if("blocked").alias("blocked_hours"),
            expr("sum(if(blocked, waiting, 0)) AS waiting_loads"),
            F.max("last_activity").alias("last_activity"),
        )
        .filter(f"{RUN_ID_COLUMN} IS NOT NULL AND held_hours > 0")
        .filter(~is_active.eqNullSafe(True))
    )


def find_overlapping_exports(job_log_df: DataFrame) -> DataFrame:
    """Return runs that claimed an hour while ``other_run`` was still processing it.

    If ``ran`` is true, the run passed the concurrency guard, so the hour may mix rows from both
    runs and should be re-exported. Otherwise the run only claimed the hour and is blocked. An
    unfinished run is treated as still in progress.
    """
    has_run = is_blocking() | (
        has_status(DONE) & col("process_completed_at").isNotNull()
    )
    attempts_df = (
        job_log_df.filter(has_run | has_status(STARTED))
        .dropna(subset=[RUN_ID_COLUMN, "process_started_at"])
        .groupBy(RUN_HOUR_KEY)
        .agg(
            F.min("process_started_at").alias("began"),
            bool_or(has_run).alias("ran"),
            bool_or(is_blocking()).alias("unfinished"),
            F.max("process_completed_at").alias("ended"),
        )
    )
    hour_window = Window.partitionBy(HOUR_KEYS).orderBy("began", RUN_ID_COLUMN)
    latest_ending_run = F.max(
        when(col("ran"), struct("unfinished", "ended", RUN_ID_COLUMN))
    ).over(hour_window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        attempts_df.withColumn("other", latest_ending_run)
        .filter("other.unfinished OR other.ended > began")
        .selectExpr(
            *RUN_HOUR_KEY, "began", "ran", f"other.{RUN_ID_COLUMN} AS other_run"
        )
    )


def audit_transitions(
    job_log_df: DataFrame, changes_df: DataFrame, versions_per_block: int = 65_536
) -> DataFrame:
    """Return changes that skip a version or make an invalid status transition.

    Each load's history is sorted in blocks of ``versions_per_block`` versions, and each block is
    joined with the last state of the previous block. This mitigates skew: even a load that
    dominates the change feed is spread across many tasks.
    """
    state_sql = "struct(version, status) AS state"
    block_sql = f"greatest(version, 0) DIV {versions_per_block:d} AS block"
    history_df = changes_df.select("log_id", "version", "status").distinct()
    history_df = history_df.selectExpr(
        "log_id", block_sql, "true AS from_feed", state_sql
    ).unionByName(
        job_log_df.withColumn("version", lit(0)).selectExpr(
            "log_id", block_sql, "false AS from_feed", state_sql
        )
    )
    previous_block_states_df = (
        history_df.groupBy("log_id", "block")
        .agg(expr("max(struct(from_feed, state)).state AS last"))
        .selectExpr(
            "log_id",
            "block",
            "lag(last) OVER (PARTITION BY log_id ORDER BY block) handed",
        )
        .filter("handed IS NOT NULL")
    )
    block_window = Window.partitionBy("log_id", "block").orderBy(
        "from_feed", "state.version"
    )
    transitions_df = (
        history_df.join(previous_block_states_df, ["log_id", "block"], "left")
        .withColumn("previous", coalesce(lag("state").over(block_window), "handed"))
        .filter("from_feed")
        .selectExpr(
            "log_id",
            "state.version",
            "coalesce(previous.version, 0) AS previous_version",
            "previous.status AS from_status",
            "state.status AS to_status",
        )
    )
    from_status = col("from_status")
    to_status = col("to_status")
    is_allowed = from_status.eqNullSafe(to_status)
    for allowed_from, allowed_to in ALLOWED_TRANSITIONS:
        is_allowed |= from_status.eqNullSafe(allowed_from) & to_status.eqNullSafe(
            allowed_to
        )
    has_version_gap = expr("version <> previous_version + 1L")
    problem = when(has_version_gap, "version_gap").when(~is_allowed, "illegal_step")
    return transitions_df.withColumn("problem", problem).filter("problem IS NOT NULL")


def job_log_run_hours_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's hours in processing order, and whether the run owns them."""
    return get_run_hours(read_table(spark, data_dir, "job_log"))


def job_log_transition_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find job log changes with a version gap or an invalid status transition."""
    job_log_df = read_table(spark, data_dir, "job_log")
    return audit_transitions(job_log_df, read_table(spark, data_dir, "job_log_changes"))


def export_backlog_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List hours with unfinished loads, and why each is pending."""
    return export_backlog(read_table(spark, data_dir, "job_log"))


def unexported_hour_ranges_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of hours that have never been exported to the lake."""
    return find_unexported_hour_ranges(read_table(spark, data_dir, "job_log"))


def export_run_statistics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's exported volume, processing time and maximum lag."""
    return compute_export_run_statistics(read_table(spark, data_dir, "job_log"))


def stalled_runs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that hold claims but have been idle for six hours, and count the blocked loads."""
    return stalled_runs(read_table(spark, data_dir, "job_log"), QUERY_TIME)


def overlapping_exports_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that claimed an hour before another run had finished it."""
    return find_overlapping_exports(read_table(spark, data_dir, "job_log"))
