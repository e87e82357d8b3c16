"""Job log state transitions, implemented as functions that take a log and return the updated log.

Each row is one load of one hour. It moves from pending (null status) through ``Started`` and
``Running`` to ``Done``, or is rolled back to pending. Transitions that depend on other rows of the
same hour aggregate them and join the result back, to avoid shuffling a whole hour into one task.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    row_number,
    struct,
    when,
)

from hourlake.fields import HOUR_KEYS
from hourlake.functions.times import timestamp_literal
from hourlake.operators.hours import HOUR_NUMBER

STARTED = "Started"
RUNNING = "Running"
DONE = "Done"
RUN_ID_COLUMN = "processor_job_id"
RUN_HOUR_KEY = [*HOUR_KEYS, RUN_ID_COLUMN]
_CLAIM_COLUMNS = ("process_started_at", RUN_ID_COLUMN, "status")

# A load is eligible for export only if its row_count exceeds this threshold.
MIN_ROWS = 10

# The lowest ids are reserved for requeue requests, which trigger a re-export of an hour. Each
# hour from year 1 to 9999 has its own id range.
_REQUESTS_PER_HOUR = 2**20
_HOURS_EITHER_WAY = 2**27
FIRST_LOAD_ID = -(2**63) + 2 * _HOURS_EITHER_WAY * _REQUESTS_PER_HOUR


def is_requeue_request() -> Column:
    """Match rows added by ``requeue``. These are not real loads, regardless of their row_count."""
    return col("log_id") < FIRST_LOAD_ID


def has_status(*statuses: str) -> Column:
    """Match rows with any of ``statuses``. A null status evaluates to false."""
    return coalesce(col("status").isin(*statuses), lit(False))


def is_claimed_by(run_id: str) -> Column:
    return col(RUN_ID_COLUMN) == run_id


def is_claimable(min_rows: int = MIN_ROWS) -> Column:
    return expr(
        f"row_count > {min_rows:d} AND process_started_at IS NULL AND {RUN_ID_COLUMN} IS NULL"
    )


def is_blocking() -> Column:
    """Match rows that lock their hour against all other runs."""
    is_unfinished = expr(
        "process_started_at IS NOT NULL AND process_completed_at IS NULL"
    )
    return has_status(RUNNING) & is_unfinished


def due_hours(log: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Return the hours with at least one claimable row and no blocking rows."""
    is_due = bool_or(is_claimable(min_rows)) & ~bool_or(is_blocking())
    return (
        log.groupBy(HOUR_KEYS).agg(is_due.alias("due")).filter("due").select(HOUR_KEYS)
    )


def last_runs(log: DataFrame) -> DataFrame:
    """Return the last run to complete each hour that has a ``Done`` row, as ``job_run_id``."""
    latest = F.max(struct("process_completed_at", RUN_ID_COLUMN))
    return (
        log.filter(col("status") == DONE)
        .groupBy(HOUR_KEYS)
        .agg(latest[RUN_ID_COLUMN].alias("job_run_id"))
    )


def get_last_export_times(log: DataFrame) -> DataFrame:
    """Return the start time of each hour's latest ``Done`` export. Later loads are not in the lake."""
    done_df = log.filter(col("status") == DONE)
    return done_df.groupBy(HOUR_KEYS).agg(
        F.max("process_started_at").alias("exported_at")
    )


def get_run_hours(log: DataFrame) -> DataFrame:
    """Return each run's distinct hours with their processing order, load count and ownership flag."""
    work_order = row_number().over(Window.partitionBy(RUN_ID_COLUMN).orderBy(HOUR_KEYS))
    return (
        log.filter(col(RUN_ID_COLUMN).isNotNull())
        .groupBy(RUN_HOUR_KEY)
        .agg(count("*").alias("loads"), bool_or(has_status(RUNNING)).alias("owned"))
        .select(
            RUN_ID_COLUMN, *HOUR_KEYS, work_order.alias("work_order"), "loads", "owned"
        )
    )


def claim(
    log: DataFrame, run_id: str, now: datetime, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Assign every claimable row to ``run_id`` and mark it ``Started``."""
    updates = {
        "process_started_at": timestamp_literal(now),
        RUN_ID_COLUMN: lit(run_id),
        "status": lit(STARTED),
    }
    return _update_where(log, updates, where=is_claimable(min_rows))


def start_running(
    log: DataFrame,
    now: datetime,
    scope: Column | bool = True,
    also_blocking: Column | bool = False,
) -> DataFrame:
    """Resolve contention for each hour among the runs with a ``Started`` row in ``scope``.

    No run acquires a blocked hour. Otherwise the smallest run id wins, and its rows for that hour
    become ``Running``. Losing runs are rolled back unless they are already running the hour.
    """
    run_states = log.groupBy(RUN_HOUR_KEY).agg(
        bool_or(has_status(STARTED) & scope).alias("contends"),
        bool_or(has_status(RUNNING)).alias("runs_already"),
        bool_or(is_blocking() | also_blocking).alias("blocks"),
    )
    hour_window = Window.partitionBy(HOUR_KEYS)
    is_blocked = bool_or("blocks").over(hour_window)
    min_contender_id = F.min(when(col("contends"), col(RUN_ID_COLUMN))).over(
        hour_window
    )
    outcomes = (
        run_states.withColumn(
            "winner", when(is_blocked, None).otherwise(min_contender_id)
        )
        .filter("contends")
        .selectExpr(*RUN_HOUR_KEY, f"{RUN_ID_COLUMN} <=> winner AS won", "runs_already")
    )
    updates = {"process_started_at": timestamp_literal(now), "status": lit(RUNNING)}
    updated_log = _update_where(
        log.join(outcomes, RUN_HOUR_KEY, "left"), updates, where=col("won")
    )
    return release_claims(
        updated_log, where=expr("NOT won AND NOT runs_already")
    ).select(log.columns)


def complete(log: DataFrame, now: datetime) -> DataFrame:
    """Mark all rows ``Done`` in each (run, hour) group that has a ``Running`` row."""
    flagged_log = _flag_run_hours(log, has_status(RUNNING))
    return mark_done(flagged_log, now, where=col("marked")).select(log.columns)


def back_out(log: DataFrame) -> DataFrame:
    """Release all claims in each (run, hour) group that has an unfinished row."""
    flagged_log = _flag_run_hours(log, has_status(STARTED, RUNNING))
    return release_claims(flagged_log, where=col("marked")).select(log.columns)


def is_abandoned(stopped_runs: Collection[str] | None) -> Column:
    """Match the unfinished rows of ``stopped_runs``. Pass None to treat every run as stopped."""
    is_unfinished = has_status(STARTED, RUNNING)
    return (
        is_unfinished
        if stopped_runs is None
        else is_unfinished & col(RUN_ID_COLUMN).isin(list(stopped_runs))
    )


def release(log: DataFrame, stopped_runs: Collection[str] | None) -> DataFrame:
    """Release the unfinished claims of stopped runs, leaving their completed rows unchanged."""
    return release_claims(log, where=is_abandoned(stopped_runs))


def requeue(log: DataFrame, hours: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Queue the completed hours in ``hours`` for re-export by appending a pending request for each.

    Existing rows are unchanged, which preserves history. Hours that are already claimable or held
    by a run are skipped. Each request gets the smallest row_count that makes it claimable.
    """
    is_outstanding = is_claimable(min_rows) | has_status(STARTED, RUNNING)
    base_request_id = (
        expr(HOUR_NUMBER) - _HOURS_EITHER_WAY
    ) * _REQUESTS_PER_HOUR + FIRST_LOAD_ID
    requests = (
        log.groupBy(HOUR_KEYS)
        .agg(
            (bool_or(has_status(DONE)) & (count_if(is_outstanding) == 0)).alias(
                "settled"
            ),
            count_if(is_requeue_request()).alias("earlier_requests"),
        )
        .filter("settled")
        .join(hours.select(HOUR_KEYS).distinct(), HOUR_KEYS, "left_semi")
        .select(*HOUR_KEYS, (base_request_id + col("earlier_requests")).alias("log_id"))
        .withColumn("row_count", lit(min_rows + 1).cast("bigint"))
    )
    return log.unionByName(requests, allowMissingColumns=True)


def mark_done(log: DataFrame, now: datetime, where: Column) -> DataFrame:
    return _update_where(
        log,
        {"process_completed_at": timestamp_literal(now), "status": lit(DONE)},
        where,
    )


def release_claims(log: DataFrame, where: Column) -> DataFrame:
    """Reset matching rows to pending, preserving any earlier completion time."""
    return _update_where(log, dict.fromkeys(_CLAIM_COLUMNS, lit(None)), where)


def _flag_run_hours(log: DataFrame, condition: Column) -> DataFrame:
    matched_keys = (
        log.filter(condition)
        .select(*RUN_HOUR_KEY, lit(True).alias("marked"))
        .distinct()
    )
    return log.join(matched_keys, RUN_HOUR_KEY, "left")


def _update_where(
    log: DataFrame, updates: dict[str, Column], where: Column
) -> DataFrame:
    return log.withColumns(
        {
            name: when(where, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )
