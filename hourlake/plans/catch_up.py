"""Catch-up exports that bring an existing lake up to date and report what changed."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit, struct, when

from hourlake.fields import HOUR_KEYS
from hourlake.operators.hours import in_hours
from hourlake.operators.job_log import (
    DONE,
    RUN_ID_COLUMN,
    has_status,
    is_abandoned,
    is_claimable,
    release,
)
from hourlake.operators.totals import compute_hourly_totals, with_lake_totals
from hourlake.plans.export import ExportRun
from hourlake.scratch import materialize
from hourlake.sources.hour_folders import Lake, to_partition_column_names


def export_and_compare(run: ExportRun) -> DataFrame:
    """Run the export and return each lake hour's row count and revenue before and after."""

    def read_totals(suffix: str) -> DataFrame:
        totals = compute_hourly_totals(run.lake.read())
        return totals.selectExpr(
            *HOUR_KEYS, f"lake_rows rows_{suffix}", f"revenue revenue_{suffix}"
        )

    totals_before = materialize(read_totals("before"), "lake-before")
    is_replaced = in_hours(run.run().published).alias("replaced")
    return (
        read_totals("after")
        .join(totals_before, HOUR_KEYS, "left")
        .fillna(0, ["rows_before", "revenue_before"])
        .select(
            *HOUR_KEYS,
            is_replaced,
            "rows_before",
            "rows_after",
            "revenue_before",
            "revenue_after",
        )
    )


def export_and_sync_table(run: ExportRun) -> DataFrame:
    """Export to a lake registered as a SQL table and return hourly totals read from that table.

    The ``change`` column indicates whether the run added, replaced or kept each hour.
    """
    if run.lake_table is None:
        raise ValueError("the run's locations name no lake table")
    existing_hours = materialize(
        run.lake.files().select(HOUR_KEYS).distinct(), "hours-before"
    )
    is_published = in_hours(run.run().published)
    change_type = (
        when(isnull("existed"), "added")
        .when(is_published, "replaced")
        .otherwise("kept")
    )
    totals = compute_hourly_totals(run.lake_table.read())
    totals = totals.join(
        existing_hours.withColumn("existed", lit(True)), HOUR_KEYS, "left"
    )
    total_columns = ("lake_rows", "impressions", "revenue", "map_keys")
    return to_partition_column_names(
        totals.select(*HOUR_KEYS, change_type.alias("change"), *total_columns)
    )


def summarize_load_progress(loads: DataFrame, log: DataFrame, lake: Lake) -> DataFrame:
    """Summarize ``loads`` by hour: load count, last completed run and its timestamps, and lake row count."""
    completion = when(
        has_status(DONE),
        struct("process_completed_at", "process_started_at", RUN_ID_COLUMN),
    )
    progress_df = (
        log.join(loads, "log_id", "left_semi")
        .groupBy(HOUR_KEYS)
        .agg(count("*").alias("loads"), F.max(completion).alias("last"))
        .selectExpr(
            *(*HOUR_KEYS, "loads", f"last.{RUN_ID_COLUMN} AS done_by"),
            "last.process_started_at AS started_at",
            "last.process_completed_at AS completed_at",
        )
    )
    return with_lake_totals(progress_df, lake.read(), "lake_rows")


def recover_and_summarize(
    run: ExportRun, stopped_runs: Collection[str] | None
) -> DataFrame:
    """Recover from ``stopped_runs`` and return each claimed hour's load counts, outcome and lake totals."""
    flagged_log = run.job_log.read().withColumn("released", is_abandoned(stopped_runs))
    claimed_hours = (
        release(flagged_log, stopped_runs)
        .groupBy(HOUR_KEYS)
        .agg(
            count_if("released").alias("released_loads"),
            count_if(is_claimable(run.settings.min_rows)).alias("claimed_loads"),
        )
        .filter("claimed_loads > 0")
    )
    is_published = in_hours(run.recover(stopped_runs).published)
    outcomes = claimed_hours.withColumn(
        "outcome", when(is_published, "done").otherwise("backed_out")
    )
    return with_lake_totals(outcomes, run.lake.read(), "lake_rows", "revenue")
