"""Jobs that reprocess staged slices: rebuilding the lake and migrating legacy schemas."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, when

from hourlake.fields import SLICE_KEYS, lake_schema
from hourlake.operators.hours import (
    Hour,
    get_earliest_hours,
    iter_hour_batches,
    in_hours,
)
from hourlake.operators.job_log import last_runs
from hourlake.operators.partitioning import cluster_by_hour
from hourlake.operators.totals import with_lake_totals
from hourlake.operators.transform import (
    add_missing_fields,
    to_lake_schema,
    missing_fields,
    pack_typed,
)
from hourlake.plans.isolation import try_hours
from hourlake.scratch import materialize, create_scratch_folder
from hourlake.sources.hour_folders import Lake
from hourlake.sources.stage import RunPartitionedTable, read_slices_by_schema
from hourlake.sources.tables import read_table

logger = logging.getLogger(__name__)


@dataclass
class RebuildReport:
    """Rebuild outcome of each hour marked done in the job log."""

    published: set[Hour] = field(default_factory=set)
    missing_slice: set[Hour] = field(default_factory=set)
    missing_fields: dict[Hour, list[str]] = field(default_factory=dict)
    failed: dict[Hour, str] = field(default_factory=dict)


def rebuild_lake(
    job_log_df: DataFrame, stage: str | Sequence[DataFrame], lake: Lake
) -> RebuildReport:
    """Republish each completed hour from the slice staged by its latest run.

    ``stage`` is the stage path, or one DataFrame of slices per schema. An hour whose slice is
    missing, incomplete or unreadable is reported and skipped, with no fallback to another run.
    """
    report = RebuildReport()
    latest_runs_df = materialize(last_runs(job_log_df), "last-runs")

    def rebuild_batch(hours: Sequence[Hour]) -> None:
        # One row per hour in the batch, which bounds the size of the broadcast below.
        slice_keys_df = latest_runs_df.filter(in_hours(hours))
        staged_dfs = (
            read_slices_by_schema(stage, slice_keys_df)
            if isinstance(stage, str)
            else stage
        )
        remaining_hours = set(hours)
        for staged_df in sorted(
            staged_dfs, key=lambda df: len(missing_fields(df.columns))
        ):
            matched_df = staged_df.filter(in_hours(remaining_hours)).join(
                broadcast(slice_keys_df), SLICE_KEYS, "left_semi"
            )
            matched_hours = get_earliest_hours(matched_df, len(hours))
            remaining_hours.difference_update(matched_hours)
            if missing := missing_fields(staged_df.columns):
                report.missing_fields |= dict.fromkeys(matched_hours, missing)
            elif matched_hours:
                lake.replace(lake.typed(cluster_by_hour(matched_df)))
                report.published.update(matched_hours)
        report.missing_slice |= remaining_hours

    for batch in iter_hour_batches(latest_runs_df):
        report.failed |= try_hours(batch, rebuild_batch)
    for hour, missing in report.missing_fields.items():
        logger.warning("the slice of %s lacks %s", hour, ", ".join(missing))
    return report


def migrate_slices(legacy_df: DataFrame, path: str) -> list[str]:
    """Write legacy slices to ``path`` in the lake schema, partitioned by hour and run.

    Returns the fields missing from the legacy schema, which are written as nulls.
    """
    missing = missing_fields(legacy_df.columns)
    logger.info("migrating slices that lack: %s", ", ".join(missing) or "nothing")
    typed_df = to_lake_schema(
        add_missing_fields(cluster_by_hour(legacy_df)), keep=SLICE_KEYS
    )
    RunPartitionedTable(legacy_df.sparkSession, path, lake_schema()).replace(typed_df)
    return missing


def lake_rebuild_from_stage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the lake from both stage tables and return the outcome of each completed hour."""
    job_log_df = read_table(spark, data_dir, "job_log")
    staged_dfs = [
        read_table(spark, data_dir, name) for name in ("ad_stage", "ad_stage_old")
    ]
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    report = rebuild_lake(job_log_df, staged_dfs, lake)
    outcome = (
        when(in_hours(report.failed), "failed")
        .when(in_hours(report.missing_fields), "missing_fields")
        .when(in_hours(report.missing_slice), "missing_slice")
        .otherwise("published")
    )
    outcomes_df = last_runs(job_log_df).withColumn("outcome", outcome)
    return with_lake_totals(outcomes_df, lake.read(), "lake_rows", "revenue")


def old_stage_migration_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate slices from the narrower legacy schema and return the written rows."""
    path = create_scratch_folder(spark, "migrated")
    migrate_slices(read_table(spark, data_dir, "ad_stage_old"), path)
    return pack_typed(
        RunPartitionedTable(spark, path, lake_schema()).read(), keep=SLICE_KEYS
    )
