"""Reconciliation checks across the job log, the raw log and the staging tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, floor, lit, when

from hourlake.fields import FIELD_NAMES, HOUR_KEYS, SLICE_KEYS
from hourlake.functions.text import row_digest
from hourlake.functions.times import data_hour_end, data_hour_start, seconds_between
from hourlake.operators.hours import filter_by_keys, join_hourly_values
from hourlake.operators.job_log import (
    DONE,
    RUN_ID_COLUMN,
    RUNNING,
    STARTED,
    get_last_export_times,
    has_status,
    is_requeue_request,
    last_runs,
)
from hourlake.operators.quantiles import compute_exact_percentiles
from hourlake.operators.transform import to_stage_schema
from hourlake.scratch import materialize
from hourlake.sources.tables import read_tables


def build_slice_inventory(
    job_log_df: DataFrame, stage_df: DataFrame, old_stage_df: DataFrame
) -> DataFrame:
    """Classify staged slices as in use, current, superseded or orphan (the last two are unused)."""
    claims_df = job_log_df.groupBy(
        *HOUR_KEYS, col(RUN_ID_COLUMN).alias("job_run_id")
    ).agg(
        bool_or(has_status(STARTED, RUNNING)).alias("unfinished"),
        bool_or(has_status(DONE)).alias("finished"),
    )
    state = (
        when(col("unfinished"), "in_use")
        .when(col("is_last"), "current")
        .when(col("finished"), "superseded")
        .otherwise("orphan")
    )
    return (
        _count_slice_rows(stage_df, old_stage_df)
        .join(claims_df, SLICE_KEYS, "left")
        .join(
            last_runs(job_log_df).withColumn("is_last", lit(True)), SLICE_KEYS, "left"
        )
        .select(*SLICE_KEYS, "staged_rows", "old_layout_rows", state.alias("state"))
    )


def reconcile_hourly_counts(
    job_log_df: DataFrame,
    raw_df: DataFrame,
    stage_df: DataFrame,
    old_stage_df: DataFrame,
) -> DataFrame:
    """Compare hourly row counts across the job log, the raw log and the latest export."""
    logged_counts_df = (
        job_log_df.filter(~is_requeue_request())
        .groupBy(HOUR_KEYS)
        .agg(F.sum("row_count").alias("logged_rows"))
    )
    source_counts_df = raw_df.groupBy(HOUR_KEYS).agg(count("*").alias("source_rows"))
    exported_counts_df = (
        _count_slice_rows(stage_df, old_stage_df)
        .join(last_runs(job_log_df), SLICE_KEYS, "left_semi")
        .selectExpr(*HOUR_KEYS, "staged_rows AS exported_rows")
    )
    return (
        logged_counts_df.join(source_counts_df, HOUR_KEYS, "full")
        .fillna(0, ["logged_rows", "source_rows"])
        .join(exported_counts_df, HOUR_KEYS, "left")
        .withColumn("load_gap", expr("logged_rows - source_rows"))
        .withColumn("export_gap", expr("source_rows - exported_rows"))
    )


def stage_source_diff(
    job_log_df: DataFrame, raw_df: DataFrame, stage_df: DataFrame
) -> DataFrame:
    """Compare each hour's latest exported slice with the raw log row by row, counting duplicates.

    Only the exported hours are read, and only a digest of each row is shuffled.
    """
    staged_slices_df = stage_df.select(SLICE_KEYS).distinct()
    exported_slices_df = materialize(
        last_runs(job_log_df).join(staged_slices_df, SLICE_KEYS, "left_semi"),
        "exported-slices",
    )

    def compute_digests(df: DataFrame, is_staged: bool) -> DataFrame:
        digest = row_digest(FIELD_NAMES).alias("digest")
        return to_stage_schema(df).select(
            *HOUR_KEYS, digest, lit(is_staged).alias("staged")
        )

    diff_df = (
        compute_digests(
            filter_by_keys(raw_df, exported_slices_df.select(HOUR_KEYS)),
            is_staged=False,
        )
        .unionByName(
            compute_digests(
                filter_by_keys(stage_df, exported_slices_df), is_staged=True
            )
        )
        .groupBy(*HOUR_KEYS, "digest")
        .agg(
            expr("count_if(NOT staged) AS in_source"),
            expr("count_if(staged) AS in_stage"),
        )
        .groupBy(HOUR_KEYS)
        .agg(
            expr("sum(least(in_source, in_stage)) AS same_rows"),
            expr("sum(greatest(in_source - in_stage, 0)) AS source_only_rows"),
            expr("sum(greatest(in_stage - in_source, 0)) AS stage_only_rows"),
        )
    )
    is_stale = expr("source_only_rows > 0 OR stage_only_rows > 0")
    return exported_slices_df.join(diff_df, HOUR_KEYS).withColumn("stale", is_stale)


def profile_late_arrivals(raw_df: DataFrame, job_log_df: DataFrame) -> DataFrame:
    """Compute hourly arrival delay percentiles, and count mispartitioned and unexported rows.

    The raw log is scanned once to build a histogram by hour and delay in seconds.
    """
    event_time = col("time")
    loaded_at = col("loaded_at")
    delay_seconds = floor(seconds_between(event_time, loaded_at)).cast("long")
    count_conditions = {
        "untimed_rows": event_time.isNull(),
        "misfiled_rows": (event_time < data_hour_start())
        | (event_time >= data_hour_end()),
        "unexported_rows": expr("exported_at IS NULL OR loaded_at > exported_at"),
    }
    histogram_df = materialize(
        join_hourly_values(raw_df, get_last_export_times(job_log_df))
        .groupBy(*HOUR_KEYS, delay_seconds.alias("delay"))
        .agg(
            count("*").alias("n"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        ),
        "delays",
    )
    counts_df = histogram_df.groupBy(HOUR_KEYS).agg(
        F.sum("n").alias("source_rows"),
        *(F.sum(name).alias(name) for name in count_conditions)
    )
    percentiles = {"median_delay_seconds": 50, "p95_delay_seconds": 95}
    return counts_df.join(
        compute_exact_percentiles(histogram_df, HOUR_KEYS, "delay", percentiles),
        HOUR_KEYS,
        "left",
    )


def _count_slice_rows(stage_df: DataFrame, old_stage_df: DataFrame) -> DataFrame:
    combined_df = stage_df.selectExpr(*SLICE_KEYS, "false AS old").union(
        old_stage_df.selectExpr(*SLICE_KEYS, "true")
    )
    return combined_df.groupBy(SLICE_KEYS).agg(
        count("*").alias("staged_rows"), count_if("old").alias("old_layout_rows")
    )


def stage_slice_inventory_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged slices, and whether each is still needed."""
    return build_slice_inventory(
        *read_tables(spark, data_dir, "job_log", "ad_stage", "ad_stage_old")
    )


def hour_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported, loaded and exported row counts per hour."""
    table_names = ("job_log", "ad_log", "ad_stage", "ad_stage_old")
    return reconcile_hourly_counts(*read_tables(spark, data_dir, *table_names))


def stage_source_diff_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each exported hour's source data has changed since its export."""
    return stage_source_diff(
        *read_tables(spark, data_dir, "job_log", "ad_log", "ad_stage")
    )


def late_arrival_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each hour's arrival delays, and count rows that arrived after its latest export."""
    return profile_late_arrivals(*read_tables(spark, data_dir, "ad_log", "job_log"))
