"""Queries that each apply one job log operation to a scratch copy of the log and return it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.fields import HOUR_KEYS
from hourlake.operators.job_log import get_last_export_times
from hourlake.scratch import materialize, create_scratch_folder
from hourlake.sources.job_log import JobLog
from hourlake.sources.tables import read_table

# Queries use a fixed run id and timestamp so that their results are reproducible.
QUERY_RUN_ID = "run_new"
QUERY_TIME = datetime(2024, 4, 10, 12)


def requeue_stale_hours(job_log: JobLog, raw_df: DataFrame) -> None:
    """Requeue hours that received rows after their last export started.

    A late-arriving load of ten rows or fewer is never claimed, so its rows would otherwise be
    missing from the lake until a larger load arrives.
    """
    latest_loads_df = raw_df.groupBy(HOUR_KEYS).agg(
        F.max("loaded_at").alias("loaded_at")
    )
    stale_df = latest_loads_df.join(
        get_last_export_times(job_log.read()), HOUR_KEYS
    ).filter("loaded_at > exported_at")
    job_log.requeue(materialize(stale_df, "outdated-hours"))


def create_job_log_copy(spark: SparkSession, data_dir: str) -> JobLog:
    loads_df = read_table(spark, data_dir, "job_log")
    return JobLog(spark, create_scratch_folder(spark, "job-log")).add_loads(loads_df)


def job_log_claim_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim every pending load of more than ten rows for one run."""
    job_log = create_job_log_copy(spark, data_dir)
    job_log.claim(QUERY_RUN_ID, QUERY_TIME)
    return job_log.read()


def job_log_start_running_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark claimed hours as running unless they already are, and back out conflicting claims."""
    job_log = create_job_log_copy(spark, data_dir)
    job_log.start_running(QUERY_TIME)
    return job_log.read()


def job_log_complete_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark all running hours as done."""
    job_log = create_job_log_copy(spark, data_dir)
    job_log.complete(QUERY_TIME)
    return job_log.read()


def job_log_back_out_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back out all unfinished hours so that a later run can claim them."""
    job_log = create_job_log_copy(spark, data_dir)
    job_log.back_out()
    return job_log.read()


def job_log_merge_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into the job log, keeping the highest version of each record."""
    job_log = create_job_log_copy(spark, data_dir)
    job_log.merge(read_table(spark, data_dir, "job_log_changes"))
    return job_log.read_with_versions()


def job_log_requeue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue completed hours with late-arriving rows that no run would otherwise export."""
    job_log = create_job_log_copy(spark, data_dir)
    requeue_stale_hours(job_log, read_table(spark, data_dir, "ad_log"))
    return job_log.read()
