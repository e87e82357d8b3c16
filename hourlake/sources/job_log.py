"""The persistent job log shared by export runs. Each update is atomic."""

from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr, lit, raise_error, when
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from hourlake.fields import HOUR_KEYS
from hourlake.functions.times import clamp_partition_date
from hourlake.operators import job_log as rules
from hourlake.operators.hours import Hour, get_earliest_hours, in_hours
from hourlake.operators.job_log import (
    MIN_ROWS,
    RUNNING,
    STARTED,
    has_status,
    is_claimed_by,
)
from hourlake.operators.latest import get_latest_rows
from hourlake.scratch import store, temporary_folder
from hourlake.sources.day_table import DayPartitionedTable
from hourlake.sources.files import supports_atomic_rename
from hourlake.sources.tables import JOB_LOG_SCHEMA

# Set this Spark config to true to declare that only one job writes to the log at a time.
SINGLE_WRITER_KEY = "spark.hourlake.jobLog.singleWriter"

# version: row version from the change feed. claimed_here: a run claimed the row through JobLog.
_STORAGE_SCHEMA = StructType(
    [
        *JOB_LOG_SCHEMA,
        StructField("version", IntegerType()),
        StructField("claimed_here", BooleanType()),
    ]
)


class JobLog:
    """The job log table, partitioned by ``data_date`` so updates rewrite only the affected days."""

    def __init__(self, spark: SparkSession, path: str):
        is_multi_writer = spark.conf.get(SINGLE_WRITER_KEY, "false").lower() != "true"
        if is_multi_writer and not supports_atomic_rename(spark, str(path)):
            raise ValueError(
                f"runs could lose each other's claims at {path}, where renames are not atomic; "
                f"keep the job log on HDFS or a POSIX file system, or set {SINGLE_WRITER_KEY}"
            )
        self.spark = spark
        self.table = DayPartitionedTable(spark, path, _STORAGE_SCHEMA, col("data_date"))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "JobLog":
        """Open an existing log. Fails if missing, so a mistyped path is not treated as empty."""
        job_log = cls(spark, path)
        if not job_log.table.exists():
            raise FileNotFoundError(
                f"there is no job log at {path}; adding loads creates one"
            )
        return job_log

    def read(self) -> DataFrame:
        """Return a snapshot of the log that is unaffected by later changes."""
        return self.table.read().select(JOB_LOG_SCHEMA.names)

    def read_with_versions(self) -> DataFrame:
        return self.table.read().select(*JOB_LOG_SCHEMA.names, "version")

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run a SQL query where ``{job_log}`` is the log and ``:name`` is a bound parameter."""
        return self.spark.sql(query, args=parameters, job_log=self.read())

    def add_loads(self, loads_df: DataFrame) -> "JobLog":
        """Insert rows with a new log_id as version 0. ``loads_df`` must be unique by log_id."""
        versioned_df = loads_df.withColumn("version", lit(0))
        if not self.table.create(_to_storage_schema(versioned_df)):
            self.merge(versioned_df)
        return self

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert full rows, replacing an existing row only if the new ``version`` is higher.

        Changes that were already applied are filtered out first to avoid rewriting partitions.
        """
        latest_df = get_latest_rows(
            _to_storage_schema(changes_df), key=["log_id"], rank=["version"]
        )
        stored_df = self.table.read().selectExpr(
            "log_id AS known_id", "version AS known_version"
        )
        is_stale = expr("log_id = known_id AND version <= known_version")
        with temporary_folder(self.spark, "job-log-changes") as folder:
            self._apply(
                store(
                    latest_df.join(stored_df, is_stale, "left_anti"), f"{folder}/news"
                )
            )

    def claim(self, run_id: str, now: datetime, min_rows: int = MIN_ROWS) -> bool:
        """Atomically claim all claimable rows. Returns False if there were none."""
        is_claimable = rules.is_claimable(min_rows)

        def claim_rows(log_df: DataFrame) -> DataFrame:
            flagged_df = log_df.withColumn(
                "claimed_here", col("claimed_here") | is_claimable
            )
            return rules.claim(flagged_df, run_id, now, min_rows)

        return self._update(claim_rows, is_claimable)

    def claimed_hours(self, run_id: str) -> dict[Hour, int]:
        """Return the logged row count of each hour in which ``run_id`` has ``Started`` rows."""
        by_hour = self.read().groupBy(HOUR_KEYS)
        by_hour = by_hour.agg(
            bool_or(is_claimed_by(run_id) & has_status(STARTED)).alias("claimed"),
            expr("sum(double(greatest(row_count, 0))) AS rows"),
        )
        return {
            Hour.of(row): int(row.rows) for row in by_hour.filter("claimed").collect()
        }

    def start_running(
        self,
        now: datetime,
        run_id: str | None = None,
        hours: Sequence[Hour] | None = None,
    ) -> None:
        """Move claimed hours to ``Running`` and release the claims of runs that lose a conflict.

        Applies to all runs if ``run_id`` is None, and to all their hours if ``hours`` is None.
        """
        scope = _build_scope_filter(run_id, hours)
        # A running row with a stale completion time would otherwise not lock its hour.
        is_active = has_status(RUNNING) & col("claimed_here")
        transform = partial(
            rules.start_running, now=now, scope=scope, also_blocking=is_active
        )
        if hours is None:
            self._update(transform, has_status(STARTED) & scope)
        else:
            self.table.update(
                transform, {clamp_partition_date(hour.day) for hour in hours}
            )

    def owned_hours(self, run_id: str, hours: Sequence[Hour]) -> list[Hour]:
        """Return the subset of ``hours`` in which the stored log shows ``run_id`` as running."""
        log_df = self.table.read_days(
            {clamp_partition_date(hour.day) for hour in hours}
        )
        running_df = log_df.filter(
            has_status(RUNNING) & _build_scope_filter(run_id, hours)
        )
        return get_earliest_hours(running_df, len(hours))

    def finish(
        self,
        now: datetime,
        run_id: str,
        done: Collection[Hour],
        failed: Collection[Hour],
    ) -> None:
        """Mark the run's rows in ``done`` as ``Done`` and release its claims on ``failed``."""

        def finish_hours(log_df: DataFrame) -> DataFrame:
            updated_df = rules.mark_done(
                log_df, now, where=_build_scope_filter(run_id, done)
            )
            return rules.release_claims(
                updated_df, where=_build_scope_filter(run_id, failed)
            )

        self.table.update(
            finish_hours, {clamp_partition_date(h.day) for h in (*done, *failed)}
        )

    def complete(self, now: datetime) -> None:
        """Mark every running hour as done, across all runs."""
        self._update(lambda log_df: rules.complete(log_df, now), has_status(RUNNING))

    def back_out(self) -> None:
        """Release every run's claims on unfinished hours."""
        self._update(rules.back_out, has_status(STARTED, RUNNING))

    def release(self, stopped_runs: Collection[str] | None) -> None:
        """Release rows left unfinished by ``stopped_runs``. None treats every run as stopped."""
        self._update(
            lambda df: rules.release(df, stopped_runs), rules.is_abandoned(stopped_runs)
        )

    def requeue(self, hours_df: DataFrame, min_rows: int = MIN_ROWS) -> None:
        """Requeue the completed hours in ``hours_df`` so the next run exports them again."""

        def add_requeue_requests(df: DataFrame) -> DataFrame:
            return rules.requeue(df, hours_df, min_rows).fillna(
                {"version": 0, "claimed_here": False}
            )

        self.table.update(add_requeue_requests, self.table.days_of(hours_df))

    def _apply(self, changes: DataFrame) -> None:
        def get_affected_days(df: DataFrame) -> list[date]:
            # An update may move a row to another day, which affects both partitions.
            return self.table.days_of(
                df.join(changes, "log_id", "left_semi").unionByName(changes)
            )

        def upsert(df: DataFrame) -> DataFrame:
            # Stored rows win ties: a concurrent writer may have written and claimed this version.
            versions_df = df.withColumn("stored", lit(True)).unionByName(
                changes.withColumn("stored", lit(False))
            )
            return get_latest_rows(
                versions_df, key=["log_id"], rank=["version", "stored"]
            )

        self.table.update(upsert, get_affected_days)

    def _update(
        self, transform: Callable[[DataFrame], DataFrame], condition: Column
    ) -> bool:
        """Apply ``transform``, rewriting only the days with a row matching ``condition``."""
        return self.table.update(
            transform, lambda df: self.table.days_of(df.filter(condition))
        )


def _to_storage_schema(df: DataFrame) -> DataFrame:
    id_error = raise_error(
        f"log ids below {rules.FIRST_LOAD_ID} are kept for requeued hours"
    )
    df = df.filter(when(rules.is_requeue_request(), id_error).otherwise(True))
    return df.select(*JOB_LOG_SCHEMA.names, "version", lit(False).alias("claimed_here"))


def _build_scope_filter(run_id: str | None, hours: Collection[Hour] | None) -> Column:
    scope = lit(True) if run_id is None else is_claimed_by(run_id)
    return scope if hours is None else scope & in_hours(hours)
