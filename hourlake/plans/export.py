"""Hourly export: claim due hours, stage their raw rows, cast them and publish them to the lake.

A run processes its hours in order, in size-bounded batches, and marks each batch done before
starting the next. Each batch takes two Spark writes: raw to stage, which shuffles rows into evenly
sized files by hour, and stage to lake, which needs no shuffle. An hour is always exported in full
and overwrites its lake partition, so late loads, retries and restarts converge on the same result.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hourlake.fields import HOUR_KEYS, stage_schema
from hourlake.functions.times import utc_now
from hourlake.operators.hours import (
    BATCH_HOURS,
    BATCH_ROWS,
    Hour,
    HourRange,
    group_small_batches,
    iter_hour_batches,
    batch_hours_by_size,
)
from hourlake.operators.job_log import (
    DONE,
    MIN_ROWS,
    RUN_ID_COLUMN,
    due_hours,
    has_status,
    is_claimable,
)
from hourlake.operators.totals import with_lake_totals
from hourlake.operators.transform import MissingFieldsError, pack_staged, pack_typed
from hourlake.plans.isolation import try_hours
from hourlake.plans.job_log import QUERY_RUN_ID, QUERY_TIME
from hourlake.plans.publish import record_rejects, get_reject_table
from hourlake.scratch import create_scratch_folder
from hourlake.sources.files import require_disjoint_paths
from hourlake.sources.hour_folders import (
    MAX_FILE_BYTES,
    HourFolders,
    Lake,
    to_partition_column_names,
)
from hourlake.sources.job_log import JobLog
from hourlake.sources.lake_table import LakeTable
from hourlake.sources.raw_log import (
    DEFAULT_CONNECTIONS,
    SourceFileRowCounts,
    counted_hours,
)
from hourlake.sources.stage import RunStage
from hourlake.sources.tables import read_table, get_source_path, get_table_path

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Locations:
    """Input and output locations for a run. ``raw`` is a Parquet path or ``table:NAME``.

    If ``rejects`` is set, values that are cast to null are saved to a table at that path. If
    ``lake_table`` is set, the lake is registered as that SQL table, and an hour is marked done
    only once it is visible there.
    """

    raw: str
    job_log: str
    stage: str
    lake: str
    rejects: str | None = None
    lake_table: str | None = None

    @classmethod
    def below(cls, base_dir: str, raw: str) -> "Locations":
        return cls(raw, f"{base_dir}/job_log", f"{base_dir}/stage", f"{base_dir}/lake")


@dataclass(frozen=True)
class DebugCopyConfig:
    """Path and hour range for an untyped copy of the exported rows, used as trial input."""

    path: str
    hours: HourRange


@dataclass(frozen=True)
class ExportSettings:
    """Export run settings. Smaller batches mark hours done sooner; larger ones have less overhead.

    Batches are limited to ``batch_hours`` hours and ``batch_rows`` rows, based on the job log's
    row counts. With ``batch_by_date``, a batch never spans multiple dates.
    """

    min_rows: int = MIN_ROWS
    batch_hours: int = BATCH_HOURS
    batch_rows: int = BATCH_ROWS
    batch_by_date: bool = False
    connections: int = DEFAULT_CONNECTIONS
    max_file_bytes: int = MAX_FILE_BYTES
    promoted_keys: Sequence[str] = ()
    debug_copy: DebugCopyConfig | None = None

    def __post_init__(self) -> None:
        if self.batch_hours < 1 or self.connections < 1:
            raise ValueError("a batch must have at least one hour and one connection")


@dataclass
class ExportReport:
    """Outcome of each claimed hour. Skipped and failed hours were backed out."""

    run_id: str
    published: dict[Hour, int] = field(default_factory=dict)
    skipped: list[Hour] = field(default_factory=list)
    failed: dict[Hour, str] = field(default_factory=dict)
    failed_copies: dict[Hour, str] = field(default_factory=dict)


class ExportRun:
    """A single export run. Runs with different ids may execute concurrently."""

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        run_id: str,
        settings: ExportSettings = ExportSettings(),
        clock: Callable[[], datetime] = utc_now,
    ):
        require_disjoint_paths(
            spark,
            raw=get_source_path(locations.raw),
            job_log=locations.job_log,
            stage=locations.stage,
            lake=locations.lake,
            rejects=locations.rejects,
            debug_copy=settings.debug_copy and settings.debug_copy.path,
        )
        self.spark = spark
        self.locations = locations
        self.run_id = run_id
        self.settings = settings
        self.clock = clock
        self.job_log = JobLog.open(spark, locations.job_log)
        self.stage = RunStage(spark, locations.stage, run_id)
        self.lake = Lake(spark, locations.lake, settings.promoted_keys)
        self.lake_table = locations.lake_table and LakeTable(
            self.lake, locations.lake_table
        )

    def run(self) -> ExportReport:
        """Export all due hours. A failed hour is backed out without stopping the others."""
        report = ExportReport(self.run_id)
        settings = self.settings
        if self.lake_table:
            self.lake_table.register()
        if not self.job_log.claim(self.run_id, self.clock(), settings.min_rows):
            logger.info("%s found nothing to claim", self.run_id)
            return report
        try:
            limits = settings.batch_rows, settings.batch_hours, settings.batch_by_date
            batches = batch_hours_by_size(
                self.job_log.claimed_hours(self.run_id), *limits
            )
            for group in group_small_batches(batches):
                file_row_counts = SourceFileRowCounts(
                    [hour for batch in group for hour in batch]
                )
                for batch in group:
                    self._export_batch(batch, report, file_row_counts)
        except Exception:
            # Job log rows left in the running state would block later runs from those hours.
            self.job_log.release([self.run_id])
            raise
        return report

    def recover(self, stopped_run_ids: Collection[str] | None) -> ExportReport:
        """Release the claims of ``stopped_run_ids`` (all runs if None), then export due hours.

        An hour that a stopped run wrote but did not mark done is re-exported from the raw log.
        That run's leftover staged slices are never read.
        """
        self.job_log.release(stopped_run_ids)
        return self.run()

    def _export_batch(
        self,
        logged_counts: Mapping[Hour, int],
        report: ExportReport,
        file_row_counts: SourceFileRowCounts,
    ) -> None:
        hours = list(logged_counts)
        self.job_log.start_running(self.clock(), self.run_id, hours)
        owned_hours = self.job_log.owned_hours(self.run_id, hours)
        report.skipped += [hour for hour in hours if hour not in owned_hours]
        logger.info(
            "%s owns %d of %d hours from %s",
            self.run_id,
            len(owned_hours),
            len(hours),
            hours[0],
        )

        staged_counts, failures = self._stage(
            owned_hours, logged_counts, file_row_counts
        )
        report.failed_copies |= self._copy(list(staged_counts))
        failures |= try_hours(
            list(staged_counts), lambda batch: self._publish(batch, staged_counts)
        )
        published_counts = {
            hour: count for hour, count in staged_counts.items() if hour not in failures
        }

        self.job_log.finish(
            self.clock(), self.run_id, done=published_counts, failed=failures
        )
        for hour, reason in failures.items():
            logger.warning("%s backed out %s: %s", self.run_id, hour, reason)
        report.published |= published_counts
        report.failed |= failures

    def _stage(
        self,
        hours: Sequence[Hour],
        logged_counts: Mapping[Hour, int],
        file_row_counts: SourceFileRowCounts,
    ) -> tuple[dict[Hour, int], dict[Hour, str]]:
        """Stage and validate ``hours``. Return row counts for valid slices, errors for the rest."""
        staged_counts: dict[Hour, int] = {}
        failures: dict[Hour, str] = {}
        source = self.locations.raw
        connections = self.settings.connections

        def stage_batch(batch: Sequence[Hour]) -> None:
            # Open the source after claiming: an earlier listing could miss a claimed load's files.
            expected_counts = {hour: logged_counts[hour] for hour in batch}
            with counted_hours(
                self.spark, source, expected_counts, connections, file_row_counts
            ) as raw:
                batch_counts = self.stage.unload(
                    raw.rows, raw.sizes, self.settings.max_file_bytes
                )
            failures.update(
                {
                    hour: "missing slice"
                    for hour in raw.sizes
                    if hour not in batch_counts
                }
            )
            for hour, missing in (
                raw.missing_fields | self.stage.missing_fields(batch_counts)
            ).items():
                failures[hour] = str(MissingFieldsError(missing))
            staged_counts.update(batch_counts)

        failures.update(try_hours(hours, stage_batch))
        return {
            hour: staged_counts[hour] for hour in hours if hour not in failures
        }, failures

    def _copy(self, hours: Sequence[Hour]) -> dict[Hour, str]:
        copy_config = self.settings.debug_copy
        if copy_config is None:
            return {}

        def write_debug_copy(batch: Sequence[Hour]) -> None:
            debug_table = HourFolders(self.spark, copy_config.path, stage_schema())
            debug_table.replace(self.stage.read(batch).drop("job_run_id"))

        return try_hours(
            [hour for hour in hours if hour in copy_config.hours], write_debug_copy
        )

    def _publish(
        self, hours: Sequence[Hour], staged_counts: Mapping[Hour, int]
    ) -> None:
        staged_df = self.stage.read_by_file(hours)
        if self.locations.rejects:
            record_rejects(
                staged_df, get_reject_table(self.spark, self.locations.rejects), hours
            )
        self.lake.replace(self.lake.typed(staged_df))
        if self.lake_table:
            self.lake_table.expose({hour: staged_counts[hour] for hour in hours})


def create_scratch_locations(spark: SparkSession, data_dir: str) -> Locations:
    """Return locations for the raw log in ``data_dir``, a job log copy, an empty stage and lake."""
    locations = Locations.below(
        create_scratch_folder(spark, "export"), get_table_path(data_dir, "ad_log")
    )
    JobLog(spark, locations.job_log).add_loads(read_table(spark, data_dir, "job_log"))
    return locations


def create_fixed_clock_run(
    spark: SparkSession,
    locations: Locations,
    run_id: str = QUERY_RUN_ID,
    debug_copy: DebugCopyConfig | None = None,
) -> ExportRun:
    """Create a run with a fixed clock so that its results are reproducible."""
    settings = ExportSettings(debug_copy=debug_copy)
    return ExportRun(spark, locations, run_id, settings, clock=lambda: QUERY_TIME)


def hourly_export_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export into an empty lake and return the published rows."""
    run = create_fixed_clock_run(spark, create_scratch_locations(spark, data_dir))
    run.run()
    return to_partition_column_names(pack_typed(run.lake.read(), keep=HOUR_KEYS))


def hourly_export_job_log_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export and return the resulting job log with each hour's published row count."""
    run = create_fixed_clock_run(spark, create_scratch_locations(spark, data_dir))
    run.run()
    return with_lake_totals(run.job_log.read(), run.lake.read(), "lake_rows")


def export_debug_copy_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export with a debug copy of hours 20-23 of 2024-04-08 and return that copy."""
    evening_hours = HourRange(Hour(date(2024, 4, 8), 20), Hour(date(2024, 4, 8), 23))
    copy_config = DebugCopyConfig(
        create_scratch_folder(spark, "debug-copy"), evening_hours
    )
    create_fixed_clock_run(
        spark, create_scratch_locations(spark, data_dir), debug_copy=copy_config
    ).run()
    debug_df = HourFolders(spark, copy_config.path, stage_schema()).read()
    return to_partition_column_names(pack_staged(debug_df, keep=HOUR_KEYS))


def export_concurrent_runs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two concurrent exports on one job log and lake; show which published each due hour."""
    locations = create_scratch_locations(spark, data_dir)
    run_ids = ["run_a", "run_b"]
    runs = [create_fixed_clock_run(spark, locations, run_id) for run_id in run_ids]
    job_log = JobLog(spark, locations.job_log)
    claimable_df = job_log.read().filter(is_claimable()).select(HOUR_KEYS).distinct()
    with ThreadPoolExecutor(len(runs)) as pool:
        list(pool.map(ExportRun.run, runs))
    completed_df = (
        job_log.read()
        .filter(has_status(DONE) & col(RUN_ID_COLUMN).isin(run_ids))
        .groupBy(HOUR_KEYS)
        .agg(F.count("*").alias("done_loads"), F.max(RUN_ID_COLUMN).alias("owner_run"))
    )
    hours_df = claimable_df.join(completed_df, HOUR_KEYS, "left").fillna(
        0, ["done_loads"]
    )
    published_df = with_lake_totals(
        hours_df, Lake(spark, locations.lake).read(), "lake_rows"
    )
    return published_df.select(*HOUR_KEYS, "done_loads", "lake_rows", "owner_run")


def stage_unload_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unload the raw rows of all due hours to a run's stage partitions and return them."""
    raw_df = read_table(spark, data_dir, "ad_log")
    stage = RunStage(spark, create_scratch_folder(spark, "stage"), QUERY_RUN_ID)
    for hours in iter_hour_batches(due_hours(read_table(spark, data_dir, "job_log"))):
        stage.unload(raw_df, hours)
    return to_partition_column_names(
        pack_staged(stage.read(), keep=[*HOUR_KEYS, "job_run_id"])
    )
