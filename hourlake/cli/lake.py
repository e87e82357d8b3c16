"""Commands that load, verify and maintain the lake and its related tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from hourlake.audits.lake import verify_lake
from hourlake.cli.output import write_or_print, print_report
from hourlake.fields import HOUR_KEYS
from hourlake.operators.hours import ALL_HOURS, BATCH_ROWS, HourRange
from hourlake.plans import compaction, publish
from hourlake.plans.erasure import IDENTIFIER_FIELDS, erase_users
from hourlake.plans.events import get_event_table, merge_loads
from hourlake.plans.restage import migrate_slices, rebuild_lake
from hourlake.scratch import materialize
from hourlake.sources.files import require_disjoint_paths
from hourlake.sources.hour_folders import MAX_FILE_BYTES, Lake
from hourlake.sources.job_log import JobLog
from hourlake.sources.stage import read_staged
from hourlake.sources.tables import read_source, get_source_path


def backfill(
    spark: SparkSession,
    raw: str,
    lake: str,
    hours: HourRange = ALL_HOURS,
    batch_rows: int = BATCH_ROWS,
    promote: Sequence[str] = (),
    rejects: str | None = None,
) -> bool:
    """Publish a range of hours directly from the raw log, ignoring the job log."""
    require_disjoint_paths(spark, raw=get_source_path(raw), lake=lake, rejects=rejects)
    reject_table = publish.get_reject_table(spark, rejects) if rejects else None
    try:
        publish.backfill_source(
            raw, Lake(spark, lake, promote), hours, batch_rows, reject_table
        )
    except publish.IncompleteSourceError as error:
        print(error)
        return True
    return False


def rebuild(
    spark: SparkSession,
    job_log: str,
    stage: str,
    lake: str,
    promote: Sequence[str] = (),
) -> bool:
    """Republish each completed hour from the slice staged by its latest run."""
    require_disjoint_paths(spark, job_log=job_log, stage=stage, lake=lake)
    report = rebuild_lake(
        JobLog.open(spark, job_log).read(), stage, Lake(spark, lake, promote)
    )
    print_report(report)
    return bool(report.failed or report.missing_slice or report.missing_fields)


def migrate(spark: SparkSession, staged: str, output: str) -> None:
    """Migrate slices that share an older, narrower schema to the lake's 101-column schema."""
    require_disjoint_paths(spark, staged=staged, output=output)
    missing_fields = migrate_slices(read_staged(spark, staged), output)
    print("fields written as null:", ", ".join(missing_fields) or "none")


def verify(
    spark: SparkSession,
    raw: str,
    lake: str,
    hours: HourRange = ALL_HOURS,
    output: str | None = None,
) -> bool:
    """Reconcile the lake against the current raw log and list the hours that differ."""
    results_df = verify_lake(read_source(spark, raw), Lake(spark, lake), hours)
    mismatches_df = materialize(results_df.filter("verdict <> 'equal'"), "lake-faults")
    write_or_print(mismatches_df.orderBy(HOUR_KEYS), output)
    return not mismatches_df.isEmpty()


def compact(
    spark: SparkSession,
    lake: str,
    hours: HourRange = ALL_HOURS,
    max_file_bytes: int = MAX_FILE_BYTES,
    output: str | None = None,
) -> None:
    """Compact hourly partitions that contain many small files."""
    write_or_print(
        compaction.compact(Lake(spark, lake), hours, max_file_bytes).orderBy(HOUR_KEYS),
        output,
    )


def erase(
    spark: SparkSession,
    lake: str,
    users: str,
    fields: Sequence[str] = IDENTIFIER_FIELDS,
) -> None:
    """Erase the identifiers of the listed users from the lake, keeping their rows."""
    print_report(erase_users(Lake(spark, lake), read_source(spark, users), fields))


def merge_events(
    spark: SparkSession,
    raw: str,
    events: str,
    set_aside: str,
    loaded_since: date | None = None,
) -> None:
    """Upsert daily loads into the event table, keeping the latest version of each ad event."""
    require_disjoint_paths(
        spark, raw=get_source_path(raw), events=events, set_aside=set_aside
    )
    loads_df = read_source(spark, raw)
    if loaded_since is not None:
        loads_df = loads_df.filter(col("loaded_at").cast("date") >= loaded_since)
    merge_loads(loads_df, get_event_table(spark, events), set_aside)


def targeting_pairs(
    spark: SparkSession, raw: str, output: str, hours: HourRange = ALL_HOURS
) -> None:
    """Publish the targeting map as a long-format table of key-value pairs."""
    require_disjoint_paths(spark, raw=get_source_path(raw), output=output)
    publish.publish_targeting_pairs(read_source(spark, raw), output, hours)


COMMANDS = (
    backfill,
    rebuild,
    migrate,
    verify,
    compact,
    erase,
    merge_events,
    targeting_pairs,
)
