"""Publish hour ranges directly from the raw log, bypassing the job log.

These jobs do not claim hours, so they should not run on hours that an export is processing. Hours
are processed in order, in size-bounded batches, so an interrupted job can be resumed from the
last hour it logged. Rows are shuffled and sorted as compact strings, and cast afterwards.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer, get, lit, posexplode_outer
from pyspark.sql.types import StringType, StructField, StructType

from hourlake.fields import HOUR_KEYS, PARSED_FIELDS
from hourlake.functions.casts import is_parseable
from hourlake.operators.hours import (
    ALL_HOURS,
    BATCH_ROWS,
    Hour,
    HourRange,
    HourSelection,
    count_rows_by_hour,
    in_hours,
    batch_hours_by_size,
)
from hourlake.operators.partitioning import (
    cluster_by_hour,
    rebalance_by_hour,
    ensure_min_parallelism,
)
from hourlake.operators.totals import compute_hourly_totals
from hourlake.operators.transform import select_typed
from hourlake.scratch import create_scratch_folder
from hourlake.sources.files import require_disjoint_paths
from hourlake.sources.hour_folders import HourFolders, Lake, to_partition_column_names
from hourlake.sources.raw_log import read_raw_hours
from hourlake.sources.tables import read_source, read_table, get_table_path

logger = logging.getLogger(__name__)

REJECTS_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in ("keypart", "timeusec2_text", "field", "kind", "raw_text")
    ]
)


class IncompleteSourceError(ValueError):
    """Some hours were skipped because a source file is missing fields. The rest were published."""

    def __init__(self, missing_by_hour: Mapping[Hour, Sequence[str]]):
        messages = (
            f"{hour} lacks {', '.join(missing_by_hour[hour])}"
            for hour in sorted(missing_by_hour)
        )
        super().__init__(f"not published: {'; '.join(messages)}")
        self.lacking = dict(missing_by_hour)


def backfill(
    raw_df: DataFrame,
    lake: Lake,
    hours: HourRange = ALL_HOURS,
    batch_rows: int = BATCH_ROWS,
    rejects: HourFolders | None = None,
) -> None:
    """Overwrite the lake partition of every hour in the range that has rows in ``raw_df``.

    If ``rejects`` is given, values that are cast to null are saved to that table.
    """
    require_disjoint_paths(
        raw_df.sparkSession, lake=lake.path, rejects=rejects and rejects.path
    )
    for row_counts in batch_hours_by_size(
        count_rows_by_hour(raw_df.filter(hours.condition())), batch_rows
    ):
        batch_df = raw_df.filter(
            HourRange(min(row_counts), max(row_counts)).condition()
        )
        _publish_batch(batch_df, row_counts, lake, rejects)


def backfill_source(
    location: str,
    lake: Lake,
    hours: HourSelection = ALL_HOURS,
    batch_rows: int = BATCH_ROWS,
    rejects: HourFolders | None = None,
) -> None:
    """Like ``backfill``, but from a Parquet path or ``table:NAME``, with the export's schema check.

    Spark would read a field that is missing from a file as null. Hours with rows in such a file are
    left unchanged in the lake and reported in an ``IncompleteSourceError``, raised after all other
    hours are published.
    """
    spark, missing_by_hour = lake.spark, {}
    require_disjoint_paths(spark, lake=lake.path, rejects=rejects and rejects.path)
    hour_filter = hours.condition() if isinstance(hours, HourRange) else in_hours(hours)
    for row_counts in batch_hours_by_size(
        count_rows_by_hour(read_source(spark, location).filter(hour_filter)), batch_rows
    ):
        raw = read_raw_hours(spark, location, row_counts)
        missing_by_hour |= raw.missing_fields
        if valid_counts := {hour: row_counts[hour] for hour in raw.sizes}:
            _publish_batch(
                raw.rows.filter(in_hours(valid_counts)), valid_counts, lake, rejects
            )
    if missing_by_hour:
        raise IncompleteSourceError(missing_by_hour)


def _publish_batch(
    df: DataFrame,
    row_counts: Mapping[Hour, int],
    lake: Lake,
    rejects: HourFolders | None,
) -> None:
    if rejects:
        record_rejects(df, rejects, list(row_counts))
    # Sort before casting: the write needs this order and would otherwise sort larger, typed rows.
    lake.replace(
        lake.typed(cluster_by_hour(df, row_counts).sortWithinPartitions(HOUR_KEYS))
    )
    logger.info("published up to %s", max(row_counts))


def find_rejected_values(raw_df: DataFrame) -> DataFrame:
    """Return one row per value that is cast to null, with its full original text."""
    request_keys = [*HOUR_KEYS, "keypart", "timeusec2_text"]
    rejected_sql = ", ".join(
        f"if({is_parseable(f'`{field.name}`', field.kind)}, NULL, `{field.name}`)"
        for field in PARSED_FIELDS
    )
    field_names = lit([field.name for field in PARSED_FIELDS])
    field_kinds = lit([field.kind.value for field in PARSED_FIELDS])
    return (
        raw_df.selectExpr(
            *HOUR_KEYS,
            "keypart",
            "timeusec2 AS timeusec2_text",
            f"array({rejected_sql}) lost",
        )
        .select(*request_keys, posexplode_outer("lost").alias("place", "raw_text"))
        .filter("raw_text IS NOT NULL")
        .withColumns(
            {"field": get(field_names, "place"), "kind": get(field_kinds, "place")}
        )
        .select(*HOUR_KEYS, *REJECTS_SCHEMA.names)
    )


def get_reject_table(spark: SparkSession, path: str) -> HourFolders:
    return HourFolders(spark, path, REJECTS_SCHEMA)


def record_rejects(df: DataFrame, rejects: HourFolders, hours: Sequence[Hour]) -> None:
    """Overwrite the reject partitions for ``hours`` with the rejected values in ``df``.

    ``df`` holds raw or staged rows. Hours with no rejected values are cleared. Call this before
    publishing so that no value is dropped from the lake without being recorded.
    """
    rejects.replace(
        rebalance_by_hour(find_rejected_values(ensure_min_parallelism(df))), hours
    )


def targeting_pairs(log_df: DataFrame) -> DataFrame:
    """Explode the targeting map to long format. An empty map or array yields one row with nulls."""
    request_keys = [*HOUR_KEYS, "keypart", "timeusec2"]
    return (
        select_typed(log_df, *request_keys, "ctmap")
        .select(*request_keys, explode_outer("ctmap").alias("targeting_key", "values"))
        .select("*", posexplode_outer("values").alias("value_index", "targeting_value"))
        .drop("values")
    )


def publish_targeting_pairs(
    log_df: DataFrame, path: str, hours: HourRange = ALL_HOURS
) -> HourFolders:
    """Overwrite ``hours`` in the targeting pairs table. Maps are exploded after any shuffle."""
    pairs_df = targeting_pairs(cluster_by_hour(log_df.filter(hours.condition())))
    table = HourFolders(log_df.sparkSession, path, pairs_df.drop(*HOUR_KEYS).schema)
    table.replace(pairs_df)
    return table


def lake_backfill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every hour of the raw log and return the control totals of the lake."""
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    backfill_source(get_table_path(data_dir, "ad_log"), lake)
    return compute_hourly_totals(lake.read())


def publish_with_reject_log_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw log and return every value that was cast to null."""
    base_dir = create_scratch_folder(spark, "publish")
    lake = Lake(spark, f"{base_dir}/lake")
    rejects = get_reject_table(spark, f"{base_dir}/rejects")
    backfill_source(get_table_path(data_dir, "ad_log"), lake, rejects=rejects)
    return rejects.read().select(*HOUR_KEYS, *REJECTS_SCHEMA.names)


def targeting_key_promotion_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw log with three targeting keys promoted to columns, and return them."""
    lake = Lake(
        spark,
        create_scratch_folder(spark, "lake"),
        promoted_keys=["topic", "kw", "attention"],
    )
    backfill_source(get_table_path(data_dir, "ad_log"), lake)
    return to_partition_column_names(
        lake.read().select(*HOUR_KEYS, "KeyPart", "TimeUsec2", *lake.promoted_keys)
    )


def targeting_pairs_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the targeting map as a long-format key-value table and return it."""
    raw_df = read_table(spark, data_dir, "ad_log")
    table = publish_targeting_pairs(
        raw_df, create_scratch_folder(spark, "targeting-pairs")
    )
    return table.read().select(*HOUR_KEYS, *table.schema.names)
