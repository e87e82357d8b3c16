"""Maintain a table of the latest version of each ad event by upserting daily loads.

An event is keyed by a non-empty keypart and a parseable timeusec2. The table is partitioned by the
date of timeusec2. Since that is part of the key, an event never changes partition, and a merge
rewrites only the few partitions its loads touch, regardless of how much history the table holds.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from hourlake.functions.times import partition_day
from hourlake.operators.events import is_event, get_latest_versions
from hourlake.operators.transform import select_typed
from hourlake.scratch import temporary_folder, create_scratch_folder
from hourlake.sources.day_table import DayPartitionedTable
from hourlake.sources.files import FileSystem, read_folders, require_disjoint_paths
from hourlake.sources.tables import HOUR_COLUMNS, read_table

EVENTS_SCHEMA = StructType(
    [
        StructField("keypart", StringType()),
        StructField("timeusec2", LongType()),
        *HOUR_COLUMNS,
        StructField("loaded_at", TimestampNTZType()),
        StructField("impressions", IntegerType()),
        StructField("viewable", IntegerType()),
        StructField("click", IntegerType()),
        StructField("revenue", DoubleType()),
    ]
)


def get_event_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    return DayPartitionedTable(spark, path, EVENTS_SCHEMA, _event_day())


def merge_loads(
    raw_df: DataFrame, event_table: DayPartitionedTable, quarantine_path: str
) -> None:
    """Merge full days of loads into ``event_table``, with one atomic update per ``loaded_at`` date.

    Rows without a valid event key are written unchanged to ``quarantine_path``, overwriting their
    load day's partition. Merges are idempotent and days can be merged in any order. ``raw_df`` is
    partitioned by load day once to avoid rescanning it for each day.
    """
    spark = raw_df.sparkSession
    require_disjoint_paths(spark, events=event_table.path, set_aside=quarantine_path)
    loads = raw_df.withColumn("load_day", col("loaded_at").cast("date"))
    quarantine_writer = (
        loads.filter(~is_event())
        .hint("rebalance", "load_day")
        .write.partitionBy("load_day")
    )
    quarantine_writer.option("partitionOverwriteMode", "dynamic").parquet(
        quarantine_path, mode="overwrite"
    )

    versions = select_typed(loads.filter(is_event()), *EVENTS_SCHEMA.names, "load_day")
    versions_with_day = versions.withColumn("event_day", partition_day(_event_day()))
    with temporary_folder(spark, "event-batches") as temp_dir:
        versions_with_day.write.partitionBy("load_day", "event_day").parquet(
            temp_dir, mode="append"
        )
        fs = FileSystem(spark, temp_dir)
        for batch_dir in (f"{temp_dir}/{name}" for name in fs.names(temp_dir)):
            partition_names = fs.names(batch_dir)
            days = [
                date.fromisoformat(name.removeprefix("event_day="))
                for name in partition_names
            ]
            batch_df = read_folders(
                spark,
                EVENTS_SCHEMA,
                [f"{batch_dir}/{name}" for name in partition_names],
            )
            upsert_events(event_table, batch_df, days)


def upsert_events(
    event_table: DayPartitionedTable, versions: DataFrame, days: Collection[date]
) -> None:
    """Insert new events and update revised ones. All ``versions`` must fall within ``days``."""
    event_table.update(
        lambda existing_df: get_latest_versions(existing_df.unionByName(versions)), days
    )


def _event_day() -> Column:
    return expr("date_from_unix_date(CAST(timeusec2 DIV 86400000000 AS int))")


def lake_event_upsert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw log into an empty event table, day by day, and return the table."""
    scratch_dir = create_scratch_folder(spark, "events")
    event_table = get_event_table(spark, f"{scratch_dir}/events")
    merge_loads(
        read_table(spark, data_dir, "ad_log"), event_table, f"{scratch_dir}/set_aside"
    )
    return event_table.read()
