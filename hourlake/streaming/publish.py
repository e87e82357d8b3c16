"""Publish raw rows as their files arrive, instead of in hourly batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from hourlake.fields import HOUR_KEYS
from hourlake.functions.times import data_hour_end, add_hours
from hourlake.operators.job_log import MIN_ROWS
from hourlake.operators.partitioning import rebalance_by_hour
from hourlake.operators.totals import compute_hourly_totals
from hourlake.scratch import create_scratch_folder
from hourlake.sources.files import require_disjoint_paths
from hourlake.sources.hour_folders import HourFolders, Lake
from hourlake.sources.tables import AD_LOG_SCHEMA, stream_table
from hourlake.streaming.batches import GRACE_HOURS, start_foreach_batch


def start_publishing(
    raw: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Cast incoming rows to the lake schema and append them to their hour partitions exactly once."""

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        lake.append_once(lake.typed(rebalance_by_hour(batch_df)), f"publish-{batch_id}")

    return start_foreach_batch(raw, publish_batch, lake.path, "publish", every)


def get_late_rows_table(spark: SparkSession, path: str) -> HourFolders:
    """Return the table that stores late-arriving rows in their raw form."""
    return HourFolders(
        spark, path, StructType([c for c in AD_LOG_SCHEMA if c.name not in HOUR_KEYS])
    )


def start_late_routing(
    raw: DataFrame,
    lake: Lake,
    late_table: HourFolders,
    grace_hours: int = GRACE_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Publish rows loaded by the end of their hour's grace period; route the rest to ``late_table``."""
    require_disjoint_paths(raw.sparkSession, lake=lake.path, late=late_table.path)
    is_late = col("loaded_at") > add_hours(data_hour_end(), grace_hours)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        idempotency_key = f"routing-{batch_id}"
        lake.append_once(
            lake.typed(rebalance_by_hour(batch_df.filter(~is_late))), idempotency_key
        )
        late_table.append_once(
            rebalance_by_hour(batch_df.filter(is_late)), idempotency_key
        )

    return start_foreach_batch(raw, route_batch, lake.path, "routing", every)


def summarize_routing(
    lake: Lake, late_table: HourFolders, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Count on-time and late rows per hour, flagging a re-export if a late load exceeds ``min_rows``."""
    on_time_counts = lake.read().groupBy(HOUR_KEYS).agg(count("*").alias("lake_rows"))
    late_counts = (
        late_table.read()
        .groupBy(*HOUR_KEYS, "loaded_at")
        .agg(count("*").alias("n"))
        .groupBy(HOUR_KEYS)
        .agg(
            F.sum("n").alias("late_rows"),
            count("*").alias("late_loads"),
            (F.max("n") > min_rows).alias("needs_export"),
        )
    )
    return on_time_counts.join(late_counts, HOUR_KEYS, "full").fillna(0).fillna(False)


def stream_publish_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log into an empty lake and return the lake's control totals."""
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    start_publishing(stream_table(spark, data_dir, "ad_log"), lake).awaitTermination()
    return compute_hourly_totals(lake.read()).drop("first_time", "last_time")


def stream_late_load_routing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log into a lake and a late-rows table, and flag the hours to re-export."""
    scratch_dir = create_scratch_folder(spark, "routing")
    lake = Lake(spark, f"{scratch_dir}/lake")
    late_table = get_late_rows_table(spark, f"{scratch_dir}/late")
    start_late_routing(
        stream_table(spark, data_dir, "ad_log"), lake, late_table
    ).awaitTermination()
    return summarize_routing(lake, late_table)
