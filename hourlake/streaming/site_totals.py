"""Running totals per site and event-time hour, updated whenever late rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.streaming import StreamingQuery

from hourlake.functions.measures import total, total_revenue
from hourlake.functions.times import truncate_to_hour, add_hours
from hourlake.operators.transform import select_typed
from hourlake.scratch import create_scratch_folder
from hourlake.sources.day_table import DayPartitionedTable
from hourlake.sources.tables import stream_table
from hourlake.streaming.batches import GRACE_HOURS, start_foreach_batch

INPUT_COLUMNS = ("siteid", "time", "loaded_at", "impressions", "revenue")

_KEY_COLUMNS = ["siteid", "hour_start"]
_TOTALS_SCHEMA = StructType(
    [
        StructField("siteid", StringType()),
        StructField("hour_start", TimestampNTZType()),
        StructField("requests", LongType()),
        StructField("late_requests", LongType()),
        StructField("impressions", LongType()),
        StructField("revenue", DoubleType()),
    ]
)


def site_totals_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    return DayPartitionedTable(spark, path, _TOTALS_SCHEMA, col("hour_start"))


def start_site_totals(
    raw: DataFrame,
    totals_table: DayPartitionedTable,
    grace_hours: int = GRACE_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each batch's aggregates into the affected day partitions of ``totals_table`` exactly once."""
    is_late = col("loaded_at") > add_hours(col("hour_start"), 1 + grace_hours)
    sum_exprs = [
        F.sum(name).alias(name)
        for name in _TOTALS_SCHEMA.names
        if name not in _KEY_COLUMNS
    ]

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = batch_df.groupBy(_KEY_COLUMNS).agg(
            count("*").alias("requests"),
            count_if(is_late).alias("late_requests"),
            total("impressions").alias("impressions"),
            total_revenue(),
        )
        totals_table.update(
            lambda existing: existing.unionByName(batch_totals)
            .groupBy(_KEY_COLUMNS)
            .agg(*sum_exprs),
            totals_table.days_of(batch_df),
            batch_id,
        )

    valid_rows = select_typed(raw, *INPUT_COLUMNS).filter(col("time").isNotNull())
    requests = valid_rows.withColumn("hour_start", truncate_to_hour(col("time")))
    return start_foreach_batch(
        requests, merge_batch, totals_table.path, "totals", every
    )


def stream_site_hourly_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw log stream and return the totals per site and hour."""
    totals_table = site_totals_table(spark, create_scratch_folder(spark, "site-totals"))
    raw = stream_table(spark, data_dir, "ad_log", INPUT_COLUMNS)
    start_site_totals(raw, totals_table).awaitTermination()
    return totals_table.read()
