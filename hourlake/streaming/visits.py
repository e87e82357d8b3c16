"""Sessionize each user's requests into visits, which end after more than 30 minutes of inactivity.

Requests are pre-aggregated into activity: one row per user, half-hour slot and page. A slot cannot
contain a gap of more than 30 minutes, so visits consist of whole slots, and even the most active
user has at most 48 slots per day to sort.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    exists,
    explode,
    expr,
    lag,
    sequence,
)
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.streaming import StreamingQuery

from hourlake.functions.measures import total_revenue
from hourlake.functions.text import is_present, null_if_empty
from hourlake.functions.times import partition_day
from hourlake.operators.transform import select_typed
from hourlake.scratch import store, temporary_folder, create_scratch_folder
from hourlake.sources.batch_folders import BatchPartitionedTable
from hourlake.sources.day_table import DayPartitionedTable, get_distinct_days
from hourlake.sources.patched_table import MAX_PATCHES, MergeOnReadTable
from hourlake.sources.tables import stream_table
from hourlake.streaming.batches import start_foreach_batch

INPUT_COLUMNS = ("userid", "time", "pvk", "revenue")

_INACTIVITY_GAP = "INTERVAL 30 MINUTES"
_TIME_SLOT_EXPR = (
    "unix_date(date(`time`)) * 48L + hour(`time`) * 2 + minute(`time`) DIV 30 AS slot"
)

_SPAN_COLUMNS = [
    StructField("userid", StringType()),
    StructField("first_time", TimestampNTZType()),
    StructField("last_time", TimestampNTZType()),
    StructField("requests", LongType()),
]
_REVENUE_COLUMN = StructField("revenue", DoubleType())
_VISITS_SCHEMA = StructType(
    [*_SPAN_COLUMNS, StructField("page_views", LongType()), _REVENUE_COLUMN]
)
_ACTIVITY_SCHEMA = StructType(
    [
        *_SPAN_COLUMNS,
        _REVENUE_COLUMN,
        StructField("slot", LongType()),
        StructField("page", StringType()),
    ]
)


def aggregate_activity(requests: DataFrame) -> DataFrame:
    return requests.groupBy(
        "userid", expr(_TIME_SLOT_EXPR), null_if_empty("pvk").alias("page")
    ).agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        count("*").alias("requests"),
        total_revenue(),
    )


def sessionize_activity(activity: DataFrame) -> DataFrame:
    """Group ``activity`` into visits. The input may have multiple rows per user, slot and page."""
    user_window = Window.partitionBy("userid").orderBy("slot")
    slot_visits = (
        activity.groupBy("userid", "slot")
        .agg(F.min("first_time").alias("first"), F.max("last_time").alias("last"))
        .withColumn("pause", col("first") - lag("last").over(user_window))
        .withColumn(
            "visit",
            expr(f"max(if(pause <= {_INACTIVITY_GAP}, NULL, slot))").over(user_window),
        )
        .select("userid", "slot", "visit")
    )
    return (
        activity.join(slot_visits, ["userid", "slot"])
        .groupBy("userid", "visit")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("requests").alias("requests"),
            count_distinct("page").alias("page_views"),
            total_revenue(),
        )
        .drop("visit")
    )


def visits_table(
    spark: SparkSession, path: str, max_patches: int = MAX_PATCHES
) -> MergeOnReadTable:
    """Return the merge-on-read table of visits.

    An extended visit is deleted and reinserted, so no row moves between day partitions.
    """
    base_table = DayPartitionedTable(spark, path, _VISITS_SCHEMA, col("last_time"))
    return MergeOnReadTable(base_table, ["userid", "last_time"], max_patches)


def start_visits(
    raw: DataFrame, visits: MergeOnReadTable, every: str | None = None
) -> StreamingQuery:
    """Update ``visits`` incrementally. A late row may extend an existing visit or merge two visits."""
    activity_table = BatchPartitionedTable(
        visits.spark, f"{visits.path}/activity", _ACTIVITY_SCHEMA, col("first_time")
    )

    def sessionize_batch(batch_df: DataFrame, batch_id: int) -> None:
        activity_table.append(aggregate_activity(batch_df), batch_id)
        if not visits.base.exists():
            visits.base.update(
                lambda _: sessionize_activity(activity_table.read()), batch_id=batch_id
            )
            return
        gap_bounds = batch_df.selectExpr(
            f"explode(array(`time` - {_INACTIVITY_GAP}, `time` + {_INACTIVITY_GAP})) AS moment"
        )
        if affected_days := get_distinct_days(gap_bounds, col("moment")):
            # Materialize the users, because Spark only splits skewed join partitions between plain tables.
            with temporary_folder(visits.spark, "visitors") as temp_dir:
                users = store(batch_df.select("userid").distinct(), f"{temp_dir}/users")
                _recompute_visits(
                    visits, activity_table, users, affected_days, batch_id, temp_dir
                )

    requests = select_typed(raw, *INPUT_COLUMNS).filter(
        is_present("userid") & col("time").isNotNull()
    )
    return start_foreach_batch(requests, sessionize_batch, visits.path, "visits", every)


def _recompute_visits(
    visits: MergeOnReadTable,
    activity_table: BatchPartitionedTable,
    users: DataFrame,
    affected_days: list[date],
    batch_id: int,
    temp_dir: str,
) -> None:
    """Recompute the visits of ``users`` that overlap ``affected_days``.

    Activity from other days is read only where those visits extend into them. Other users' visits
    are not rewritten.
    """
    visit_days = sequence(
        partition_day(col("first_time")), partition_day(col("last_time"))
    )
    is_affected = exists(visit_days, lambda day: day.isin(affected_days))
    stale_visits = (
        visits.read(since=min(affected_days))
        .filter(is_affected)
        .join(users, "userid", "left_semi")
    )
    stale_visits = store(stale_visits, f"{temp_dir}/outdated")
    other_day_spans = (
        stale_visits.select(
            "userid", explode(visit_days).alias("day"), "first_time", "last_time"
        )
        .filter(~col("day").isin(affected_days))
        .toDF("visitor", "day", "began", "ended")
    )
    other_days = get_distinct_days(other_day_spans, col("day"))
    join_condition = (partition_day(col("first_time")) == col("day")) & expr(
        "userid = visitor AND first_time BETWEEN began AND ended"
    )
    other_day_activity = activity_table.read(other_days).join(
        other_day_spans, join_condition, "left_semi"
    )
    affected_activity = (
        activity_table.read(affected_days)
        .join(users, "userid", "left_semi")
        .unionByName(other_day_activity)
    )
    visits.patch(stale_visits, sessionize_activity(affected_activity), batch_id)


def stream_user_visits_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the raw log stream and return each user's visits."""
    visits = visits_table(spark, create_scratch_folder(spark, "visits"))
    start_visits(
        stream_table(spark, data_dir, "ad_log", INPUT_COLUMNS), visits
    ).awaitTermination()
    return visits.read()
