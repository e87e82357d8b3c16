"""Forecast request volume per slot and hour to detect incomplete hours."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    median,
    sqrt,
)

from hourlake.fields import HOUR_KEYS
from hourlake.functions.measures import safe_divide
from hourlake.functions.text import is_present
from hourlake.scratch import materialize
from hourlake.sources.tables import read_table

# Queries forecast this day from the days before it.
QUERY_FORECAST_DAY = date(2024, 4, 9)

# Prior weight, in rows, of a slot's overall traffic share when estimating its hourly share.
_PRIOR_ROWS = 5_000
# A shortfall of more than this many Poisson standard deviations is statistically significant.
_Z_SCORE_THRESHOLD = 4


def forecast_volume(log_df: DataFrame, day: date) -> DataFrame:
    """Return actual and expected hourly row counts on ``day`` for each slot name seen before it.

    The forecast is the typical traffic for that hour of the day times the slot's share of it.
    Typical traffic is the median over earlier days, with empty hours counted as 0, so it is robust
    to a single outage or spike. The hourly share is smoothed towards the slot's overall traffic
    share when the hour has few rows.
    """
    counts_df = materialize(
        log_df.filter(is_present("adunitname") & (col("data_date") <= day))
        .groupBy(col("adunitname").alias("adunitname"), *HOUR_KEYS)
        .agg(count("*").alias("n")),
        "slot-hours",
    )
    is_historical = col("data_date") < day
    hour_spine_df = counts_df.select("data_date").distinct()
    hour_spine_df = hour_spine_df.selectExpr(
        "*", "explode(sequence(0, 23)) AS data_hour", "0L AS n"
    )
    hourly_stats_df = (
        counts_df.select(hour_spine_df.columns)
        .union(hour_spine_df)
        .filter(is_historical)
        .groupBy(HOUR_KEYS)
        .agg(F.sum("n").alias("n"))
        .groupBy("data_hour")
        .agg(median("n").alias("usual_rows"), F.sum("n").alias("hour_rows"))
    )

    def sum_by_hour(condition: str) -> str:
        sums = (
            f"sum(if({condition} AND data_hour = {hour}, n, 0))" for hour in range(24)
        )
        return f"array({', '.join(sums)})"

    slot_hours_df = (
        counts_df.withColumn("earlier", is_historical)
        .groupBy("adunitname")
        .agg(
            expr(f"{sum_by_hour('earlier')} AS past"),
            expr(f"{sum_by_hour('NOT earlier')} AS actual"),
        )
        .filter("array_max(past) > 0")
        .selectExpr(
            "adunitname", "actual", "posexplode(past) AS (data_hour, past_rows)"
        )
    )
    slot_window = Window.partitionBy("adunitname")
    overall_share = F.sum("past_rows").over(slot_window) / F.sum("hour_rows").over(
        slot_window
    )
    smoothed_share = (col("past_rows") + _PRIOR_ROWS * overall_share) / (
        col("hour_rows") + _PRIOR_ROWS
    )
    # The broadcast side has one row per hour of the day.
    return slot_hours_df.join(broadcast(hourly_stats_df), "data_hour", "left").select(
        "adunitname",
        "data_hour",
        expr("actual[data_hour] AS actual_rows"),
        coalesce(col("usual_rows") * smoothed_share, lit(0.0)).alias("expected_rows"),
    )


def flag_incomplete_hours(
    forecast_df: DataFrame, min_completeness: float = 0.5
) -> DataFrame:
    """Aggregate ``forecast_volume`` output by hour and flag the incomplete hours.

    An hour, or a slot within it, is incomplete if its ratio of actual to expected rows is below
    ``min_completeness`` and the shortfall is statistically significant.
    """
    actual = col("actual_rows")
    expected = col("expected_rows")
    is_incomplete = actual < least(
        min_completeness * expected, expected - _Z_SCORE_THRESHOLD * sqrt(expected)
    )
    return (
        forecast_df.groupBy("data_hour")
        .agg(
            F.sum(actual).alias("actual_rows"),
            F.sum(expected).alias("expected_rows"),
            count_if(is_incomplete).alias("short_slots"),
        )
        .withColumns(
            {"completeness": safe_divide(actual, expected), "incomplete": is_incomplete}
        )
    )


def hourly_volume_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual request counts per slot and hour for 2024-04-09."""
    return forecast_volume(read_table(spark, data_dir, "ad_log"), QUERY_FORECAST_DAY)


def incomplete_hours_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours of 2024-04-09 with far fewer rows than forecast from the earlier days."""
    return flag_incomplete_hours(hourly_volume_forecast_query(spark, data_dir))
