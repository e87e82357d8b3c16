"""Audit duplicate ad events and their impact on totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from hourlake.fields import FIELD_NAMES, HOUR_KEYS
from hourlake.functions.measures import finite_or_null, safe_divide, total
from hourlake.functions.text import row_digest
from hourlake.operators.events import EVENT_KEYS, is_event, get_latest_versions
from hourlake.operators.partitioning import ensure_min_parallelism
from hourlake.operators.transform import select_typed
from hourlake.scratch import materialize
from hourlake.sources.tables import read_table


def repeated_event_audit(raw_df: DataFrame) -> DataFrame:
    """Return events that were loaded more than once. Multiple versions indicate a revision."""
    events_df = raw_df.filter(is_event()).withColumn("digest", row_digest(FIELD_NAMES))
    return (
        select_typed(events_df, *EVENT_KEYS, "digest", "loaded_at", "revenue")
        .groupBy(EVENT_KEYS)
        .agg(
            count("*").alias("copies"),
            count_distinct("digest").alias("versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.min(finite_or_null("revenue")).alias("min_revenue"),
            F.max(finite_or_null("revenue")).alias("max_revenue"),
        )
        .filter("copies > 1")
    )


def compute_duplicate_inflation(raw_df: DataFrame) -> DataFrame:
    """Compare daily totals before and after deduplicating to each event's latest version.

    The lake and the reports keep duplicates, so this measures how far their totals are from the
    billable ones. Rows that don't identify an event are included in both totals.
    """
    columns = [
        *EVENT_KEYS,
        *HOUR_KEYS,
        "loaded_at",
        "impressions",
        "viewable",
        "click",
        "revenue",
    ]

    def compute_daily_totals(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("data_date").agg(
            count("*").alias(f"{prefix}_rows"),
            total("impressions").alias(f"{prefix}_impressions"),
            total(finite_or_null("revenue")).alias(f"{prefix}_revenue"),
        )

    typed_df = select_typed(
        raw_df.withColumn("is_event", is_event()), *columns, "is_event"
    )
    typed_df = materialize(typed_df, "measures")
    events_df = typed_df.filter("is_event")
    non_events_df = typed_df.filter("NOT is_event")
    return (
        compute_daily_totals(typed_df, "loaded")
        .join(
            compute_daily_totals(
                get_latest_versions(events_df).unionByName(non_events_df), "settled"
            ),
            "data_date",
            "left",
        )
        .fillna(0)
        .withColumn(
            "revenue_inflation", safe_divide("loaded_revenue", "settled_revenue") - 1
        )
    )


def repeated_event_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ad events that were loaded more than once, as exact duplicates or as revisions."""
    return repeated_event_audit(
        ensure_min_parallelism(read_table(spark, data_dir, "ad_log"))
    )


def repeat_inflation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate and revised rows inflate daily impressions and revenue."""
    return compute_duplicate_inflation(read_table(spark, data_dir, "ad_log"))
