"""Control totals for reconciling each hour in the lake against its source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hourlake.fields import HOUR_KEYS, FieldKind, get_fields_by_kind
from hourlake.functions.measures import total, total_revenue


def compute_hourly_totals(lake_df: DataFrame) -> DataFrame:
    """Compute hourly totals of rows, impressions, revenue, map keys and list elements, plus the time range.

    Column pruning limits the scan to the totals the caller selects. Timestamps are strings, which
    forces a sort-based aggregation, so the list and map columns are reduced to their sizes first.
    """
    list_sizes_expr = " + ".join(
        f"coalesce(array_size(`{field.column}`), 0)"
        for field in get_fields_by_kind(FieldKind.LIST)
    )
    projected_df = lake_df.selectExpr(
        *(*HOUR_KEYS, "impressions", "revenue", "`Time`"),
        "array_size(map_keys(ctmap)) AS map_keys",
        f"{list_sizes_expr} AS list_elements",
    )
    return projected_df.groupBy(HOUR_KEYS).agg(
        count("*").alias("lake_rows"),
        total("impressions").alias("impressions"),
        total_revenue(),
        total("map_keys").alias("map_keys"),
        total("list_elements").alias("list_elements"),
        F.min("Time").alias("first_time"),
        F.max("Time").alias("last_time"),
    )


def with_lake_totals(
    df: DataFrame, lake_df: DataFrame, *total_columns: str
) -> DataFrame:
    """Join the named hourly totals onto each row, using 0 for hours missing from the lake."""
    return (
        df.join(compute_hourly_totals(lake_df), HOUR_KEYS, "left")
        .select(*df.columns, *total_columns)
        .fillna(0, list(total_columns))
    )
