"""Deduplicate by key, keeping the latest row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct


def get_latest_rows(
    df: DataFrame, key: Sequence[str], rank: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest ``rank`` for each ``key``. Nulls rank lowest.

    Partial aggregation means each task shuffles one row per key, regardless of duplicates.
    """
    value_columns = [name for name in df.columns if name not in key]
    latest_df = df.groupBy(*key).agg(
        max_by(struct(*value_columns), struct(*rank)).alias("winner")
    )
    return latest_df.selectExpr(
        *(name if name in key else f"winner.{name}" for name in df.columns)
    )
