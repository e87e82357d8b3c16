"""Exact per-group percentiles, computed without sorting a whole group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

_BLOCK_BITS = 12


def compute_exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute the named percentiles of an integer column, one column each, grouped by non-null ``keys``.

    ``histogram`` has one row per group and value, with its count ``n``, and is scanned twice. Uses
    the nearest-rank method: percentile p of n sorted non-null values is at position ceil(p * n / 100).
    Counts are summed in blocks of 4,096 consecutive values. The running total over a group's blocks
    gives each block's starting offset, so the blocks can be searched independently.
    """
    counts = histogram.select(
        *keys, value_column, "n", shiftright(value_column, _BLOCK_BITS).alias("block")
    )
    counts = counts.filter(col(value_column).isNotNull())
    group_window = Window.partitionBy(*keys)
    block_offsets = (
        counts.groupBy(*keys, "block")
        .agg(F.sum("n").alias("n"))
        .select(
            *keys,
            "block",
            (F.sum("n").over(group_window.orderBy("block")) - col("n")).alias("before"),
            F.sum("n").over(group_window).alias("total"),
        )
    )
    position = col("before") + F.sum("n").over(
        Window.partitionBy(*keys, "block").orderBy(value_column)
    )
    percentile_exprs = [
        expr(
            f"min({value_column}) FILTER (WHERE 100 * position >= {percentile:d} * total) AS {name}"
        )
        for name, percentile in percentiles.items()
    ]
    ranked_df = counts.join(block_offsets, [*keys, "block"]).withColumn(
        "position", position
    )
    return ranked_df.groupBy(*keys).agg(*percentile_exprs)
