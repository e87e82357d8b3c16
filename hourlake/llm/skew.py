"""Window aggregates and joins for skewed data, where one key may account for most of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    pmod,
    spark_partition_id,
    struct,
    zeroifnull,
)

from hourlake.scratch import materialize


def with_preceding_sum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order: Sequence[str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: the sum of ``value_col`` over the group's preceding rows, or 0."""

    def add(carry: Column, local: Column) -> Column:
        return zeroifnull(carry) + zeroifnull(local)

    return _with_preceding_aggregate(
        df, output_col, value_col, order, group, F.sum, add
    )


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order: Sequence[str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: the maximum of ``value_col`` over the group's preceding rows, or null."""
    return _with_preceding_aggregate(
        df, output_col, value_col, order, group, F.max, greatest
    )


def _with_preceding_aggregate(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order: Sequence[str],
    group: Sequence[str],
    aggregate: Callable[[str], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate over preceding rows without shuffling a whole group to one task.

    Rows are evenly range-partitioned, so a large group spans many partitions. Only the first group
    in a partition can have started in an earlier one, so the broadcast carry-over has at most one
    row per partition. The partitioned data is materialized because the sampled range boundaries
    must not change between its two uses. ``df`` is read twice and should also be materialized.
    """
    partitioned = df.repartitionByRange(*group, *order).withColumn(
        "block", spark_partition_id()
    )
    materialized = materialize(partitioned, "blocks").withColumn(
        "piece", struct("block", *group)
    )
    carry_window = Window.partitionBy(*(f"piece.{column}" for column in group))
    carry_window = carry_window.orderBy("piece.block")
    local_window = Window.partitionBy("piece").orderBy(*order)

    def aggregate_preceding(window) -> Column:
        return aggregate(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    carry_df = (
        materialized.groupBy("piece")
        .agg(aggregate(value_col).alias(value_col))
        .select("piece", aggregate_preceding(carry_window).alias("carried"))
        .filter("carried IS NOT NULL")
    )
    return materialized.join(broadcast(carry_df), "piece", "left").select(
        *df.columns,
        merge(col("carried"), aggregate_preceding(local_window)).alias(output_col),
    )


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join a possibly skewed ``df`` to ``lookup_df``, which must be unique on ``join_key``.

    Rows are salted by hashing ``spread_by``. Each lookup row is replicated only for the salts that
    occur with its key.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn(
        "slot", struct(join_key, pmod(F.hash(spread_by), num_salts).alias("salt"))
    )
    salted_keys = (
        salted.select("slot").distinct().withColumn(join_key, col("slot")[join_key])
    )
    return salted.join(
        salted_keys.join(lookup_df, join_key).drop(join_key), "slot", "left"
    ).drop("slot")
