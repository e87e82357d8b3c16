"""Inventory reports: targeting values and combinations that are frequent enough to sell."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    explode,
    explode_outer,
    size,
    sort_array,
)

from hourlake.functions.text import map_items
from hourlake.operators.itemsets import find_frequent_itemsets
from hourlake.operators.partitioning import ensure_min_parallelism
from hourlake.operators.transform import select_typed
from hourlake.scratch import store, temporary_folder
from hourlake.sources.tables import read_table


def frequent_targeting_values(
    log: DataFrame, share: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find the targeting key-value pairs that appear in at least ``share`` of all rows.

    Map-side partial aggregation makes exact counts about as cheap as a sketch, so
    ``estimated_rows`` is exact.
    """
    return (
        select_typed(log, "ctmap")
        .select(explode_outer("ctmap").alias("targeting_key", "list"))
        .select(
            "targeting_key", explode(array_distinct("list")).alias("targeting_value")
        )
        .filter("targeting_value IS NOT NULL")
        .groupBy("targeting_key", "targeting_value")
        .agg(count("*").alias("estimated_rows"))
        .filter(col("estimated_rows") >= math.ceil(share * log.count()))
    )


def frequent_targeting_sets(
    log: DataFrame, share: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Find 'key=value' itemsets of any size in at least ``share`` of rows with a targeting map."""
    transactions = select_typed(log, "ctmap").selectExpr(
        f"{map_items('ctmap')} AS items"
    )
    with temporary_folder(log.sparkSession, "targeting-items") as folder:
        itemsets = find_frequent_itemsets(store(transactions, f"{folder}/items"), share)
    return itemsets.select(
        array_join(sort_array("items"), " & ").alias("item_set"),
        size("items").alias("set_size"),
        col("count").alias("log_rows"),
        "support",
    )


def approx_frequent_targeting_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report targeting values that appear in at least 1% of requests."""
    return frequent_targeting_values(
        ensure_min_parallelism(read_table(spark, data_dir, "ad_log"))
    )


def frequent_targeting_sets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report combinations of targeting values with at least 5% support."""
    return frequent_targeting_sets(
        ensure_min_parallelism(read_table(spark, data_dir, "ad_log"))
    )
