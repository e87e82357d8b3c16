"""Level-wise frequent itemset mining with Apriori (Agrawal and Srikant, "Fast algorithms for mining
association rules", 1994).

Spark's FPGrowth builds each frequent item's tree in a single task and cannot combine duplicate
baskets. This implementation processes baskets within their partitions and shuffles only counts.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    col,
    element_at,
    explode,
    expr,
    lit,
    ltrim,
    split,
    transform,
)

from hourlake.functions.measures import safe_divide
from hourlake.scratch import materialize, store, temporary_folder


def find_frequent_itemsets(baskets: DataFrame, min_support: Fraction) -> DataFrame:
    """Return the itemsets that meet ``min_support``, with their count and support.

    Each row of ``baskets`` has an array of distinct ``items``; rows where it is null are ignored.
    The input is scanned three times, so it should be materialized first.
    """
    if not 0 < min_support <= 1:
        raise ValueError("the share must lie above 0 and not above 1")
    baskets = baskets.filter("items IS NOT NULL")
    basket_count = baskets.count()
    is_frequent = col("count") >= math.ceil(min_support * basket_count)

    # The collect is bounded: at most (average basket size / min_support) items can be frequent.
    item_counts = baskets.select(explode("items").alias("item")).groupBy("item").count()
    frequent_items = item_counts.filter(is_frequent).select("count", "item").collect()
    item_names = lit([row.item for row in sorted(frequent_items)]).cast("array<string>")
    # Drop infrequent items, combine duplicate baskets, and encode items as ascending integer ids.
    item_ids = transform(
        "items", lambda item: array_position(item_names, item).cast("int")
    )
    weighted_baskets = baskets.groupBy(
        array_intersect(item_names, "items").alias("items")
    ).count()

    with temporary_folder(baskets.sparkSession, "baskets") as temp_dir:
        encoded_baskets = store(
            weighted_baskets.withColumn("items", item_ids), f"{temp_dir}/numbered"
        )
        itemsets = reduce(
            DataFrame.union,
            _iter_itemsets_by_size(encoded_baskets, is_frequent, temp_dir),
        )
    path_item_ids = split(ltrim("path"), " ").cast("array<int>")
    return itemsets.select(
        transform(path_item_ids, lambda item_id: element_at(item_names, item_id)).alias(
            "items"
        ),
        "count",
        safe_divide("count", lit(basket_count)).alias("support"),
    )


def _iter_itemsets_by_size(
    baskets: DataFrame, is_frequent: Column, temp_dir: str
) -> Iterator[DataFrame]:
    """Yield frequent itemsets by increasing size, each encoded as a ``path`` such as ' 3 17'.

    Within a basket, only frequent subsets are extended with another item. Each level's subsets are
    materialized in ``temp_dir`` so the next level does not recompute them.
    """
    subsets = baskets.withColumn("parent", lit(""))
    for size in count(1):
        candidates = subsets.selectExpr("*", "posexplode(items) AS (place, item)")
        counts = candidates.groupBy("parent", "item").agg(F.sum("count").alias("count"))
        itemsets = counts.filter(is_frequent).withColumn(
            "path", expr("parent || ' ' || item")
        )
        itemsets = materialize(itemsets, "item-sets")
        yield itemsets
        if itemsets.isEmpty():
            return
        extendable = candidates.filter("place + 1 < size(items)").join(
            itemsets.drop("count"), ["parent", "item"]
        )
        suffix_expr = "slice(items, place + 2, size(items)) AS items"
        subsets = store(
            extendable.selectExpr(suffix_expr, "count", "path AS parent"),
            f"{temp_dir}/size-{size}",
        )
