"""Test that running aggregates and salted joins match native Spark and distribute hot keys."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, zeroifnull

from hourlake.llm.skew import salted_left_join, with_preceding_max, with_preceding_sum
from tests.compare import assert_same_rows


@pytest.fixture
def rows(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 3 < 2 THEN NULL ELSE string(id % 7) END AS team",
        "if(id % 500 < 490, NULL, hash(id) % 100) AS amount",
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("group", [[], ["team"]])
def test_running_aggregates_match_window_functions(rows, group):
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.select(
        "*",
        zeroifnull(F.sum("amount").over(preceding_window)),
        F.max("amount").over(preceding_window),
    )
    summed_df = with_preceding_sum(rows, "total", "amount", ["id"], group)
    result_df = with_preceding_max(summed_df, "peak", "amount", ["id"], group)
    assert_same_rows(result_df.collect(), expected_df.collect())
    hot_key_rows = (
        result_df.withColumn("task", spark_partition_id())
        .filter("team IS NULL")
        .collect()
    )
    assert len({row.task for row in hot_key_rows}) > 2


def test_salted_join_distributes_hot_key_across_partitions(spark, rows):
    skewed_df = rows.selectExpr("id", "coalesce(int(team), -1) AS team")
    lookup_df = (
        spark.range(-1, 3)
        .selectExpr("int(id) AS team", "string(id) AS name")
        .hint("merge")
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined_df = salted_left_join(skewed_df, lookup_df, "team", "id")
        actual = joined_df.select("*", spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    expected_df = skewed_df.join(lookup_df, "team", "left").select("id", "team", "name")
    assert_same_rows([row[:3] for row in actual], expected_df.collect())
    assert max(Counter(row[3] for row in actual if row.team == -1).values()) < 1000
