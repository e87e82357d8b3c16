"""Tests that salted joins match plain joins and spread hot keys across partitions."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from hourlake.operators.components import connected_components
from hourlake.operators.hot_keys import find_hot_keys, join_with_salted_hot_keys

_LARGE_JOB_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(autouse=True)
def shuffled_joins(spark):
    for setting, value in _LARGE_JOB_SETTINGS.items():
        spark.conf.set(setting, value)
    yield
    for setting in _LARGE_JOB_SETTINGS:
        spark.conf.unset(setting)


def test_salted_join_spreads_hot_key_and_matches_plain_join(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 50, 7)) AS team", "id"
    )
    lookup_df = spark.range(20).selectExpr("id AS team", "string(id) AS name")
    hot_keys = find_hot_keys(skewed_df.groupBy("team").count(), "team", "count")
    assert len(hot_keys) == 1
    expected = skewed_df.join(lookup_df, "team", "left").sort("id").collect()
    for salted_keys in (hot_keys, []):
        assert (
            join_with_salted_hot_keys(skewed_df, lookup_df, "team", salted_keys, "id")
            .sort("id")
            .collect()
            == expected
        )
    by_partition = join_with_salted_hot_keys(
        skewed_df, lookup_df, "team", hot_keys, "id"
    ).groupBy(spark_partition_id(), "name")
    assert max(row["count"] for row in by_partition.count().collect()) < 7_500


def test_find_hot_keys_returns_only_most_frequent_keys(spark):
    counts_df = spark.range(100).selectExpr("id", "100000 + id AS rows")
    top_key_hashes = counts_df.filter("id >= 92").select(xxhash64("id")).collect()
    assert sorted(find_hot_keys(counts_df, "id", "rows")) == sorted(
        key_hash for (key_hash,) in top_key_hashes
    )


def test_two_large_hubs_form_two_connected_components(spark):
    edges_df = spark.range(2, 30_000).selectExpr("id AS a", "id % 2 AS b")
    components = (
        connected_components(edges_df)
        .groupBy("component", col("node") % 2)
        .count()
        .collect()
    )
    assert sorted(row[1:] for row in components) == [(0, 15_000), (1, 15_000)]
    assert components[0].component != components[1].component
