"""Tests for parsing, filtering and batching hours, and for partitioning rows by hour."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, lit, spark_partition_id

from hourlake.fields import HOUR_KEYS, SLICE_KEYS
from hourlake.operators import partitioning
from hourlake.operators.hours import (
    ALL_HOURS,
    HOUR_NUMBER,
    Hour,
    HourRange,
    iter_hour_batches,
    in_hours,
    filter_by_keys,
    batch_hours_by_size,
    join_hourly_values,
)
from hourlake.operators.partitioning import cluster_by_hour, repartition_by_hour_size
from tests.awkward import HOURS
from tests.compare import assert_same_rows, get_physical_plan, count_rows_per_hour
from tests.rows import AD_STAGE_SCHEMA, DAY, ONE, TWO, frame, request, staged


@pytest.fixture
def log(spark):
    return frame(spark, [request(hour) for hour in HOURS * 2])


def make_numbered_rows(spark, num_rows, num_partitions, hour_expr):
    """Build minimal log rows, deriving the hour from ``id`` with the SQL expression ``hour_expr``."""
    return spark.range(0, num_rows, 1, num_partitions).selectExpr(
        f"DATE'{DAY}' data_date",
        f"int({hour_expr}) data_hour",
        "'k' keypart",
        "id timeusec2",
    )


def collect_partition_hours(df):
    return [
        tuple(row) for row in df.select(spark_partition_id(), "data_hour").collect()
    ]


def test_parses_hour_ranges():
    assert HourRange.parse("2024-04-08T01..2024-04-08T02") == HourRange(ONE, TWO)
    assert HourRange.parse("2024-04-08T01") == HourRange(ONE, ONE)
    assert HourRange.parse("..2024-04-08T02") == HourRange(last=TWO)
    assert HourRange.parse("..") == ALL_HOURS


@pytest.mark.parametrize(
    "text", ["", "2024-04-08", "2024-04-08T24", "2024-04-08T02..2024-04-08T01"]
)
def test_rejects_malformed_hour_ranges(text):
    with pytest.raises(ValueError):
        HourRange.parse(text)


@pytest.mark.parametrize(
    "text", ["2024-04-07T23..2024-04-08T10", "2024-04-08T21..", ".."]
)
def test_range_filter_matches_range_membership(log, text):
    hour_range = HourRange.parse(text)
    assert set(count_rows_per_hour(log.filter(hour_range.condition()))) == {
        h for h in HOURS if h in hour_range
    }


def test_in_hours_selects_only_given_hours(log):
    assert count_rows_per_hour(log.filter(in_hours(HOURS[::2]))) == dict.fromkeys(
        HOURS[::2], 2
    )
    assert log.filter(in_hours([])).isEmpty()


def test_in_hours_supports_multi_year_lists(log):
    days = range(date(2020, 1, 1).toordinal(), date(2025, 1, 1).toordinal())
    midnights = [Hour(date.fromordinal(day), 0) for day in days]
    assert set(count_rows_per_hour(log.filter(in_hours(midnights)))) == set(
        HOURS
    ) & set(midnights)


def test_hour_number_matches_between_python_and_sql(log):
    for row in log.select(*HOUR_KEYS, expr(HOUR_NUMBER).alias("number")).collect():
        assert Hour.of(row).number == row.number


@pytest.mark.parametrize("size", [5, len(HOURS), 100])
def test_batches_contain_each_hour_once_in_order(log, size):
    batches = list(iter_hour_batches(log, size))
    assert sum(batches, []) == sorted(HOURS)
    assert max(map(len, batches)) <= size


@pytest.mark.parametrize("max_listed", [1, 100])
def test_filter_by_keys_result_is_independent_of_max_listed(spark, max_listed):
    slices = [staged(ONE, "a"), staged(TWO, "b"), staged(ONE, "b")]
    staged_df = frame(spark, slices * 2, AD_STAGE_SCHEMA)
    keys_df = frame(spark, slices[:2], AD_STAGE_SCHEMA)
    matched_df = filter_by_keys(staged_df, keys_df.select(SLICE_KEYS), max_listed)
    assert_same_rows(matched_df.collect(), keys_df.collect() * 2)


@pytest.mark.parametrize("max_listed", [1, 100])
def test_join_hourly_values_result_is_independent_of_max_listed(spark, log, max_listed):
    hourly_df = frame(
        spark, [staged(hour, "a") for hour in HOURS[:2]], AD_STAGE_SCHEMA
    ).select(SLICE_KEYS)
    joined_df = join_hourly_values(log, hourly_df, max_listed)
    assert joined_df.count() == log.count()
    assert count_rows_per_hour(joined_df.filter("job_run_id = 'a'")) == dict.fromkeys(
        HOURS[:2], 2
    )


@pytest.mark.parametrize(
    "count, hour", [(24, "id"), (24_000, "id DIV 1000"), (24_000, "id % 24")]
)
def test_clustering_shuffles_once_regardless_of_row_count_and_order(spark, count, hour):
    plan = get_physical_plan(cluster_by_hour(make_numbered_rows(spark, count, 8, hour)))
    assert (plan.count("- Exchange"), plan.count("- BroadcastHashJoin")) == (1, 1)


def test_clustering_preserves_rows_when_hour_sizes_are_wrong(spark):
    df = make_numbered_rows(spark, 240, 4, "id % 24")
    assert_same_rows(cluster_by_hour(df, {ONE: 0, TWO: 10**5}).collect(), df.collect())


def test_batches_are_bounded_by_rows_hours_and_date():
    sizes = {
        Hour(DAY, n): row_count for n, row_count in enumerate([4, 5, 2, 50, 0, 0, 0, 1])
    }
    sizes[Hour(date(2024, 4, 9), 0)] = 3
    batches = [
        list(batch.values())
        for batch in batch_hours_by_size(sizes, 10, 3, by_date=True)
    ]
    assert batches == [[4, 5], [2], [50], [0, 0, 0], [1], [3]]


def test_only_skewed_hour_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "_cores", lambda df: 12)
    skewed_df = make_numbered_rows(spark, 60_000, 16, "if(id % 3 = 0, 0, 1 + id % 23)")
    partition_hours = collect_partition_hours(cluster_by_hour(skewed_df))
    partitions_per_hour = Counter(hour for _, hour in set(partition_hours))
    assert len(partition_hours) == 60_000
    assert partitions_per_hour == {0: 4} | dict.fromkeys(range(1, 24), 1)
    assert (
        max(Counter(partition_id for partition_id, _ in partition_hours).values())
        < 1.5 * 60_000 / 12
    )


def test_skewed_input_partition_is_rebalanced(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "_cores", lambda df: 8)
    skewed_df = make_numbered_rows(spark, 12_000, 1, "0").union(
        make_numbered_rows(spark, 24_000, 8, "1")
    )
    partition_hours = collect_partition_hours(cluster_by_hour(skewed_df))
    assert (
        max(Counter(partition_id for partition_id, _ in partition_hours).values())
        <= 36_000 / 8
    )


@pytest.mark.parametrize("fixed_order, splits", [(True, 1), (False, 16)])
def test_duplicate_rows_are_partitioned_evenly(spark, fixed_order, splits):
    duplicates_df = make_numbered_rows(spark, 8_000, splits, "1").withColumn(
        "timeusec2", lit(7)
    )
    partition_hours = collect_partition_hours(
        repartition_by_hour_size(duplicates_df, {ONE: 8_000}, 2_000, fixed_order)
    )
    assert Counter(
        partition_id for partition_id, _ in partition_hours
    ) == dict.fromkeys(range(4), 2_000)


def test_clustering_handles_more_than_max_listed_hours(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_LISTED_HOURS", 10)
    partition_hours = collect_partition_hours(
        cluster_by_hour(make_numbered_rows(spark, 2_400, 16, "id % 24"))
    )
    assert (len(partition_hours), len(set(partition_hours))) == (2_400, 24)


@pytest.mark.parametrize("count", [240_000, 720_000])
def test_partition_size_stays_bounded_as_row_count_grows(spark, monkeypatch, count):
    monkeypatch.setattr(partitioning, "_cores", lambda df: 2)
    clustered_df = cluster_by_hour(make_numbered_rows(spark, count, 4, "id % 24"))
    partition_stats_df = clustered_df.groupBy(spark_partition_id()).agg(
        F.count("*"), count_distinct("data_hour")
    )
    _, row_counts, hour_counts = zip(*partition_stats_df.collect())
    assert (sum(row_counts), sum(hour_counts)) == (count, 24)
    assert max(row_counts) <= 60_000


def test_partition_sized_hour_gets_one_dedicated_partition(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "_cores", lambda df: 2)
    clustered_df = cluster_by_hour(make_numbered_rows(spark, 600_000, 4, "id % 6"))
    partition_hours = (
        clustered_df.select(spark_partition_id(), "data_hour").distinct().collect()
    )
    assert sorted(partition_id for partition_id, _ in partition_hours) == list(range(6))
