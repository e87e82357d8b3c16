"""Tests for reading from a warehouse table and exposing the lake as a SQL table."""

import re
import uuid
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from hourlake.operators import partitioning
from hourlake.operators.hours import Hour
from hourlake.plans.catch_up import export_and_sync_table
from hourlake.sources.lake_table import LakeTable
from hourlake.sources.raw_log import read_raw_hours
from hourlake.sources.tables import AD_LOG_SCHEMA
from tests.compare import assert_same_rows, get_physical_plan, count_rows_per_hour
from tests.faults import failing
from tests.rows import (
    DAY,
    FOUR,
    ONE,
    THREE,
    TWO,
    add_parquet_file,
    list_data_files,
    frame,
    load,
    request,
    requests,
)
from tests.test_export import ExportHarness


@pytest.fixture
def site(spark, tmp_path):
    """Return a harness whose lake has data from an earlier run but is not yet registered as a table."""
    harness = ExportHarness(spark, tmp_path / "it's here")
    harness.receive(requests(ONE, 3) + requests(TWO, 2), load(1, ONE), load(2, TWO))
    harness.run("a").run()
    harness.receive(requests(TWO, 1) + requests(THREE, 4), load(3, TWO), load(4, THREE))
    harness.locations = replace(
        harness.locations, lake_table=f"lake_{uuid.uuid4().hex}"
    )
    return harness


def test_sync_immediately_exposes_partitions_and_promoted_columns(spark, site):
    hour_changes = (
        export_and_sync_table(site.run("b"))
        .select("hour", "change", "lake_rows")
        .collect()
    )
    assert_same_rows(
        hour_changes, [(1, "kept", 3), (2, "replaced", 3), (3, "added", 4)]
    )
    assert spark.sql(f"SHOW PARTITIONS {site.locations.lake_table}").count() == 3
    resync_df = export_and_sync_table(site.run("c", promoted_keys=["k"]))
    assert {row.change for row in resync_df.collect()} == {"kept"}
    assert "k" in spark.table(site.locations.lake_table).columns


def test_hour_is_not_marked_done_when_partition_registration_fails(site, tmp_path):
    with failing(LakeTable, "expose", when=lambda table, written: THREE in written):
        assert list(site.run("b").run().failed) == [THREE]
    assert site.statuses() == {1: "Done", 2: "Done", 3: "Done", 4: None}
    site.locations = replace(site.locations, lake=str(tmp_path / "elsewhere"))
    with pytest.raises(ValueError, match="does not lie at"):
        site.run("c").run()


def test_due_hours_are_split_across_queries_without_overlap(spark, tmp_path):
    hours = [Hour(DAY, n) for n in range(24)]
    spark.read.parquet(
        add_parquet_file(tmp_path, map(request, hours))
    ).createOrReplaceTempView("source")
    raw_df = read_raw_hours(
        spark, "table:source", dict.fromkeys(hours[:9], 100), connections=3
    ).rows
    pushed_hours = re.findall(
        r"PushedFilters: .*In\(data_hour, \[(.*?)\]", get_physical_plan(raw_df)
    )
    assert sorted(pushed_hours) == ["0,3,6", "1,4,7", "2,5,8"]
    assert count_rows_per_hour(raw_df) == dict.fromkeys(hours[:9], 1)


def test_multi_file_table_is_scanned_once_in_parallel(spark, tmp_path):
    edge_case_rows = [
        request(ONE),
        request(TWO, keypart="", time=None),
        *requests(TWO, 1) * 2,
    ]
    for rows in (edge_case_rows, edge_case_rows + requests(FOUR, 2), []):
        add_parquet_file(tmp_path, rows)
    spark.read.parquet(str(tmp_path)).createOrReplaceTempView("source")
    rows = read_raw_hours(
        spark, "table:source", dict.fromkeys([ONE, TWO, THREE], 100)
    ).rows
    (pushed_filters,) = re.findall("PushedFilters: (.*)", get_physical_plan(rows))
    assert "In(data_hour, [1,2,3])" in pushed_filters
    assert rows.rdd.getNumPartitions() > 1
    assert_same_rows(rows.collect(), frame(spark, edge_case_rows * 2).collect())


def test_non_file_table_uses_one_query_per_connection(spark):
    rows = [request(hour) for hour in (ONE, TWO, THREE, FOUR)]
    source_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2), AD_LOG_SCHEMA
    )
    source_df.createOrReplaceTempView("source")
    raw_hours = read_raw_hours(
        spark, "table:source", dict.fromkeys([ONE, TWO, THREE], 100), connections=3
    )
    assert get_physical_plan(raw_hours.rows).count(") Scan ExistingRDD") == 3
    assert count_rows_per_hour(raw_hours.rows) == {ONE: 1, TWO: 1, THREE: 1}


def test_hour_with_more_rows_than_logged_is_split_and_fetched_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioning, "_MAX_PIECE_ROWS", 100)
    harness = ExportHarness(spark, tmp_path)
    fetch_count = spark.sparkContext.accumulator(0)
    harness.receive(
        requests(ONE, 400), load(1, ONE, rows=11), load(2, ONE, rows=None), load(3, TWO)
    )

    @udf("string")
    def record_fetch(keypart):
        fetch_count.add(1)
        return keypart

    source_df = spark.read.parquet(harness.locations.raw).withColumn(
        "keypart", record_fetch("keypart")
    )
    source_df.createOrReplaceTempView("understated")
    harness.locations = replace(harness.locations, raw="table:understated")
    report = harness.run("a").run()
    assert report.published == harness.published() == {ONE: 400}
    assert (report.failed, fetch_count.value) == ({TWO: "missing slice"}, 400)
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in list_data_files(harness.locations.stage)
        )
        < 150
    )
