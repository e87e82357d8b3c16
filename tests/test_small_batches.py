"""Tests that small-batch exports avoid redundant work and read the current raw log in each batch."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from hourlake.fields import stage_schema
from hourlake.operators.hours import Hour, group_small_batches
from hourlake.operators.job_log import start_running
from hourlake.sources import raw_log
from hourlake.sources.hour_folders import MAX_FILE_BYTES, HourFolders
from hourlake.sources.job_log import JobLog
from hourlake.sources.stage import RunPartitionedTable
from hourlake.sources.tables import AD_LOG_SCHEMA, JOB_LOG_SCHEMA
from tests.compare import assert_same_rows, get_physical_plan
from tests.faults import failing
from tests.rows import (
    AD_STAGE_SCHEMA,
    DAY,
    NOW,
    ONE,
    THREE,
    TWO,
    add_parquet_file,
    list_data_files,
    frame,
    load,
    request,
    requests,
    make_running_load,
    staged,
    to_arrow,
)
from tests.test_export import ExportHarness

SCHEMA_WITHOUT_REVENUE = StructType(
    [column for column in AD_LOG_SCHEMA if column.name != "revenue"]
)
NEXT_DAY_HOUR = Hour(DAY + timedelta(1), 0)


@pytest.fixture
def site(spark, tmp_path):
    """Return a harness with three due hours in two files, including duplicates and rows without keys."""
    harness = ExportHarness(spark, tmp_path / "a site")
    harness.receive(requests(ONE, 1) * 2, load(1, ONE))
    harness.receive(
        [request(hour) for hour in (ONE, TWO, TWO, THREE)], load(2, TWO), load(3, THREE)
    )
    return harness


def export_hourly(harness, monkeypatch, after_first_hour):
    original_finish = JobLog.finish
    pending_callbacks = [after_first_hour]

    def finish_with_callback(*args, **kwargs):
        original_finish(*args, **kwargs)
        if pending_callbacks:
            pending_callbacks.pop()()

    monkeypatch.setattr(JobLog, "finish", finish_with_callback)
    return harness.run("a", batch_hours=1).run()


def test_raw_files_are_counted_once_for_all_batches(site, monkeypatch):
    partition_counts = []
    original_count_feeds = raw_log._count_feeds

    def count_feeds_spy(keys, hours):
        partition_counts.append(keys.rdd.getNumPartitions())
        return original_count_feeds(keys, hours)

    monkeypatch.setattr(raw_log, "_count_feeds", count_feeds_spy)
    report = site.run("a", batch_hours=1).run()
    assert report.published == site.published() == {ONE: 3, TWO: 2, THREE: 1}
    assert partition_counts[0] > 0 and partition_counts[1:] == [0, 0]


def test_files_added_between_batches_are_validated_and_exported(site, monkeypatch):
    def add_raw_files():
        add_parquet_file(site.locations.raw, requests(TWO, 4))
        add_parquet_file(site.locations.raw, requests(THREE, 1), SCHEMA_WITHOUT_REVENUE)

    report = export_hourly(site, monkeypatch, add_raw_files)
    assert report.published == site.published() == {ONE: 3, TWO: 6}
    assert report.failed == {THREE: "missing fields: revenue"}


def test_files_rewritten_or_renamed_between_batches_are_recounted(site, monkeypatch):
    def modify_raw_files():
        first_file, second_file = list_data_files(site.locations.raw)
        pq.write_table(to_arrow(requests(THREE, 1), SCHEMA_WITHOUT_REVENUE), first_file)
        second_file.rename(second_file.with_name("renamed.parquet"))

    report = export_hourly(site, monkeypatch, modify_raw_files)
    assert report.published == site.published() == {ONE: 3, TWO: 2}
    assert report.failed == {THREE: "missing fields: revenue"}


def test_corrupt_file_in_later_batch_does_not_fail_earlier_batches(site):
    site.receive(requests(NEXT_DAY_HOUR, 2), load(4, NEXT_DAY_HOUR))
    file = list_data_files(site.locations.raw)[-1]
    # Corrupt the data but leave the footer intact, so scans of other hours can skip the file.
    content = file.read_bytes()
    file.write_bytes(content[:4] + b"\xff" * 400 + content[404:])
    report = site.run("a", batch_hours=1).run()
    assert (report.published, list(report.failed)) == (
        {ONE: 3, TWO: 2, THREE: 1},
        [NEXT_DAY_HOUR],
    )


def test_batches_are_grouped_within_limits_without_splitting():
    first, second, third = batches = [
        {ONE: 5, TWO: 5},
        {THREE: 10},
        {NEXT_DAY_HOUR: 99},
    ]
    assert list(group_small_batches(batches, max_rows=20)) == [[first, second], [third]]
    assert list(group_small_batches(batches, max_hours=2)) == [[first], [second, third]]
    assert list(group_small_batches([])) == []


@pytest.mark.parametrize("kind", [HourFolders, RunPartitionedTable])
def test_written_rows_are_counted_without_reading_them_back(spark, tmp_path, kind):
    table = kind(spark, tmp_path, stage_schema())
    table.replace(frame(spark, [staged(TWO)], AD_STAGE_SCHEMA))
    staged_df = frame(
        spark, [staged(ONE, run_id) for run_id in "aaabb"], AD_STAGE_SCHEMA
    )
    with failing(HourFolders, "read"):
        written_counts = table.replace_capped(
            lambda hours: staged_df, [ONE, TWO, THREE], MAX_FILE_BYTES, 2
        )
    assert written_counts == {ONE: 5}


def test_start_running_resolves_conflicts_with_one_log_aggregation(spark, tmp_path):
    def make_started_load(log_id, hour, run_id):
        return load(log_id, hour, status="Started", run=run_id, started=NOW)

    cases = [
        *[(make_started_load(1, ONE, "a"), "Running")] * 2,
        (make_started_load(2, ONE, "b"), None),
        (make_started_load(3, ONE, None), "Started"),
        (make_started_load(4, TWO, "a"), None),
        (make_running_load(5, TWO, run=None), "Running"),
        (make_started_load(6, THREE, ""), "Running"),
        (make_started_load(7, Hour(None, None), "a"), "Started"),
    ]
    log_df = spark.read.parquet(
        add_parquet_file(tmp_path, [row for row, _ in cases], JOB_LOG_SCHEMA)
    )
    resolved_df = start_running(log_df, NOW)
    expected = [(row["log_id"], status) for row, status in cases]
    assert_same_rows(resolved_df.select("log_id", "status").collect(), expected)
    assert get_physical_plan(resolved_df).count(") Scan parquet") == 2


def test_owned_hours_prunes_unrelated_day_partitions(spark, tmp_path):
    old_hour = Hour(date(1999, 1, 1), 0)
    loads = [
        make_running_load(n, hour, "a")
        for n, hour in enumerate((old_hour, ONE, NEXT_DAY_HOUR))
    ]
    job_log = JobLog(spark, tmp_path).add_loads(frame(spark, loads, JOB_LOG_SCHEMA))
    (next_day_file,) = Path(tmp_path).glob(f"data/*/day={NEXT_DAY_HOUR.day}/*.parquet")
    # Corrupt the file so that any scan that opens it fails.
    next_day_file.write_bytes(b"not Parquet")
    assert job_log.owned_hours("a", [old_hour, ONE, TWO]) == [old_hour, ONE]
    assert job_log.owned_hours("a", [Hour(DAY - timedelta(1), 0)]) == []
