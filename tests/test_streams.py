"""Tests that streaming output is independent of arrival order, batch boundaries and restarts."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from hourlake.operators.transform import select_typed
from hourlake.plans.job_log import create_job_log_copy
from hourlake.sources.files import FileSystem
from hourlake.sources.hour_folders import Lake
from hourlake.sources.job_log import JobLog
from hourlake.sources.tables import (
    AD_LOG_SCHEMA,
    JOB_LOG_SCHEMA,
    JOB_LOG_CHANGES_SCHEMA,
    read_stream,
    read_table,
)
from hourlake.streaming import job_log, publish, redeliveries, site_totals, visits
from tests.awkward import make_edge_case_tables
from tests.compare import (
    assert_same_rows,
    count_rows_per_hour,
    get_sql_path,
    run_duckdb_query,
)
from tests.faults import failing
from tests.rows import (
    ONE,
    THREE,
    TWO,
    add_parquet_file,
    list_data_files,
    load,
    request,
    requests,
    make_running_load,
    write_tables,
)

TABLES = make_edge_case_tables()


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to the source directory and runs the stream to completion."""

    def write_and_process(start_query, rows, schema=AD_LOG_SCHEMA):
        source_dir = add_parquet_file(tmp_path / "arrivals", rows, schema)
        start_query(read_stream(spark, source_dir, schema)).awaitTermination()

    return write_and_process


@pytest.fixture
def deliver_unsteadily(deliver, monkeypatch):
    """Return a helper that streams three batches. The second fails after its write and is replayed."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def fail_after_batch(writer, handler):
        def handle_and_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise OSError("made to fail")

        return original_foreach_batch(writer, handle_and_fail)

    def deliver_with_replay(start_query, rows, schema=AD_LOG_SCHEMA):
        deliver(start_query, rows[0::3], schema)
        with monkeypatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", fail_after_batch)
            with pytest.raises(StreamingQueryException, match="made to fail"):
                deliver(start_query, rows[1::3], schema)
        deliver(start_query, rows[2::3], schema)

    return deliver_with_replay


@pytest.fixture
def assert_as_in_one_batch(awkward_dir):
    def assert_matches_batch_query(result_df, query):
        assert_same_rows(
            result_df.collect(),
            run_duckdb_query(awkward_dir, get_sql_path(query).read_text()),
        )

    return assert_matches_batch_query


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


def test_publishing(spark, awkward_dir, lake, deliver_unsteadily):
    deliver_unsteadily(
        lambda raw_df: publish.start_publishing(raw_df, lake), TABLES["ad_log"]
    )
    expected_df = lake.typed(read_table(spark, awkward_dir, "ad_log"))
    assert_same_rows(
        lake.read().select(expected_df.columns).collect(), expected_df.collect()
    )


def test_publishing_recovers_partially_committed_batch(lake, deliver):
    def start_query(raw_df):
        return publish.start_publishing(raw_df, lake)

    deliver(start_query, requests(ONE, 1))
    with failing(FileSystem, "rename", after=True), pytest.raises(
        StreamingQueryException
    ):
        deliver(start_query, requests(ONE, 2) + requests(TWO, 3) + requests(THREE, 4))
    deliver(start_query, [])
    assert count_rows_per_hour(lake.read()) == {ONE: 3, TWO: 3, THREE: 4}


def test_running_stream_picks_up_new_files(spark, tmp_path, lake):
    source_dir = add_parquet_file(tmp_path / "arrivals", requests(ONE, 1))
    query = publish.start_publishing(
        read_stream(spark, source_dir, AD_LOG_SCHEMA), lake, every="1 second"
    )
    try:
        query.processAllAvailable()
        add_parquet_file(source_dir, requests(ONE, 2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert count_rows_per_hour(lake.read()) == {ONE: 3}


def test_late_routing(
    spark, tmp_path, lake, deliver_unsteadily, assert_as_in_one_batch
):
    late_table = publish.get_late_rows_table(spark, tmp_path / "late")
    deliver_unsteadily(
        lambda raw_df: publish.start_late_routing(raw_df, lake, late_table),
        TABLES["ad_log"],
    )
    summary_df = publish.summarize_routing(lake, late_table)
    assert_as_in_one_batch(summary_df, publish.stream_late_load_routing_query)


def test_site_totals(spark, tmp_path, deliver_unsteadily, assert_as_in_one_batch):
    totals_table = site_totals.site_totals_table(spark, tmp_path / "totals")
    deliver_unsteadily(
        lambda raw_df: site_totals.start_site_totals(raw_df, totals_table),
        TABLES["ad_log"],
    )
    assert_as_in_one_batch(
        totals_table.read(), site_totals.stream_site_hourly_totals_query
    )


def test_deduplicates_redelivered_rows(
    spark, tmp_path, deliver_unsteadily, assert_as_in_one_batch
):
    deduped_table = redeliveries.passed_rows_table(spark, tmp_path / "passed")
    duplicated_rows = TABLES["ad_log"] + TABLES["ad_log"][::-1]
    deliver_unsteadily(
        lambda raw_df: redeliveries.start_deduplication(raw_df, deduped_table),
        duplicated_rows,
    )
    columns = ("time", "keypart", "timeusec2", "siteid", "viewable", "click", "revenue")
    result_df = select_typed(deduped_table.read(), *columns)
    assert_as_in_one_batch(result_df, redeliveries.stream_drop_redeliveries_query)


def test_deduplication_prunes_unrelated_hour_partitions(spark, tmp_path, deliver):
    deduped_table = redeliveries.passed_rows_table(spark, tmp_path / "passed")

    def ingest(rows):
        deliver(
            lambda raw_df: redeliveries.start_deduplication(raw_df, deduped_table), rows
        )

    ingest(requests(ONE, 100) + requests(TWO, 2))
    for file in list_data_files(f"{deduped_table.path}/day={TWO.day}/hour={TWO.hour}"):
        file.write_text("made-up damage")
    ingest(requests(ONE, 150) * 2)
    assert (
        spark.read.parquet(
            f"{deduped_table.path}/day={ONE.day}/hour={ONE.hour}"
        ).count()
        == 150
    )


def test_large_input_splits_respect_max_rows_per_task(
    spark, tmp_path, deliver, monkeypatch
):
    monkeypatch.setattr(redeliveries, "_MAX_TASK_ROWS", 70)
    deduped_table = redeliveries.passed_rows_table(spark, tmp_path / "passed")
    rows = requests(ONE, 300)
    add_parquet_file(tmp_path / "arrivals", rows[:180] + rows[:31])
    deliver(
        lambda raw_df: redeliveries.start_deduplication(raw_df, deduped_table),
        rows[:149:-1],
    )
    written_keys = [
        row.keypart for row in deduped_table.read().select("keypart").collect()
    ]
    assert sorted(written_keys) == sorted(row["keypart"] for row in rows)
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in list_data_files(deduped_table.path)
        )
        <= 70
    )


def test_single_row_batch_writes_only_affected_users_visit(spark, tmp_path, deliver):
    table = visits.visits_table(spark, tmp_path / "visits")
    for rows in ([request(userid=f"u{n}") for n in range(100)], [request(userid="u7")]):
        files_before = set(list_data_files(table.path))
        deliver(lambda raw_df: visits.start_visits(raw_df, table), rows)
    written_df = spark.read.parquet(
        *map(str, set(list_data_files(table.path)) - files_before)
    )
    assert {row.userid for row in written_df.select("userid").collect()} == {"u7"}
    assert sorted(row.requests for row in table.read().collect()) == [1] * 99 + [2]


@pytest.mark.parametrize("max_patches", [1, 2, 48])
def test_visits(
    spark, tmp_path, deliver_unsteadily, assert_as_in_one_batch, max_patches
):
    table = visits.visits_table(spark, tmp_path / "visits", max_patches)
    deliver_unsteadily(
        lambda raw_df: visits.start_visits(raw_df, table), TABLES["ad_log"]
    )
    assert_as_in_one_batch(table.read(), visits.stream_user_visits_query)


def test_late_row_merges_multi_day_visit_with_next_visit(spark, tmp_path, deliver):
    table = visits.visits_table(spark, tmp_path / "visits")
    times = [datetime(2024, 4, 5) + n * timedelta(minutes=30) for n in range(146)]

    def ingest(event_times, user_id="u"):
        rows = [
            request(time=time, userid=user_id, pvk="page", revenue="0.5")
            for time in event_times
        ]
        deliver(lambda raw_df: visits.start_visits(raw_df, table), rows)
        return sorted(table.read().collect())

    assert len(ingest(times[:144] + times[145:])) == 2
    assert len(ingest(times[144:145], "other")) == 3
    assert ingest(times[144:145])[1:] == [("u", times[0], times[-1], 146, 1, 73.0)]


def test_batch_spanning_distant_days_rewrites_only_nearby_visits(
    spark, tmp_path, deliver
):
    table = visits.visits_table(spark, tmp_path / "visits")
    rng = random.Random(0)
    delivered_rows = []

    def ingest(*midnights):
        times = [m + timedelta(minutes=rng.randint(-200, 200)) for m in midnights * 30]
        rows = [
            request(time=t, userid=rng.choice("uv"), pvk=rng.choice("abc"))
            for t in times
        ]
        for is_first_batch in (True, False):
            batch = [
                row for row in rows if (row["time"].hour in (1, 2, 3)) == is_first_batch
            ]
            deliver(lambda raw_df: visits.start_visits(raw_df, table), batch)
        delivered_rows.extend(rows)
        return {file for file in table.read().inputFiles() if "day=2024-02" in file}

    january, february, march = (datetime(2024, month, 15) for month in (1, 2, 3))
    assert ingest(january, february, march) == ingest(january, march) != set()
    data_dir = write_tables(tmp_path / "all", ad_log=delivered_rows)
    expected = run_duckdb_query(
        data_dir, get_sql_path(visits.stream_user_visits_query).read_text()
    )
    assert_same_rows(table.read().collect(), expected)


def test_progress_board(
    spark, tmp_path, awkward_dir, deliver_unsteadily, assert_as_in_one_batch
):
    log = create_job_log_copy(spark, awkward_dir)
    progress_table = job_log.board_table(spark, tmp_path / "board")
    deliver_unsteadily(
        lambda changes_df: job_log.start_progress_updates(
            changes_df, log, progress_table
        ),
        TABLES["job_log_changes"],
        JOB_LOG_CHANGES_SCHEMA,
    )
    assert_as_in_one_batch(progress_table.read(), job_log.stream_job_log_state_query)


def test_progress_board_recovers_from_failure_after_log_merge(
    spark, tmp_path, awkward_dir, deliver, assert_as_in_one_batch
):
    log = create_job_log_copy(spark, awkward_dir)
    progress_table = job_log.board_table(spark, tmp_path / "board")

    def start_query(changes_df):
        return job_log.start_progress_updates(changes_df, log, progress_table)

    with failing(JobLog, "merge", after=True), pytest.raises(StreamingQueryException):
        deliver(start_query, TABLES["job_log_changes"], JOB_LOG_CHANGES_SCHEMA)
    deliver(start_query, [], JOB_LOG_CHANGES_SCHEMA)
    assert_as_in_one_batch(progress_table.read(), job_log.stream_job_log_state_query)


def test_each_load_triggers_exactly_one_export_across_restarts(
    spark, tmp_path, lake, deliver
):
    raw_dir = add_parquet_file(
        tmp_path / "raw", requests(ONE, 2) + requests(TWO, 1) + requests(THREE, 1)
    )
    processed_table = job_log.get_processed_loads_table(spark, tmp_path / "handled")

    def ingest_loads(*loads):
        deliver(
            lambda df: job_log.start_triggered_export(
                df, raw_dir, lake, processed_table
            ),
            loads,
            JOB_LOG_SCHEMA,
        )

    ingest_loads(
        load(1, ONE), load(2, TWO), load(3, THREE, rows=10), make_running_load(4, ONE)
    )
    files_before = list_data_files(lake.folder(TWO))
    add_parquet_file(raw_dir, requests(ONE, 3))
    with failing(Lake, "replace"), pytest.raises(StreamingQueryException):
        ingest_loads(load(5, ONE))
    assert processed_table.read().count() == 2
    ingest_loads(load(2, TWO))

    assert count_rows_per_hour(lake.read()) == {ONE: 5, TWO: 1}
    assert sorted(row.log_id for row in processed_table.read().collect()) == [1, 2, 5]
    assert list_data_files(lake.folder(TWO)) == files_before
