"""Tests for individual operations on the persisted job log."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException

from hourlake.operators.hours import Hour
from hourlake.operators.job_log import due_hours, last_runs
from hourlake.plans.job_log import requeue_stale_hours, create_job_log_copy
from hourlake.sources.job_log import SINGLE_WRITER_KEY, JobLog
from hourlake.sources.tables import JOB_LOG_SCHEMA, JOB_LOG_CHANGES_SCHEMA
from tests.awkward import make_edge_case_tables
from tests.compare import assert_same_rows, count_rows_per_hour, run_duckdb_query
from tests.rows import (
    EARLIER,
    NOW,
    ONE,
    TWO,
    change,
    make_finished_load,
    frame,
    load,
    request,
    make_running_load,
)


@pytest.fixture
def log_of(spark, tmp_path):
    return lambda *loads: JobLog(spark, tmp_path / "log").add_loads(
        frame(spark, loads, JOB_LOG_SCHEMA)
    )


def get_claims(job_log):
    return {
        row.log_id: (row.processor_job_id, row.status)
        for row in job_log.read().collect()
    }


def test_claims_only_unclaimed_loads_above_threshold(log_of):
    job_log = log_of(
        load(1, rows=11), load(2, rows=10), load(3, rows=None), load(4, started=NOW)
    )
    assert job_log.claim("a", NOW)
    assert not job_log.claim("b", NOW)
    assert job_log.claim("c", NOW, min_rows=0)
    assert get_claims(job_log) == {
        1: ("a", "Started"),
        2: ("c", "Started"),
        3: (None, None),
        4: (None, None),
    }


def test_concurrent_claims_assign_all_loads_to_one_run(log_of):
    job_log = log_of(*(load(day, Hour(date(2024, 4, day), 0)) for day in range(1, 6)))
    run_ids = [f"run_{n}" for n in range(10)]
    with ThreadPoolExecutor(len(run_ids)) as pool:
        claim_results = list(
            pool.map(lambda run_id: job_log.claim(run_id, NOW), run_ids)
        )
    assert sum(claim_results) == 1
    assert set(get_claims(job_log).values()) == {
        (run_ids[claim_results.index(True)], "Started")
    }


@pytest.mark.parametrize("old_completion", [None, EARLIER])
def test_hour_claimed_by_two_runs_gets_single_owner(log_of, old_completion):
    for log_id, run_id in enumerate("ab"):
        job_log = log_of(load(log_id, completed=old_completion))
        job_log.claim(run_id, NOW)
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda run_id: job_log.start_running(NOW, run_id, [ONE]), "ab"))
    assert sorted(job_log.owned_hours(run_id, [ONE]) for run_id in "ab") == [[], [ONE]]
    assert (None, None) in get_claims(job_log).values()


def test_release_clears_only_unfinished_claims_of_given_runs(log_of):
    job_log = log_of(
        make_running_load(1, run="a"),
        make_finished_load(2, run="a"),
        make_running_load(3, TWO, "b"),
    )
    job_log.release(["a"])
    assert get_claims(job_log) == {
        1: (None, None),
        2: ("a", "Done"),
        3: ("b", "Running"),
    }


def test_adding_existing_load_preserves_its_state(log_of):
    log_of(load(1)).claim("a", NOW)
    assert get_claims(log_of(load(1), load(2))) == {
        1: ("a", "Started"),
        2: (None, None),
    }


def test_adding_existing_load_does_not_rewrite_files(log_of):
    files = log_of(load(1)).read().inputFiles()
    assert log_of(load(1)).read().inputFiles() == files


@pytest.mark.parametrize(
    "step", [JobLog.back_out, lambda job_log: job_log.complete(NOW)]
)
def test_back_out_and_complete_are_idempotent(spark, awkward_dir, step):
    job_log = create_job_log_copy(spark, awkward_dir)
    step(job_log)
    first_result = job_log.read().collect()
    step(job_log)
    assert_same_rows(job_log.read().collect(), first_result)


def test_incremental_merge_handles_duplicate_and_out_of_order_changes(
    spark, awkward_dir
):
    changes = make_edge_case_tables()["job_log_changes"] * 2
    random.Random(5).shuffle(changes)
    job_log = create_job_log_copy(spark, awkward_dir)
    for start in range(3):
        job_log.merge(frame(spark, changes[start::3], JOB_LOG_CHANGES_SCHEMA))
    expected = run_duckdb_query(awkward_dir, "FROM merged_log")
    assert_same_rows(job_log.read_with_versions().collect(), expected)


def test_merge_can_move_row_to_another_day(spark, log_of):
    job_log = log_of(load(1))
    new_hour = Hour(date(2024, 5, 1), 0)
    job_log.merge(frame(spark, [change(1, load(1, new_hour))], JOB_LOG_CHANGES_SCHEMA))
    assert count_rows_per_hour(job_log.read()) == {new_hour: 1}


def test_hour_with_small_late_load_is_requeued_once(spark, log_of):
    job_log = log_of(
        make_finished_load(1, run="first", completed=EARLIER - timedelta(hours=1)),
        make_finished_load(2, run="second"),
        load(3, rows=1),
        make_finished_load(4, TWO, "second"),
    )
    raw_df = frame(spark, [request(ONE), request(ONE, loaded_at=NOW), request(TWO)])
    for _ in range(2):
        requeue_stale_hours(job_log, raw_df)
    assert list(count_rows_per_hour(due_hours(job_log.read()))) == [ONE]
    assert [row.job_run_id for row in last_runs(job_log.read()).collect()] == [
        "second",
        "second",
    ]


def test_requeue_appends_entries_and_preserves_history(spark, log_of):
    job_log = log_of(make_finished_load(1, ONE), make_finished_load(2, TWO, rows=None))
    for run_id in ("a", "b"):
        history = job_log.read().collect()
        for _ in range(2):
            job_log.requeue(job_log.read())
        rows = job_log.read().collect()
        assert (
            set(history) < set(rows)
            and len({row.log_id for row in rows}) == len(history) + 2
        )
        assert sorted(count_rows_per_hour(due_hours(job_log.read()))) == [ONE, TWO]
        job_log.claim(run_id, NOW)
        job_log.finish(NOW, run_id, done=[ONE, TWO], failed=[])
    with pytest.raises(PySparkException, match="kept for requeued hours"):
        log_of(load(min(row.log_id for row in rows)))


def test_file_system_without_atomic_rename_requires_single_writer(spark):
    # Mock an object store with the local file system.
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.bucket.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    with pytest.raises(ValueError, match="not atomic"):
        JobLog(spark, "bucket://ads/job_log")
    spark.conf.set(SINGLE_WRITER_KEY, "true")
    try:
        JobLog(spark, "bucket://ads/job_log")
    finally:
        spark.conf.unset(SINGLE_WRITER_KEY)


def test_sql_binds_named_parameters(log_of):
    job_log = log_of(make_running_load(1, run="it's"), make_running_load(2))
    query = "SELECT log_id FROM {job_log} WHERE processor_job_id = :run"
    assert job_log.sql(query, run="it's").collect() == [(1,)]


def test_open_raises_for_missing_log(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        JobLog.open(spark, tmp_path / "mistyped")
