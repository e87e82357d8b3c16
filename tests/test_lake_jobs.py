"""Tests for backfills, rebuilds, trial runs, lake verification and the event table."""

import random
import re
from collections import defaultdict
from dataclasses import astuple
from datetime import date

import pytest
from pyspark.sql.types import StructType

from hourlake.audits.lake import compare_hours, verify_lake
from hourlake.fields import FIELD_NAMES, lake_schema
from hourlake.operators.hours import Hour, HourRange
from hourlake.operators.transform import to_lake_schema
from hourlake.plans.events import get_event_table, lake_event_upsert_query, merge_loads
from hourlake.plans.publish import (
    IncompleteSourceError,
    backfill,
    backfill_source,
    get_reject_table,
)
from hourlake.plans.restage import migrate_slices, rebuild_lake
from hourlake.plans.trial import STAGED_VIEW, TrialError, run_trial
from hourlake.sources.day_table import DayPartitionedTable
from hourlake.sources.hour_folders import Lake
from hourlake.sources.stage import RunPartitionedTable, read_staged
from hourlake.sources.tables import AD_LOG_SCHEMA, JOB_LOG_SCHEMA, read_table
from tests.awkward import make_edge_case_tables
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    count_rows_per_hour,
    get_sql_path,
    run_duckdb_query,
)
from tests.faults import SimulatedCrash, failing
from tests.rows import (
    AD_STAGE_SCHEMA,
    AD_STAGE_OLD_SCHEMA,
    FOUR,
    NOW,
    ONE,
    THREE,
    TWO,
    add_parquet_file,
    list_data_files,
    make_finished_load,
    frame,
    request,
    requests,
    staged,
)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


def test_backfill_overwrites_only_hours_in_range(spark, lake):
    backfill(frame(spark, requests(ONE, 1) + requests(TWO, 1)), lake)
    updated_df = frame(spark, requests(ONE, 5) + requests(TWO, 3) + requests(THREE, 2))
    for _ in range(2):
        backfill(updated_df, lake, HourRange(first=TWO))
    assert count_rows_per_hour(lake.read()) == {ONE: 1, TWO: 3, THREE: 2}


@pytest.mark.parametrize("narrow_first", [True, False])
def test_backfill_skips_hour_when_raw_file_is_missing_column(
    spark, lake, tmp_path, narrow_first
):
    backfill(frame(spark, requests(ONE, 5, revenue="1")), lake)
    narrow_file = requests(ONE, 1), StructType(
        [c for c in AD_LOG_SCHEMA if c.name != "revenue"]
    )
    full_file = requests(ONE, 1) + requests(TWO, 2, revenue="0.5"), AD_LOG_SCHEMA
    for file_spec in (
        (narrow_file, full_file) if narrow_first else (full_file, narrow_file)
    ):
        raw_path = add_parquet_file(tmp_path / "raw", *file_spec)
    with pytest.raises(IncompleteSourceError) as exc_info:
        backfill_source(raw_path, lake, batch_rows=2 if narrow_first else 100)
    assert exc_info.value.lacking == {ONE: ["revenue"]}
    assert count_rows_per_hour(lake.read().filter("revenue > 0")) == {ONE: 5, TWO: 2}


def test_interrupted_backfill_keeps_completed_batches(spark, lake):
    raw_df = frame(spark, requests(ONE, 2) + requests(TWO, 1) + requests(THREE, 2))
    with failing(Lake, "replace", SimulatedCrash, after=True), pytest.raises(
        SimulatedCrash
    ):
        backfill(raw_df, lake, batch_rows=3)
    assert count_rows_per_hour(lake.read()) == {ONE: 2, TWO: 1}


def test_range_read_prunes_date_partitions(spark, lake):
    next_day = Hour(date(2024, 4, 9), 2)
    backfill(frame(spark, [request(hour) for hour in (ONE, TWO, next_day)]), lake)
    df = lake.read(HourRange(TWO, THREE))
    assert count_rows_per_hour(df) == {TWO: 1}
    assert not any(str(next_day.day) in file for file in df.inputFiles())


def test_republishing_hour_replaces_its_rejects(spark, lake, tmp_path):
    reject_table = get_reject_table(spark, tmp_path / "rejects")
    # The malformed values are synthetic.
    malformed_rows = [request(ONE, click="yes", flag="["), request(TWO, revenue="$1")]
    backfill(frame(spark, malformed_rows), lake, rejects=reject_table)
    assert count_rows_per_hour(reject_table.read()) == {ONE: 2, TWO: 1}
    backfill(frame(spark, requests(ONE, 2, click="1")), lake, rejects=reject_table)
    assert count_rows_per_hour(reject_table.read()) == {TWO: 1}
    assert count_rows_per_hour(lake.read()) == {ONE: 2, TWO: 1}


def test_promoted_keys_are_appended_to_lake_schema(spark, tmp_path):
    lake = Lake(spark, tmp_path, promoted_keys=["topic", "page.type"])
    backfill(
        frame(spark, [request(ctmap='{"Topic":["a"],"page.type":["b",null]}')]), lake
    )
    stored_df = spark.read.parquet(lake.folder(ONE))
    assert stored_df.columns == [*lake_schema().names, "topic", "page.type"]
    assert stored_df.first()[-2:] == (None, ["b", None])


@pytest.mark.parametrize("keys", [["LAZY"], ["userid"], ["hour"], ["topic", "Topic"]])
def test_rejects_promoted_key_with_conflicting_column_name(spark, tmp_path, keys):
    with pytest.raises(ValueError, match="cannot promote"):
        Lake(spark, tmp_path, keys)


def test_rebuild_from_stage_isolates_invalid_slices(spark, lake, tmp_path):
    stage = RunPartitionedTable(spark, tmp_path / "stage", AD_STAGE_SCHEMA)
    last_run_id = "run 2/b"
    slices = [
        staged(ONE, "first"),
        *[staged(ONE, last_run_id)] * 2,
        staged(THREE, "first"),
    ]
    stage.replace(frame(spark, [*slices, staged(FOUR, last_run_id)], AD_STAGE_SCHEMA))
    stage.replace(frame(spark, [staged(TWO, last_run_id)], AD_STAGE_OLD_SCHEMA))
    for file in list_data_files(stage.folder(FOUR)):
        file.write_text("made-up damage")
    loads = [
        make_finished_load(n, hour, last_run_id, NOW)
        for n, hour in enumerate((ONE, TWO, THREE, FOUR))
    ]
    job_log_df = frame(
        spark, [*loads, make_finished_load(9, ONE, "first")], JOB_LOG_SCHEMA
    )

    published, no_slice, incomplete, failed = astuple(
        rebuild_lake(job_log_df, stage.path, lake)
    )
    assert (published, no_slice, list(failed)) == ({ONE}, {THREE}, [FOUR])
    assert incomplete == {TWO: list(FIELD_NAMES[84:])}
    assert count_rows_per_hour(lake.read()) == {ONE: 2}


def test_migrated_slices_use_lake_schema(spark, tmp_path):
    missing_fields = migrate_slices(
        frame(spark, [staged(ONE, "a")], AD_STAGE_OLD_SCHEMA), str(tmp_path)
    )
    assert missing_fields == list(FIELD_NAMES[84:])
    assert (
        spark.read.parquet(f"{tmp_path}/{ONE.folder}/job_run_id=a").schema
        == lake_schema()
    )


def test_trial_overwrites_its_hour_with_selected_variant(spark, tmp_path):
    slices = [staged(ONE, run_id, ctmap='{"k": []}') for run_id in "ab"] + [staged(TWO)]
    source = add_parquet_file(tmp_path / "staged", slices, AD_STAGE_SCHEMA)
    target = str(tmp_path / "trial")
    run_trial(spark, source, target, TWO)
    for variant, ctmap in [("orig", {"k": []}), ("str", '{"k": []}')]:
        run_trial(spark, source, target, ONE, variant)
        written_df = spark.read.parquet(f"{target}/{ONE.folder}")
        assert written_df.schema == lake_schema(variant)
        assert [row.ctmap for row in written_df.collect()] == [ctmap, ctmap]
    assert spark.table(STAGED_VIEW).count() == 2
    assert spark.read.parquet(f"{target}/{TWO.folder}").count() == 1


def test_trial_reads_its_hour_from_stage_with_mixed_schemas(spark, tmp_path):
    stage = RunPartitionedTable(spark, tmp_path / "stage", AD_STAGE_SCHEMA)
    stage.replace(frame(spark, [staged(ONE, "007")], AD_STAGE_OLD_SCHEMA))
    stage.replace(frame(spark, [staged(TWO, "007", click="1")], AD_STAGE_SCHEMA))
    assert run_trial(spark, stage.path, str(tmp_path / "trial"), TWO).first().click == 1
    assert read_staged(spark, stage.path, TWO).first().job_run_id == "007"
    with pytest.raises(TrialError, match="missing fields: childnetworkcode"):
        run_trial(spark, stage.path, str(tmp_path / "trial"), ONE)


def test_trial_with_invalid_input_raises_and_writes_nothing(spark, tmp_path):
    source = add_parquet_file(tmp_path / "staged", [staged()], AD_STAGE_SCHEMA)
    target = tmp_path / "trial"
    with pytest.raises(ValueError, match="variant"):
        run_trial(spark, source, str(target), ONE, "json")
    with pytest.raises(TrialError, match="PATH_NOT_FOUND"):
        run_trial(spark, str(tmp_path / "absent"), str(target), ONE)
    assert not target.exists()


def test_lake_matches_source_after_backfill(spark, awkward_dir, lake):
    raw_df = read_table(spark, awkward_dir, "ad_log")
    backfill(raw_df, lake)
    assert {row.verdict for row in verify_lake(raw_df, lake).collect()} == {"equal"}


def test_compare_hours_detects_subtle_differences(spark):
    cases = [
        ([{"flag": "[]"}], [{}], "different", ["flag"]),
        ([{"flag": '["a, b"]'}], [{"flag": '["a","b"]'}], "different", ["flag"]),
        ([{"ctmap": '{"k":[null]}'}], [{"ctmap": '{"k":[]}'}], "different", ["ctmap"]),
        ([{"os": "", "click": "0"}], [{}], "different", ["os", "click"]),
        ([{"os": "a", "pvk": "a"}, {}], [{"os": "a"}, {"pvk": "a"}], "different", []),
        ([{"click": " 1.0"}, {}], [{}, {"click": "1"}], "equal", []),
        ([{}], [{}, {}, {}], "different", None),
        ([{}], [], "missing", None),
        ([], [{}], "unexpected", None),
    ]

    def build_input_df(side_index):
        rows = [
            request(data_hour=n, **row)
            for n, case in enumerate(cases)
            for row in case[side_index]
        ]
        return to_lake_schema(frame(spark, rows))

    verdicts = (
        compare_hours(build_input_df(0), build_input_df(1))
        .orderBy("data_hour")
        .collect()
    )
    assert [row[-2:] for row in verdicts] == [case[2:] for case in cases]


def test_merge_loads_is_order_independent_idempotent_and_crash_safe(
    spark, awkward_dir, tmp_path
):
    rows_by_batch = defaultdict(list)
    for row in make_edge_case_tables()["ad_log"]:
        rows_by_batch[row["loaded_at"].day % 3].append(row)
    batches = [
        frame(spark, rows)
        for rows in random.Random(2).sample(list(rows_by_batch.values()), 3)
    ]
    event_table = get_event_table(spark, tmp_path / "events")
    quarantine_path = str(tmp_path / "set-aside")
    with failing(
        DayPartitionedTable, "update", SimulatedCrash, after=True
    ), pytest.raises(SimulatedCrash):
        merge_loads(batches[1], event_table, quarantine_path)
    for batch_df in [*batches, batches[0]]:
        merge_loads(batch_df, event_table, quarantine_path)

    expected = run_duckdb_query(
        awkward_dir, get_sql_path(lake_event_upsert_query).read_text()
    )
    assert_same_rows(event_table.read().collect(), expected)
    missing_key_sql = (
        "FROM typed_log WHERE (keypart <> '' AND timeusec2 IS NOT NULL) IS NOT TRUE"
    )
    assert spark.read.parquet(quarantine_path).count() == len(
        run_duckdb_query(awkward_dir, missing_key_sql)
    )


def test_backfill_sorts_rows_before_type_casting(spark, tmp_path, monkeypatch):
    written_dfs = []
    monkeypatch.setattr(Lake, "replace", lambda lake, df: written_dfs.append(df))
    backfill(
        frame(spark, requests(TWO, 2) + requests(ONE, 2)),
        Lake(spark, tmp_path, ["topic"]),
    )
    (sort_input,) = re.findall(
        r"\) Sort\nInput \[\d+\]: (.*)", get_physical_plan(written_dfs[0])
    )
    assert " timeusec2#" in sort_input
    assert " TimeUsec2#" not in sort_input and " topic#" not in sort_input
