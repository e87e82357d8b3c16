"""Tests that audits detect the issues they target without false positives."""

from datetime import date, timedelta

from hourlake.audits.job_log import (
    find_overlapping_exports,
    stalled_runs,
    find_unexported_hour_ranges,
)
from hourlake.audits.repeats import compute_duplicate_inflation
from hourlake.audits.values import field_drift
from hourlake.operators.hours import Hour
from hourlake.sources.tables import JOB_LOG_SCHEMA
from tests.rows import (
    DAY,
    EARLIER,
    NOW,
    ONE,
    THREE,
    TWO,
    make_finished_load,
    frame,
    load,
    request,
    requests,
    make_running_load,
    get_hour_start,
)


def test_field_drift_flags_unpopulated_field_but_not_low_volume_day(spark):
    days = [Hour(date(2024, 4, day), 0) for day in (1, 2, 3)]
    rows = requests(days[0], 100, country="x", os="y") + requests(
        days[0], 100, country="x"
    )
    rows += requests(days[1], 3, country="x", os="y")
    rows += requests(days[2], 100, country="", os="y") + requests(days[2], 100)
    drifted_df = field_drift(frame(spark, rows)).filter("drifted")
    assert drifted_df.collect() == [(days[2].day, "country", 0.0, 1.0, True)]


def test_deduplicated_totals_use_latest_event_version(spark):
    original = request(keypart="k", timeusec2="1", impressions="1", revenue="2")
    rows = [
        original,
        original,
        original | {"loaded_at": NOW, "revenue": "1"},
        request(revenue="1"),
    ]
    assert compute_duplicate_inflation(frame(spark, rows)).collect() == [
        (DAY, 4, 3, 6.0, 2, 1, 2.0, 2.0)
    ]


def test_run_is_stalled_only_if_all_its_rows_are_stale(spark):
    loads = [
        make_running_load(1, ONE, "silent"),
        load(2, ONE),
        make_finished_load(3, THREE, "ended"),
    ]
    loads += [
        make_running_load(4, TWO, "slow"),
        make_finished_load(5, THREE, "slow", NOW),
    ]
    stalled_df = stalled_runs(frame(spark, loads, JOB_LOG_SCHEMA), NOW)
    assert stalled_df.collect() == [("silent", 1, 1, 1, EARLIER)]


def test_runs_overlap_only_if_one_begins_before_the_other_ends(spark):
    loads = [
        make_finished_load(1, ONE, "a"),
        make_finished_load(2, ONE, "b", EARLIER + timedelta(minutes=1)),
    ]
    loads += [make_finished_load(3, TWO, "a"), make_running_load(4, TWO, "b")]
    loads += [load(5, TWO, status="Started", run="c", started=NOW)]
    overlaps_df = find_overlapping_exports(frame(spark, loads, JOB_LOG_SCHEMA)).drop(
        "data_date", "began"
    )
    assert sorted(overlaps_df.collect()) == [(1, "b", True, "a"), (2, "c", False, "b")]


def test_unexported_hour_range_can_span_years(spark):
    before_gap = Hour(date(2021, 12, 31), 22)
    after_gap = Hour(date(2024, 1, 1), 1)
    loads = [
        make_finished_load(1, before_gap),
        load(2, Hour(date(2023, 6, 1), 0)),
        make_finished_load(3, after_gap),
    ]
    gap_start = get_hour_start(before_gap) + timedelta(hours=1)
    gap_end = get_hour_start(after_gap) - timedelta(hours=1)
    gaps_df = find_unexported_hour_ranges(frame(spark, loads, JOB_LOG_SCHEMA))
    assert gaps_df.collect() == [
        (gap_start, gap_end, 2 * 8_760 + 2, 2 * 8_760 + 1, 100)
    ]
