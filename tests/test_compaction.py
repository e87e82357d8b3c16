"""Test that compaction rewrites files without changing the data."""

from hashlib import sha512
from pathlib import Path

import pytest

from hourlake.fields import HOUR_KEYS
from hourlake.operators.hours import Hour, HourRange
from hourlake.plans.compaction import compact
from hourlake.sources.files import FileSystem
from hourlake.sources.hour_folders import HourFolders, Lake
from tests.compare import assert_same_rows, get_physical_plan, count_rows_per_hour
from tests.faults import SimulatedCrash, failing
from tests.rows import ONE, THREE, TWO, list_data_files, frame, request, requests


@pytest.fixture
def lake(spark, tmp_path):
    """Create a lake with a promoted column and three hourly partitions of 3, 2 and 1 files."""
    lake = Lake(spark, tmp_path, promoted_keys=["topic"])
    rows = (
        requests(ONE, 3, ctmap='{"topic":["a"]}') * 2
        + requests(TWO, 4)
        + requests(THREE, 1)
    )
    lake.replace(lake.typed(frame(spark, rows).coalesce(1)), rows_per_file=2)
    return lake


def get_file_counts(result_df):
    return {
        Hour.of(row): (row.files_before, row.files_after) for row in result_df.collect()
    }


def test_merges_small_files_and_skips_compacted_partitions(spark, lake):
    rows = lake.read().collect()
    untouched_files = list_data_files(lake.folder(THREE))
    result_df = compact(Lake(spark, lake.path))
    assert get_file_counts(result_df) == {ONE: (3, 1), TWO: (2, 1), THREE: (1, 1)}
    assert_same_rows(lake.read().collect(), rows)
    assert list_data_files(lake.folder(THREE)) == untouched_files


def test_compaction_avoids_shuffle_and_sort(lake, monkeypatch):
    plans, original_replace = [], HourFolders.replace

    def spy_replace(table, df, *args):
        plans.append(get_physical_plan(df.sortWithinPartitions(HOUR_KEYS)))
        original_replace(table, df, *args)

    monkeypatch.setattr(HourFolders, "replace", spy_replace)
    assert get_file_counts(compact(lake)) == {ONE: (3, 1), TWO: (2, 1), THREE: (1, 1)}
    assert plans and not any("Exchange" in plan or "Sort" in plan for plan in plans)


def test_ignores_success_marker_from_another_writer(lake):
    Path(lake.folder(TWO), "_SUCCESS").write_text("{}")
    assert get_file_counts(compact(lake))[TWO] == (2, 1)


def test_compacts_only_requested_hour_range(lake):
    assert get_file_counts(compact(lake, HourRange(TWO, TWO))) == {TWO: (2, 1)}
    assert len(list_data_files(lake.folder(ONE))) == 3


def test_splits_file_exceeding_max_size(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    rows = [request(keypart=sha512(bytes(n)).hexdigest()) for n in range(3_000)]
    lake.replace(lake.typed(frame(spark, rows).coalesce(1)))
    (stats,) = compact(lake, max_file_bytes=150_000).collect()
    assert stats.files_before == 1 < stats.files_after
    assert stats.largest_file_bytes <= 150_000
    assert (
        lake.read().select("KeyPart").distinct().count() == lake.read().count() == 3_000
    )


@pytest.mark.parametrize(
    "owner, step", [(HourFolders, "replace"), (FileSystem, "rename")]
)
def test_retry_after_crash_loses_no_rows(lake, owner, step):
    rows = lake.read().collect()
    with failing(owner, step, SimulatedCrash, after=True), pytest.raises(
        SimulatedCrash
    ):
        compact(lake)
    compact(lake)
    assert_same_rows(lake.read().collect(), rows)
    assert len(list_data_files(lake.path)) == 3


def test_preserves_concurrently_appended_rows(spark, lake, monkeypatch):
    original_replace_capped = HourFolders.replace_capped

    def replace_then_append(*args):
        result = original_replace_capped(*args)
        lake.append_once(lake.typed(frame(spark, requests(TWO, 1))), "late")
        return result

    monkeypatch.setattr(HourFolders, "replace_capped", replace_then_append)
    assert get_file_counts(compact(lake)) == {ONE: (3, 1), TWO: (2, 3), THREE: (1, 1)}
    assert count_rows_per_hour(lake.read()) == {ONE: 6, TWO: 5, THREE: 1}


def test_compacting_empty_lake_is_noop(spark, tmp_path):
    assert compact(Lake(spark, tmp_path)).isEmpty()
