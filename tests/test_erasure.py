"""Test that erasure removes only the specified users' identifiers and recovers from crashes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hourlake.plans.erasure import erase_users
from hourlake.plans.publish import backfill
from hourlake.sources.files import FileSystem
from hourlake.sources.hour_folders import HourFolders, Lake
from tests.compare import assert_same_rows
from tests.faults import SimulatedCrash, failing
from tests.rows import ONE, THREE, TWO, list_data_files, frame, request

PII_VALUES = {
    "publisherprovidedid": "shared",
    "postalcode": "123",
    "audiencesegmentids": '["a"]',
}
SALE_VALUES = {"revenue": "0.5", "ctmap": '{"topic":["a"]}'}
OTHER_USER_ROWS = [
    request(hour, userid=user, **PII_VALUES)
    for hour in (ONE, THREE)
    for user in ("GONE", None)
]


@pytest.fixture
def lake(spark, tmp_path):
    rows = [
        request(hour, userid="gone", **PII_VALUES, **SALE_VALUES)
        for hour in (ONE, ONE, TWO)
    ]
    backfill(frame(spark, rows + OTHER_USER_ROWS), Lake(spark, tmp_path, ["topic"]))
    return Lake(spark, tmp_path)


@pytest.fixture
def users(spark):
    return spark.sql("VALUES 'gone', 'gone', 'unknown', NULL AS users(userid)")


def assert_erased(lake):
    rows = [request(hour, **SALE_VALUES) for hour in (ONE, ONE, TWO)] + OTHER_USER_ROWS
    expected_df = lake.typed(frame(lake.spark, rows))
    assert_same_rows(
        lake.read().select(expected_df.columns).collect(), expected_df.collect()
    )
    for file in Path(lake.path).rglob("*.parquet"):
        assert "gone" not in pq.ParquetFile(file).read(["UserId"])["UserId"].to_pylist()


def test_erasure_is_idempotent_and_rewrites_only_affected_partitions(lake, users):
    untouched_files = list_data_files(lake.folder(THREE))
    assert erase_users(lake, users, batch_rows=1).erased == {ONE: 2, TWO: 1}
    assert erase_users(lake, users).erased == {}
    assert list_data_files(lake.folder(THREE)) == untouched_files
    assert_erased(lake)


@pytest.mark.parametrize(
    "owner, step", [(HourFolders, "replace"), (FileSystem, "write_text")]
)
def test_retry_after_crash_loses_no_rows(lake, users, owner, step):
    with failing(owner, step, SimulatedCrash, after=True), pytest.raises(
        SimulatedCrash
    ):
        erase_users(lake, users)
    if step == "write_text":
        # Simulate an overwrite that deleted the partition but has not committed the new files.
        lake.replace(lake.read([]), [ONE])
    erase_users(lake, users)
    assert_erased(lake)


def test_rejects_unknown_field(lake, users):
    with pytest.raises(ValueError, match="no field email"):
        erase_users(lake, users, ["userid", "email"])
