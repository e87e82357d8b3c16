"""Test that DayPartitionedTable updates are atomic, isolated and limited to target partitions."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, LongType, StructField, StructType

from hourlake.sources.day_table import DayPartitionedTable
from hourlake.sources.files import FileSystem
from tests.faults import failing
from tests.rows import frame

SCHEMA = StructType([StructField("seen", DateType()), StructField("n", LongType())])
MONDAY = date(2024, 4, 8)
TUESDAY = date(2024, 4, 9)


@pytest.fixture
def table(spark, tmp_path):
    table = DayPartitionedTable(spark, tmp_path / "table", SCHEMA, col("seen"))
    assert table.create(
        frame(spark, [{"seen": day, "n": 0} for day in (MONDAY, TUESDAY)], SCHEMA)
    )
    return table


def add_one(rows):
    return rows.withColumn("n", col("n") + 1)


def test_update_rewrites_only_target_partitions(table):
    snapshot_df = table.read()
    table.update(add_one, [MONDAY])
    assert dict(table.read().collect()) == {MONDAY: 1, TUESDAY: 0}
    assert len(set(snapshot_df.inputFiles()) & set(table.read().inputFiles())) == 1
    assert dict(snapshot_df.collect()) == {MONDAY: 0, TUESDAY: 0}
    assert table.changes_since(1)[:2] == (2, [MONDAY])


def test_concurrent_writers_lose_no_updates(table):
    with ThreadPoolExecutor(10) as pool:
        assert all(pool.map(lambda _: table.update(add_one, [MONDAY]), range(10)))
    assert dict(table.read().collect()) == {MONDAY: 10, TUESDAY: 0}


def test_failure_before_commit_leaves_table_unchanged(table):
    with failing(FileSystem, "try_rename"), pytest.raises(OSError):
        table.update(add_one)
    assert dict(table.read().collect()) == {MONDAY: 0, TUESDAY: 0}
    assert len(table.unused_folders()) == 2


def test_batch_replay_is_idempotent(table):
    assert [table.update(add_one, batch_id=batch) for batch in (0, 0, 1)] == [
        True,
        False,
        True,
    ]
    assert dict(table.read().collect()) == {MONDAY: 2, TUESDAY: 2}


def test_create_is_noop_if_table_exists(table):
    assert not table.create(add_one(table.read()))
    assert dict(table.read().collect()) == {MONDAY: 0, TUESDAY: 0}


def test_update_rejects_writes_outside_target_partitions(table):
    with pytest.raises(ValueError, match="2024-04-09"):
        table.update(lambda rows: rows.withColumn("seen", lit(TUESDAY)), [MONDAY])


def test_update_drops_emptied_partition(table):
    table.update(lambda rows: rows.filter("n < 0"), [MONDAY])
    assert table.days() == [TUESDAY]
