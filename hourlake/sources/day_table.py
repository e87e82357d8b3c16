"""A Parquet table with atomic updates of day partitions and support for concurrent writers."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from hourlake.functions.times import partition_day
from hourlake.sources.files import FileSystem, read_folders

Days = Collection[date]

_MAX_ATTEMPTS = 200


def get_distinct_days(df: DataFrame, time_col: Column) -> list[date]:
    """Collect the distinct partition days of ``time_col``; ``partition_day`` bounds their count."""
    return [day for (day,) in df.select(partition_day(time_col)).distinct().collect()]


@dataclass(frozen=True)
class _Commit:
    """A table snapshot that maps each day partition to the ID of the write containing its rows."""

    number: int = 0
    write_id: str = ""
    batch_id: int = -1
    writes: dict[str, str] = field(default_factory=dict)


class ChangeSet(NamedTuple):
    """The ``days`` changed between an earlier version and ``version``, with their current rows."""

    version: int
    days: list[date]
    rows: DataFrame


class DayPartitionedTable:
    """A versioned table partitioned by the day of ``time_col``.

    Updates use optimistic concurrency control. A writer writes the changed partitions to new
    folders, then commits the next version under ``commits/`` by renaming a folder. Only one writer
    can commit each version; the others retry against the new snapshot. A writer that fails before
    committing leaves the table unchanged. Data files are immutable, so reads are snapshot-isolated.

    Concurrent writers require a file system with atomic folder renames, such as HDFS or POSIX.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time_col: Column
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.moment = time_col
        self.fs = FileSystem(spark, self.path)

    def exists(self) -> bool:
        return self.fs.exists(self._commit_folder(1))

    def create(self, df: DataFrame) -> bool:
        """Commit ``df`` as version 1. If the table exists, leave it unchanged and return False."""
        if self.exists():
            return False
        write_id, written_days = self._write(df)
        return self._try_commit(
            _Commit(1, write_id, writes=dict.fromkeys(written_days, write_id))
        )

    def read(self, since: date = date.min) -> DataFrame:
        """Read the latest snapshot, optionally limited to days on or after ``since``."""
        commit = self._last_commit()
        return self._rows(
            commit, {day for day in commit.writes if day >= since.isoformat()}
        )

    def read_days(self, days: Days) -> DataFrame:
        """Read ``days`` from the latest snapshot without listing other partitions."""
        return self._rows(self._last_commit(), {day.isoformat() for day in days})

    def days(self) -> list[date]:
        return sorted(map(date.fromisoformat, self._last_commit().writes))

    def days_of(self, df: DataFrame) -> list[date]:
        return get_distinct_days(df, self.moment)

    def last_batch_id(self) -> int:
        """Return the last committed ``batch_id``, or -1 if there is none."""
        return self._last_commit().batch_id

    def changes_since(self, version: int) -> ChangeSet:
        """Return the partitions changed after ``version``. Versions are numbered from 1."""
        previous = self._read_commit(version) if version > 0 else _Commit()
        current = self._last_commit()
        changed_days = {
            day for day, _ in previous.writes.items() ^ current.writes.items()
        }
        days = sorted(map(date.fromisoformat, changed_days))
        return ChangeSet(current.number, days, self._rows(current, changed_days))

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        days: Days | Callable[[DataFrame], Days] | None = None,
        batch_id: int | None = None,
    ) -> bool:
        """Rewrite the partitions for ``days`` by applying ``transform``. Return False for a no-op.

        ``days`` may be a function of the whole table, and None selects every day. Streaming
        queries pass ``batch_id`` so that replaying a committed batch is a no-op.
        """
        for _ in range(_MAX_ATTEMPTS):
            base = self._last_commit()
            if batch_id is not None and batch_id <= base.batch_id:
                return False
            targets = days(self._rows(base, base.writes)) if callable(days) else days
            if targets is not None and not targets:
                return False
            replaced = (
                set(base.writes)
                if targets is None
                else {day.isoformat() for day in targets}
            )
            write_id, written_days = self._write(transform(self._rows(base, replaced)))
            unchanged = {
                day: write for day, write in base.writes.items() if day not in replaced
            }
            if unexpected_days := sorted(unchanged.keys() & written_days):
                raise ValueError(
                    f"the update wrote to days that it had not read: {unexpected_days}"
                )
            writes = unchanged | dict.fromkeys(written_days, write_id)
            last_batch_id = base.batch_id if batch_id is None else batch_id
            if self._try_commit(
                _Commit(base.number + 1, write_id, last_batch_id, writes)
            ):
                return True
        raise RuntimeError(
            f"other writers came first {_MAX_ATTEMPTS} times at {self.path}"
        )

    def unused_folders(self) -> list[str]:
        """List folders not in the latest snapshot. Delete them only while no job uses the table."""
        writes = self._last_commit().writes
        return [
            f"{self.path}/data/{write_id}/{name}"
            for write_id in self.fs.names(f"{self.path}/data")
            for name in self.fs.names(f"{self.path}/data/{write_id}")
            if writes.get(name.removeprefix("day=")) != write_id
        ]

    def _rows(self, commit: _Commit, days: Collection[str]) -> DataFrame:
        partition_paths = [
            f"{self.path}/data/{write_id}/day={day}"
            for day, write_id in commit.writes.items()
            if day in days
        ]
        return read_folders(self.spark, self.schema, partition_paths)

    def _write(self, df: DataFrame) -> tuple[str, list[str]]:
        write_id = uuid.uuid4().hex
        output_path = f"{self.path}/data/{write_id}"
        output_df = df.to(self.schema).withColumn("day", partition_day(self.moment))
        output_df.write.partitionBy("day").parquet(output_path)
        return write_id, [
            name.removeprefix("day=") for name in self.fs.names(output_path)
        ]

    def _try_commit(self, commit: _Commit) -> bool:
        staging_path = f"{self.path}/commits/_{commit.write_id}"
        self.fs.write_text(f"{staging_path}/commit.json", json.dumps(asdict(commit)))
        # If the version already exists, the rename may move the staging folder inside it and
        # still report success, so read the commit back to verify.
        self.fs.try_rename(staging_path, self._commit_folder(commit.number))
        return self._read_commit(commit.number).write_id == commit.write_id

    def _last_commit(self) -> _Commit:
        """Find the latest commit without listing, by binary search over the contiguous versions."""

        def is_missing(version: int) -> bool:
            return not self.fs.exists(self._commit_folder(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return self._read_commit(latest) if latest else _Commit()

    def _read_commit(self, version: int) -> _Commit:
        commit_json = self.fs.read_text(f"{self._commit_folder(version)}/commit.json")
        return _Commit(**json.loads(commit_json))

    def _commit_folder(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}"
