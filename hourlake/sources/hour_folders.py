"""Parquet tables with Hive-style ``date=/hour=`` partitions: the lake and its auxiliary tables."""

import json
import uuid
from collections.abc import Callable, Sequence
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, try_element_at
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from hourlake.fields import FIELD_NAMES, HOUR_KEYS, LAKE_TYPES, FieldKind, lake_schema
from hourlake.operators.hours import ALL_HOURS, Hour, HourRange, HourSelection
from hourlake.operators.transform import to_lake_schema
from hourlake.sources.files import FileSize, FileSystem, read_folders

# Maximum size of a staged or compacted file.
MAX_FILE_BYTES = 150 * 1024 * 1024

_PARTITION_COLUMN_NAMES = {"data_date": "date", "data_hour": "hour"}

HourReader = Callable[[Sequence[Hour]], DataFrame]


def to_partition_column_names(df: DataFrame) -> DataFrame:
    """Rename ``data_date`` and ``data_hour`` to the partition columns ``date`` and ``hour``."""
    return df.withColumnsRenamed(_PARTITION_COLUMN_NAMES)


def to_log_column_names(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({v: k for k, v in _PARTITION_COLUMN_NAMES.items()})


class HourFolders:
    """An hour-partitioned table that exposes its partition columns as data_date and data_hour."""

    folder_columns = (
        StructField("date", DateType()),
        StructField("hour", IntegerType()),
    )
    write_options: ClassVar[dict[str, str]] = {}

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.fs = FileSystem(spark, self.path)

    def folder(self, hour: Hour) -> str:
        return f"{self.path}/{hour.folder}"

    def read(self, hours: HourSelection = ALL_HOURS) -> DataFrame:
        """Read ``hours`` without listing the partitions of other days."""
        return self._load(self.schema, hours, "parquet")

    def as_stored(self, hours: Sequence[Hour]) -> "HourFolders":
        """Return this table with the merged schema of ``hours``, so rewrites keep every column."""
        stored_df = self.spark.read.option("mergeSchema", True).parquet(
            *map(self.folder, hours)
        )
        return HourFolders(self.spark, self.path, stored_df.schema)

    def files(self, hours: HourSelection = ALL_HOURS) -> DataFrame:
        """Return the hour, ``path`` and ``bytes`` of each data file without opening it."""
        schema = StructType.fromDDL(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return self._load(schema, hours, "binaryFile").selectExpr(
            *HOUR_KEYS, "path", "length AS bytes"
        )

    def replace(
        self, df: DataFrame, hours: Sequence[Hour] = (), rows_per_file: int = 0
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any of ``hours`` absent from it.

        Other partitions are unchanged. Dynamic partition overwrite skips hours with no rows, so
        these are detected by checking whether their old files still exist after the write.
        """
        old_files = {
            folder: name
            for folder in self._existing_folders(hours)
            if (name := self.fs.first_name(folder))
        }
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(self.path)
        for folder, name in old_files.items():
            if self.fs.exists(f"{folder}/{name}"):
                read_folders(self.spark, self.schema, []).write.mode(
                    "overwrite"
                ).parquet(folder)

    def replace_capped(
        self,
        read_hours: HourReader,
        hours: Sequence[Hour],
        max_file_bytes: int,
        rows_per_file: int = 0,
    ) -> dict[Hour, int]:
        """Overwrite ``hours`` with ``read_hours(hours)``, limiting files to ``max_file_bytes``.

        Spark can limit rows per file but not bytes, so file sizes are checked after the write and
        any hour with an oversized file is rewritten with fewer rows per file. ``rows_per_file`` is
        the initial estimate. Returns the row count written for each non-empty hour.
        """
        row_counts: dict[Hour, int] = {}
        while hours:
            self._write_hours(read_hours, hours, rows_per_file)
            sizes = self._sizes(hours)
            row_counts |= {
                hour: sum(file.rows for file in files) for hour, files in sizes.items()
            }
            largest_files = {hour: max(files) for hour, files in sizes.items()}
            oversized = {
                hour: f for hour, f in largest_files.items() if f.bytes > max_file_bytes
            }
            if any(file.rows == 1 for file in oversized.values()):
                raise ValueError(
                    f"a file of one row takes more than {max_file_bytes} bytes"
                )
            row_limits = (
                file.rows * max_file_bytes / file.bytes for file in oversized.values()
            )
            hours = list(oversized)
            rows_per_file = max(1, int(0.8 * min(row_limits, default=0)))
        return row_counts

    def append_once(self, df: DataFrame, batch_name: str) -> None:
        """Append ``df`` to its hourly partitions, using ``batch_name`` as the idempotency key.

        Files are written to a staging directory and then moved into place, so a retry only finishes
        the move. Unlike Spark's file sink, this needs no metadata log, so other engines, the export
        and compaction can work on the same partitions.
        """
        staging_path = f"{self.path}/_incoming/{batch_name}"
        if not self.fs.exists(f"{staging_path}/_written"):
            self._writer(df).option("partitionOverwriteMode", "static").parquet(
                staging_path
            )
            self.fs.write_text(f"{staging_path}/_written", "")
        self.fs.move_into(staging_path, self.path, len(self.folder_columns))

    def _write_hours(
        self, read_hours: HourReader, hours: Sequence[Hour], rows_per_file: int
    ) -> None:
        self.replace(read_hours(hours), hours, rows_per_file)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_columns = [column.name for column in self.folder_columns]
        writer = to_partition_column_names(df).write.options(**self.write_options)
        return writer.mode("overwrite").partitionBy(*partition_columns)

    def _load(
        self, data_schema: StructType, hours: HourSelection, file_format: str
    ) -> DataFrame:
        schema = StructType([*data_schema, *self.folder_columns])
        folders = self._existing_folders(hours)
        df = read_folders(self.spark, schema, folders, file_format, basePath=self.path)
        df = to_log_column_names(df)
        return df.filter(hours.condition()) if isinstance(hours, HourRange) else df

    def _existing_folders(self, hours: HourSelection) -> list[str]:
        if not self.fs.first_name(self.path):
            return []
        if hours == ALL_HOURS:
            return [self.path]
        if isinstance(hours, HourRange):
            names = [
                name for name in self.fs.names(self.path) if name.startswith("date=")
            ]
            days = [date.fromisoformat(name.removeprefix("date=")) for name in names]
            return [f"{self.path}/date={day}" for day in days if hours.touches(day)]
        return [folder for folder in map(self.folder, hours) if self.fs.exists(folder)]

    def _sizes(self, hours: Sequence[Hour]) -> dict[Hour, list[FileSize]]:
        """Return file sizes by hour, omitting empty files and hours. Reads only Parquet footers."""
        sizes = self.fs.parquet_sizes(map(self.folder, hours))
        non_empty_files = ([file for file in files if file.rows] for files in sizes)
        return {hour: files for hour, files in zip(hours, non_empty_files) if files}


class Lake(HourFolders):
    """The published log table, with 101 typed columns.

    Each of ``promoted_keys`` adds an array column with that key's values from the targeting map, so
    readers can query them without scanning the map. The keys are persisted in the lake on the first
    write and picked up by all subsequent writers and readers.
    """

    def __init__(
        self, spark: SparkSession, path: str, promoted_keys: Sequence[str] = ()
    ):
        super().__init__(spark, path, lake_schema())
        self.promoted_keys = list(promoted_keys)
        self._adopt_recorded_keys()

    def typed(self, df: DataFrame) -> DataFrame:
        """Convert raw or staged rows to the lake schema, including promoted columns."""
        self._adopt_recorded_keys()
        promoted = [
            try_element_at("ctmap", lit(key)).alias(key) for key in self.promoted_keys
        ]
        return to_lake_schema(df).select("*", *promoted)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if set(self.promoted_keys) - set(self._recorded_keys()):
            # Use one metadata file per writer so concurrent writers cannot lose each other's keys.
            folder = f"{self.path}/_promoted"
            name = f"{len(self.schema):05d}-{uuid.uuid4().hex}"
            self.fs.write_text(f"{folder}/_{name}", json.dumps(self.promoted_keys))
            self.fs.rename(f"{folder}/_{name}", f"{folder}/{name}")
        return super()._writer(df)

    def _recorded_keys(self) -> list[str]:
        folder = f"{self.path}/_promoted"
        records = (
            self.fs.read_text(f"{folder}/{name}") for name in self.fs.names(folder)
        )
        return [key for record in records for key in json.loads(record)]

    def _adopt_recorded_keys(self) -> None:
        keys = list(dict.fromkeys([*self._recorded_keys(), *self.promoted_keys]))
        used_names = {
            *FIELD_NAMES,
            *_PARTITION_COLUMN_NAMES,
            *_PARTITION_COLUMN_NAMES.values(),
        }
        for key in keys:
            if key.lower() in used_names:
                raise ValueError(
                    f"cannot promote {key!r}: the lake has a column of that name"
                )
            used_names.add(key.lower())
        promoted_fields = [StructField(key, LAKE_TYPES[FieldKind.LIST]) for key in keys]
        self.promoted_keys, self.schema = keys, StructType(
            [*lake_schema(), *promoted_fields]
        )
