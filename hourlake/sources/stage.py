"""The staging area: one untyped ``date=/hour=/job_run_id=`` partition (slice) per hour and run."""

import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StringType, StructField, StructType

from hourlake.fields import stage_schema
from hourlake.operators.hours import (
    ALL_HOURS,
    Hour,
    HourSelection,
    count_rows_by_hour,
    in_hours,
)
from hourlake.operators.partitioning import cluster_by_hour
from hourlake.operators.transform import missing_fields, to_stage_schema
from hourlake.session import clone_session
from hourlake.sources.files import FileSystem, ParquetFileSchema, read_folders
from hourlake.sources.hour_folders import (
    MAX_FILE_BYTES,
    HourFolders,
    to_log_column_names,
)

_RUN_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")

# A staged row usually takes 100 to 250 bytes in Parquet, so few hours need to be rewritten.
_ROW_BYTES_BUDGET = 400
# Target about 40,000 staged rows per split. Row groups are not split, so large files stay coarse.
_SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "256k",
}


class RunPartitionedTable(HourFolders):
    """A table partitioned by hour and run. Overwrites affect only the slices being written."""

    folder_columns = (
        *HourFolders.folder_columns,
        StructField("job_run_id", StringType()),
    )

    def read(self, hours: HourSelection = ALL_HOURS) -> DataFrame:
        # Run IDs are never null, but Spark reads an empty partition value back as null.
        return (
            super()
            .read(hours)
            .withColumn("job_run_id", expr("coalesce(job_run_id, '')"))
        )


class RunStage(RunPartitionedTable):
    """The staging partitions of a single run."""

    # Each slice is read once in full, so dictionary encoding its 101 columns is not worth the cost.
    write_options = {"parquet.enable.dictionary": "false", "compression": "zstd"}

    def __init__(self, spark: SparkSession, path: str, run_id: str):
        if not _RUN_ID_PATTERN.fullmatch(run_id):
            raise ValueError(
                f"run id {run_id!r} must be letters and digits, with '_', '.' or '-'"
            )
        super().__init__(spark, path, stage_schema())
        self.run_id = run_id

    def folder(self, hour: Hour) -> str:
        return f"{super().folder(hour)}/job_run_id={self.run_id}"

    def read(self, hours: HourSelection = ALL_HOURS) -> DataFrame:
        return super().read(hours).filter(col("job_run_id") == self.run_id)

    def read_by_file(self, hours: HourSelection) -> DataFrame:
        """Read with small input splits for expensive per-row work. Only small files share a task.

        By default, Spark packs the files into slightly more tasks than there are cores. Most cores
        then sit idle during the last tasks, and each task has too many rows to sort in memory.
        """
        session = clone_session(self.spark, _SMALL_SPLITS)
        return RunStage(session, self.path, self.run_id).read(hours)

    def unload(
        self,
        raw_df: DataFrame,
        hours: Sequence[Hour] | Mapping[Hour, int],
        max_file_bytes: int = MAX_FILE_BYTES,
    ) -> dict[Hour, int]:
        """Stage the raw rows of ``hours`` as strings and return row counts for non-empty hours.

        Overwrites this run's existing slices for those hours; other runs' slices are unchanged.
        Pass ``hours`` as a mapping of expected row counts to avoid counting ``raw_df`` first.
        """
        counts = (
            hours
            if isinstance(hours, Mapping)
            else count_rows_by_hour(raw_df.filter(in_hours(hours)))
        )

        def build_slices(batch_hours: Sequence[Hour]) -> DataFrame:
            df = to_stage_schema(raw_df.filter(in_hours(batch_hours)))
            clustered_df = cluster_by_hour(
                df, {hour: counts.get(hour, 0) for hour in batch_hours}
            )
            return clustered_df.withColumn("job_run_id", lit(self.run_id))

        rows_per_file = max_file_bytes // _ROW_BYTES_BUDGET
        return self.replace_capped(
            build_slices, list(hours), max_file_bytes, rows_per_file
        )

    def missing_fields(self, hours: Collection[Hour]) -> dict[Hour, list[str]]:
        """Return the fields missing from each hour's staged slice, omitting complete slices."""
        file_schemas = self.fs.parquet_layouts(map(self.folder, hours))
        missing = (missing_fields(file_schema.columns) for file_schema in file_schemas)
        return {hour: names for hour, names in zip(hours, missing) if names}


def read_staged(spark: SparkSession, path: str, hour: Hour | None = None) -> DataFrame:
    """Read staged rows with their stored schema from an hour-partitioned or unpartitioned table.

    If ``hour`` has a partition, only that partition is listed and used for schema inference.
    """
    has_partition = hour is not None and FileSystem(spark, path).exists(
        f"{path}/{hour.folder}"
    )
    reader = spark.read.option("basePath", path) if has_partition else spark.read
    source_path = f"{path}/{hour.folder}" if has_partition else path
    df = reader.parquet(source_path)
    if dict(df.dtypes).get("job_run_id", "string") != "string":
        # Partition type inference parsed run IDs like 007 as numbers, so reread them as strings.
        df = reader.schema(df.withColumn("job_run_id", lit("")).schema).parquet(
            source_path
        )
    df = to_log_column_names(df)
    return df if hour is None else df.filter(in_hours([hour]))


def read_slices_by_schema(stage_path: str, slices_df: DataFrame) -> list[DataFrame]:
    """Read a batch of staged slices as one DataFrame per file schema, skipping missing slices."""
    spark = slices_df.sparkSession
    fs = FileSystem(spark, stage_path)
    existing_folders = []
    for row in slices_df.dropna().collect():
        hour_folder = f"{stage_path}/{Hour.of(row).folder}"
        for name in fs.names(hour_folder):
            folder = f"{hour_folder}/{name}"
            if unquote(name) == f"job_run_id={row.job_run_id}" and fs.first_name(
                folder
            ):
                existing_folders.append(folder)
    folders = defaultdict(list)
    for folder, file_schema in zip(
        existing_folders, fs.parquet_layouts(existing_folders)
    ):
        folders[file_schema].append(folder)

    def read_slices(file_schema: ParquetFileSchema) -> DataFrame:
        # Spark trusts the writer's schema metadata in the footer, which may list missing columns.
        inferred_schema = spark.read.parquet(folders[file_schema][0]).schema
        stored_fields = [
            column for column in inferred_schema if column.name in file_schema.columns
        ]
        schema = StructType([*stored_fields, *RunPartitionedTable.folder_columns])
        return to_log_column_names(
            read_folders(spark, schema, folders[file_schema], basePath=stage_path)
        )

    return list(map(read_slices, folders))
