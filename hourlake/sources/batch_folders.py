"""An append-only Parquet table for streaming queries that read their earlier micro-batches."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, hour, lit, zeroifnull
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hourlake.functions.times import partition_day
from hourlake.sources.files import FileSystem, read_folders


class BatchPartitionedTable:
    """A table partitioned as ``day=/batch=`` or ``day=/hour=/batch=``, based on ``time_col``.

    Writes are idempotent: a replayed batch overwrites its own partitions and adds no duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_col: Column,
        by_hour: bool = False,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.fs = FileSystem(spark, self.path)
        self._period = {"day": partition_day(time_col)}
        if by_hour:
            self._period["hour"] = zeroifnull(hour(time_col))

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the partitions for ``days``, or the whole table if ``days`` is None."""
        partitions = (
            self.fs.names(self.path) if days is None else [f"day={day}" for day in days]
        )
        return self._load(partitions).drop("batch")

    def earlier_near(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Read batches before ``batch_id``, listing only the day or hour partitions in ``df``."""
        periods = df.select(*self._period.values()).distinct()
        partitions = [
            "/".join(f"{key}={value}" for key, value in zip(self._period, period))
            for period in (periods.collect() if self.fs.first_name(self.path) else [])
        ]
        return self._load(partitions).filter(col("batch") < batch_id).drop("batch")

    def append(self, df: DataFrame, batch_id: int) -> None:
        output_df = df.withColumns({**self._period, "batch": lit(batch_id)})
        writer = output_df.write.partitionBy(*self._period, "batch")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def _load(self, partitions: list[str]) -> DataFrame:
        paths = [
            path for name in partitions if self.fs.exists(path := f"{self.path}/{name}")
        ]
        period_fields = [StructField(key, StringType()) for key in self._period]
        schema = StructType(
            [*self.schema, *period_fields, StructField("batch", LongType())]
        )
        return read_folders(self.spark, schema, paths, basePath=self.path).drop(
            *self._period
        )
