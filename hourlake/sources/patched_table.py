"""A merge-on-read table where each micro-batch updates a few rows without rewriting the rest."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from hourlake.functions.times import partition_day
from hourlake.operators.latest import get_latest_rows
from hourlake.sources.day_table import DayPartitionedTable
from hourlake.sources.files import read_folders

# With a batch every five minutes, patches are compacted every four hours.
MAX_PATCHES = 48

_PATCH_COLUMNS = [
    StructField("present", BooleanType()),
    StructField("batch", LongType()),
]


class MergeOnReadTable:
    """A ``base`` table, unique by ``key``, merged at read time with patches from later batches.

    Each batch writes only its deletes and upserts. Once ``max_patches`` patches accumulate, they
    are compacted into the affected day partitions of ``base``. Only one stream may write at a time.
    """

    def __init__(
        self,
        base: DayPartitionedTable,
        key: Sequence[str],
        max_patches: int = MAX_PATCHES,
    ):
        self.spark, self.path = base.spark, base.path
        self.base = base
        self.key = list(key)
        self.max_patches = max_patches

    def read(self, since: date = date.min) -> DataFrame:
        """Read the current rows, optionally limited to days on or after ``since``."""
        # Read the batch ID first, so a concurrent compaction at worst reapplies some patches.
        last_compacted_id = self.base.last_batch_id()
        base_df = self.base.read(since)
        patches_df = self._patches(self._batches_after(last_compacted_id))
        in_date_range = partition_day(self.base.moment) >= since.isoformat()
        return self._apply(base_df, patches_df.filter(in_date_range))

    def patch(
        self, deletes_df: DataFrame, upserts_df: DataFrame, batch_id: int
    ) -> None:
        """Atomically apply deletes and upserts. Replaying a committed batch is a no-op."""
        last_compacted_id = self.base.last_batch_id()
        if batch_id > max(
            self._batches_after(last_compacted_id), default=last_compacted_id
        ):
            changes_df = deletes_df.withColumn("present", lit(False))
            changes_df = changes_df.unionByName(
                upserts_df.withColumn("present", lit(True))
            )
            changes_df.write.mode("overwrite").parquet(self._folder(batch_id))
            self.base.fs.write_text(f"{self._folder(batch_id)}/_written", "")
        if len(batch_ids := self._batches_after(last_compacted_id)) >= self.max_patches:
            patches_df = self._patches(batch_ids)
            days = self.base.days_of(patches_df)
            self.base.update(
                lambda base_df: self._apply(base_df, patches_df), days, max(batch_ids)
            )

    def _apply(self, base_df: DataFrame, patches_df: DataFrame) -> DataFrame:
        latest_df = get_latest_rows(patches_df, self.key, rank=["batch", "present"])
        unchanged_df = base_df.join(patches_df, self.key, "left_anti").select(
            base_df.columns
        )
        return unchanged_df.union(latest_df.filter("present").select(base_df.columns))

    def _patches(self, batch_ids: list[int]) -> DataFrame:
        schema = StructType([*self.base.schema, *_PATCH_COLUMNS])
        folders = [self._folder(batch_id) for batch_id in batch_ids]
        return read_folders(
            self.spark, schema, folders, basePath=f"{self.path}/patches"
        )

    def _batches_after(self, batch_id: int) -> list[int]:
        fs = self.base.fs
        stored_ids = (
            int(name.removeprefix("batch="))
            for name in fs.names(f"{self.path}/patches")
        )
        return [
            n
            for n in stored_ids
            if n > batch_id and fs.exists(f"{self._folder(n)}/_written")
        ]

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/patches/batch={batch_id:d}"
