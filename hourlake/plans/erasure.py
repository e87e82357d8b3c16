"""Erase the identifiers of opted-out users from a lake, keeping their rows and revenue.

Only affected hourly partitions are rewritten, one batch at a time. Redacted rows are staged in the
lake's ``_erasure/`` directory, which readers ignore, and then overwrite their partitions. A complete
copy of each hour therefore always exists, and the overwritten files are not retained.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from hourlake.functions.text import is_present
from hourlake.operators.hours import (
    BATCH_ROWS,
    Hour,
    count_rows_by_hour,
    batch_hours_by_size,
)
from hourlake.operators.partitioning import cluster_by_hour
from hourlake.scratch import store, temporary_folder
from hourlake.sources.files import read_folders
from hourlake.sources.hour_folders import HourFolders, Lake

logger = logging.getLogger(__name__)

IDENTIFIER_FIELDS = (
    "UserId",
    "PublisherProvidedID",
    "PostalCode",
    "AUDIENCESEGMENTIDS",
)
# Serving restriction values that indicate a user has opted out.
OPT_OUT_VALUES = ("Not personalized", "Limited")


@dataclass
class ErasureReport:
    """Redacted row counts per hour, and the lake's backup directories that were not scanned."""

    erased: dict[Hour, int] = field(default_factory=dict)
    unchecked_folders: list[str] = field(default_factory=list)


def get_opted_out_users(raw_df: DataFrame) -> DataFrame:
    opted_out_df = raw_df.filter(
        col("servingrestriction").isin(*OPT_OUT_VALUES) & is_present("userid")
    )
    return opted_out_df.select("userid").distinct()


def erase_users(
    lake: Lake,
    users: DataFrame,
    fields: Sequence[str] = IDENTIFIER_FIELDS,
    batch_rows: int = BATCH_ROWS,
) -> ErasureReport:
    """Set ``fields`` to null in every row whose user id exactly matches a value in ``users.userid``.

    Run one erasure at a time, on hours that no other job is writing. If interrupted, rerun it
    before any other writer starts.
    """
    target_fields = {name.lower() for name in fields}
    if unknown_fields := target_fields - {name.lower() for name in lake.schema.names}:
        raise ValueError(f"the lake has no field {', '.join(sorted(unknown_fields))}")
    _commit_batch(lake, resumed=True)

    with temporary_folder(lake.spark, "erasure") as temp_dir:
        user_ids = store(
            users.selectExpr("userid AS _erased").distinct(), f"{temp_dir}/users"
        )
        join_condition = col("UserId") == col("_erased")
        erased_counts = count_rows_by_hour(
            lake.read().join(user_ids, join_condition, "left_semi")
        )
        for row_counts in batch_hours_by_size(
            count_rows_by_hour(lake.read(list(erased_counts))), batch_rows
        ):
            hours = list(row_counts)
            df = lake.as_stored(hours).read(hours)
            redacted_columns = {
                name: when(isnull("_erased"), col(f"`{name}`"))
                for name in df.columns
                if name.lower() in target_fields
            }
            df = (
                df.join(user_ids, join_condition, "left")
                .withColumns(redacted_columns)
                .drop("_erased")
            )
            if (
                count_rows_by_hour(
                    _write_copy(lake, cluster_by_hour(df, row_counts)).read()
                )
                != row_counts
            ):
                raise RuntimeError(
                    "the erased copy does not have the rows of its source"
                )
            lake.fs.write_text(f"{lake.path}/_erasure/_written", "")
            _commit_batch(lake, resumed=False)
            logger.info("erased up to %s", hours[-1])

    compaction_dir = f"{lake.path}/_compaction"
    return ErasureReport(
        erased_counts, [compaction_dir] if lake.fs.exists(compaction_dir) else []
    )


def _write_copy(lake: Lake, df: DataFrame) -> HourFolders:
    staging_table = HourFolders(lake.spark, f"{lake.path}/_erasure/rows", lake.schema)
    staging_table.replace(df)
    return staging_table


def _commit_batch(lake: Lake, resumed: bool) -> None:
    """Overwrite lake partitions with the staged batch if it is complete, then clear the staging table.

    When resuming, only partitions that lost rows are restored from staging; the rest are reprocessed.
    """
    work_dir = f"{lake.path}/_erasure"
    staging_table = HourFolders(lake.spark, f"{work_dir}/rows", lake.schema)
    if lake.fs.exists(f"{work_dir}/_written"):
        staged_counts = count_rows_by_hour(staging_table.read())
        lake_counts = (
            count_rows_by_hour(lake.read(list(staged_counts))) if resumed else {}
        )
        if hours := [
            hour
            for hour in staged_counts
            if lake_counts.get(hour, 0) < staged_counts[hour]
        ]:
            lake.replace(staging_table.as_stored(hours).read(hours))
    if lake.fs.exists(staging_table.path):
        read_folders(lake.spark, lake.schema, []).write.mode("overwrite").parquet(
            work_dir
        )
