"""Register a lake as a partitioned table in the Spark catalog for SQL access."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from hourlake.operators.hours import Hour, count_rows_by_hour, in_hours
from hourlake.sources.hour_folders import Lake, to_log_column_names


class LakeTable:
    def __init__(self, lake: Lake, name: str):
        if not re.fullmatch(r"\w+(\.\w+){0,2}", name):
            raise ValueError(f"{name!r} is not the name of a table")
        self.spark = lake.spark
        self.lake = lake
        self.name = name

    def read(self) -> DataFrame:
        """Read the table through the catalog, as a SQL query would."""
        return to_log_column_names(self.spark.table(self.name))

    def register(self) -> None:
        """Create the table if it does not exist, and add any missing columns and partitions."""
        spark, lake = self.spark, self.lake
        location = lake.fs.qualified(lake.path)
        column_ddl = {
            column.name: f"`{column.name.replace('`', '``')}` {column.dataType.simpleString()}"
            for column in (*lake.schema, *lake.folder_columns)
        }
        lake.fs.make_folder(location)
        escaped_location = re.sub(r"[\\']", r"\\\g<0>", location)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({', '.join(column_ddl.values())}) "
            f"USING parquet PARTITIONED BY (date, hour) LOCATION '{escaped_location}'"
        )
        metadata = {
            row[0]: row[1]
            for row in spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        }
        if (
            "Location" not in metadata
            or lake.fs.qualified(metadata["Location"]) != location
        ):
            raise ValueError(f"the table {self.name} does not lie at {location}")
        if new_columns := [
            ddl for name, ddl in column_ddl.items() if name not in metadata
        ]:
            spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({', '.join(new_columns)})")
        spark.catalog.recoverPartitions(self.name)

    def expose(self, row_counts: Mapping[Hour, int]) -> None:
        """Add newly written partitions to the catalog and verify their row counts."""
        partitions = (
            f"PARTITION (date = '{day}', hour = {hour:d})" for day, hour in row_counts
        )
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(partitions)}"
        )
        self.spark.catalog.refreshTable(self.name)
        if count_rows_by_hour(self.read().filter(in_hours(row_counts))) != row_counts:
            raise RuntimeError(
                f"the table {self.name} does not show the rows that were written"
            )
