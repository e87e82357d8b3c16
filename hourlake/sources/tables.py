"""Input tables, each stored as a Parquet file or directory ``<name>.parquet`` in one data directory.

``ad_log`` is the raw log, ``job_log`` has one row per raw log load, ``job_log_changes`` is the change
feed for ``job_log``, and ``ad_stage`` and ``ad_stage_old`` hold rows staged by previous runs.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from hourlake.fields import FIELD_NAMES
from hourlake.sources.files import FileSystem

HOUR_COLUMNS = [
    StructField("data_date", DateType()),
    StructField("data_hour", IntegerType()),
]

AD_LOG_SCHEMA = StructType(
    [
        *HOUR_COLUMNS,
        StructField("loaded_at", TimestampNTZType()),
        *(
            StructField(name, TimestampNTZType() if name == "time" else StringType())
            for name in FIELD_NAMES
        ),
    ]
)

JOB_LOG_SCHEMA = StructType(
    [
        StructField("log_id", LongType()),
        *HOUR_COLUMNS,
        StructField("row_count", LongType()),
        StructField("process_started_at", TimestampNTZType()),
        StructField("process_completed_at", TimestampNTZType()),
        StructField("processor_job_id", StringType()),
        StructField("status", StringType()),
    ]
)

JOB_LOG_CHANGES_SCHEMA = StructType(
    [
        *JOB_LOG_SCHEMA,
        StructField("version", IntegerType()),
        StructField("changed_at", TimestampNTZType()),
    ]
)

# Approximate input size limit per micro-batch, so that a backlog is committed incrementally.
MAX_BATCH_BYTES = 256 * 1024**3

_TABLE_PREFIX = "table:"


def get_table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its inferred schema, so a missing column is not silently read as null."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_source(spark: SparkSession, location: str) -> DataFrame:
    """Read the current contents of a Parquet path, or of a catalog table given as ``table:NAME``.

    To read from a warehouse, expose it through Spark's JDBC catalog or a view over any connector.
    The DataFrame will not see files added later, so long-running jobs must call this again to
    pick them up.
    """
    if not location.startswith(_TABLE_PREFIX):
        return spark.read.parquet(location)
    table_name = location.removeprefix(_TABLE_PREFIX)
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def get_source_path(location: str) -> str | None:
    """Return the path that ``read_source`` reads, or None for a catalog table."""
    return None if location.startswith(_TABLE_PREFIX) else location


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Sequence[str] | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream.

    Spark does not apply column pruning to micro-batches, so list the required ones in ``columns``.
    """
    if columns is not None:
        schema = StructType([schema[column] for column in columns])
    if FileSystem(spark, path).is_file(path):
        # The file stream source rejects a file path, but accepts a glob matching only that file.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    schema = {
        "ad_log": AD_LOG_SCHEMA,
        "job_log": JOB_LOG_SCHEMA,
        "job_log_changes": JOB_LOG_CHANGES_SCHEMA,
    }[name]
    return read_stream(spark, get_table_path(data_dir, name), schema, columns)
