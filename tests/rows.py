"""Build small input tables for tests. All rows are synthetic."""

from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from hourlake.fields import FIELDS, LAKE_TYPES, FieldKind, stage_schema
from hourlake.operators.hours import Hour
from hourlake.sources.tables import (
    AD_LOG_SCHEMA,
    HOUR_COLUMNS,
    JOB_LOG_SCHEMA,
    JOB_LOG_CHANGES_SCHEMA,
)

DAY = date(2024, 4, 8)
NOW = datetime(2024, 4, 10, 12)
EARLIER = datetime(2024, 4, 9, 6)
ONE, TWO, THREE, FOUR = (Hour(DAY, hour) for hour in (1, 2, 3, 4))

_SLICE_COLUMNS = [*HOUR_COLUMNS, StructField("job_run_id", StringType())]
_OLD_TYPES = {
    FieldKind.BIGINT: DecimalType(38, 0),
    FieldKind.INT: DecimalType(38, 0),
    FieldKind.DOUBLE: DecimalType(18, 9),
}
OLD_FIELDS = FIELDS[:84]

AD_STAGE_SCHEMA = StructType([*_SLICE_COLUMNS, *stage_schema()])
AD_STAGE_OLD_SCHEMA = StructType(
    _SLICE_COLUMNS
    + [StructField(f.name, _OLD_TYPES.get(f.kind, StringType())) for f in OLD_FIELDS]
)
_MAP_ENTRIES_TYPE = ArrayType(
    StructType().add("key", "string").add("value", LAKE_TYPES[FieldKind.LIST])
)
AD_LAKE_SCHEMA = StructType(
    [*HOUR_COLUMNS, StructField("file_id", LongType())]
    + [
        StructField(f.name, (LAKE_TYPES | {FieldKind.MAP: _MAP_ENTRIES_TYPE})[f.kind])
        for f in FIELDS
    ]
)
SCHEMAS = {
    "ad_log": AD_LOG_SCHEMA,
    "ad_stage": AD_STAGE_SCHEMA,
    "ad_stage_old": AD_STAGE_OLD_SCHEMA,
    "ad_lake": AD_LAKE_SCHEMA,
    "job_log": JOB_LOG_SCHEMA,
    "job_log_changes": JOB_LOG_CHANGES_SCHEMA,
}


def get_hour_start(hour):
    return datetime.combine(hour.day, time(hour.hour))


def get_partition_values(hour):
    return {"data_date": hour.day, "data_hour": hour.hour}


def request(hour=ONE, **fields):
    """Build a raw ad log row with on-time event and load timestamps. Omitted fields are null."""
    timestamps = {
        "time": get_hour_start(hour),
        "loaded_at": get_hour_start(hour) + timedelta(hours=2),
    }
    return get_partition_values(hour) | timestamps | fields


def requests(hour, count, **fields):
    return [
        request(hour, keypart=f"{hour}-{n}", timeusec2=str(n), **fields)
        for n in range(count)
    ]


def staged(hour=ONE, run="run_old", **fields):
    return get_partition_values(hour) | {"job_run_id": run} | fields


def load(
    log_id, hour=ONE, rows=100, status=None, run=None, started=None, completed=None
):
    """Build a job log row, unclaimed by default."""
    return get_partition_values(hour) | {
        "log_id": log_id,
        "row_count": rows,
        "process_started_at": started,
        "process_completed_at": completed,
        "processor_job_id": run,
        "status": status,
    }


def make_finished_load(log_id, hour=ONE, run="run_old", completed=EARLIER, rows=100):
    return load(
        log_id, hour, rows, "Done", run, completed - timedelta(minutes=5), completed
    )


def make_running_load(log_id, hour=ONE, run="run_other"):
    return load(log_id, hour, 100, "Running", run, EARLIER)


def change(version, row):
    return row | {"version": version, "changed_at": NOW}


def to_arrow(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark, rows, schema=AD_LOG_SCHEMA):
    return spark.createDataFrame(to_arrow(rows, schema), schema)


def add_parquet_file(table_dir, rows, schema=AD_LOG_SCHEMA):
    """Add one Parquet file to ``table_dir`` and return the directory path."""
    table_dir = Path(table_dir)
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(rows, schema), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(
        table_dir / f"part-{len(list_data_files(table_dir)):04d}.parquet"
    )
    return str(table_dir)


def write_tables(data_dir, **tables):
    """Write all tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        add_parquet_file(
            Path(data_dir) / f"{name}.parquet", tables.get(name, []), schema
        )
    return str(data_dir)


def list_data_files(directory):
    """List Parquet files under ``directory``, skipping hidden (``_`` or ``.`` prefixed) paths."""
    return sorted(
        file
        for file in Path(directory).rglob("*.parquet")
        if not any(
            part.startswith(("_", ".")) for part in file.relative_to(directory).parts
        )
    )
