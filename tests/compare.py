"""Compare query results regardless of row order, and run each query's reference SQL in DuckDB."""

import inspect
import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb

from hourlake.duckdb_sql import load_sql, with_views
from hourlake.fields import HOUR_KEYS
from hourlake.operators.hours import Hour

TABLES = ("ad_log", "ad_stage", "ad_stage_old", "ad_lake", "job_log", "job_log_changes")

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
    "array<int>": "INTEGER[]",
    "array<bigint>": "BIGINT[]",
    "array<array<string>>": "VARCHAR[][]",
    "map<string,array<string>>": "MAP(VARCHAR, VARCHAR[])",
}


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def run_duckdb_query(data_dir, query):
    """Run a DuckDB query, which may reference the shared views, and return its rows."""
    return connect_duckdb(data_dir).sql(with_views(query)).fetchall()


def get_sql_path(query) -> Path:
    """Return the path of a query function's reference SQL file, which may not exist."""
    name = query.__name__.removesuffix("_query")
    return Path(inspect.getfile(query)).with_name(f"{name}.sql")


def assert_matches_sql(spark, query, data_dir):
    result = query(spark, str(data_dir))
    connection = connect_duckdb(data_dir)
    expected = connection.sql(load_sql(get_sql_path(query)))
    assert result.columns == expected.columns
    actual_types = [
        _DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in result.dtypes
    ]
    assert actual_types == [str(sql_type) for sql_type in expected.types]
    assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, with a float tolerance to allow for summation order."""
    actual, expected = (
        sorted(map(_plain, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _plain(value):
    if isinstance(value, dict):
        return tuple(sorted((key, _plain(item)) for key, item in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_plain, value))
    return value


def _sort_key(row):
    exact_values = [None if isinstance(value, float) else value for value in row]
    rounded_floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return repr(exact_values), rounded_floats


def _same(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def count_rows_per_hour(df):
    return {
        Hour.of(row): row["count"] for row in df.groupBy(HOUR_KEYS).count().collect()
    }


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
