"""Load the ``.sql`` files stored alongside the queries.

Each file is a DuckDB reference implementation of the query with the same name, and the tests
compare their results. A file may use the input tables and the views defined here. The views share
only the field list with the Spark code, not any logic. No job depends on DuckDB.

DuckDB's JSON parser accepts a trailing comma and rejects text after the closing bracket, whereas
the lake does the opposite. Those cases are tested without SQL.
"""

import re
from collections.abc import Iterable
from pathlib import Path

from hourlake.fields import FIELD_NAMES, FIELDS, Field, FieldKind, get_fields_by_kind

_OLD_LAYOUT_FIELDS = 84


def _cast_field_sql(field: Field) -> str:
    column = f'"{field.name}"'
    trimmed = f"trim({column}, ' ')"
    json_expr = f"TRY_CAST({column} AS JSON)"
    match field.kind:
        case FieldKind.BIGINT | FieldKind.INT:
            digits = f"regexp_extract({trimmed}, '^([+-]?[0-9]+)([.][0-9]*)?$', 1)"
            return f"TRY_CAST({digits} AS {field.kind.value})"
        case FieldKind.DOUBLE:
            pattern = (
                "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity"
            )
            return f"if(regexp_full_match({trimmed}, '{pattern}'), TRY_CAST({column} AS DOUBLE), NULL)"
        case FieldKind.LIST:
            return f"if(json_type({json_expr}) = 'ARRAY', {json_expr} ->> '$[*]', NULL)"
        case FieldKind.MAP:
            keys = f"json_keys({json_expr})"
            values = f"json_extract({json_expr}, '$.*')"
            return f"""CASE
                WHEN json_type({json_expr}) = 'OBJECT'
                 AND list_has_all(['ARRAY', 'NULL'], json_type({json_expr}, '$.*'))
                THEN map_from_entries(list_filter(
                    list_zip({keys}, list_transform({values},
                        lambda v: if(json_type(v) = 'ARRAY', v ->> '$[*]', NULL))),
                    lambda entry, i: NOT list_contains({keys}[i + 1:], entry[1])))
                END"""
    return column


def _typed_view_sql(source: str) -> str:
    casts = ", ".join(
        f'{_cast_field_sql(f)} AS "{f.name}"'
        for f in FIELDS
        if f.kind is not FieldKind.TEXT
    )
    arrays = ", ".join(
        f"{_column_list_sql(field.name for field in get_fields_by_kind(kind))} AS {kind.value}_fields"
        for kind in (FieldKind.TEXT, FieldKind.BIGINT, FieldKind.INT, FieldKind.LIST)
    )
    return (
        f"SELECT *, if(isfinite(revenue), revenue, NULL) AS money, {arrays} "
        f"FROM (SELECT * REPLACE ({casts}), ctmap AS ctmap_text FROM {source})"
    )


def _column_list_sql(col_names: Iterable[str]) -> str:
    return "[" + ", ".join(f'"{name}"' for name in col_names) + "]"


def _unpivot_fields_sql(fields: list[Field], template: str) -> str:
    """Build SQL that unpivots fields; ``template`` may use {name}, {kind}, {text} and {typed}."""
    return " UNION ALL ".join(
        "SELECT "
        + template.format(
            name=f.name, kind=f.kind.value, text=f'"{f.name}"', typed=_cast_field_sql(f)
        )
        + " FROM ad_log"
        for f in fields
    )


def _padded_old_stage_sql() -> str:
    """Build SQL that reads the old stage schema as strings, with nulls for missing fields."""
    existing = [
        f'CAST("{name}" AS VARCHAR) AS "{name}"'
        for name in FIELD_NAMES[:_OLD_LAYOUT_FIELDS]
    ]
    missing = [
        f'CAST(NULL AS VARCHAR) AS "{name}"'
        for name in FIELD_NAMES[_OLD_LAYOUT_FIELDS:]
    ]
    return f"SELECT data_date, data_hour, job_run_id, {', '.join(existing + missing)} FROM ad_stage_old"


# Listed in dependency order: a view may reference only the views defined before it.
VIEWS = {
    "loads": """
        SELECT *,
            coalesce(row_count > 10, false) AND process_started_at IS NULL
                AND processor_job_id IS NULL AS claimable,
            coalesce(status = 'Running', false) AND process_started_at IS NOT NULL
                AND process_completed_at IS NULL AS blocking,
            coalesce(status = 'Done', false) AS done
        FROM job_log""",
    "due_hours": """
        SELECT data_date, data_hour FROM loads
        GROUP BY ALL HAVING bool_or(claimable) AND NOT bool_or(blocking)""",
    "last_runs": """
        SELECT data_date, data_hour, processor_job_id AS job_run_id
        FROM job_log WHERE status = 'Done'
        QUALIFY row_number() OVER (PARTITION BY data_date, data_hour
            ORDER BY process_completed_at DESC NULLS LAST, processor_job_id DESC NULLS LAST) = 1""",
    "merged_log": """
        SELECT * EXCLUDE (changed_at)
        FROM (SELECT *, 0 AS version FROM job_log UNION ALL BY NAME FROM job_log_changes)
        QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY version DESC) = 1""",
    "staged_log": f"""
        SELECT *, {_column_list_sql(FIELD_NAMES)} AS raw_fields
        FROM (SELECT * REPLACE (strftime("time", '%Y-%m-%d-%H:%M:%S') AS "time"),
                     "time" AS request_time
              FROM ad_log)""",
    "staged_slices": f"SELECT *, {_column_list_sql(FIELD_NAMES)} AS raw_fields FROM ad_stage",
    "widened_old_stage": _padded_old_stage_sql(),
    "typed_log": _typed_view_sql("staged_log"),
    "typed_stage": _typed_view_sql("ad_stage"),
    "typed_old_stage": _typed_view_sql("widened_old_stage"),
    "typed_lake": """
        SELECT * EXCLUDE (entries) REPLACE (map_from_entries(list_filter(entries,
                   lambda entry, i: entry.key NOT IN [e.key FOR e IN entries[i + 1:]])) AS ctmap),
               if(isfinite(revenue), revenue, NULL) AS money
        FROM (SELECT *, [e FOR e IN ctmap IF e.key IS NOT NULL] AS entries FROM ad_lake)""",
    "source_hours": """
        SELECT data_date, data_hour, count(*) AS source_rows, coalesce(sum(money), 0) AS revenue
        FROM typed_log GROUP BY ALL""",
    "field_values": _unpivot_fields_sql(
        [field for field in FIELDS if field.kind is not FieldKind.TEXT],
        "data_date, data_hour, keypart, timeusec2 AS timeusec2_text, '{name}' AS field, "
        "'{kind}' AS kind, {text} AS raw_text, ({typed}) IS NOT NULL AS readable",
    ),
    "list_names": "SELECT unnest({0}) AS field, generate_subscripts({0}, 1) AS place".format(
        [field.name for field in get_fields_by_kind(FieldKind.LIST)]
    ),
}


def load_sql(path: str | Path) -> str:
    return with_views(Path(path).read_text(encoding="utf-8"))


def with_views(query: str) -> str:
    """Prepend CTEs for the views that ``query`` depends on."""
    statement = f"SELECT * FROM (\n{query}\n)"
    ctes: list[str] = []
    for name, view_sql in reversed(VIEWS.items()):
        if re.search(rf"\b{name}\b", " ".join([statement, *ctes])):
            ctes.insert(0, f"{name} AS NOT MATERIALIZED ({view_sql})")
    return f"WITH {', '.join(ctes)}\n{statement}" if ctes else statement
