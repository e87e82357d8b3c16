"""Projections between the raw, stage and lake schemas. None of them requires a shuffle."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField

from hourlake.fields import (
    FIELD_NAMES,
    HOUR_KEYS,
    FIELD_KINDS,
    Field,
    FieldKind,
    get_fields_by_kind,
    get_variant_fields,
)
from hourlake.functions.casts import cast_to_lake_type


class MissingFieldsError(ValueError):
    """Raised when the input is missing required fields."""

    def __init__(self, names: Sequence[str]):
        super().__init__(f"missing fields: {', '.join(names)}")
        self.names = list(names)


def missing_fields(columns: Iterable[str]) -> list[str]:
    """Return the expected fields that are missing from ``columns``, ignoring case."""
    lowercase_columns = {column.lower() for column in columns}
    return [name for name in FIELD_NAMES if name not in lowercase_columns]


def to_stage_schema(raw_df: DataFrame, keep: Sequence[str] = HOUR_KEYS) -> DataFrame:
    """Select the ``keep`` columns, followed by the 101 fields as strings with lowercase names."""
    return _project(raw_df, [Field(name, FieldKind.TEXT) for name in FIELD_NAMES], keep)


def to_lake_schema(
    df: DataFrame, keep: Sequence[str] = HOUR_KEYS, variant: str = "orig"
) -> DataFrame:
    """Select the ``keep`` columns, followed by the 101 fields with their lake types and names.

    Accepts raw or staged rows and matches field names case-insensitively. Unparseable values
    become null, and no rows are dropped.
    """
    return _project(df, get_variant_fields(variant), keep)


def add_missing_fields(df: DataFrame) -> DataFrame:
    """Add null columns for the fields missing from an older schema."""
    return df.withColumns(
        dict.fromkeys(missing_fields(df.columns), lit(None).cast("string"))
    )


def select_typed(
    df: DataFrame, *names: str, unchanged: Sequence[str] = ()
) -> DataFrame:
    """Select columns by lowercase name, casting numeric, list and map fields to their lake types.

    Columns that are already typed pass through, so callers work on both the raw log and the lake.
    The ``unchanged`` columns come last and are never cast.
    """
    source_fields = _index_fields_by_lowercase_name(df)
    selected_names = [*names, *unchanged]
    if missing := [name for name in selected_names if name not in source_fields]:
        raise MissingFieldsError(missing)

    def build_select_expr(name: str) -> str:
        if (
            FIELD_KINDS.get(name, FieldKind.TEXT) is not FieldKind.TEXT
            and name not in unchanged
        ):
            return _build_cast_expr(source_fields[name], Field(name, FIELD_KINDS[name]))
        return f"`{source_fields[name].name}` AS `{name}`"

    return df.selectExpr(*map(build_select_expr, selected_names))


def unpivot_text_fields(
    raw_df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the named text fields to long format: the ``keep`` columns, ``field`` and ``raw_text``."""
    renamed_df = raw_df.selectExpr(*keep, *(f"`{name}` AS `{name}`" for name in names))
    return renamed_df.unpivot(list(keep), None, "field", "raw_text")


def pack_typed(typed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select Time, KeyPart, ctmap and revenue, and pack the other lake fields into one array per kind."""
    array_exprs = [
        f"array({', '.join(f'`{field.column}`' for field in get_fields_by_kind(kind))}) "
        f"AS {kind.value}_fields"
        for kind in (FieldKind.TEXT, FieldKind.BIGINT, FieldKind.INT, FieldKind.LIST)
    ]
    return typed_df.selectExpr(
        *keep, "`Time`", "KeyPart", "ctmap", "revenue", *array_exprs
    )


def pack_staged(staged_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select time and keypart, and pack all 101 staged fields into a single array."""
    fields_sql = ", ".join(f"`{name}`" for name in FIELD_NAMES)
    return staged_df.selectExpr(
        *keep, "`time`", "keypart", f"array({fields_sql}) AS raw_fields"
    )


def _project(
    df: DataFrame, target_fields: Sequence[Field], keep: Sequence[str]
) -> DataFrame:
    source_fields = _index_fields_by_lowercase_name(df)
    if missing := missing_fields(source_fields):
        raise MissingFieldsError(missing)
    return df.selectExpr(
        *keep, *(_build_cast_expr(source_fields[f.name], f) for f in target_fields)
    )


def _build_cast_expr(source: StructField, target: Field) -> str:
    return f"{cast_to_lake_type(f'`{source.name}`', source.dataType, target.kind)} AS `{target.column}`"


def _index_fields_by_lowercase_name(df: DataFrame) -> dict[str, StructField]:
    return {column.name.lower(): column for column in df.schema}
