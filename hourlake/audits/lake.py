"""Validate a lake against the raw log, or against a lake written by another exporter.

Each hour is aggregated into checksums (sums of 64-bit hashes): one over whole rows and one per
field. The checksums are independent of row order, so the rows themselves are never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, expr, lit, when

from hourlake.fields import FIELD_NAMES, FIELDS, HOUR_KEYS, Field, FieldKind
from hourlake.operators.hours import ALL_HOURS, HourRange
from hourlake.operators.partitioning import ensure_min_parallelism
from hourlake.operators.transform import to_lake_schema
from hourlake.sources.hour_folders import Lake


def verify_lake(
    raw_df: DataFrame, lake: Lake, hours: HourRange = ALL_HOURS
) -> DataFrame:
    """Compare each hour in the range with what an export would publish for it now."""
    expected_df = to_lake_schema(
        ensure_min_parallelism(raw_df.filter(hours.condition()))
    )
    return compare_hours(expected_df, lake.read(hours))


def compare_hours(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Classify each hour of typed rows as equal, different, missing or unexpected in ``actual_df``.

    When the row counts match, ``differing_fields`` lists the fields whose values differ.
    """
    checksums_df = (
        _compute_hashes(expected_df, is_found=False)
        .unionByName(_compute_hashes(actual_df, is_found=True))
        .groupBy(*HOUR_KEYS, "place")
        .agg(
            expr("count_if(NOT is_found) AS expected_rows"),
            expr("count_if(is_found) AS lake_rows"),
            expr("sum(hash) FILTER (WHERE is_found) AS found_sum"),
            expr("sum(hash) FILTER (WHERE NOT is_found) AS expected_sum"),
        )
    )
    hourly_df = checksums_df.groupBy(*HOUR_KEYS, "expected_rows", "lake_rows").agg(
        expr("collect_set(if(found_sum <> expected_sum, place, NULL)) AS places")
    )
    verdict_sql = (
        "CASE WHEN lake_rows = 0 THEN 'missing' WHEN expected_rows = 0 THEN 'unexpected' "
        "WHEN size(places) > 0 THEN 'different' ELSE 'equal' END"
    )
    field_names = lit(list(FIELD_NAMES))
    differing_fields = F.filter(
        field_names, lambda _, index: array_contains("places", index)
    )
    return hourly_df.select(
        *(*HOUR_KEYS, "expected_rows", "lake_rows"),
        expr(verdict_sql).alias("verdict"),
        when(expr("expected_rows = lake_rows"), differing_fields).alias(
            "differing_fields"
        ),
    )


def _compute_hashes(typed_df: DataFrame, is_found: bool) -> DataFrame:
    """Explode each row into a ``hash`` per field plus a final row hash, indexed by ``place``."""
    return (
        typed_df.selectExpr(
            *HOUR_KEYS, f"array({', '.join(map(_value_hash_sql, FIELDS))}) AS hashes"
        )
        .selectExpr(
            *HOUR_KEYS,
            "posexplode_outer(hashes || array(xxhash64(hashes))) AS (place, hash)",
        )
        .withColumns(
            {"hash": col("hash").cast("decimal(20,0)"), "is_found": lit(is_found)}
        )
    )


def _value_hash_sql(field: Field) -> str:
    """Build the SQL expression that hashes a field.

    Spark's hash skips nulls and empty arrays, so arrays and maps are also hashed as strings.
    """
    value_sql = (
        f"map_entries(`{field.column}`)"
        if field.kind is FieldKind.MAP
        else f"`{field.column}`"
    )
    if field.kind in (FieldKind.LIST, FieldKind.MAP):
        return f"xxhash64({value_sql}, CAST({value_sql} AS string))"
    return f"xxhash64({value_sql})"
