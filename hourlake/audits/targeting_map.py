"""Audit the targeting map's contents, parse failures and consistency with the list columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    expr,
    length,
    posexplode_outer,
)

from hourlake.audits.values import fill_missing_fields
from hourlake.fields import SLICE_KEYS, FieldKind, get_fields_by_kind
from hourlake.functions.casts import parse_string_array
from hourlake.functions.measures import most_frequent, total
from hourlake.operators.partitioning import ensure_min_parallelism
from hourlake.operators.transform import unpivot_text_fields, select_typed
from hourlake.sources.tables import read_table

_LIST_NAMES = [field.name for field in get_fields_by_kind(FieldKind.LIST)]


def compare_map_variants(stage_df: DataFrame) -> DataFrame:
    """Count each slice's rows by whether the map string is null, unparseable, empty or parsed."""
    verdict_sql = (
        "CASE WHEN chars IS NULL THEN 'absent' WHEN ctmap IS NULL THEN 'lost' "
        "WHEN size(ctmap) = 0 THEN 'empty' ELSE 'parsed' END AS verdict"
    )
    value_count_sql = "aggregate(map_values(ctmap), 0L, (sum, list) -> sum + coalesce(array_size(list), 0))"
    return (
        select_typed(
            stage_df.withColumn("chars", length("ctmap")), *SLICE_KEYS, "chars", "ctmap"
        )
        .groupBy(*SLICE_KEYS, expr(verdict_sql))
        .agg(
            count("*").alias("staged_rows"),
            total("chars").alias("text_chars"),
            total(expr("array_size(map_keys(ctmap))")).alias("map_keys"),
            total(expr(value_count_sql)).alias("map_values"),
        )
    )


def build_targeting_key_catalog(ad_log_df: DataFrame) -> DataFrame:
    """Summarize each map key: row count, date range, value stats and whether it has a column."""
    value_counts_df = (
        select_typed(ad_log_df, "data_date", "ctmap")
        .select("data_date", explode_outer("ctmap").alias("targeting_key", "list"))
        .filter("targeting_key IS NOT NULL")
        .select(
            "data_date",
            "targeting_key",
            posexplode_outer("list").alias("place", "value"),
        )
        .groupBy("targeting_key", "value")
        .agg(
            count("*").alias("occurrences"),
            expr("count_if(coalesce(place, 0) = 0) AS lists_begun"),
            F.min("data_date").alias("first_date"),
            F.max("data_date").alias("last_date"),
        )
    )
    return (
        value_counts_df.groupBy("targeting_key")
        .agg(
            F.sum("lists_begun").alias("log_rows"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            count("value").alias("distinct_values"),
            most_frequent("value", "occurrences").alias("top_value"),
        )
        .withColumn("has_column", col("targeting_key").isin(_LIST_NAMES))
    )


def targeting_column_agreement(raw_df: DataFrame) -> DataFrame:
    """Compare each list field with the map entry of the same name, in rows that have a map.

    Rows are pre-aggregated by raw string and map entry, so each pair is parsed and compared once.
    """
    count_conditions = {
        "both_null": "list IS NULL AND entry IS NULL",
        "column_only": "list IS NOT NULL AND entry IS NULL",
        "map_only": "list IS NULL AND entry IS NOT NULL",
        "equal_rows": "list = entry",
        "different_rows": "list <> entry",
    }
    # Rows without a map count as 0. A filter would be pushed down and parse each map twice.
    counts_df = (
        unpivot_text_fields(
            select_typed(raw_df, "ctmap", unchanged=_LIST_NAMES),
            _LIST_NAMES,
            keep=["ctmap"],
        )
        .groupBy("field", "raw_text", expr("try_element_at(ctmap, field) AS entry"))
        .agg(count("ctmap").alias("n"))
        .withColumn("list", expr(parse_string_array("raw_text")))
        .groupBy("field")
        .agg(
            *(
                expr(f"sum(if({condition}, n, 0)) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )
    return fill_missing_fields(counts_df, _LIST_NAMES, list(count_conditions))


def map_variant_comparison_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize targeting map parse results per staged slice."""
    return compare_map_variants(read_table(spark, data_dir, "ad_stage"))


def targeting_key_catalog_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog of the keys in the targeting map."""
    return build_targeting_key_catalog(
        ensure_min_parallelism(read_table(spark, data_dir, "ad_log"))
    )


def targeting_column_agreement_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the list columns match the map entries of the same name."""
    return targeting_column_agreement(
        ensure_min_parallelism(read_table(spark, data_dir, "ad_log"))
    )
