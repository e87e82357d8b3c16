"""Data quality audits of the raw log: value profiles, cast failures and drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    sqrt,
    unix_date,
    when,
    xxhash64,
)

from hourlake.fields import (
    FIELD_NAMES,
    FIELD_KINDS,
    PARSED_FIELDS,
    FieldKind,
    get_fields_by_kind,
)
from hourlake.functions.casts import is_parseable, parse_string_array
from hourlake.functions.measures import most_frequent, safe_divide, total
from hourlake.functions.text import is_present
from hourlake.operators.partitioning import ensure_min_parallelism
from hourlake.operators.transform import unpivot_text_fields
from hourlake.sources.tables import read_table

_TEXT_NAMES = [name for name in FIELD_NAMES if name != "time"]

# A shift of more than this many standard errors is considered statistically significant.
_Z_SCORE_THRESHOLD = 5

# Distinct counts are estimated from this many hash buckets, with a standard error of 1.6%.
_HASH_BUCKETS = 4_096

# High-cardinality fields. To keep their values out of the shuffle, they are validated during the
# scan, and all parseable values are replaced with a single placeholder.
_PLACEHOLDER_VALUES = {
    "timeusec2": "0",
    "revenue": "0",
    "ctmap": "{}",
    "audiencesegmentids": "[]",
}


def list_value_counts(raw_df: DataFrame) -> DataFrame:
    """Count each element's occurrences and the rows that contain it, per list field.

    A few strings account for most rows, so they are pre-aggregated and parsed once. Each array is
    concatenated with its deduplicated copy, so one explode gives both occurrence and row counts.
    """
    unpivoted_df = unpivot_text_fields(
        raw_df, [field.name for field in get_fields_by_kind(FieldKind.LIST)]
    )
    return (
        unpivoted_df.filter("raw_text IS NOT NULL")
        .groupBy("field", "raw_text")
        .agg(count("*").alias("n"))
        .selectExpr("field", "n", f"{parse_string_array('raw_text')} AS list")
        .selectExpr(
            "field", "n", "size(list) AS length", "list || array_distinct(list) AS both"
        )
        .selectExpr(
            "field", "n", "length", "posexplode_outer(both) AS (place, element)"
        )
        .filter("place IS NOT NULL")
        .groupBy("field", "element")
        .agg(
            expr("sum(n) FILTER (WHERE place < length) AS occurrences"),
            expr("sum(n) FILTER (WHERE place >= length) AS log_rows"),
        )
    )


def typing_loss_audit(raw_df: DataFrame) -> DataFrame:
    """Count null, valid and unparseable values per day and parsed field.

    Also reports the most frequent unparseable value. A spike in a field's loss rate is the first
    sign of an upstream format change. Values are aggregated before validation, so each distinct
    string is checked once per day.
    """
    placeholder_columns = {
        name: expr(
            f"if({is_parseable(name, FIELD_KINDS[name])}, '{placeholder}', {name})"
        )
        for name, placeholder in _PLACEHOLDER_VALUES.items()
    }
    field_names = [field.name for field in PARSED_FIELDS]
    parseable_cases_sql = " ".join(
        f"WHEN field IN ({', '.join(repr(field.name) for field in get_fields_by_kind(kind))}) "
        f"THEN {is_parseable('raw_text', kind)}"
        for kind in FieldKind
        if kind is not FieldKind.TEXT
    )
    counts_df = (
        unpivot_text_fields(
            raw_df.withColumns(placeholder_columns), field_names, keep=["data_date"]
        )
        .groupBy("data_date", "field", "raw_text")
        .agg(count("*").alias("n"))
        .withColumn(
            "lost_text", expr(f"if(CASE {parseable_cases_sql} END, NULL, raw_text)")
        )
        .groupBy("data_date", "field")
        .agg(
            expr("sum(if(raw_text IS NULL, n, 0)) AS null_values"),
            expr(
                "sum(if(raw_text IS NOT NULL AND lost_text IS NULL, n, 0)) AS typed_values"
            ),
            expr("sum(if(lost_text IS NULL, 0, n)) AS lost_values"),
            most_frequent("lost_text", "n").alias("commonest_lost_text"),
        )
    )
    loss_rate = safe_divide("lost_values", expr("lost_values + typed_values")).alias(
        "loss_rate"
    )
    return counts_df.select(*counts_df.columns[:-1], loss_rate, "commonest_lost_text")


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Compute null, empty and approximate distinct counts and maximum length per text field.

    Each value is hashed to a bucket and a number between 0 and 1. The more distinct values a bucket
    has, the closer its minimum is to 0, which gives the estimate (Giroire, "Order statistics
    and estimating cardinalities of massive data sets", 2009). Unlike Spark's sketch functions, this
    is a plain aggregate that stays in whole-stage codegen, which matters at 100 values per row.
    """
    digest = when(col("raw_text").isNotNull(), xxhash64("raw_text"))
    buckets_df = (
        unpivot_text_fields(raw_df, _TEXT_NAMES)
        .select("field", digest.alias("digest"), length("raw_text").alias("chars"))
        .groupBy("field", pmod("digest", lit(_HASH_BUCKETS)))
        .agg(
            expr("count_if(chars IS NULL) AS null_values"),
            expr("count_if(chars = 0) AS empty_values"),
            F.max("chars").alias("max_chars"),
            (F.min(shiftrightunsigned("digest", 12)) / 2**52).alias("least_point"),
        )
    )
    # Empty buckets are treated as having a minimum of 1.
    nonempty_buckets = count("least_point")
    sum_of_minima = total("least_point") + _HASH_BUCKETS - nonempty_buckets
    profile_df = buckets_df.groupBy("field").agg(
        F.sum("null_values").alias("null_values"),
        F.sum("empty_values").alias("empty_values"),
        F.max("max_chars").alias("max_chars"),
        F.round(_HASH_BUCKETS * nonempty_buckets / sum_of_minima)
        .cast("bigint")
        .alias("distinct_values"),
    )
    return fill_missing_fields(
        profile_df, _TEXT_NAMES, ["null_values", "empty_values", "distinct_values"]
    )


def fill_missing_fields(
    field_stats_df: DataFrame, field_names: list[str], count_columns: list[str]
) -> DataFrame:
    """Return a row for each of ``field_names``, filling missing ``count_columns`` with zero."""
    fields_df = field_stats_df.sparkSession.sql(
        "SELECT explode(split(?, ' ')) AS field", [" ".join(field_names)]
    )
    return fields_df.join(field_stats_df, "field", "left").fillna(0, count_columns)


def field_drift(raw_df: DataFrame, min_shift: float = 0.05) -> DataFrame:
    """Compare each text field's daily fill rate with its rate over the previous seven days.

    A field has ``drifted`` if the change exceeds ``min_shift`` and is statistically significant.
    This detects fields that upstream stops sending, which wouldn't show up as cast failures.
    """
    baseline_window = (
        Window.partitionBy("field").orderBy(unix_date("data_date")).rangeBetween(-7, -1)
    )
    daily_df = (
        unpivot_text_fields(raw_df, _TEXT_NAMES, keep=["data_date"])
        .groupBy("data_date", "field")
        .agg(count("*").alias("n"), count_if(is_present("raw_text")).alias("filled"))
        .withColumns(
            {
                f"past_{name}": F.sum(name).over(baseline_window)
                for name in ("n", "filled")
            }
        )
    )
    fill_rate = expr("filled / n")
    baseline_rate = expr("past_filled / past_n")
    pooled_rate = expr("(filled + past_filled) / (n + past_n)")
    margin_of_error = _Z_SCORE_THRESHOLD * sqrt(
        pooled_rate * (1 - pooled_rate) * expr("1 / n + 1 / past_n")
    )
    return daily_df.select(
        *(
            "data_date",
            "field",
            fill_rate.alias("filled_share"),
            baseline_rate.alias("usual_share"),
        ),
        (
            F.abs(fill_rate - baseline_rate) > greatest(lit(min_shift), margin_of_error)
        ).alias("drifted"),
    )


def list_value_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each of the 29 list fields."""
    return list_value_counts(read_table(spark, data_dir, "ad_log"))


def typing_loss_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that become null when cast, per day and field."""
    return typing_loss_audit(
        ensure_min_parallelism(read_table(spark, data_dir, "ad_log"))
    )


def approx_column_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 100 raw text fields."""
    return profile_columns(
        ensure_min_parallelism(read_table(spark, data_dir, "ad_log"))
    )


def field_drift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sudden changes in each field's daily fill rate."""
    return field_drift(ensure_min_parallelism(read_table(spark, data_dir, "ad_log")))
