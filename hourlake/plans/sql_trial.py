"""Run a candidate SQL transform and compare its output with that of the current transform."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    lit,
    map_entries,
    posexplode,
    sort_array,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from hourlake.fields import FIELDS, SLICE_KEYS, FieldKind
from hourlake.functions.casts import parse_array_map, cast_to_lake_type
from hourlake.operators.hours import ALL_HOURS, HourRange
from hourlake.operators.partitioning import ensure_min_parallelism
from hourlake.operators.transform import to_lake_schema
from hourlake.plans.isolation import describe
from hourlake.plans.trial import STAGED_VIEW, TrialError
from hourlake.scratch import materialize, create_scratch_folder
from hourlake.sources.files import require_disjoint_paths
from hourlake.sources.stage import read_staged
from hourlake.sources.tables import get_table_path


def run_sql_trial(
    spark: SparkSession,
    staged_path: str,
    test_path: str,
    sql: str,
    hours: HourRange = ALL_HOURS,
) -> DataFrame:
    """Overwrite ``test_path/candidate`` with the result of ``sql`` and return its field comparison.

    The query reads the staged rows for ``hours`` from the ``trial_input`` view. Invalid SQL or a
    non-query statement raises ``TrialError`` before anything is executed or written. See
    ``compare_fields`` for the returned columns.
    """
    require_disjoint_paths(spark, staged_path=staged_path, test_path=test_path)
    staged_df = ensure_min_parallelism(
        read_staged(spark, staged_path).filter(hours.condition())
    )
    staged_df.createOrReplaceTempView(STAGED_VIEW)
    try:
        # Wrap in a subquery to reject commands such as DROP, which Spark would execute eagerly.
        candidate_df = spark.sql(f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n)")
    except AnalysisException as error:
        raise TrialError(
            f"the candidate is no valid query: {describe(error)}"
        ) from error
    if len({name.lower() for name in candidate_df.columns}) < len(candidate_df.columns):
        raise TrialError("the candidate has two columns of one name")
    output_path = f"{test_path}/candidate"
    candidate_df.write.mode("overwrite").parquet(output_path)
    return compare_fields(
        to_lake_schema(staged_df, keep=[]),
        spark.read.parquet(output_path).drop(*SLICE_KEYS),
    )


def compare_fields(current_df: DataFrame, trial_df: DataFrame) -> DataFrame:
    """Return each side's type and non-null count for every field in either, by lowercase name.

    Where the types match, ``changed_values`` is the size of the multiset difference (trial minus
    current), including nulls. Checksums identify the changed fields first, so only their values
    are shuffled.
    """
    dfs_by_side = {"current": current_df, "trial": trial_df}
    summaries = [_summarize_fields(df, side) for side, df in dfs_by_side.items()]
    fields_df = materialize(
        summaries[0].join(summaries[1], "field", "full"), "trial-fields"
    )
    types_match = col("current_type") == col("trial_type")
    mismatched_df = fields_df.filter(types_match & F.expr("current_sum <> trial_sum"))
    changed_fields = [row.field for row in mismatched_df.collect()]

    signed_df = _values(trial_df, changed_fields).withColumn("sign", lit(1))
    signed_df = signed_df.union(
        _values(current_df, changed_fields).withColumn("sign", lit(-1))
    )
    change_counts_df = (
        signed_df.groupBy("field", "value")
        .agg(F.expr("greatest(sum(sign), 0) AS excess"))
        .groupBy("field")
        .agg(F.sum("excess").alias("excess"))
    )
    return fields_df.join(change_counts_df, "field", "left").select(
        *("field", "current_type", "trial_type", "current_values", "trial_values"),
        when(types_match, zeroifnull("excess")).alias("changed_values"),
    )


def _summarize_fields(df: DataFrame, side: str) -> DataFrame:
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}
    schema_df = df.sparkSession.sql(
        "SELECT inline(arrays_zip(CAST(:names AS array<string>), CAST(:types AS array<string>)))",
        args={"names": lit(list(dtypes)), "types": lit(list(dtypes.values()))},
    )
    totals = _values(df, list(dtypes)).groupBy("field")
    totals = totals.agg(
        count("value").alias(f"{side}_values"),
        F.sum(xxhash64("value").cast("decimal(20,0)")).alias(f"{side}_sum"),
    )
    return (
        schema_df.toDF("field", f"{side}_type").join(totals, "field", "left").fillna(0)
    )


def _values(df: DataFrame, column_names: list[str]) -> DataFrame:
    """Unpivot the given columns into ``field`` and ``value``, with values as canonical strings."""
    fields_by_name = {field.name.lower(): field for field in df.schema}
    string_values = array(
        *(_cast_to_string(fields_by_name[name]) for name in column_names)
    ).cast("array<string>")
    field_col = get(lit(column_names).cast("array<string>"), "pos").alias("field")
    unpivoted_df = df.select(posexplode(string_values)).select(
        field_col, col("col").alias("value")
    )
    return unpivoted_df if column_names else unpivoted_df.limit(0)


def _cast_to_string(field: StructField) -> Column:
    value = col(f"`{field.name.replace('`', '``')}`")
    match field.dataType:
        case MapType():
            return to_json(sort_array(map_entries(value)))
        case ArrayType() | StructType():
            return to_json(value)
        case DoubleType() | FloatType():
            # Adding zero normalizes -0.0 to 0.0.
            return (value + 0.0).cast("string")
    return value.cast("string")


def build_widening_candidate_sql() -> str:
    """Build the SQL for a candidate transform.

    It keeps the map as a string, widens two ids to bigint, casts the reserve price to double,
    nulls empty user ids, drops ``hb_crid`` and promotes the targeting key ``topic`` to a column.
    """
    field_kinds = {field.name: field.kind for field in FIELDS} | {
        "ctmap": FieldKind.TEXT,
        "gfpcontentid": FieldKind.BIGINT,
        "adxaccountid": FieldKind.BIGINT,
        "sellerreserveprice": FieldKind.DOUBLE,
    }
    del field_kinds["hb_crid"]
    exprs = {
        name: cast_to_lake_type(f"`{name}`", StringType(), kind)
        for name, kind in field_kinds.items()
    }
    exprs["userid"] = "nullif(userid, '')"
    exprs["topic"] = f"try_element_at({parse_array_map('ctmap')}, 'topic')"
    select_list = ", ".join(f"{expr} AS `{name}`" for name, expr in exprs.items())
    return f"SELECT {', '.join(SLICE_KEYS)}, {select_list} FROM {STAGED_VIEW}"


def trial_sql_comparison_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a candidate transform on all staged slices and return the per-field comparison."""
    staged_path = get_table_path(data_dir, "ad_stage")
    test_path = create_scratch_folder(spark, "trial")
    return run_sql_trial(spark, staged_path, test_path, build_widening_candidate_sql())
