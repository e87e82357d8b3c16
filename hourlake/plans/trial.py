"""Test the transform on previously staged rows without touching the lake or the job log."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    count_distinct,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from hourlake.fields import (
    HOUR_KEYS,
    SLICE_KEYS,
    FieldKind,
    get_fields_by_kind,
    get_variant_fields,
)
from hourlake.functions.text import is_present
from hourlake.operators.hours import Hour
from hourlake.operators.partitioning import ensure_min_parallelism
from hourlake.operators.transform import (
    to_lake_schema,
    pack_typed,
    select_typed,
    to_stage_schema,
)
from hourlake.plans.isolation import describe
from hourlake.scratch import create_scratch_folder
from hourlake.sources.files import require_disjoint_paths
from hourlake.sources.stage import read_staged
from hourlake.sources.tables import read_table, get_table_path

logger = logging.getLogger(__name__)

STAGED_VIEW = "trial_input"


class TrialError(RuntimeError):
    """A trial could not read its input or write its result."""


def run_trial(
    spark: SparkSession,
    staged_path: str,
    test_path: str,
    hour: Hour | None,
    variant: str = "orig",
) -> DataFrame:
    """Transform one staged hour (all hours if ``hour`` is None) and return the written rows.

    ``staged_path`` points to a stage, a debug copy, a session sample or a table of slices. The
    output overwrites the hour's directory, or ``all_hours``, under ``test_path``. The input stays
    registered as the temp view ``trial_input`` so that it can be compared with the output.
    """
    get_variant_fields(variant)
    require_disjoint_paths(spark, staged_path=staged_path, test_path=test_path)
    output_path = f"{test_path}/{hour.folder if hour else 'all_hours'}"
    try:
        staged_df = read_staged(spark, staged_path, hour)
        staged_df = (
            staged_df.drop(*SLICE_KEYS) if hour else ensure_min_parallelism(staged_df)
        )
        staged_df.createOrReplaceTempView(STAGED_VIEW)
        typed_df = to_lake_schema(
            staged_df, [key for key in SLICE_KEYS if key in staged_df.columns], variant
        )
        typed_df.write.mode("overwrite").parquet(output_path)
    except Exception as error:
        raise TrialError(
            f"trial from {staged_path} to {output_path}: {describe(error)}"
        ) from error
    logger.info("trial of variant %s written to %s", variant, output_path)
    return spark.read.schema(typed_df.schema).parquet(output_path)


def sample_sessions(
    raw_df: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample roughly ``fraction`` of the sessions and return all their rows in the stage schema.

    Sampling uses a hash of the seed and session id, so it needs no shuffle and remains stable
    as rows are added.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the fraction must lie between 0 and 1")
    normalized_hash = (
        shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), "sess"), 11) / 2**53
    )
    return to_stage_schema(
        raw_df.filter(is_present("sess") & (normalized_hash < fraction))
    )


def select_numeric_fields(raw_df: DataFrame) -> DataFrame:
    """Select the hour keys, request token and 21 numeric fields, with lake types and names."""
    numeric_columns = [
        field.column
        for field in get_fields_by_kind(
            FieldKind.BIGINT, FieldKind.INT, FieldKind.DOUBLE
        )
    ]
    columns = [*HOUR_KEYS, "KeyPart", *numeric_columns]
    return select_typed(raw_df, *map(str.lower, columns)).toDF(*columns)


def stage_transform_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all staged slices to the lake schema."""
    staged_df = ensure_min_parallelism(read_table(spark, data_dir, "ad_stage"))
    return pack_typed(to_lake_schema(staged_df, SLICE_KEYS), keep=SLICE_KEYS)


def stage_transform_text_map_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial on all staged slices with the variant that keeps the map as a string."""
    staged_path = get_table_path(data_dir, "ad_stage")
    test_path = create_scratch_folder(spark, "trial")
    return pack_typed(
        run_trial(spark, staged_path, test_path, None, "str"), keep=SLICE_KEYS
    )


def transform_trial_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial on staged hour 20 of 2024-04-08 with the variant that parses the map."""
    staged_path = get_table_path(data_dir, "ad_stage")
    test_path = create_scratch_folder(spark, "trial")
    return pack_typed(
        run_trial(spark, staged_path, test_path, Hour(date(2024, 4, 8), 20), "orig")
    )


def numeric_field_typing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw log's id and measure columns, cast without failing on malformed values."""
    return select_numeric_fields(read_table(spark, data_dir, "ad_log"))


def trial_session_sample_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a 10% session sample as trial input and return the row and hour counts per session."""
    path = create_scratch_folder(spark, "session-sample")
    sample_df = sample_sessions(read_table(spark, data_dir, "ad_log"))
    sample_df.write.parquet(path)
    saved_df = spark.read.schema(sample_df.schema).parquet(path)
    return saved_df.groupBy("sess").agg(
        count("*").alias("sampled_rows"), count_distinct(*HOUR_KEYS).alias("hours")
    )
