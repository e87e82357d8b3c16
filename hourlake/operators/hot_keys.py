"""Salted joins for skewed data with known row counts per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, sequence, when, xxhash64

# Keys with fewer rows than this do not cause straggler tasks.
_HOT_KEY_ROW_THRESHOLD = 10_000


def find_hot_keys(counts_df: DataFrame, key_col: str, count_expr: str) -> list[int]:
    """Return the hashes of the top keys by ``count_expr``, up to the number of shuffle partitions.

    An omitted key is either below the threshold or has no more rows than an average partition.
    """
    hot_keys_df = counts_df.filter(expr(count_expr) >= _HOT_KEY_ROW_THRESHOLD).orderBy(
        expr(count_expr).desc()
    )
    return [
        key_hash
        for (key_hash,) in hot_keys_df.select(xxhash64(key_col)).take(
            _get_shuffle_partitions(counts_df)
        )
    ]


def join_with_salted_hot_keys(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    hot_key_hashes: Sequence[int],
    spread_by: str,
) -> DataFrame:
    """Left-join ``right_df``, salting hot keys by ``spread_by`` to spread them across all tasks.

    Only right-side rows with hot keys are replicated. An inaccurate ``hot_key_hashes`` affects
    partition balance, never correctness.
    """
    num_salts = when(
        xxhash64(join_key).isin(list(hot_key_hashes)), _get_shuffle_partitions(left_df)
    ).otherwise(1)
    salted_df = left_df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated_df = right_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], "left").drop("_salt")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
