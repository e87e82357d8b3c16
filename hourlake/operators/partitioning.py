"""Repartitioning strategies that balance rows across tasks."""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from hourlake.fields import HOUR_KEYS
from hourlake.operators.hours import (
    HOUR_NUMBER,
    MAX_LISTED_HOURS,
    Hour,
    count_rows_by_hour,
)

# Bounds on the log rows per salt bucket for a large hour. The maximum is about 50 MiB.
_MAX_PIECE_ROWS = 350_000
_MIN_SALT_BUCKET_ROWS = 2_000
# Small hours share a task until it reaches this many rows. A higher limit would not increase file sizes.
_SHARED_TASK_ROWS = 40_000


def cluster_by_hour(
    df: DataFrame, sizes: Mapping[Hour, int] | None = None
) -> DataFrame:
    """Repartition log rows so an hour-partitioned write produces few files and uses all cores.

    Pass per-hour row counts as ``sizes`` if they are known; otherwise they are computed.
    """
    sizes = count_rows_by_hour(df) if sizes is None else sizes
    rows_per_core = math.ceil(sum(sizes.values()) / _cores(df))
    bucket_rows = min(max(rows_per_core, _MIN_SALT_BUCKET_ROWS), _MAX_PIECE_ROWS)
    return repartition_by_hour_size(
        df, sizes, bucket_rows, shared_size=min(bucket_rows, _SHARED_TASK_ROWS)
    )


def repartition_by_hour_size(
    df: DataFrame,
    sizes: Mapping[Hour, int],
    bucket_size: int,
    fixed_order: bool = False,
    shared_size: int | None = None,
) -> DataFrame:
    """Repartition log rows into balanced tasks, given the size of each hour in rows or bytes.

    Hours larger than ``bucket_size`` are salted across dedicated tasks. Other hours are not split,
    and are packed into a task until it reaches ``shared_size`` (default: ``bucket_size``).
    Inaccurate or missing sizes can cause skew but never data loss.

    Partitioning must be deterministic across task retries. The salt is therefore based on row
    position only with ``fixed_order``, which is safe for file sources but not for databases.
    Otherwise it is a hash of the event key. Both are offset by the input partition id. Salting
    prevents predicate pushdown, so apply filters first.
    """
    if not sizes:
        return df
    sizes = {hour: max(size, 1) for hour, size in sizes.items()}
    size_per_core = Fraction(sum(sizes.values()), _cores(df))
    task_size = min(Fraction(shared_size or bucket_size), size_per_core)
    route_values, task_offset = [], Fraction(0)
    for hour in sorted(sizes, key=sizes.get, reverse=True):
        num_buckets = math.ceil(sizes[hour] / bucket_size)
        route_values.append(
            f"({hour.number:d}L, {int(task_offset):d}, {num_buckets:d})"
        )
        task_offset += (
            num_buckets if num_buckets > 1 else min(sizes[hour] / task_size, 1)
        )
    routes = df.sparkSession.sql(
        f"VALUES {', '.join(route_values)} AS routes(number, task, pieces)"
    )
    routes = broadcast(routes) if len(route_values) <= MAX_LISTED_HOURS else routes

    salt = (
        monotonically_increasing_id() if fixed_order else F.hash("keypart", "timeusec2")
    )
    salted_df = df.select(
        struct("*").alias("row"),
        expr(HOUR_NUMBER).alias("number"),
        (salt.cast("bigint") % 2**31 + spark_partition_id()).alias("salt"),
    )
    return (
        salted_df.join(routes, "number", "left")
        .selectExpr("row.*", "coalesce(int(task + pmod(salt, pieces)), 0) AS _task")
        .repartitionById(math.ceil(task_offset), "_task")
        .drop("_task")
    )


def rebalance_by_hour(rows: DataFrame) -> DataFrame:
    """Cluster by hour when counting rows up front is expensive. Spark splits large hours by byte size."""
    return rows.hint("rebalance", *HOUR_KEYS)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition to one task per core if at least half would be idle. Use before expensive parsing."""
    num_partitions = df.select().rdd.getNumPartitions()
    return df.repartition(_cores(df)) if 0 < 2 * num_partitions <= _cores(df) else df


def _cores(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism
