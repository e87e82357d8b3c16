"""Deduplicate redelivered rows, no matter how late they arrive, while keeping revised rows."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, monotonically_increasing_id
from pyspark.sql.types import BinaryType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from hourlake.fields import FIELD_NAMES
from hourlake.functions.text import row_digest
from hourlake.operators.transform import select_typed
from hourlake.scratch import store, temporary_folder, create_scratch_folder
from hourlake.sources.batch_folders import BatchPartitionedTable
from hourlake.sources.tables import AD_LOG_SCHEMA, stream_table
from hourlake.streaming.batches import start_foreach_batch

# Each bitmask flags the duplicates among 64 rows. This many cover a billion rows in about 500 MiB.
_MAX_BROADCAST_MASKS = 16_000_000
# Each write task sorts its rows by hour. This many fit in memory with 1 GiB of heap per core.
_MAX_TASK_ROWS = 200_000
# SQL for a row's offset in its partition: the lower 33 bits of monotonically_increasing_id().
_ROW_OFFSET_EXPR = f"number % {2**33:d}"


def passed_rows_table(spark: SparkSession, path: str) -> BatchPartitionedTable:
    """Return the table of deduplicated raw rows, each stored with the digest of its 101 fields."""
    schema = StructType([*AD_LOG_SCHEMA, StructField("digest", BinaryType())])
    return BatchPartitionedTable(spark, path, schema, col("time"), by_hour=True)


def start_deduplication(
    raw: DataFrame, output_table: BatchPartitionedTable, every: str | None = None
) -> StreamingQuery:
    """Deduplicate ``raw`` on all 101 fields and append the new rows to ``output_table``.

    The output table doubles as the deduplication state. Duplicates share an event time, so a batch
    only looks up digests for the hours it contains. Duplicates are detected from digests and row
    ids alone and joined back as bitmasks, which avoids shuffling the full rows. Batches of ``raw``
    must therefore have a deterministic row order, which file sources provide and a shuffle does not.
    """

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A batch's input splits are fixed, so every scan assigns the same row ids.
        rows = batch_df.withColumn("number", monotonically_increasing_id())
        digest = row_digest(FIELD_NAMES).alias("digest")
        with temporary_folder(output_table.spark, "redeliveries") as temp_dir:
            digests = store(
                rows.select(digest, "number", "time"), f"{temp_dir}/digests"
            )
            seen = output_table.earlier_near(digests, batch_id)
            bitmasks = store(
                _build_duplicate_bitmasks(digests, seen), f"{temp_dir}/masks"
            )
            bitmasks = (
                broadcast(bitmasks)
                if bitmasks.count() <= _MAX_BROADCAST_MASKS
                else bitmasks
            )
            rows = _split_large_partitions(rows, digests)
            flagged_rows = rows.withColumn("word", expr("number DIV 64")).join(
                bitmasks, "word", "left"
            )
            new_rows = flagged_rows.filter(
                "getbit(coalesce(copies, 0), int(number % 64)) = 0"
            )
            output_table.append(
                new_rows.withColumn("digest", digest).select(output_table.schema.names),
                batch_id,
            )

    return start_foreach_batch(
        raw, deduplicate_batch, output_table.path, "redeliveries", every
    )


def _split_large_partitions(rows: DataFrame, row_ids: DataFrame) -> DataFrame:
    """Split large partitions into one task per chunk; each rescans the partition and keeps its chunk."""
    (max_offset,) = row_ids.selectExpr(f"coalesce(max({_ROW_OFFSET_EXPR}), 0)").first()
    num_chunks = max_offset // _MAX_TASK_ROWS + 1
    chunk_id = expr(f"({_ROW_OFFSET_EXPR}) DIV {max_offset // num_chunks + 1:d}")
    return reduce(
        DataFrame.union, [rows.filter(chunk_id == i) for i in range(num_chunks)]
    )


def _build_duplicate_bitmasks(digests: DataFrame, seen: DataFrame) -> DataFrame:
    """Build a bitmask of duplicates (``copies``) for each block of 64 row ids (``word``) that has any.

    A row's bit is set unless it is the first occurrence of a digest that is not in ``seen``.
    """
    first_occurrences = digests.groupBy("digest").agg(F.min("number").alias("number"))
    new_digests = first_occurrences.join(seen, "digest", "left_anti")
    return (
        digests.select("number")
        .union(new_digests.select("number"))
        .groupBy(expr("number DIV 64 AS word"))
        .agg(expr("bit_xor(shiftleft(1L, int(number % 64))) AS copies"))
        .filter("copies <> 0")
    )


def stream_drop_redeliveries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log into a deduplicated table and return its rows."""
    output_table = passed_rows_table(spark, create_scratch_folder(spark, "passed-rows"))
    start_deduplication(
        stream_table(spark, data_dir, "ad_log"), output_table
    ).awaitTermination()
    output_columns = (
        "time",
        "keypart",
        "timeusec2",
        "siteid",
        "viewable",
        "click",
        "revenue",
    )
    return select_typed(output_table.read(), *output_columns)
