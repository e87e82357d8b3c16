"""Shared helpers for corpus operators on a documents table ``(doc_id, text, ...)``.

Operators read only the columns they reference. Those that return whole rows pack them into a
struct during processing, so extra columns can have any name without causing collisions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, row_number, struct, xxhash64

from hourlake.sources.tables import read_table

# Treat null text as empty and convert invalid UTF-8 bytes to replacement characters.
TEXT = "make_valid_utf8(coalesce(CAST(text AS STRING), ''))"
DOC_ID = "CAST(doc_id AS BIGINT)"


def document_key_sql(*content_cols: str) -> str:
    """Build the SQL for a key that distinguishes documents even if ids are null or duplicated.

    The key is a struct, so joins on it are null-safe. It is cast to the type it has once stored;
    otherwise a join with a stored key would add a cast and could not reuse an earlier shuffle of
    the texts.
    """
    digest = f"xxhash64({', '.join(content_cols)})"
    return f"CAST(struct(doc_id, {digest}) AS struct<doc_id: bigint, digest: bigint>)"


KEY = document_key_sql("text")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def pack_rows(docs: DataFrame, key_sql: str = KEY) -> DataFrame:
    """Return each document as a ``key`` and a ``row`` struct holding all its columns."""
    return docs.select(expr(key_sql).alias("key"), struct("*").alias("row"))


def pack_unique_rows(docs: DataFrame, key_sql: str = KEY) -> DataFrame:
    """Apply ``pack_rows`` and deduplicate by key, choosing deterministically by row hash."""
    key_window = Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    ranked = pack_rows(docs, key_sql).withColumn(
        "number", row_number().over(key_window)
    )
    return ranked.filter("number = 1").drop("number")


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in ``rejected``, unchanged."""
    return (
        pack_rows(docs).join(rejected.select("key"), "key", "left_anti").select("row.*")
    )
