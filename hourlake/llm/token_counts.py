"""Incrementally maintain token totals by source, language and tokenizer version from signed deltas.

Recounting a corpus after every change requires a full scan. Totals are additive, so only the
changed documents are needed: inserts are positive deltas, deletes are negative deltas, and an
update is both. A rollup is stored as a directory::

    batches/<id>/      one batch's deltas, summed per group and committed by an atomic rename
    totals/<n>-<x>/    a snapshot of the totals over n batches, with their ids

Sums are order-independent, so writers need no lock. Commits are idempotent: a batch whose id
already exists is skipped. Readers add any batches missing from the latest snapshot, so a crash at
any point loses no committed data. The file system must support atomic renames.

Edge cases: null and empty texts count as documents with 0 tokens. A null source or language is
grouped like any other value. Duplicate rows are each counted, and null counts are treated as 0.
Groups whose totals are all 0 are omitted. Deleting rows that were never inserted produces negative
totals. An empty batch still consumes its id.
"""

import json
import re
import uuid
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hourlake.llm.documents import DOC_ID, TEXT
from hourlake.llm.tasks import map_texts
from hourlake.llm.tokenizer import CHUNK_BYTES, Tokenizer
from hourlake.sources.files import FileSystem, read_folders

GROUP_KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_documents", "n_tokens", "n_bytes")

_TOTALS_SCHEMA = StructType(
    [StructField(name, StringType()) for name in GROUP_KEYS]
    + [StructField(name, LongType()) for name in MEASURES]
)


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count the tokens in each document, excluding special tokens.

    Returns ``doc_id, source, lang, tokenizer, n_tokens, n_bytes``. Store these rows, since they are
    needed to build the negative deltas for a later delete or update.
    """
    n_tokens = map_texts(
        expr(TEXT), partial(_token_lengths, tokenizer), pa.int64(), CHUNK_BYTES
    )
    return docs.select(
        expr(DOC_ID).alias("doc_id"),
        col("source").cast("string"),
        col("lang").cast("string"),
        lit(tokenizer.version).alias("tokenizer"),
        n_tokens.alias("n_tokens"),
        expr(f"CAST(octet_length({TEXT}) AS BIGINT) AS n_bytes"),
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    return _to_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    return _to_signed_deltas(counts, -1)


def build_update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Build the deltas for documents whose counts, source or language have changed."""
    return build_delete_deltas(old_counts).union(build_insert_deltas(new_counts))


class TokenRollup:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.fs = FileSystem(spark, path)

    def commit(self, batch_id: str | int, deltas: DataFrame) -> bool:
        """Commit a batch of deltas idempotently.

        Returns False without evaluating ``deltas`` if ``batch_id`` is already committed. A
        streaming query can call this from ``foreachBatch`` with its micro-batch id.
        """
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", str(batch_id)):
            raise ValueError(f"{batch_id!r} cannot name a folder, so it is no batch id")
        batch_dir = f"{self.path}/batches/{batch_id}"
        if self.fs.exists(batch_dir):
            return False
        writer_id = uuid.uuid4().hex
        self._publish(_sum_deltas(deltas), batch_dir, f"_{writer_id}", "")
        self._fold()
        # Check our marker: a rename onto an existing directory may succeed by nesting inside it.
        return self.fs.exists(f"{batch_dir}/_{writer_id}")

    def batches(self) -> list[str]:
        return self.fs.names(f"{self.path}/batches")

    def totals(self) -> DataFrame:
        """Sum ``n_documents``, ``n_tokens`` and ``n_bytes`` per group over committed batches."""
        return self._current()[0]

    def _current(self) -> tuple[DataFrame, list[str]]:
        totals_dir = f"{self.path}/totals"
        latest_snapshot = [
            f"{totals_dir}/{name}" for name in self.fs.names(totals_dir)[-1:]
        ]
        merged_ids = set(
            json.loads(self.fs.read_text(f"{latest_snapshot[0]}/_batches.json"))
            if latest_snapshot
            else ()
        )
        batch_ids = self.batches()
        unmerged_dirs = [
            f"{self.path}/batches/{name}"
            for name in batch_ids
            if name not in merged_ids
        ]
        return (
            _sum_deltas(
                read_folders(
                    self.spark, _TOTALS_SCHEMA, latest_snapshot + unmerged_dirs
                )
            ),
            batch_ids,
        )

    def _fold(self) -> None:
        totals, batch_ids = self._current()
        snapshot_dir = f"{self.path}/totals/{len(batch_ids):012d}-{uuid.uuid4().hex}"
        self._publish(totals, snapshot_dir, "_batches.json", json.dumps(batch_ids))

    def _publish(
        self, df: DataFrame, target_dir: str, sidecar_name: str, sidecar_text: str
    ) -> None:
        with self.fs.temporary_child(
            target_dir.rpartition("/")[0], "_draft"
        ) as staging_dir:
            df.to(_TOTALS_SCHEMA).write.parquet(f"{staging_dir}/_rows")
            self.fs.write_text(f"{staging_dir}/_rows/{sidecar_name}", sidecar_text)
            if not self.fs.try_rename(
                f"{staging_dir}/_rows", target_dir
            ) and not self.fs.exists(target_dir):
                raise OSError(f"could not commit {target_dir}")


def _token_lengths(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    return pa.array(tokenizer.encode(texts)[1], pa.int64())


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    signed_measures = (
        f"{sign:d}L * coalesce({name}, 0) AS {name}" for name in MEASURES[1:]
    )
    return counts.selectExpr(*GROUP_KEYS, f"{sign:d}L AS n_documents", *signed_measures)


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy(*GROUP_KEYS).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in MEASURES)
    )
    return totals.filter(" OR ".join(f"{name} <> 0" for name in MEASURES))
