"""Token ids in raw binary shards, with constant-time access by doc_id.

Directory layout::

    shards/000000.ids   raw little-endian ids; concatenated in shard order, the full token stream
    index/000000.mph    a minimal perfect hash over one hash bucket of the keys: pilots, then slots
    catalog/            Parquet, one row per stored document, for scans
    manifest.json       the id type and the sizes of shards and buckets; written last

A slot holds its key's fingerprint, shard, offset and length. A lookup takes three small reads
regardless of store size: pilot, slot, ids. The fingerprint is a bijective hash of the key, so
lookups have no false positives. Tasks write and read all files except the manifest. Writes are
atomic, so any task is safe to retry.

Edge cases: a null or empty text is stored as just the EOS token. Every row is stored, including
duplicates; sort ties are broken by a hash of doc_id and text. A duplicate doc_id resolves to its
first row. Rows with a null doc_id sort first in doc_id order and are only reachable by scanning.
Empty input produces a valid, empty store.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    crc32,
    expr,
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from hourlake.llm import perfect_hash
from hourlake.llm.binary_files import new_file, open_file, read_ranges
from hourlake.llm.documents import DOC_ID, TEXT, read_documents
from hourlake.llm.tasks import Batches, slice_by_size, map_batches, splitmix64
from hourlake.llm.tokenizer import CHUNK_BYTES, Tokenizer
from hourlake.scratch import materialize, create_scratch_folder
from hourlake.sources.files import FileSystem

EOS_TOKEN_ID = 2
KEYS_PER_BUCKET = 250_000

_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<u4")]
)
_LOCATION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shard": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_IDS_PER_BATCH = 2**19
# The seed of Spark's xxhash64, and the mask that clears its sign bit.
_SPARK_SEED, _UNSIGNED = 42, 2**63 - 1


@dataclass(frozen=True)
class TokenStore:
    path: str
    tokenizer: str
    id_type: str
    # The global token offset of each shard, followed by the total token count.
    shard_starts: list[int]
    bucket_keys: list[int]

    @classmethod
    def open(cls, path: str) -> "TokenStore":
        with open_file(f"{path}/manifest.json") as manifest:
            return cls(**json.loads(manifest.read()) | {"path": path})

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not stored. Needs no Spark session."""
        key_hash = xxh64_intdigest(
            doc_id.to_bytes(8, "little", signed=True), _SPARK_SEED
        )
        bucket = (key_hash & _UNSIGNED) % len(self.bucket_keys)
        for batch in self._read([self._probe(bucket, np.array([doc_id], np.int64))]):
            return np.frombuffer(batch["ids"][0].as_py(), "<u4")
        return None

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up each distinct ``keys.doc_id`` in the index and return the matching documents.

        The columns are ``doc_id``, ``start`` (the global token offset), ``n_tokens`` (including
        the EOS token) and ``ids``, as little-endian unsigned 32-bit integers.
        """
        lookup_keys = keys.selectExpr(f"{DOC_ID} AS doc_id").dropna().distinct()
        lookup_keys = lookup_keys.withColumn(
            "bucket", _bucket_id(len(self.bucket_keys))
        )
        partitioned = lookup_keys.repartition("bucket").sortWithinPartitions("bucket")
        return self._load(
            materialize(
                map_batches(partitioned, self._locate, _LOCATION_SCHEMA), "places"
            )
        )

    def scan(self, spark: SparkSession) -> DataFrame:
        """Return all stored rows, including duplicates, with the same schema as ``fetch``."""
        return self._load(spark.read.parquet(f"{self.path}/catalog"))

    def _load(self, locations: DataFrame) -> DataFrame:
        """Read the documents at ``locations``.

        Location rows are far smaller than the token data, so the shard count sets the parallelism.
        """
        num_partitions = max(len(self.shard_starts) - 1, 1)
        partitioned = locations.repartitionByRange(num_partitions, "shard", "offset")
        return map_batches(
            partitioned.sortWithinPartitions("shard", "offset"),
            self._read,
            _DOCUMENT_SCHEMA,
        )

    def _locate(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for bucket, rows in _group_consecutive_rows(batches, "bucket"):
            yield self._probe(bucket, rows["doc_id"].to_numpy())

    def _probe(self, bucket: int, doc_ids: np.ndarray) -> pa.RecordBatch:
        num_keys = self.bucket_keys[bucket]
        fingerprints = _hash_doc_ids(doc_ids)
        if not num_keys:
            return pa.RecordBatch.from_pylist([], _LOCATION_SCHEMA)
        slots_offset = (
            perfect_hash.pilot_count(num_keys) * perfect_hash.PILOT_DTYPE.itemsize
        )
        with open_file(_index_file(self.path, bucket)) as file:
            pilots = _read_array_items(
                file,
                0,
                perfect_hash.PILOT_DTYPE,
                perfect_hash.compute_groups(fingerprints, num_keys),
            )
            slot_indices = perfect_hash.compute_slots(fingerprints, pilots, num_keys)
            slots = _read_array_items(file, slots_offset, _SLOT_DTYPE, slot_indices)
        found = slots["fingerprint"] == fingerprints
        columns = [
            doc_ids[found],
            *(slots[name][found] for name in _LOCATION_SCHEMA.names[1:]),
        ]
        return pa.record_batch(columns, _LOCATION_SCHEMA)

    def _read(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        itemsize = np.dtype(self.id_type).itemsize
        for shard, rows in _group_consecutive_rows(batches, "shard"):
            offsets = rows["offset"].to_numpy()
            lengths = rows["n_tokens"].to_numpy()
            for chunk in slice_by_size(lengths, _IDS_PER_BATCH):
                shard_path = _shard_file(self.path, shard)
                payloads = read_ranges(
                    shard_path, offsets[chunk] * itemsize, lengths[chunk] * itemsize
                )
                ids = [
                    np.frombuffer(raw, self.id_type).astype("<u4").tobytes()
                    for raw in payloads
                ]
                starts = self.shard_starts[shard] + offsets[chunk]
                columns = [rows["doc_id"][chunk], starts, lengths[chunk], ids]
                yield pa.record_batch(columns, _DOCUMENT_SCHEMA)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    order: Sequence[Column | str] = ("doc_id",),
    end_id: int = EOS_TOKEN_ID,
    bucket_keys: int = KEYS_PER_BUCKET,
) -> TokenStore:
    """Tokenize ``docs`` and write them to a new store at ``path``, sorted ascending by ``order``.

    Appends ``end_id`` to each document. Writes one shard per shuffle partition, and one index file
    per roughly ``bucket_keys`` keys.
    """
    spark = docs.sparkSession
    fs = FileSystem(spark, path)
    if fs.names(path):
        raise FileExistsError(f"{path} is not empty")
    path = fs.qualified(path)
    id_type = "<u2" if max(tokenizer.largest_id, end_id) < 2**16 else "<u4"

    sort_key = struct(*order, xxhash64("doc_id", "text")).alias("rank")
    keyed_docs = docs.select(
        sort_key, expr(f"{DOC_ID} AS doc_id"), expr(f"{TEXT} AS text")
    )
    sorted_docs = (
        keyed_docs.repartitionByRange("rank").sortWithinPartitions("rank").drop("rank")
    )
    write_shard = partial(_write_shard, path, tokenizer, end_id, id_type)
    map_batches(sorted_docs, write_shard, _LOCATION_SCHEMA).write.parquet(
        f"{path}/catalog"
    )

    catalog = spark.read.parquet(f"{path}/catalog")
    tokens_by_shard = dict(catalog.groupBy("shard").sum("n_tokens").collect())
    shard_sizes = [
        tokens_by_shard.get(shard, 0)
        for shard in range(max(tokens_by_shard, default=-1) + 1)
    ]
    num_buckets = max(math.ceil(catalog.count() / bucket_keys), len(tokens_by_shard), 1)
    keys_by_bucket = dict(_write_index(catalog, path, num_buckets).collect())
    bucket_sizes = [keys_by_bucket.get(bucket, 0) for bucket in range(num_buckets)]

    store = TokenStore(
        path, tokenizer.version, id_type, [0, *accumulate(shard_sizes)], bucket_sizes
    )
    with new_file(f"{path}/manifest.json") as manifest:
        manifest.write(json.dumps(asdict(store)).encode())
    return store


def file_order() -> list[Column]:
    """Return ``order`` columns that preserve the row order of a DataFrame just read from files."""
    return [input_file_name(), input_file_block_start(), monotonically_increasing_id()]


def with_checksums(stored_docs: DataFrame) -> DataFrame:
    """Replace the ``ids`` column of documents read from a store with its CRC-32 checksum."""
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _write_shard(
    path: str, tokenizer: Tokenizer, end_id: int, id_type: str, batches: Batches
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    with new_file(_shard_file(path, shard)) as file:
        for batch in batches:
            text_bytes = pc.binary_length(batch["text"]).to_numpy()
            for chunk in slice_by_size(text_bytes, CHUNK_BYTES):
                ids, lengths = tokenizer.encode(batch["text"][chunk])
                file.write(
                    np.insert(ids.astype(id_type), np.cumsum(lengths), end_id).tobytes()
                )
                end_offsets = tokens_written + np.cumsum(lengths + 1)
                shards, tokens_written = (
                    np.full(len(end_offsets), shard, np.int32),
                    end_offsets[-1],
                )
                columns = [
                    batch["doc_id"][chunk],
                    shards,
                    end_offsets - lengths - 1,
                    lengths + 1,
                ]
                yield pa.record_batch(columns, _LOCATION_SCHEMA)


def _write_index(catalog: DataFrame, path: str, num_buckets: int) -> DataFrame:
    """Write an index file per non-empty bucket and return each ``bucket`` with its key count."""

    def write_bucket(rows: pa.Table) -> pa.Table:
        bucket = rows["bucket"][0].as_py()
        num_keys = rows.num_rows
        fingerprints = _hash_doc_ids(rows["doc_id"].to_numpy())
        pilots = perfect_hash.find_pilots(fingerprints)
        key_pilots = pilots[perfect_hash.compute_groups(fingerprints, num_keys)]
        slot_indices = perfect_hash.compute_slots(fingerprints, key_pilots, num_keys)
        slots = np.empty(num_keys, _SLOT_DTYPE)
        slots["fingerprint"][slot_indices] = fingerprints
        for name in _LOCATION_SCHEMA.names[1:]:
            slots[name][slot_indices] = rows[name].to_numpy()
        with new_file(_index_file(path, bucket)) as file:
            file.write(pilots.tobytes() + slots.tobytes())
        return pa.table({"bucket": [bucket], "keys": [num_keys]})

    return (
        catalog.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min(struct(*_LOCATION_SCHEMA.names[1:])).alias("first"))
        .select("doc_id", "first.*", _bucket_id(num_buckets).alias("bucket"))
        .groupBy("bucket")
        .applyInArrow(write_bucket, "bucket bigint, keys bigint")
    )


def _bucket_id(num_buckets: int) -> Column:
    return xxhash64("doc_id").bitwiseAND(_UNSIGNED) % num_buckets


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    return splitmix64(doc_ids.view(np.uint64))


def _read_array_items(
    file: pa.NativeFile, base_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Read ``indices`` from the array at byte ``base_offset`` with one range read spanning them."""
    start = int(indices.min())
    stop = int(indices.max()) + 1
    data = file.read_at(
        (stop - start) * dtype.itemsize, base_offset + start * dtype.itemsize
    )
    return np.frombuffer(data, dtype)[indices - start]


def _group_consecutive_rows(
    batches: Batches, column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(value, rows)`` for each run of equal values in a non-negative integer column."""
    for batch in batches:
        values = batch[column].to_numpy()
        run_starts = np.flatnonzero(np.diff(values, prepend=-1)).tolist()
        for start, end in zip(run_starts, [*run_starts[1:], len(values)]):
            yield int(values[start]), batch[start:end]


def _shard_file(path: str, shard: int) -> str:
    return f"{path}/shards/{shard:06d}.ids"


def _index_file(path: str, bucket: int) -> str:
    return f"{path}/index/{bucket:06d}.mph"


def token_store_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a store, and read each one back by its key."""
    docs = read_documents(spark, data_dir)
    store = write_token_store(
        docs, create_scratch_folder(spark, "tokens"), Tokenizer(spark)
    )
    return with_checksums(store.fetch(docs))
