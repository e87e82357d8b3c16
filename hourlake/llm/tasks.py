"""Run NumPy and Arrow code inside Spark tasks, on chunks of bounded size.

Python workers are reused across tasks and share executor memory with the JVM. Unused Arrow memory
is therefore released after each batch so that it does not accumulate across operators.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    add_package_to_worker_path(df.sparkSession)

    def release_memory_after_each(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            pa.default_memory_pool().release_unused()

    def process_partition(batches: Batches) -> Batches:
        return func(release_memory_after_each(batches))

    return df.mapInArrow(
        process_partition, from_arrow_schema(schema, prefer_timestamp_ntz=True)
    )


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    chunk_bytes: int,
) -> Column:
    """Apply ``func`` as an Arrow UDF in chunks of about ``chunk_bytes``. Texts must not be null."""
    add_package_to_worker_path(SparkSession.active())

    @arrow_udf(from_arrow_type(return_type))
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy()
        results = [func(texts[chunk]) for chunk in slice_by_size(sizes, chunk_bytes)]
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(results, return_type).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not duplicate it in every filter on its result.
    return apply_in_chunks.asNondeterministic()(text)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split ``sizes`` into slices that each exceed ``target_size`` by at most their last item."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH``. On a cluster, ship it with the job."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
