"""Working space for jobs, below the shared folder that ``spark.checkpoint.dir`` names.

Intermediate results are written here instead of being cached, so losing an executor loses none.
"""

import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from hourlake.sources.files import FileSystem


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors. It is not deleted after the job."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Provide a scratch folder for a ``with`` block. DataFrames reading it must not outlive it."""
    root = _get_scratch_root(spark)
    return FileSystem(spark, root).temporary_child(root, prefix)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute ``df`` once, write it to a new scratch folder and return the stored copy."""
    return store(df, create_scratch_folder(df.sparkSession, prefix))


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and read it back.

    Unlike a checkpoint, the copy has size statistics that Spark can use to choose a join strategy.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root. Only local mode falls back to a temporary checkpoint directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hourlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/hourlake"
