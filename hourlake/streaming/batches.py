"""Shared ``foreachBatch`` runner for the streaming jobs.

No job drops late rows, so none can use a watermark to bound a state store. State is kept in
day-partitioned Parquet tables instead, and each micro-batch reads only the partitions it needs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Grace period after the end of each hour. Rows loaded after it expires are late.
GRACE_HOURS = 3


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_path: str,
    checkpoint_name: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch of ``stream_df``. It must be idempotent per batch id.

    ``every`` is the trigger interval, such as '5 minutes'. If it is None, the query processes the
    available files and stops. The checkpoint is stored under ``output_path`` because the batch ids
    recorded in the output are only meaningful together with that checkpoint.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", f"{output_path}/_checkpoints/{checkpoint_name}"
    ).start()
