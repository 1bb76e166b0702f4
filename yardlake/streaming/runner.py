"""Start streaming queries that write to the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from yardlake.storage.tables import Table


def start(
    stream_df: DataFrame,
    target: Table,
    on_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``on_batch`` on each micro-batch. It must be idempotent, as the last batch may be replayed.

    The checkpoint is stored in the target table's directory, so both are moved or deleted together.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{target.path}/_checkpoint")
        .foreachBatch(on_batch)
        .trigger(**trigger)
        .start()
    )
