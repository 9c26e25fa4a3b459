"""Run a streaming query once over what has landed, with its checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_available(
    stream: DataFrame,
    checkpoint: str,
    batch_fn: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    query_name: str | None = None,
) -> None:
    """Process everything available now through ``batch_fn`` and wait for the end.

    The checkpoint records consumed input and committed batches: a later run
    resumes after the last committed batch and re-runs an uncommitted one.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
