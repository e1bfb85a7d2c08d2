"""Shared helpers for streaming jobs: checkpointing and idempotent micro-batch processing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from landreel.storage.table import Delivery


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, Delivery], None],
    checkpoint_path: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its transaction ID.

    ``every`` is the trigger interval, such as ``'1 minute'``. Without it, the query processes the input
    available at startup and stops. On restart, Spark may replay the last batch with the same batch ID.
    Tables track committed transaction IDs, so passing the ID to each write gives exactly-once semantics.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, Delivery("stream", batch_id)
            )
        )
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
