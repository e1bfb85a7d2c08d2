"""Maintain the current land-cover maps from a stream of new, corrected, duplicate and late blocks."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from landreel.sources.cover import BLOCK_KEY, get_latest_blocks, get_newer_blocks
from landreel.storage.table import Delivery, Table
from landreel.streaming.batches import start_foreach_batch


def track_cover(
    blocks: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each incoming block into the ``blocks`` table if it is newer than the stored block with that key.

    Only the table partitions that contain those keys are read and rewritten.
    """

    def process_batch(batch_df: DataFrame, txn_id: Delivery) -> None:
        table = Table(batch_df.sparkSession, f"{output}/blocks", key=BLOCK_KEY)
        updates_df = (
            get_newer_blocks(batch_df, table.around(batch_df))
            if table.exists()
            else get_latest_blocks(batch_df)
        )
        table.upsert(updates_df, txn_id)

    return start_foreach_batch(blocks, process_batch, f"{output}/checkpoint", every)
