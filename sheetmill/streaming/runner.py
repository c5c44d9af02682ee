"""Run streams that reuse the batch jobs' code through ``foreachBatch``.

Spark replays an uncommitted micro-batch after a restart, so every handler in this package is
idempotent. No stream uses a watermark, so late rows are never dropped.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sheetmill.sources import filesystem
from sheetmill.sources.warehouse import Warehouse


def start(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, str], None],
    warehouse: Warehouse,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``handle_batch(batch_df, batch_name)`` per micro-batch, resuming from the checkpoint.

    With an ``interval`` such as ``"5 minutes"`` the stream keeps running. Otherwise it processes
    the available data and stops. Batch names include the query ID, so they differ across streams.
    """
    checkpoint = warehouse.checkpoint(name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = json.loads(
            filesystem.read_text(warehouse.spark, f"{checkpoint}/metadata")
        )
        handle_batch(batch_df, f"{name}-{metadata['id'][:8]}-{batch_id:08d}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
