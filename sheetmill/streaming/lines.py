"""Streams that update silver and gold from new, replayed and corrected day lines.

The warehouse tables serve as the state. Corrections can arrive at any time, so a state store would
only duplicate the entire silver table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sheetmill.plans.silver import apply_deliveries
from sheetmill.sources.warehouse import Warehouse
from sheetmill.streaming import runner


def upsert_silver_stream(
    bronze_lines: DataFrame,
    warehouse: Warehouse,
    with_gold: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest version of each line into the silver table or its error table.

    Existing gold tables are refreshed for the months affected by late or corrected lines.
    With ``with_gold``, the next batch builds the monthly and yearly tables if they are missing.
    """

    def upsert_batch(batch_df: DataFrame, _batch_name: str) -> None:
        apply_deliveries(batch_df, warehouse, start_gold=with_gold)

    return runner.start(bronze_lines, upsert_batch, warehouse, "silver", interval)
