"""Append-only file ingestion streams. Each micro-batch writes to its own subdirectories."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from sheetmill.concurrency import run_together
from sheetmill.functions.calendar import get_run_date
from sheetmill.operators.extraction import extract_pdfs, filter_extracted_records
from sheetmill.operators.ledger import (
    build_conversion_entries,
    enforce_required_columns,
)
from sheetmill.operators.naming import DEFAULT_FORMAT
from sheetmill.plans.bronze import store_flat_files
from sheetmill.plans.export import export_records
from sheetmill.sources.flat_output import OutputFolder
from sheetmill.sources.layouts import CONVERSION_LOG, LEDGER
from sheetmill.sources.scratch import materialized
from sheetmill.sources.tables import Table
from sheetmill.sources.warehouse import Warehouse
from sheetmill.streaming import runner


def load_arriving_files(
    flat_files: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each new flat file exactly once to bronze, or to quarantine if it is invalid."""

    def load_batch(batch_df: DataFrame, batch_name: str) -> None:
        append = partial(Table.append_once, batch=batch_name)
        store_flat_files(batch_df, warehouse, datetime.now(UTC), append)

    return runner.start(flat_files, load_batch, warehouse, "bronze", interval)


def convert_arriving_documents(
    documents: DataFrame,
    output: OutputFolder,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    output_format: str = DEFAULT_FORMAT,
    interval: str | None = None,
) -> StreamingQuery:
    """Export each new PDF's record, then log it, so logged exports are complete even after a crash.

    Entries are appended to the ledger and, with their paths, to the conversion log. If ``run_time``
    is omitted, each batch uses the current time.
    """

    def convert_batch(batch_df: DataFrame, batch_name: str) -> None:
        now = run_time or datetime.now(UTC)
        with materialized(batch_df, warehouse.spark) as extracted:
            if not output.is_sealed(batch_name):
                export_records(
                    filter_extracted_records(extracted),
                    output,
                    get_run_date(now),
                    batch_name,
                    leading_formats=(),
                    default_format=output_format,
                )
            entries = build_conversion_entries(
                extracted, output.manifest([batch_name]), now, "n_values"
            )
            log_entries = entries.withColumn("n_fields", coalesce("n_values", lit(0)))
            run_together(
                warehouse.spark,
                partial(
                    warehouse.table(LEDGER).append_once,
                    enforce_required_columns(entries),
                    batch_name,
                ),
                partial(
                    warehouse.table(CONVERSION_LOG).append_once, log_entries, batch_name
                ),
            )

    return runner.start(
        extract_pdfs(documents), convert_batch, warehouse, "conversion", interval
    )
