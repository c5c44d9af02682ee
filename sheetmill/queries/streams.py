"""Queries that stream all available input data and return the resulting tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, isnotnull

from sheetmill.operators.frames import union_all
from sheetmill.operators.ledger import NAME
from sheetmill.operators.silver import DELIVERY_KEY, get_line_destinations
from sheetmill.queries.common import (
    RUN_TIME,
    format_monthly_report,
    create_scratch_output,
    create_scratch_warehouse,
)
from sheetmill.sources import layouts
from sheetmill.sources.datasets import load_stream
from sheetmill.streaming.files import convert_arriving_documents, load_arriving_files
from sheetmill.streaming.ledger import maintain_ledger_state, track_conversion_latency
from sheetmill.streaming.lines import upsert_silver_stream


def stream_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flat files into bronze and return each file's load status and record."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    files = load_stream(spark, data_dir, "flat_files", spread=True)
    load_arriving_files(files, warehouse).awaitTermination()
    tables = map(warehouse.table, (layouts.BRONZE_FILES, layouts.BRONZE_QUARANTINE))
    all_files = union_all(table.read() for table in tables)
    record = coalesce("record", array()).alias("record")
    return all_files.select(
        "path", "file_format", isnotnull("record").alias("loaded"), record
    )


def stream_convert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert PDFs to CSV as they arrive and return the conversion log."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    documents = load_stream(spark, data_dir, "parsed_documents", spread=True)
    convert_arriving_documents(
        documents, create_scratch_output(spark), warehouse, RUN_TIME
    ).awaitTermination()
    conversion_log = warehouse.table(layouts.CONVERSION_LOG).read()
    outcome_columns = ["is_processed", "output_file_name", "n_fields", "error_message"]
    return conversion_log.select("path", NAME, *outcome_columns)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream upserts into the silver and error tables and return each line with its destination."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    upsert_silver_stream(
        _load_bronze_line_stream(spark, data_dir), warehouse
    ).awaitTermination()
    lines = get_line_destinations(
        warehouse.table(layouts.SILVER_LINES).read(),
        warehouse.table(layouts.SILVER_ERRORS).read(),
    )
    return lines.select(
        *DELIVERY_KEY, "destination", "employee_id", "work_date", "hours", "rate"
    )


def stream_gold_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream timesheet lines through silver into gold and return the monthly totals."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    lines = _load_bronze_line_stream(spark, data_dir)
    upsert_silver_stream(lines, warehouse, with_gold=True).awaitTermination()
    return format_monthly_report(warehouse.table(layouts.GOLD_MONTHLY).read())


def stream_ledger_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger and return each PDF's current status."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    ledger = load_stream(spark, data_dir, "processing_ledger")
    maintain_ledger_state(ledger, warehouse).awaitTermination()
    return (
        warehouse.table(layouts.LEDGER_STATE).read().drop("entry_month", "last_batch")
    )


def stream_conversion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream uploads and the ledger and report whether each PDF was converted within two days."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    files = load_stream(spark, data_dir, "pdf_files")
    ledger = load_stream(spark, data_dir, "processing_ledger")
    track_conversion_latency(files, ledger, warehouse).awaitTermination()
    latency = warehouse.table(layouts.CONVERSION_LATENCY).read()
    return latency.select("path", "uploaded_at", "converted_at", "on_time")


def _load_bronze_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_stream(spark, data_dir, "bronze_lines", spread=True)
