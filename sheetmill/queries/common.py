"""Shared helpers for the predefined queries: a fixed run time, input loaders and scratch folders."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from sheetmill.operators.frames import cast_to_double
from sheetmill.operators.gold import TOTAL_COLUMNS
from sheetmill.sources.datasets import load
from sheetmill.sources.flat_output import OutputFolder
from sheetmill.sources.scratch import create_scratch_folder
from sheetmill.sources.warehouse import Warehouse

# A fixed run time keeps the queries deterministic. The jobs themselves accept any run time.
RUN_TIME = datetime(2026, 10, 1, tzinfo=UTC)
RUN_DATE = RUN_TIME.date()


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create an empty warehouse in the shared scratch space, sized for the data in ``data_dir``."""
    return Warehouse(
        spark,
        create_scratch_folder(spark, "warehouse").path,
        inputs=[data_dir],
        min_buckets=1,
    )


def create_scratch_output(spark: SparkSession) -> OutputFolder:
    """Create an empty output folder in the shared scratch space."""
    return OutputFolder(spark, create_scratch_folder(spark, "output").path)


def load_uploads_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and union both upload datasets, distributed across partitions for parsing."""
    pdf_files, pdf_forms = (
        load(spark, data_dir, name, spread=True) for name in ("pdf_files", "pdf_forms")
    )
    return pdf_files.union(pdf_forms)


def load_documents_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the parsed documents, distributed across partitions for content extraction."""
    return load(spark, data_dir, "parsed_documents", spread=True)


def load_flat_files_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flat files, distributed across partitions for parsing."""
    return load(spark, data_dir, "flat_files", spread=True)


def load_lines_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw day lines, distributed across partitions for parsing into typed columns."""
    return load(spark, data_dir, "bronze_lines", spread=True)


def format_monthly_report(monthly: DataFrame) -> DataFrame:
    """Select the report columns from the monthly gold table, casting hours and amount to double."""
    return cast_to_double(monthly, "hours", "amount").select(
        "employee_id", "month_start", *TOTAL_COLUMNS
    )
