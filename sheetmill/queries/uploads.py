"""Queries on the upload folder."""

from pyspark.sql import DataFrame, SparkSession

from sheetmill.operators import uploads
from sheetmill.operators.extraction import table_pairs
from sheetmill.operators.pdf_layout import parse_pdfs
from sheetmill.operators.printed_sheets import printed_day_lines
from sheetmill.queries.common import load_uploads_for_parsing
from sheetmill.sources.datasets import load


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all uploads with their PDF validation status."""
    return uploads.build_file_inventory(load(spark, data_dir, "pdf_files"))


def period_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reporting period label and date range from each upload's file name."""
    return uploads.extract_file_periods(load(spark, data_dir, "pdf_files", spread=True))


def duplicate_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate PDF file names, which collide because the ledger is keyed by name."""
    return uploads.duplicate_file_names(load(spark, data_dir, "pdf_files"))


def duplicate_upload_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group renamed and re-uploaded versions of a timesheet and flag the one to process."""
    return uploads.group_duplicate_uploads(load(spark, data_dir, "pdf_files"))


def pdf_parse_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each upload into a document of typed layout elements, with tables as HTML."""
    return parse_pdfs(load(spark, data_dir, "pdf_files", spread=True))


def pdf_table_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded PDF bytes and extract all field-value pairs from their tables."""
    return table_pairs(pdf_parse_documents(spark, data_dir))


def pdf_day_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw timesheet lines with their header fields directly from the PDF bytes."""
    return printed_day_lines(load_uploads_for_parsing(spark, data_dir))
