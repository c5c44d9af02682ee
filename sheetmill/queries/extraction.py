"""Queries that extract and profile the contents of parsed documents."""

from pyspark.sql import DataFrame, SparkSession

from sheetmill.operators import (
    catalogue,
    day_lines,
    extraction,
    labels,
    sheet_checks,
    wide,
)
from sheetmill.plans.export import write_wide_table
from sheetmill.queries.common import (
    load_documents_for_parsing,
    create_scratch_warehouse,
)
from sheetmill.sources.scratch import materialize


def document_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all layout elements from each document, tolerating unexpected parser types."""
    return extraction.extract_document_elements(
        load_documents_for_parsing(spark, data_dir)
    )


def table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each HTML table row with its kind and cleaned cells."""
    return extraction.extract_table_rows(load_documents_for_parsing(spark, data_dir))


def table_pairs_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract field-value pairs from all tables, with their positions in the document."""
    return extraction.table_pairs(load_documents_for_parsing(spark, data_dir))


def grid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all day lines from each timesheet; a wide record keeps only the first."""
    return extraction.day_lines(load_documents_for_parsing(spark, data_dir))


def document_day_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each PDF's day lines with its header fields, in the raw input schema for silver."""
    return day_lines.as_bronze_lines(load_documents_for_parsing(spark, data_dir))


def document_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document produced a record, or the stage at which it was dropped."""
    return extraction.get_extraction_outcomes(
        load_documents_for_parsing(spark, data_dir)
    )


def wide_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per PDF and also write the records to a table with one column per field."""
    records = materialize(
        extraction.wide_records(load_documents_for_parsing(spark, data_dir))
    )
    write_wide_table(records, create_scratch_warehouse(spark, data_dir))
    return records


def wide_declared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per PDF with fixed columns, for consumers that need a stable schema."""
    return wide.declared_columns(load_documents_for_parsing(spark, data_dir))


def row_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and dropped non-empty cells for each row kind."""
    return catalogue.row_kind_counts(load_documents_for_parsing(spark, data_dir))


def field_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field: counts, most frequent value and maximum value length."""
    return catalogue.field_catalogue(load_documents_for_parsing(spark, data_dir))


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's cardinality to distinguish identifiers from categorical fields."""
    return catalogue.approx_field_cardinality(
        load_documents_for_parsing(spark, data_dir)
    )


def field_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting values that are discarded when a document repeats a field."""
    return catalogue.field_value_conflicts(load_documents_for_parsing(spark, data_dir))


def layout_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the timesheet templates in use by their distinct field sets."""
    return catalogue.layout_signatures(load_documents_for_parsing(spark, data_dir))


def field_drift_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that appear or disappear between months, causing schema drift in exports."""
    return catalogue.field_drift_monthly(load_documents_for_parsing(spark, data_dir))


def period_content_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each timesheet's day lines fall within the period in its file name."""
    return sheet_checks.period_content_check(
        load_documents_for_parsing(spark, data_dir)
    )


def sheet_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each timesheet's day lines sum to its stated total."""
    return sheet_checks.sheet_total_check(load_documents_for_parsing(spark, data_dir))


def field_label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misread label variants and map each to its cluster's most common spelling."""
    return labels.cluster_field_labels(load_documents_for_parsing(spark, data_dir))


def field_label_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each label to a silver column inferred from its spelling and values."""
    return labels.field_label_mapping(load_documents_for_parsing(spark, data_dir))
