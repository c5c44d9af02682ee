"""Queries on raw data: the flat files and the untyped day lines."""

from pyspark.sql import DataFrame, SparkSession

from sheetmill.operators import bronze
from sheetmill.plans.bronze import enforce_rules, load_flat_files, rescue_files
from sheetmill.queries.common import (
    RUN_TIME,
    load_flat_files_for_parsing,
    load_lines_for_parsing,
    create_scratch_warehouse,
)
from sheetmill.sources.datasets import load
from sheetmill.sources.layouts import BRONZE_FILES, BRONZE_RESCUED


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flat files into bronze and return every stored field and value."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    load_flat_files(load_flat_files_for_parsing(spark, data_dir), warehouse, RUN_TIME)
    return bronze.explode_fields(warehouse.table(BRONZE_FILES).read())


def bronze_rescue_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the fields of XML and CSV files that were written without escaping."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    rescue_files(
        bronze.get_malformed_files(load_flat_files_for_parsing(spark, data_dir)),
        warehouse,
    )
    return warehouse.table(BRONZE_RESCUED).read()


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized column names across all formats, with first and last seen timestamps."""
    return bronze.summarize_schema_evolution(
        bronze.get_valid_files(load_flat_files_for_parsing(spark, data_dir))
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns of the raw day lines for null, blank, padded and distinct values."""
    lines = load_lines_for_parsing(spark, data_dir)
    return bronze.profile_columns(
        lines, bronze.get_string_columns(lines.drop("source_file"))
    )


def configured_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce the configured quality rules on the raw day lines and return each rule's outcome."""
    rules = load(spark, data_dir, "quality_rules")
    warehouse = create_scratch_warehouse(spark, data_dir)
    return enforce_rules(
        load_lines_for_parsing(spark, data_dir), rules, warehouse
    ).outcomes
