"""Queries that cleanse timesheet lines and audit the results."""

from pyspark.sql import DataFrame, SparkSession

from sheetmill.operators import silver
from sheetmill.operators.changes import describe_changes
from sheetmill.plans import medallion
from sheetmill.plans.silver import (
    build_errors,
    build_history,
    build_silver,
    merge_corrections,
)
from sheetmill.queries.common import (
    load_documents_for_parsing,
    load_lines_for_parsing,
    create_scratch_warehouse,
)
from sheetmill.sources.datasets import load
from sheetmill.sources.layouts import (
    BRONZE_LINES,
    LINE_KEY,
    SILVER_ERRORS,
    SILVER_LINES,
)


def silver_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct delivery with typed values and the columns that failed to parse."""
    return silver.parse_distinct_deliveries(load_lines_for_parsing(spark, data_dir))


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver and error tables and return the silver rows."""
    table = build_silver(
        load_lines_for_parsing(spark, data_dir),
        create_scratch_warehouse(spark, data_dir),
    )
    return table.read().drop("work_month")


def silver_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the error table and return its lines with the raw values of the validated columns."""
    errors = build_errors(
        load_lines_for_parsing(spark, data_dir),
        create_scratch_warehouse(spark, data_dir),
    ).read()
    validated_columns = ["employee_id", "submit_date", "work_date", "hours", "rate"]
    return errors.select(*silver.DELIVERY_KEY, *validated_columns, "failed_rules")


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new deliveries into a copy of posted hours and return lines with their change type."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    posted_hours = load(spark, data_dir, "posted_hours")
    table = warehouse.replace(SILVER_LINES, posted_hours)
    merge_corrections(load_lines_for_parsing(spark, data_dir), warehouse)
    merged = table.read().drop("work_month")
    return describe_changes(
        posted_hours, merged, LINE_KEY, ["loaded_at"], silver.line_block
    )


def mapped_documents_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load documents into silver via learned label mappings and return lines with destinations."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    table = medallion.mapped_documents_to_silver(
        load_documents_for_parsing(spark, data_dir), warehouse
    )
    lines = silver.get_line_destinations(
        table.read(), warehouse.table(SILVER_ERRORS).read()
    )
    employee_names = (
        warehouse.table(BRONZE_LINES).read().select(*LINE_KEY, "employee_name")
    )
    leading_columns = [*silver.DELIVERY_KEY, "employee_id", "employee_name"]
    return lines.join(employee_names, list(LINE_KEY)).select(
        *leading_columns, *lines.drop(*leading_columns).columns
    )


def silver_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per data quality rule, including both drop and warn rules."""
    latest_lines = silver.validate_latest_lines(load_lines_for_parsing(spark, data_dir))
    return silver.compute_rule_metrics(silver.to_silver_with_rule_results(latest_lines))


def silver_error_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that were ever quarantined and when, if at all, they were corrected."""
    return silver.summarize_error_recovery(load_lines_for_parsing(spark, data_dir))


def line_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the SCD Type 2 history table of timesheet lines."""
    return build_history(
        load_lines_for_parsing(spark, data_dir),
        create_scratch_warehouse(spark, data_dir),
    ).read()


def layer_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source file's bronze rows by outcome: duplicate, superseded, clean or error."""
    return silver.audit_lineage(load_lines_for_parsing(spark, data_dir))
