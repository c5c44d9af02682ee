"""Queries that build gold tables, either from silver or across multiple medallion layers."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sheetmill.concurrency import run_together
from sheetmill.operators.frames import cast_to_double, union_all
from sheetmill.operators.gold import (
    TOTAL_COLUMNS,
    monthly_totals,
    count_sheets_by_grain,
)
from sheetmill.plans import gold, medallion
from sheetmill.plans.silver import merge_corrections
from sheetmill.queries.common import (
    RUN_TIME,
    load_documents_for_parsing,
    load_flat_files_for_parsing,
    load_lines_for_parsing,
    format_monthly_report,
    create_scratch_output,
    create_scratch_warehouse,
    load_uploads_for_parsing,
)
from sheetmill.sources.datasets import load
from sheetmill.sources.layouts import (
    GOLD_MONTHLY,
    GOLD_SHEETS,
    GOLD_WEEKLY,
    GOLD_YEARLY,
    SILVER_LINES,
)
from sheetmill.sources.tables import in_partitions
from sheetmill.sources.warehouse import Warehouse


def gold_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the dashboard table of hours per employee and week."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    weekly = gold.build_weekly(load(spark, data_dir, "posted_hours"), warehouse)
    week_columns = ["week_start", "iso_year", "iso_week"]
    metric_columns = ["hours", "n_days", "n_lines", "n_missing"]
    return cast_to_double(weekly.read(), "hours").select(
        "employee_id", *week_columns, *metric_columns
    )


def gold_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of hours and billed amount per employee and month."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    monthly = gold.build_monthly(load(spark, data_dir, "posted_hours"), warehouse)
    return format_monthly_report(monthly.read())


def gold_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of hours and billed amount per employee and year."""
    monthly = monthly_totals(load(spark, data_dir, "posted_hours"))
    warehouse = create_scratch_warehouse(spark, data_dir)
    yearly = cast_to_double(
        gold.build_yearly(monthly, warehouse).read(), "hours", "amount"
    )
    return yearly.select("employee_id", "work_year", *TOTAL_COLUMNS, "n_months")


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming lines into posted hours, refresh affected months and return all months."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    posted_hours = load(spark, data_dir, "posted_hours")
    run_together(
        spark,
        partial(warehouse.replace, SILVER_LINES, posted_hours),
        partial(gold.build_months_and_years, posted_hours, warehouse),
    )
    refreshed_months = merge_corrections(
        load_lines_for_parsing(spark, data_dir), warehouse
    )
    monthly = format_monthly_report(warehouse.table(GOLD_MONTHLY).read())
    return monthly.withColumn(
        "refreshed", in_partitions(col("month_start"), refreshed_months)
    )


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold from the raw day lines and return totals at all three grains."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    medallion.refresh_medallion(load_lines_for_parsing(spark, data_dir), warehouse)
    return cast_to_double(
        _union_grains(_read_gold_by_grain(warehouse)), "hours", "amount"
    )


def pdfs_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw PDF bytes and return totals at all three grains."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    medallion.pdfs_to_gold(
        load_uploads_for_parsing(spark, data_dir),
        create_scratch_output(spark),
        warehouse,
        RUN_TIME,
    )
    totals = _union_grains(_read_gold_by_grain(warehouse))
    sheet_counts = count_sheets_by_grain(warehouse.table(SILVER_LINES).read())
    report = totals.join(sheet_counts, ["grain", "employee_id", "grain_start"])
    return cast_to_double(report, "hours", "amount")


def flat_files_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flat files through bronze and silver into gold and return weekly hours."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    medallion.load_flat_files_to_gold(
        load_flat_files_for_parsing(spark, data_dir), warehouse, RUN_TIME
    )
    weekly = warehouse.table(GOLD_SHEETS["week"]).read()
    return cast_to_double(
        weekly.withColumnRenamed("grain_start", "week_start"), "hours"
    )


def documents_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from parsed PDFs and return weekly, monthly and yearly hours."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    documents = load_documents_for_parsing(spark, data_dir)
    medallion.documents_to_gold(
        documents, create_scratch_output(spark), warehouse, RUN_TIME
    )
    tables = {
        grain: warehouse.table(layout).read() for grain, layout in GOLD_SHEETS.items()
    }
    return cast_to_double(_union_grains(tables), "hours")


def _read_gold_by_grain(warehouse: Warehouse) -> dict[str, DataFrame]:
    grain_specs = {
        "week": (GOLD_WEEKLY, "week_start"),
        "month": (GOLD_MONTHLY, "month_start"),
        "year": (GOLD_YEARLY, "make_date(work_year, 1, 1)"),
    }
    return {
        grain: warehouse.table(layout)
        .read()
        .selectExpr("employee_id", f"{start_expr} AS grain_start", *TOTAL_COLUMNS)
        for grain, (layout, start_expr) in grain_specs.items()
    }


def _union_grains(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(lit(grain).alias("grain"), "*") for grain, df in tables.items()
    )
