"""Sheet-level silver and gold transforms. Flat files provide only an employee and total hours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, lit, when

from sheetmill.functions.calendar import truncate_date
from sheetmill.functions.filenames import file_name, period_dates, period_label
from sheetmill.functions.records import get_field_value
from sheetmill.functions.text import is_filled
from sheetmill.functions.values import known, fill_unknown, read_id, read_number
from sheetmill.functions.xml_syntax import normalize_label
from sheetmill.operators.expectations import (
    Expectation,
    passes_rules,
    with_failed_rules,
)
from sheetmill.operators.frames import select_with_pushdown_barrier
from sheetmill.operators.wide import DECLARED_LABELS


def get_sheet_expectations() -> list[Expectation]:
    """Return the silver data quality rules for sheets. The 168-hour limit is one full week."""
    return [
        Expectation("date_known", expr("period_start IS NOT NULL")),
        Expectation("employee_known", expr("employee_id IS NOT NULL")),
        Expectation("hours_parsed", isnotnull("hours") | ~is_filled(col("raw_hours"))),
        Expectation("hours_range", expr("hours IS NULL OR hours BETWEEN 0 AND 168")),
    ]


def validate_sheets(
    records: DataFrame, has_xml_names: Column | None = None
) -> DataFrame:
    """Parse and validate each ``record``, deriving its period from the file name in ``path``.

    Where ``has_xml_names`` is true, the record's labels are matched as XML element names.
    """

    def get_raw_value(column: str) -> Column:
        label = lit(DECLARED_LABELS[column])
        if has_xml_names is not None:
            label = when(has_xml_names, normalize_label(label)).otherwise(label)
        return get_field_value(col("record"), label)

    raw = select_with_pushdown_barrier(
        records,
        ["path"],
        raw_employee_id=get_raw_value("employee_id"),
        raw_hours=get_raw_value("total_hours"),
        period_start=period_dates(period_label(file_name("path")))["period_start"],
    )
    parsed = raw.withColumns(
        {
            "employee_id": read_id(col("raw_employee_id")),
            "hours": read_number(col("raw_hours")),
        }
    )
    return with_failed_rules(parsed, get_sheet_expectations())


def select_valid_sheets(validated: DataFrame) -> DataFrame:
    """Return the sheets that passed validation, with unknown hours set to -1."""
    hours = fill_unknown(col("hours")).alias("hours")
    return validated.filter(passes_rules()).select(
        "path", "employee_id", "period_start", hours
    )


def select_invalid_sheets(validated: DataFrame) -> DataFrame:
    """Return the sheets that failed validation, with their raw values and failed rules."""
    return validated.filter(~passes_rules()).select(
        "path",
        col("raw_employee_id").alias("employee_id"),
        col("raw_hours").alias("hours"),
        "period_start",
        "failed_rules",
    )


def aggregate_sheet_totals(sheets: DataFrame, grain: str) -> DataFrame:
    """Aggregate hours per employee by week, month or year.

    All of a sheet's hours are attributed to the start date of its period.
    """
    hours = known(col("hours"))
    return sheets.groupBy(
        "employee_id", truncate_date(grain, "period_start").alias("grain_start")
    ).agg(
        F.sum(hours).alias("hours"),
        count("*").alias("n_sheets"),
        count_if(hours.isNull()).alias("n_missing"),
    )
