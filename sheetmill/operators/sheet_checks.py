"""Consistency checks on a sheet's content and file name. Each runs per document, with no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    isnull,
    lit,
    size,
    transform,
    when,
)

from sheetmill.functions.filenames import file_name, period_dates, period_label
from sheetmill.functions.html_tables import day_line
from sheetmill.functions.records import get_field_value
from sheetmill.functions.values import read_date, read_number
from sheetmill.operators.day_lines import extract_pairs_and_lines
from sheetmill.operators.extraction import map_document_rows
from sheetmill.operators.frames import cast_to_double, select_with_pushdown_barrier
from sheetmill.operators.wide import DECLARED_LABELS


def period_content_check(documents: DataFrame) -> DataFrame:
    """Compare the dates of each sheet's day lines with the period in its file name."""

    def extract_raw_date(row: Column, headers: Column) -> Column:
        return day_line(row, headers, "work_date")["work_date"]

    sheets = select_with_pushdown_barrier(
        map_document_rows(documents, extract_raw_date),
        ["path"],
        dates=array_compact(transform("rows", read_date)),
        period=period_dates(period_label(file_name("path"))),
    )
    start = col("period.period_start")
    end = col("period.period_end")
    n_outside = size(F.filter("dates", lambda day: ~day.between(start, end))).cast(
        "bigint"
    )
    date_stats = sheets.filter(size("dates") > 0).select(
        "path",
        start,
        end,
        array_min("dates").alias("first_date"),
        array_max("dates").alias("last_date"),
        when(start.isNotNull() & end.isNotNull(), n_outside).alias("n_outside"),
    )
    check_result = (
        when(isnull("n_outside"), "undated")
        .when(col("n_outside") == 0, "ok")
        .otherwise("mismatch")
    )
    return date_stats.withColumn("verdict", check_result)


def sheet_total_check(documents: DataFrame) -> DataFrame:
    """Compare each sheet's stated total with the sum of its day lines."""
    hours = transform("lines.hours", read_number)
    sheets = select_with_pushdown_barrier(
        extract_pairs_and_lines(documents), ["path", "pairs"], hours=hours
    )
    stated_total = get_field_value(col("pairs"), DECLARED_LABELS["total_hours"])
    totals = sheets.filter(size("pairs") > 0).select(
        "path",
        read_number(stated_total).alias("stated_hours"),
        _exact_sum(array_compact("hours")).alias("line_hours"),
        size("hours").cast("bigint").alias("n_lines"),
        size(F.filter("hours", isnull)).cast("bigint").alias("n_unread"),
    )
    check_result = (
        when(isnull("stated_hours"), "no_total")
        .when(isnull("line_hours"), "no_lines")
        .when(col("stated_hours") == col("line_hours"), "ok")
        .otherwise("mismatch")
    )
    return cast_to_double(
        totals.withColumn("verdict", check_result), "stated_hours", "line_hours"
    )


def _exact_sum(numbers: Column) -> Column:
    sum_type = "decimal(28,2)"
    return aggregate(
        numbers,
        lit(None).cast(sum_type),
        lambda acc, x: coalesce(acc + x, x).cast(sum_type),
    )
