"""Gold aggregates of day lines: hours and billed amounts per employee and week, month or year.

Sums are exact decimals and exclude the silver layer's sentinel for unknown numbers. They use
map-side aggregation, so a shared account with many lines doesn't cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    extract,
    greatest,
    inline,
    isnull,
    lag,
    lit,
    struct,
    weekofyear,
    year,
)

from sheetmill.functions.calendar import GRAINS, truncate_date
from sheetmill.functions.values import known

TOTAL_COLUMNS = ("hours", "amount", "n_lines", "n_missing")


def build_line_aggregates() -> list[Column]:
    """Build the aggregate expressions for ``TOTAL_COLUMNS`` over silver lines."""
    hours = known(col("hours"))
    rate = known(col("rate"))
    return [
        F.sum(hours).alias("hours"),
        F.sum(hours * rate).alias("amount"),
        count("*").alias("n_lines"),
        count_if(hours.isNull()).alias("n_missing"),
    ]


def aggregate_weekly_totals(lines: DataFrame) -> DataFrame:
    """Compute totals per employee and week, with the ISO week and the number of days worked."""
    # A weekday bitmask counts distinct days without a second aggregation.
    n_days = expr("bigint(bit_count(bit_or(shiftleft(1, weekday(work_date)))))")
    weeks = lines.groupBy(
        "employee_id", truncate_date("week", "work_date").alias("week_start")
    ).agg(*build_line_aggregates(), n_days.alias("n_days"))
    return weeks.withColumns(
        {
            "iso_year": extract(lit("yearofweek"), "week_start"),
            "iso_week": weekofyear("week_start"),
        }
    )


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Compute totals per employee and calendar month."""
    month = truncate_date("month", "work_date").alias("month_start")
    return lines.groupBy("employee_id", month).agg(*build_line_aggregates())


def yearly_totals(monthly: DataFrame) -> DataFrame:
    """Roll up monthly totals per employee and year, so the two grains always reconcile."""
    return monthly.groupBy("employee_id", year("month_start").alias("work_year")).agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS),
        count("*").alias("n_months")
    )


def count_sheets_by_grain(lines: DataFrame) -> DataFrame:
    """Count distinct sheets per employee and period for each ``grain``: week, month and year.

    The lines are scanned once. A sheet is counted on its first day within each period.
    """
    sheet_key = ["employee_id", "source_file"]
    # Days in the same week and month share all three periods, so deduplicate to the first day.
    day = greatest(
        truncate_date("week", "work_date"), truncate_date("month", "work_date")
    )
    days = lines.select(*sheet_key, day.alias("day")).distinct()
    days = days.withColumn(
        "previous", lag("day").over(Window.partitionBy(sheet_key).orderBy("day"))
    )

    def build_period(grain: str) -> Column:
        start = truncate_date(grain, "day")
        is_first = isnull("previous") | (col("previous") < start)
        return struct(
            lit(grain).alias("grain"),
            start.alias("grain_start"),
            is_first.alias("is_first"),
        )

    return (
        days.select(*sheet_key, inline(array(*map(build_period, GRAINS))))
        .filter("is_first")
        .groupBy("grain", "employee_id", "grain_start")
        .agg(count("source_file").alias("n_sheets"))
    )
