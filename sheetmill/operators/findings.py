"""Timesheet anomalies that need review: double bookings, overtime, gaps and outlier weeks.

As in the dashboards, window functions run over at most one row per employee and week.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lead,
    lit,
    median,
    when,
)

from sheetmill.functions.values import known
from sheetmill.operators.dashboards import (
    WEEKDAYS,
    hours_by_weekday,
    week_start,
    weekly_hours,
)
from sheetmill.operators.frames import cast_to_double

HOURS_PER_DAY = 24


def double_booked_days(lines: DataFrame) -> DataFrame:
    """Find days that an employee booked on multiple sheets or with more than 24 hours."""
    per_file = lines.groupBy("employee_id", "work_date", "source_file").agg(
        count("*").alias("n_lines"), F.sum(known(col("hours"))).alias("hours")
    )
    days = per_file.groupBy("employee_id", "work_date").agg(
        count("*").alias("n_files"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("hours").alias("hours"),
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"),
    )
    is_suspect = (col("n_files") > 1) | (col("hours") > HOURS_PER_DAY)
    return cast_to_double(days.filter(is_suspect), "hours")


def weekly_overtime(lines: DataFrame, limit: int = 40) -> DataFrame:
    """Find weeks with more than ``limit`` hours, and the day the limit was first exceeded."""
    running_totals = accumulate(coalesce(day, lit(0)) for day in WEEKDAYS)
    overtime_day_offset = coalesce(
        *(when(total > limit, index) for index, total in enumerate(running_totals))
    )
    weeks = (
        hours_by_weekday(lines)
        .filter(col("hours") > limit)
        .select(
            "employee_id",
            "week_start",
            "hours",
            (col("hours") - limit).alias("overtime_hours"),
            date_add("week_start", overtime_day_offset).alias("crossed_on"),
        )
    )
    return cast_to_double(weeks, "hours", "overtime_hours")


def missing_timesheet_weeks(lines: DataFrame) -> DataFrame:
    """Find gaps of consecutive weeks with no lines between an employee's booked weeks."""
    employee_window = Window.partitionBy("employee_id").orderBy("week_start")
    booked_weeks = lines.select("employee_id", week_start()).distinct()
    weeks_apart = (datediff("next_week", "week_start") / 7).cast("int")
    return (
        booked_weeks.withColumn("next_week", lead("week_start").over(employee_window))
        .filter(weeks_apart > 1)
        .select(
            "employee_id",
            date_add("week_start", 7).alias("first_week"),
            date_sub("next_week", 7).alias("last_week"),
            (weeks_apart - 1).alias("n_weeks"),
        )
    )


def weekly_hours_outliers(
    lines: DataFrame, min_weeks: int = 8, mad_threshold: int = 5, min_hours: int = 8
) -> DataFrame:
    """Find weeks that differ from the employee's median by more than ``mad_threshold`` median
    absolute deviations (MAD) and by more than ``min_hours``.

    Medians are computed in hundredths of an hour, so doubles represent halves and quarters exactly.
    """
    employee_window = Window.partitionBy("employee_id")
    weeks = weekly_hours(lines).withColumn(
        "hundredths", (col("hours") * 100).cast("bigint")
    )
    with_median = weeks.withColumns(
        {
            "median": median("hundredths").over(employee_window),
            "n_weeks": count("*").over(employee_window),
        }
    )
    abs_deviation = F.abs(col("hundredths") - col("median"))
    return (
        with_median.filter(col("n_weeks") >= min_weeks)
        .withColumn("usual", median(abs_deviation).over(employee_window))
        .filter(
            (abs_deviation > col("usual") * mad_threshold)
            & (abs_deviation > min_hours * 100)
        )
        .select(
            "employee_id",
            "week_start",
            col("hours").cast("double"),
            (col("median") / 100).alias("median_hours"),
            (col("usual") / 100).alias("usual_deviation"),
        )
    )
