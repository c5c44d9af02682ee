"""Dashboard views of working hours, all computed from silver lines.

Lines are aggregated per employee and day or week before any window function is applied. An
employee's window partition is then bounded by the date range, even for a heavily shared account.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    median,
    percentile_approx,
    row_number,
    sequence,
    try_divide,
    unix_date,
    weekday,
    when,
    year,
)

from sheetmill.functions.calendar import truncate_date, utc_date
from sheetmill.functions.values import UNKNOWN, known
from sheetmill.operators.catalogue import SKETCH_PRECISION
from sheetmill.operators.frames import cast_to_double
from sheetmill.operators.gold import build_line_aggregates

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
WEEKS_PER_QUARTER = 13


def week_start() -> Column:
    """Return the Monday of a line's week."""
    return truncate_date("week", "work_date").alias("week_start")


def weekly_hours(lines: DataFrame) -> DataFrame:
    """Sum exact ``hours`` per employee and week, omitting weeks with no known hours."""
    return (
        lines.filter(col("hours") != UNKNOWN)
        .groupBy("employee_id", week_start())
        .agg(F.sum("hours").alias("hours"))
    )


def hours_by_weekday(lines: DataFrame) -> DataFrame:
    """Sum exact hours per employee and week, by weekday and in total; null where unknown."""
    days = lines.select(
        "employee_id",
        week_start(),
        weekday("work_date").alias("weekday"),
        known(col("hours")).alias("hours"),
    )
    weekday_sums = (
        F.sum(when(col("weekday") == index, col("hours"))).alias(name)
        for index, name in enumerate(WEEKDAYS)
    )
    return days.groupBy("employee_id", "week_start").agg(
        *weekday_sums, F.sum("hours").alias("hours")
    )


def week_day_matrix(lines: DataFrame) -> DataFrame:
    """Pivot each employee's weekly hours into one column per weekday."""
    return cast_to_double(hours_by_weekday(lines), *WEEKDAYS, "hours")


def weekly_hours_trend(lines: DataFrame) -> DataFrame:
    """Return weekly hours with prior-week hours, a four-week moving average and a YTD total."""
    employee_window = Window.partitionBy("employee_id").orderBy("day_number")
    four_week_window = employee_window.rangeBetween(-21, 0)
    ytd_window = Window.partitionBy("employee_id", year("week_start")).orderBy(
        "day_number"
    )
    moving_avg = F.sum("hours").over(four_week_window).cast("double") / count(
        "hours"
    ).over(four_week_window)
    trend = (
        weekly_hours(lines)
        .withColumn("day_number", unix_date("week_start"))
        .select(
            "employee_id",
            "week_start",
            "hours",
            F.max("hours")
            .over(employee_window.rangeBetween(-7, -7))
            .alias("previous_hours"),
            moving_avg.alias("average_4_weeks"),
            F.sum("hours").over(ytd_window).alias("year_to_date"),
        )
    )
    return cast_to_double(trend, "hours", "previous_hours", "year_to_date")


def weekly_top_employees(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return each week's top ``k`` employees by hours, with their share of the weekly total.

    Spark keeps only each task's top ``k`` per week before it shuffles for the ranking.
    """
    rank_window = Window.partitionBy("week_start").orderBy(desc("hours"), "employee_id")
    ranked = weekly_hours(lines).withColumn("place", row_number().over(rank_window))
    totals = lines.groupBy(week_start()).agg(F.sum(known(col("hours"))).alias("total"))
    top = cast_to_double(
        ranked.filter(col("place") <= k).join(totals, "week_start"), "hours", "total"
    )
    share = try_divide("hours", "total").alias("share")
    return top.select("week_start", "place", "employee_id", "hours", share)


def hours_by_buyer_site(lines: DataFrame) -> DataFrame:
    """Roll up monthly hours, amount and headcount by site, by buyer and overall."""
    month = truncate_date("month", "work_date").alias("month_start")
    # Three grouping sets triple the input, so pre-aggregate to one row per employee and site.
    per_employee = lines.groupBy(month, "buyer", "site", "employee_id").agg(
        *build_line_aggregates()
    )
    keys = ["month_start", "buyer", "site"]
    level = (
        when(grouping("buyer") == 1, "all")
        .when(grouping("site") == 1, "buyer")
        .otherwise("site")
    )
    rollup = per_employee.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.alias("level"),
        F.sum("hours").cast("double").alias("hours"),
        F.sum("amount").cast("double").alias("amount"),
        count_distinct("employee_id").alias("n_employees"),
    )
    return rollup.select("level", *keys, "hours", "amount", "n_employees")


def submission_delay(lines: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Summarize the days from a sheet's last work day to its submission, per supplier and month.

    The exact median keeps one counter per distinct delay, not one entry per sheet.
    """
    sheets = lines.groupBy("source_file").agg(
        F.min("supplier").alias("supplier"),
        truncate_date("month", F.max("work_date")).alias("month_start"),
        datediff(utc_date(F.max("submitted_at")), F.max("work_date")).alias("delay"),
    )
    return sheets.groupBy("supplier", "month_start").agg(
        count("*").alias("n_sheets"),
        count_if(col("delay") > late_after_days).alias("n_late"),
        median("delay").alias("median_days"),
        F.max("delay").alias("max_days"),
    )


def approx_active_employees(lines: DataFrame) -> DataFrame:
    """Estimate the headcount of each week and its trailing quarter from weekly HLL sketches."""
    weeks = lines.groupBy(week_start()).agg(
        count("*").alias("n_lines"),
        hll_sketch_agg("employee_id", SKETCH_PRECISION).alias("sketch"),
    )
    week_offset = explode(sequence(lit(0), lit(WEEKS_PER_QUARTER - 1)))
    is_same_week = col("weeks_later") == 0
    return (
        weeks.withColumn("weeks_later", week_offset)
        .groupBy(date_add("week_start", col("weeks_later") * 7).alias("week_start"))
        .agg(
            F.max(when(is_same_week, col("n_lines"))).alias("n_lines"),
            F.max(when(is_same_week, hll_sketch_estimate("sketch"))).alias(
                "approx_employees"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(
                "approx_employees_13_weeks"
            ),
        )
        .filter(isnotnull("n_lines"))
    )


def approx_weekly_hours_percentiles(
    lines: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate each month's quantiles of weekly hours, to within ``1 / accuracy`` in rank."""
    estimates = percentile_approx(
        col("hours").cast("double"), [*QUANTILES.values()], accuracy
    )
    months = (
        weekly_hours(lines)
        .groupBy(truncate_date("month", "week_start").alias("month_start"))
        .agg(count("*").alias("n_weeks"), estimates.alias("estimates"))
    )
    quantile_cols = (
        col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return months.select("month_start", "n_weeks", *quantile_cols)


def weekly_hours_forecast(
    lines: DataFrame, horizon: int = 4, min_weeks: int = 8
) -> DataFrame:
    """Extrapolate each employee's least-squares trend for ``horizon`` weeks, floored at zero.

    The fit uses exact integer sums and divides only once, so the result doesn't depend on the
    order in which partitions are aggregated.
    """
    week = floor(unix_date("week_start") / 7).cast("decimal(7,0)")
    hundredths = (col("hours") * 100).cast("decimal(20,0)")
    sums = (
        weekly_hours(lines)
        .groupBy("employee_id")
        .agg(
            count("*").alias("n_weeks"),
            F.max("week_start").alias("last_week"),
            F.sum(week).alias("x"),
            F.sum(hundredths).alias("y"),
            F.sum(week * week).alias("xx"),
            F.sum(week * hundredths).alias("xy"),
        )
        .filter(col("n_weeks") >= min_weeks)
    )
    n, x, y, xx, xy = map(col, ("n_weeks", "x", "y", "xx", "xy"))
    scaled_variance = n * xx - x * x
    scaled_covariance = n * xy - x * y
    numerator = y * scaled_variance + scaled_covariance * (n * week - x)
    forecast = numerator.cast("double") / (n * scaled_variance * 100).cast("double")
    future_weeks = array(
        *(date_add("last_week", 7 * step) for step in range(1, horizon + 1))
    )
    return sums.withColumn("week_start", explode(future_weeks)).select(
        "employee_id",
        "week_start",
        greatest(forecast, lit(0.0)).alias("forecast_hours"),
        n,
    )
