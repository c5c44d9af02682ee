"""Queries on posted hours for dashboards and timesheet approvers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sheetmill.operators import dashboards, findings
from sheetmill.plans.rejection import train_rejection_model
from sheetmill.queries.common import create_scratch_warehouse
from sheetmill.sources.datasets import load

# The rejection model trains on timesheets that start before this date and scores the rest.
TRAINING_CUTOFF = date(2025, 1, 1)


def week_day_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot hours by weekday for each employee and week."""
    return dashboards.week_day_matrix(_load_posted_hours(spark, data_dir))


def weekly_hours_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly hours with the prior week, four-week moving average and year-to-date total."""
    return dashboards.weekly_hours_trend(_load_posted_hours(spark, data_dir))


def weekly_top_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five employees by hours for each week."""
    return dashboards.weekly_top_employees(_load_posted_hours(spark, data_dir))


def hours_by_buyer_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly hours, amount and headcount by buyer and site, with subtotals."""
    return dashboards.hours_by_buyer_site(_load_posted_hours(spark, data_dir))


def submission_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from last work date to timesheet submission by supplier and month."""
    return dashboards.submission_delay(_load_posted_hours(spark, data_dir))


def approx_active_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active employees for each week and its trailing quarter."""
    return dashboards.approx_active_employees(_load_posted_hours(spark, data_dir))


def approx_weekly_hours_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of weekly hours across employees for each month."""
    return dashboards.approx_weekly_hours_percentiles(
        _load_posted_hours(spark, data_dir)
    )


def weekly_hours_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each employee's hours for the next four weeks from a linear trend."""
    return dashboards.weekly_hours_forecast(_load_posted_hours(spark, data_dir))


def double_booked_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days that an employee booked on multiple timesheets or for more than 24 hours."""
    return findings.double_booked_days(_load_posted_hours(spark, data_dir))


def weekly_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each employee's weeks over 40 hours and the date the threshold was exceeded."""
    return findings.weekly_overtime(_load_posted_hours(spark, data_dir))


def missing_timesheet_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of one or more weeks for which an active employee submitted no timesheet."""
    return findings.missing_timesheet_weeks(_load_posted_hours(spark, data_dir))


def weekly_hours_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks whose hours are outliers relative to the employee's median."""
    return findings.weekly_hours_outliers(_load_posted_hours(spark, data_dir))


def sheet_rejection_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the rejection model, then return risk scores for recent timesheets."""
    lines = _load_posted_hours(spark, data_dir)
    return train_rejection_model(
        lines, create_scratch_warehouse(spark, data_dir), TRAINING_CUTOFF
    ).risks


def _load_posted_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "posted_hours")
