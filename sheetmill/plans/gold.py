"""Gold layer jobs for day lines: full builds and incremental refreshes of changed months."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, date_add, lit, year

from sheetmill.concurrency import run_together
from sheetmill.functions.calendar import truncate_date
from sheetmill.operators.gold import (
    monthly_totals,
    aggregate_weekly_totals,
    yearly_totals,
)
from sheetmill.sources.layouts import (
    GOLD_MONTHLY,
    GOLD_WEEKLY,
    GOLD_YEARLY,
    SILVER_LINES,
)
from sheetmill.sources.tables import TableLayout, Table, in_partitions
from sheetmill.sources.warehouse import Update, Warehouse


@dataclass(frozen=True, eq=False)
class RefreshScope:
    """The months affected by a silver update and a predicate covering all affected employees.

    Silver files are sorted by employee, so a range predicate lets the scan skip most row groups.
    """

    months: list[str]
    employees: Column


def build_weekly(lines: DataFrame, warehouse: Warehouse) -> Table:
    """Rebuild the weekly table."""
    return warehouse.replace(GOLD_WEEKLY, aggregate_weekly_totals(lines))


def build_monthly(lines: DataFrame, warehouse: Warehouse) -> Table:
    """Rebuild the monthly table."""
    return warehouse.replace(GOLD_MONTHLY, monthly_totals(lines))


def build_yearly(monthly: DataFrame, warehouse: Warehouse) -> Table:
    """Rebuild the yearly table by rolling up monthly totals."""
    return warehouse.replace(GOLD_YEARLY, yearly_totals(monthly))


def build_months_and_years(lines: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the monthly table, then rebuild the yearly table from it."""
    with warehouse.rebuilding(GOLD_MONTHLY, GOLD_YEARLY):
        build_yearly(build_monthly(lines, warehouse).read(), warehouse)


def build_gold(lines: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the weekly, monthly and yearly tables."""
    builders = (build_weekly, build_months_and_years)
    with warehouse.rebuilding(GOLD_WEEKLY, GOLD_MONTHLY, GOLD_YEARLY):
        run_together(
            warehouse.spark, *(partial(build, lines, warehouse) for build in builders)
        )


def read_week(warehouse: Warehouse, day: date) -> DataFrame:
    """Return each employee's hours for the week containing ``day``, using partition pruning."""
    warehouse.require_whole(GOLD_WEEKLY)
    table = warehouse.table(GOLD_WEEKLY)
    year_partition = table.read(table.is_in([str(day.isocalendar().year)]))
    return year_partition.filter(
        col("week_start") == lit(day - timedelta(days=day.weekday()))
    )


def refresh_gold(
    update: Update, touched: RefreshScope, create_if_missing: bool = False
) -> None:
    """Incrementally refresh the existing gold tables for the scope of a silver update.

    The monthly and yearly tables are maintained together. ``create_if_missing`` builds them even if
    neither exists yet.
    """
    get_table, tasks = update.warehouse.table, []
    if (
        create_if_missing
        or get_table(GOLD_MONTHLY).exists()
        or get_table(GOLD_YEARLY).exists()
    ):
        tasks.append(partial(_refresh_months_and_years, update, touched))
    if touched.months and get_table(GOLD_WEEKLY).exists():
        tasks.append(partial(_refresh_weeks, update, touched))
    run_together(update.warehouse.spark, *tasks)


def _refresh_months_and_years(update: Update, touched: RefreshScope) -> None:
    def refresh_table(
        target: TableLayout,
        aggregate: Callable,
        source: TableLayout,
        period: Column,
        periods: Sequence[str],
    ) -> None:
        source_rows = update.read(source)
        if update.warehouse.table(target).exists():
            source_rows = source_rows.filter(
                in_partitions(period, periods) & touched.employees
            )
        update.replace_where(target, aggregate(source_rows), periods, touched.employees)

    years = sorted({str(date.fromisoformat(month).year) for month in touched.months})
    refresh_table(
        GOLD_MONTHLY, monthly_totals, SILVER_LINES, col("work_month"), touched.months
    )
    refresh_table(GOLD_YEARLY, yearly_totals, GOLD_MONTHLY, year("month_start"), years)


def _refresh_weeks(update: Update, touched: RefreshScope) -> None:
    """Recompute the weeks that overlap an affected month.

    Adjacent months are also read, because a week can span a month boundary.
    """

    def in_affected_month(day: Column) -> Column:
        return in_partitions(truncate_date("month", day), touched.months)

    prev_affected, current_affected, next_affected = (
        in_affected_month(add_months("work_month", offset)) for offset in (-1, 0, 1)
    )
    lines = update.read(SILVER_LINES).filter(
        prev_affected | current_affected | next_affected
    )
    week_overlaps = in_affected_month(col("week_start")) | in_affected_month(
        date_add("week_start", 6)
    )
    needs_refresh = week_overlaps & touched.employees
    stale_rows = update.warehouse.table(GOLD_WEEKLY).read().filter(needs_refresh)
    update.merge(
        GOLD_WEEKLY, aggregate_weekly_totals(lines).filter(needs_refresh), stale_rows
    )
