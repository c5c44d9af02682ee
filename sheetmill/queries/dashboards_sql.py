"""DuckDB reference SQL for the dashboard queries."""

from sheetmill.queries.common_sql import LINE_TOTALS, MONTH, WEEK, utc_date_sql

WEEKLY_HOURS = f"""
SELECT employee_id, {WEEK} AS week_start, sum(hours) AS booked
FROM posted_hours WHERE hours <> -1 GROUP BY 1, 2
"""

_WEEKDAY_SUMS = ", ".join(
    f"(sum(nullif(hours, -1)) FILTER (isodow(work_date) = {iso_weekday}))::DOUBLE AS {day}"
    for iso_weekday, day in enumerate(
        ("mon", "tue", "wed", "thu", "fri", "sat", "sun"), start=1
    )
)

WEEK_DAY_MATRIX = f"""
SELECT employee_id, {WEEK} AS week_start, {_WEEKDAY_SUMS}, sum(nullif(hours, -1))::DOUBLE AS hours
FROM posted_hours GROUP BY 1, 2
"""

WEEKLY_HOURS_TREND = f"""
WITH weeks AS ({WEEKLY_HOURS})
SELECT employee_id, this.week_start, this.booked::DOUBLE AS hours,
    (sum(past.booked) FILTER (past.week_start = this.week_start - 7))::DOUBLE AS previous_hours,
    (sum(past.booked) FILTER (past.week_start >= this.week_start - 21))::DOUBLE
        / count(*) FILTER (past.week_start >= this.week_start - 21) AS average_4_weeks,
    (sum(past.booked) FILTER (year(past.week_start) = year(this.week_start)))::DOUBLE
        AS year_to_date
FROM weeks this JOIN weeks past USING (employee_id)
WHERE past.week_start <= this.week_start GROUP BY employee_id, this.week_start, this.booked
"""

WEEKLY_TOP_EMPLOYEES = f"""
SELECT week_start, (row_number() OVER (weeks ORDER BY booked DESC, employee_id))::INT AS place,
    employee_id, booked::DOUBLE AS hours,
    booked::DOUBLE / nullif(sum(booked) OVER weeks, 0)::DOUBLE AS share
FROM ({WEEKLY_HOURS}) WINDOW weeks AS (PARTITION BY week_start) QUALIFY place <= 5
"""

HOURS_BY_BUYER_SITE = f"""
SELECT * EXCLUDE (n_lines, n_missing) FROM (
    SELECT
        CASE grouping(buyer, site) WHEN 0 THEN 'site' WHEN 1 THEN 'buyer' ELSE 'all' END AS level,
        {MONTH} AS month_start, buyer, site, {LINE_TOTALS},
        count(DISTINCT employee_id) AS n_employees
    FROM posted_hours GROUP BY month_start, ROLLUP (buyer, site)
)
"""

SUBMISSION_DELAY = f"""
WITH sheets AS (
    SELECT min(supplier) AS supplier, max(work_date) AS work_date,
        {utc_date_sql("max(submitted_at)")} - max(work_date) AS delay
    FROM posted_hours GROUP BY source_file
)
SELECT supplier, {MONTH} AS month_start, count(*) AS n_sheets,
    count(*) FILTER (delay > 7) AS n_late, median(delay)::DOUBLE AS median_days,
    max(delay)::INT AS max_days
FROM sheets GROUP BY 1, 2
"""

WEEKLY_HOURS_FORECAST = f"""
WITH points AS (
    SELECT employee_id, max(week_start) OVER (PARTITION BY employee_id) AS last_week,
        (week_start - last_week) // 7 AS x, (booked * 100)::HUGEINT AS y
    FROM ({WEEKLY_HOURS})
), fits AS (
    SELECT employee_id, last_week, count(*) AS n, sum(x) AS sum_x, sum(y) AS sum_y,
        n * sum(x * x) - sum_x * sum_x AS run, n * sum(x * y) - sum_x * sum_y AS rise,
        unnest([1, 2, 3, 4]) AS ahead
    FROM points GROUP BY employee_id, last_week HAVING n >= 8
)
SELECT employee_id, last_week + 7 * ahead AS week_start,
    greatest((sum_y * run + rise * (n * ahead - sum_x))::DOUBLE / (100 * n * run)::DOUBLE, 0)
        AS forecast_hours,
    n AS n_weeks
FROM fits
"""

DOUBLE_BOOKED_DAYS = """
SELECT employee_id, work_date, count(DISTINCT source_file) AS n_files, count(*) AS n_lines,
    sum(nullif(hours, -1))::DOUBLE AS hours, min(source_file) AS first_file,
    max(source_file) AS last_file
FROM posted_hours GROUP BY 1, 2 HAVING n_files >= 2 OR sum(nullif(posted_hours.hours, -1)) > 24
"""

WEEKLY_OVERTIME = f"""
WITH running AS (
    SELECT employee_id, {WEEK} AS week_start, work_date, hours AS booked,
        sum(hours) OVER (PARTITION BY employee_id, week_start ORDER BY work_date) AS so_far
    FROM posted_hours WHERE hours <> -1
)
SELECT employee_id, week_start, sum(booked)::DOUBLE AS hours,
    (sum(booked) - 40)::DOUBLE AS overtime_hours, min(work_date) FILTER (so_far > 40) AS crossed_on
FROM running GROUP BY 1, 2 HAVING sum(booked) > 40
"""

MISSING_TIMESHEET_WEEKS = f"""
WITH covered AS (SELECT DISTINCT employee_id, {WEEK} AS week_start FROM posted_hours)
SELECT employee_id, lag(week_start) OVER employee + 7 AS first_week, week_start - 7 AS last_week,
    ((week_start - first_week) // 7)::INT AS n_weeks
FROM covered WINDOW employee AS (PARTITION BY employee_id ORDER BY week_start) QUALIFY n_weeks > 0
"""

WEEKLY_HOURS_OUTLIERS = f"""
WITH weeks AS (SELECT *, (booked * 100)::BIGINT AS cents FROM ({WEEKLY_HOURS})),
middles AS (
    SELECT employee_id, median(cents) AS middle FROM weeks GROUP BY 1 HAVING count(*) >= 8
), spreads AS (
    SELECT employee_id, middle, median(abs(cents - middle)) AS spread
    FROM weeks JOIN middles USING (employee_id) GROUP BY 1, 2
)
SELECT employee_id, week_start, booked::DOUBLE AS hours, middle / 100 AS median_hours,
    spread / 100 AS usual_deviation
FROM weeks JOIN spreads USING (employee_id) WHERE abs(cents - middle) > greatest(5 * spread, 800)
"""
