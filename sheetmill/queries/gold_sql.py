"""DuckDB reference SQL for the gold queries, always computed as full rebuilds."""

from sheetmill.queries.bronze_sql import BRONZE_LOAD
from sheetmill.queries.common_sql import (
    GRAINS,
    LINE_TOTALS,
    MONTH,
    WEEK,
    parse_id_sql,
    parse_number_sql,
    trim_sql,
    with_periods_sql,
)
from sheetmill.queries.extraction_sql import RECORD_VALUES
from sheetmill.queries.silver_sql import SILVER_CLEAN, SILVER_MERGE


def monthly_totals_sql(lines: str) -> str:
    """Build a query that aggregates the given silver lines into monthly gold totals."""
    return f"SELECT employee_id, {MONTH} AS month_start, {LINE_TOTALS} FROM {lines} GROUP BY 1, 2"


def _sheet_totals_sql(field_values: str) -> str:
    return f"""
    WITH raw AS (
        SELECT path, max({trim_sql("value")}) FILTER (field = 'Employee ID') AS id,
            nullif(max({trim_sql("value")}) FILTER (field = 'Total Hours'), '') AS total
        FROM ({field_values}) GROUP BY path
    ), sheets AS (
        SELECT {parse_id_sql("id")} AS employee_id, period_start, {parse_number_sql("total")} AS booked
        FROM {with_periods_sql("raw")}
        WHERE employee_id IS NOT NULL AND period_start IS NOT NULL
            AND (total IS NULL OR booked BETWEEN 0 AND 168)
    )
    SELECT grain, employee_id, date_trunc(grain, period_start)::DATE AS grain_start,
        sum(booked)::DOUBLE AS hours, count(*) AS n_sheets, count(*) - count(booked) AS n_missing
    FROM (SELECT *, {GRAINS} AS grain FROM sheets) GROUP BY 1, 2, 3
    """


GOLD_WEEKLY_HOURS = f"""
SELECT employee_id, {WEEK} AS week_start, isoyear(work_date)::INT AS iso_year,
    weekofyear(work_date)::INT AS iso_week, sum(nullif(hours, -1))::DOUBLE AS hours,
    count(DISTINCT work_date) AS n_days, count(*) AS n_lines,
    count(*) FILTER (hours = -1) AS n_missing
FROM posted_hours GROUP BY 1, 2, 3, 4
"""

GOLD_MONTHLY = monthly_totals_sql("posted_hours")

GOLD_YEARLY = f"""
SELECT employee_id, year(work_date)::INT AS work_year, {LINE_TOTALS},
    count(DISTINCT month(work_date)) AS n_months
FROM posted_hours GROUP BY 1, 2
"""

GOLD_INCREMENTAL_REFRESH = f"""
WITH merged AS MATERIALIZED ({SILVER_MERGE}),
changed AS (SELECT * FROM merged WHERE change <> 'kept'),
touched AS (
    SELECT {MONTH} FROM changed
    UNION SELECT {MONTH} FROM posted_hours SEMI JOIN changed USING (source_file, line_no)
)
SELECT *, month_start IN (SELECT * FROM touched) AS refreshed FROM ({monthly_totals_sql("merged")})
"""

MEDALLION_REFRESH = f"""
SELECT grain, employee_id, date_trunc(grain, work_date)::DATE AS grain_start, {LINE_TOTALS}
FROM (SELECT *, {GRAINS} AS grain FROM ({SILVER_CLEAN})) GROUP BY 1, 2, 3
"""

_FLAT_FILE_VALUES = f"""
SELECT path, if(file_format = 'xml', replace(field, '_', ' '), field) AS field, value
FROM ({BRONZE_LOAD})
"""

FLAT_FILES_TO_GOLD = f"""
SELECT employee_id, grain_start AS week_start, hours, n_sheets, n_missing
FROM ({_sheet_totals_sql(_FLAT_FILE_VALUES)}) WHERE grain = 'week'
"""

DOCUMENTS_TO_GOLD = _sheet_totals_sql(RECORD_VALUES)
