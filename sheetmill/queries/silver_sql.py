"""DuckDB SQL equivalents of the silver queries."""

from sheetmill.queries.common_sql import (
    parse_date_sql,
    parse_id_sql,
    parse_timestamp_sql,
    parse_number_sql,
    trim_sql,
    utc_date_sql,
)

_LINE_KEY = "source_file, line_no"

SILVER_TYPED = f"""
WITH texts AS MATERIALIZED (
    SELECT {_LINE_KEY}, loaded_at, nullif({trim_sql(f"COLUMNS(* EXCLUDE ({_LINE_KEY}, loaded_at))")}, '')
    FROM (SELECT DISTINCT * FROM bronze_lines)
), typed AS (
    SELECT *, {parse_id_sql("employee_id")} AS id, {parse_date_sql("work_date")} AS worked,
        {parse_timestamp_sql("submit_date", "%m/%d/%Y %I:%M %p")} AS submitted,
        {parse_number_sql("hours")} AS booked, {parse_number_sql("rate")} AS price
    FROM texts
)
SELECT {_LINE_KEY}, loaded_at, id AS employee_id, site, buyer, supplier, lower(status) AS status,
    to_timestamp(epoch(submitted)) AS submitted_at, worked AS work_date, task, booked AS hours,
    price AS rate,
    [name FOR name IN [
        if(id IS NULL AND typed.employee_id IS NOT NULL, 'employee_id', NULL),
        if(booked IS NULL AND typed.hours IS NOT NULL, 'hours', NULL),
        if(price IS NULL AND typed.rate IS NOT NULL, 'rate', NULL),
        if(submitted IS NULL AND submit_date IS NOT NULL, 'submit_date', NULL),
        if(worked IS NULL AND typed.work_date IS NOT NULL, 'work_date', NULL)
    ] IF name IS NOT NULL] AS unparsed
FROM typed
"""

_DELIVERIES = f"""
SELECT *, loaded_at = max(loaded_at) OVER (PARTITION BY {_LINE_KEY}) AS is_latest,
    [name FOR name IN [
        if(len(unparsed) > 0, 'all_parsed', NULL),
        if(work_date IS NULL, 'date_known', NULL),
        if(employee_id IS NULL, 'employee_known', NULL),
        if(hours < 0 OR hours > 24, 'hours_range', NULL),
        if(rate < 0, 'rate_range', NULL)
    ] IF name IS NOT NULL] AS failed_rules,
    len(failed_rules) = 0 AS is_good
FROM ({SILVER_TYPED})
"""

SILVER_CLEAN = f"""
SELECT {_LINE_KEY}, loaded_at, employee_id, site, buyer, supplier, status, submitted_at, work_date,
    task, coalesce(hours, -1) AS hours, coalesce(rate, -1) AS rate
FROM ({_DELIVERIES}) WHERE is_latest AND is_good
"""

SILVER_ERRORS = f"""
SELECT DISTINCT {_LINE_KEY}, loaded_at, raw.employee_id, raw.submit_date, raw.work_date, raw.hours,
    raw.rate, failed_rules
FROM ({_DELIVERIES}) JOIN bronze_lines raw USING ({_LINE_KEY}, loaded_at)
WHERE is_latest AND NOT is_good
"""

LINE_DESTINATIONS = f"""
SELECT {_LINE_KEY}, loaded_at, if(is_good, 'silver', 'error') AS destination, employee_id, work_date,
    if(is_good, coalesce(hours, -1), hours) AS hours, if(is_good, coalesce(rate, -1), rate) AS rate
FROM ({_DELIVERIES}) WHERE is_latest
"""

SILVER_MERGE = f"""
WITH candidates AS (
    SELECT *, false AS is_new FROM posted_hours UNION ALL SELECT *, true FROM ({SILVER_CLEAN})
)
SELECT * EXCLUDE (is_new),
    CASE WHEN NOT is_new THEN 'kept' WHEN count(*) OVER line = 1 THEN 'inserted' ELSE 'updated' END
        AS change
FROM candidates WINDOW line AS (PARTITION BY {_LINE_KEY})
QUALIFY row_number() OVER (line ORDER BY loaded_at DESC, is_new) = 1
"""

SILVER_RULE_METRICS = f"""
WITH lines AS MATERIALIZED (
    SELECT is_good, failed_rules || [
        if(hours IS NULL, 'hours_present', ''),
        if(rate IS NULL, 'rate_present', ''),
        if({utc_date_sql("submitted_at")} >= work_date, '', 'submitted_after_work')] AS broken
    FROM ({_DELIVERIES}) WHERE is_latest
), rules(rule_name, on_failure) AS (
    VALUES ('all_parsed', 'drop'), ('date_known', 'drop'), ('employee_known', 'drop'),
        ('hours_range', 'drop'), ('rate_range', 'drop'), ('hours_present', 'warn'),
        ('rate_present', 'warn'), ('submitted_after_work', 'warn')
)
SELECT rule_name, on_failure, (SELECT count(*) FROM lines) AS n_checked,
    count(broken) AS n_failed, count(*) FILTER (is_good) AS n_failed_kept
FROM rules LEFT JOIN lines ON list_contains(broken, rule_name) GROUP BY rule_name, on_failure
"""

SILVER_ERROR_RECOVERY = f"""
WITH followed AS (
    SELECT *, lead(loaded_at) OVER (PARTITION BY {_LINE_KEY} ORDER BY loaded_at) AS next_at
    FROM ({_DELIVERIES})
)
SELECT {_LINE_KEY}, count(*) AS n_deliveries, count(*) FILTER (NOT is_good) AS n_failed,
    min(loaded_at) FILTER (NOT is_good) AS first_failed_at,
    last(next_at ORDER BY loaded_at) FILTER (NOT is_good) AS recovered_at
FROM followed GROUP BY {_LINE_KEY} HAVING n_failed > 0
"""

LINE_CHANGE_HISTORY = f"""
WITH openings AS (
    SELECT *, row(employee_id, work_date, hours, rate, status) AS tracked FROM ({SILVER_TYPED})
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY {_LINE_KEY} ORDER BY loaded_at)
)
SELECT {_LINE_KEY}, (row_number() OVER line)::INT AS version, employee_id, work_date, hours, rate,
    status, loaded_at AS valid_from, lead(loaded_at) OVER line AS valid_to
FROM openings WINDOW line AS (PARTITION BY {_LINE_KEY} ORDER BY loaded_at)
"""

LAYER_LINEAGE_AUDIT = f"""
WITH sizes AS (SELECT source_file, count(*) AS n_bronze FROM bronze_lines GROUP BY source_file)
SELECT source_file, n_bronze, n_bronze - count(*) AS n_repeats,
    count(*) FILTER (NOT is_latest) AS n_superseded,
    count(*) FILTER (is_latest AND is_good) AS n_clean,
    count(*) FILTER (is_latest AND NOT is_good) AS n_errors,
    (sum(hours) FILTER (is_latest AND is_good))::DOUBLE AS clean_hours
FROM ({_DELIVERIES}) JOIN sizes USING (source_file) GROUP BY source_file, n_bronze
"""
