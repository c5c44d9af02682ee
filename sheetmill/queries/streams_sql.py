"""DuckDB SQL batch queries that define the expected final results of the streaming queries."""

from sheetmill.queries.bronze_sql import BRONZE_LOAD
from sheetmill.queries.common_sql import IS_PDF, UNDATED_PERIOD, with_periods_sql
from sheetmill.queries.extraction_sql import DOCUMENT_OUTCOMES, WIDE_RECORDS
from sheetmill.queries.gold_sql import monthly_totals_sql
from sheetmill.queries.ledger_sql import LATEST_ENTRIES, NEXT_SUCCESSES
from sheetmill.queries.silver_sql import LINE_DESTINATIONS, SILVER_CLEAN

STREAM_BRONZE_LOAD = rf"""
WITH records AS (
    SELECT path, list({{'field': field, 'value': value}} ORDER BY field) AS fields
    FROM ({BRONZE_LOAD}) GROUP BY path
)
SELECT path, regexp_extract(path, '\.(json|xml|csv)$', 1) AS file_format,
    fields IS NOT NULL AS loaded, coalesce(fields, []) AS record
FROM flat_files LEFT JOIN records USING (path) WHERE file_format <> ''
"""

STREAM_CONVERT_DOCUMENTS = f"""
SELECT path, name AS pdf_source_file_name, if(outcome = 'ok', 'Y', 'N') AS is_processed,
    if(outcome = 'ok', 'timesheets_' || coalesce(name_period, {UNDATED_PERIOD}) || '.csv', NULL)
        AS output_file_name,
    coalesce(len(record), 0) AS n_fields, nullif(outcome, 'ok') AS error_message
FROM {with_periods_sql(f"({DOCUMENT_OUTCOMES})")} LEFT JOIN ({WIDE_RECORDS}) USING (path)
WHERE {IS_PDF}
"""

STREAM_SILVER_UPSERT = LINE_DESTINATIONS
STREAM_GOLD_MONTHLY = monthly_totals_sql(f"({SILVER_CLEAN})")
STREAM_LEDGER_STATE = LATEST_ENTRIES

STREAM_CONVERSION_LATENCY = f"""
SELECT path, uploaded_at,
    if(succeeded_at <= uploaded_at + INTERVAL 48 HOUR, succeeded_at, NULL) AS converted_at,
    converted_at IS NOT NULL AS on_time
FROM ({NEXT_SUCCESSES})
"""
