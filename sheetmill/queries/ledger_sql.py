"""DuckDB SQL equivalents of the ledger queries."""

from sheetmill.queries.bronze_sql import BRONZE_LOAD
from sheetmill.queries.common_sql import (
    IS_PDF,
    NAME,
    RUN_TIME,
    utc_date_sql,
    with_periods_sql,
)

_SUFFIX = r"regexp_extract(path, '\.([a-z]+)$', 1)"
_OUTCOME_COLUMNS = "is_processed, output_file_name, output_file_format, error_message"


def _preferred_outputs_sql(outputs: str) -> str:
    return f"""
    SELECT period_label, count(*) OVER (PARTITION BY period_label) AS n_outputs,
        name AS output_file_name, {_SUFFIX} AS output_format
    FROM {with_periods_sql(outputs)}
    WHERE period_label IS NOT NULL AND output_format IN ('json', 'xml', 'csv')
    QUALIFY row_number() OVER (PARTITION BY period_label
        ORDER BY list_position(['csv', 'xml', 'json'], output_format), name DESC) = 1
    """


def reconcile_sql(uploads: str, outputs: str) -> str:
    """Build SQL that reconciles upload and output listings into ledger entries."""
    return f"""
    SELECT path, name AS pdf_source_file_name, if(n_outputs > 0, 'Y', 'N') AS is_processed,
        output_file_name, output_format AS output_file_format, {RUN_TIME} AS processing_timestamp,
        CASE WHEN n_outputs IS NULL THEN
            'No matching output file found (PDF date: ' || coalesce(period_label, 'unknown') || ')'
        END AS error_message
    FROM {with_periods_sql(uploads)} LEFT JOIN ({_preferred_outputs_sql(outputs)}) USING (period_label)
    WHERE {IS_PDF}
    """


def pending_files_sql(uploads: str) -> str:
    """Build SQL that selects PDFs with no ledger entry or whose latest attempt failed."""
    return f"""
    WITH latest AS (
        SELECT * FROM processing_ledger
        QUALIFY row_number() OVER (PARTITION BY pdf_source_file_name
            ORDER BY processing_timestamp DESC, is_processed DESC, error_message DESC NULLS LAST
        ) = 1
    )
    SELECT path, {NAME} AS pdf_source_file_name,
        if(is_processed IS NULL, 'never_tried', 'failed') AS reason,
        processing_timestamp AS last_attempt, error_message AS last_error
    FROM {uploads} LEFT JOIN latest ON latest.pdf_source_file_name = {NAME}
    WHERE {IS_PDF} AND is_processed IS DISTINCT FROM 'Y'
    """


OUTPUT_PERIOD_MAP = _preferred_outputs_sql("flat_files")
RECONCILE_LEDGER = reconcile_sql("pdf_files", "flat_files")
PENDING_FILES = pending_files_sql("pdf_files")

_PDF_PERIODS = f"""
SELECT path, name AS pdf_source_file_name, period_label
FROM {with_periods_sql("pdf_files")} WHERE {IS_PDF}
"""

RECONCILE_MATCHED = f"""
SELECT * FROM ({_PDF_PERIODS}) SEMI JOIN ({OUTPUT_PERIOD_MAP}) USING (period_label)
"""

RECONCILE_UNMATCHED = f"""
SELECT * FROM ({_PDF_PERIODS}) ANTI JOIN ({OUTPUT_PERIOD_MAP}) USING (period_label)
"""

OUTPUT_FORMAT_COUNTS = f"""
WITH counted AS (
    SELECT unnest([{_SUFFIX}, 'all']) AS output_format
    FROM flat_files WHERE {_SUFFIX} IN ('json', 'xml', 'csv', 'txt')
)
SELECT output_format, count(*) AS n_files FROM counted GROUP BY output_format
"""

LATEST_ENTRIES = """
SELECT *, count(*) OVER (PARTITION BY pdf_source_file_name) AS n_rows FROM processing_ledger
QUALIFY row_number() OVER (PARTITION BY pdf_source_file_name
    ORDER BY processing_timestamp DESC, is_processed DESC, output_file_name DESC NULLS LAST,
        output_file_format DESC NULLS LAST, error_message DESC NULLS LAST) = 1
"""

LEDGER_UPSERT = f"""
WITH target AS (SELECT * EXCLUDE (n_rows) FROM ({LATEST_ENTRIES})),
changed AS (
    SELECT pdf_source_file_name, {_OUTCOME_COLUMNS} FROM ({RECONCILE_LEDGER})
    EXCEPT SELECT pdf_source_file_name, {_OUTCOME_COLUMNS} FROM target
)
SELECT *, 'kept' AS change FROM target ANTI JOIN changed USING (pdf_source_file_name)
UNION ALL BY NAME
SELECT *, {RUN_TIME} AS processing_timestamp,
    if(pdf_source_file_name IN (SELECT pdf_source_file_name FROM target), 'updated', 'inserted')
        AS change
FROM changed
"""

RECONCILE_BY_SOURCE = f"""
WITH named AS (
    SELECT value AS pdf_source_file_name, count(*) AS n
    FROM ({BRONZE_LOAD}) WHERE field = 'filename' GROUP BY value
)
SELECT path, coalesce(n, 0) AS n_own_outputs,
    CASE WHEN n > 0 THEN 'confirmed' WHEN is_processed = 'Y' THEN 'period_only' ELSE 'none' END
        AS evidence
FROM ({RECONCILE_LEDGER}) LEFT JOIN named USING (pdf_source_file_name)
"""

PERIOD_COVERAGE = f"""
WITH inputs AS (
    SELECT period_label, count(*) AS n FROM ({_PDF_PERIODS})
    WHERE period_label IS NOT NULL GROUP BY period_label
)
SELECT period_label, coalesce(n, 0) AS n_pdfs, coalesce(n_outputs, 0) AS n_outputs,
    output_file_name, output_format,
    CASE WHEN output_format IS NULL THEN 'no_output' WHEN n IS NULL THEN 'orphan'
        ELSE 'covered' END AS coverage
FROM inputs FULL JOIN ({OUTPUT_PERIOD_MAP}) USING (period_label)
"""

RUN_SUMMARY = f"""
SELECT (SELECT count(*) FROM pdf_files) AS n_input_files,
    (SELECT count(*) FROM pdf_files WHERE {IS_PDF}) AS n_pdfs,
    count(*) FILTER (suffix(path, '.json')) AS n_json,
    count(*) FILTER (suffix(path, '.xml')) AS n_xml,
    count(*) FILTER (suffix(path, '.csv')) AS n_csv,
    count(*) FILTER (suffix(path, '.txt')) AS n_txt,
    n_json + n_xml + n_csv + n_txt AS n_outputs,
    (SELECT count(*) FROM ({RECONCILE_MATCHED})) AS n_matched,
    (SELECT count(*) FROM ({RECONCILE_UNMATCHED})) AS n_unmatched,
    (SELECT count(*) FROM processing_ledger) AS n_ledger_rows,
    (SELECT count(*) FROM processing_ledger WHERE is_processed = 'Y') AS n_ledger_processed,
    (SELECT count(*) FROM processing_ledger WHERE is_processed = 'N') AS n_ledger_failed
FROM flat_files
"""

LEDGER_STATUS_COUNTS = """
SELECT is_processed, output_file_format, count(*) AS n_rows,
    (sum(count(*)) OVER (PARTITION BY is_processed))::BIGINT AS n_status_rows
FROM processing_ledger GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
"""

LEDGER_FAILURES = """
SELECT pdf_source_file_name, error_message, processing_timestamp
FROM processing_ledger WHERE is_processed = 'N'
"""

LEDGER_FIRST_SUCCESSES = """
SELECT (row_number() OVER (ORDER BY processing_timestamp, pdf_source_file_name,
        output_file_name NULLS FIRST, output_file_format NULLS FIRST))::INT AS place,
    pdf_source_file_name, output_file_name, output_file_format, processing_timestamp
FROM processing_ledger WHERE is_processed = 'Y' QUALIFY place <= 10
"""

LEDGER_RETRY_HISTORY = """
WITH attempts AS (
    SELECT pdf_source_file_name, processing_timestamp AS tried, is_processed <> 'Y' AS failed,
        min(tried) FILTER (NOT failed) OVER (PARTITION BY pdf_source_file_name) AS first_success
    FROM (SELECT DISTINCT * FROM processing_ledger)
)
SELECT pdf_source_file_name, count(*) AS n_attempts, min(tried) AS first_attempt,
    max(tried) AS last_attempt, first_success,
    count(*) FILTER (failed AND (tried < first_success) IS NOT FALSE) AS failures_before_success,
    coalesce(bool_or(failed AND tried > first_success), false) AS relapsed
FROM attempts GROUP BY pdf_source_file_name, first_success
"""

LEDGER_AUDIT = f"""
WITH tested AS (
    SELECT pdf_source_file_name, processing_timestamp,
        is_processed = 'Y' AND (output_file_name IS NULL OR output_file_format IS NULL)
            AS success_without_output,
        is_processed = 'Y' AND error_message IS NOT NULL AS success_with_message,
        is_processed = 'N' AND error_message IS NULL AS failure_without_message,
        NOT suffix(output_file_name, '.' || output_file_format) AS format_mismatch,
        pdf_source_file_name NOT IN (SELECT {NAME} FROM pdf_files) AS source_missing,
        output_file_name IS NOT NULL AND output_file_name NOT IN (SELECT {NAME} FROM flat_files)
            AS output_missing
    FROM processing_ledger
)
SELECT pdf_source_file_name, problem, count(*) AS n_rows, max(processing_timestamp) AS last_seen
FROM tested UNPIVOT (found FOR problem IN (success_without_output, success_with_message,
    failure_without_message, format_mismatch, source_missing, output_missing))
WHERE found GROUP BY ALL
"""

NEXT_SUCCESSES = f"""
SELECT path, modification_time AS uploaded_at, min(processing_timestamp) AS succeeded_at
FROM pdf_files LEFT JOIN (SELECT * FROM processing_ledger WHERE is_processed = 'Y')
    ON pdf_source_file_name = {NAME} AND processing_timestamp >= modification_time
WHERE {IS_PDF} GROUP BY ALL
"""

BACKLOG_BY_DAY = f"""
WITH waits AS MATERIALIZED (
    SELECT {utc_date_sql("uploaded_at")} AS uploaded, {utc_date_sql("succeeded_at")} AS done
    FROM ({NEXT_SUCCESSES})
), calendar AS (
    SELECT
        unnest(generate_series(min(uploaded), max(coalesce(done, uploaded)), INTERVAL 1 DAY))::DATE
        AS day
    FROM waits
)
SELECT day, (SELECT count(*) FROM waits WHERE uploaded = day) AS n_uploaded,
    (SELECT count(*) FROM waits WHERE done = day) AS n_done,
    (SELECT count(*) FROM waits WHERE uploaded <= day AND (done <= day) IS NOT TRUE) AS backlog
FROM calendar
"""
