"""DuckDB reference SQL for the conversion queries."""

from sheetmill.queries.common_sql import (
    IS_PDF,
    NAME,
    RUN_TIME,
    UNDATED_PERIOD,
    with_periods_sql,
)
from sheetmill.queries.extraction_sql import (
    DOCUMENT_OUTCOMES,
    RECORD_VALUES,
    WIDE_RECORDS,
)
from sheetmill.queries.ledger_sql import pending_files_sql, reconcile_sql

# The XML 1.0 NameStartChar and NameChar character classes, excluding the colon.
_NAME_START = (
    r"A-Z_a-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{2FF}\x{370}-\x{37D}\x{37F}-\x{1FFF}"
    r"\x{200C}-\x{200D}\x{2070}-\x{218F}\x{2C00}-\x{2FEF}\x{3001}-\x{D7FF}\x{F900}-\x{FDCF}"
    r"\x{FDF0}-\x{FFFD}\x{10000}-\x{EFFFF}"
)
_NAME_PART = _NAME_START + r"\-.0-9\x{B7}\x{300}-\x{36F}\x{203F}-\x{2040}"


def _assign_outputs_sql(records: str) -> str:
    return f"""
    SELECT path, filename, record,
        CASE (row_number() OVER (ORDER BY filename, path) - 1) // 2
            WHEN 0 THEN 'json' WHEN 1 THEN 'xml' ELSE 'csv' END AS output_format,
        'timesheets_' || coalesce(name_period, {UNDATED_PERIOD}) || '.' || output_format
            AS output_file_name
    FROM {with_periods_sql(f"({records})")}
    """


EXPORT_FLAT_FILES = f"""
SELECT path, filename, output_format, output_file_name, len(record) AS n_values
FROM ({_assign_outputs_sql(WIDE_RECORDS)})
"""

FORMAT_ASSIGNMENT = (
    f"SELECT * EXCLUDE (record) FROM ({_assign_outputs_sql(WIDE_RECORDS)})"
)

CONVERT_DOCUMENTS = f"""
WITH exported AS MATERIALIZED ({EXPORT_FLAT_FILES})
SELECT *, path IN (SELECT path FROM exported) AS has_record
FROM ({reconcile_sql("parsed_documents", "(SELECT output_file_name AS path FROM exported)")})
"""

RESUME_CONVERSION = f"""
WITH remaining AS MATERIALIZED ({pending_files_sql("parsed_documents")}),
exported AS ({_assign_outputs_sql(f"SELECT * FROM ({WIDE_RECORDS}) SEMI JOIN remaining USING (path)")})
SELECT path, {NAME} AS pdf_source_file_name, if(outcome = 'ok', 'Y', 'N') AS is_processed,
    output_file_name, output_format AS output_file_format, {RUN_TIME} AS processing_timestamp,
    nullif(outcome, 'ok') AS error_message
FROM ({DOCUMENT_OUTCOMES}) SEMI JOIN remaining USING (path) LEFT JOIN exported USING (path)
WHERE {IS_PDF}
"""

OUTPUT_NAME_COLLISIONS = f"""
SELECT output_file_name, count(*) AS n_records, count(DISTINCT record) AS n_distinct,
    min(path) AS first_path, max(path) AS last_path
FROM ({_assign_outputs_sql(WIDE_RECORDS)}) GROUP BY output_file_name HAVING n_records > 1
"""

XML_FIELD_NAMES = f"""
WITH cleaned AS (
    SELECT field,
        regexp_replace(regexp_replace(field, '[()]', '', 'g'), '[^{_NAME_PART}]', '_', 'g') AS text
    FROM (SELECT field FROM ({RECORD_VALUES}) UNION SELECT 'filename')
), numbered AS (
    SELECT field, if(regexp_matches(text, '^[{_NAME_START}]'), text, '_' || text) AS base_name,
        row_number() OVER (PARTITION BY base_name ORDER BY field <> 'filename', field) AS number,
        list(base_name) OVER () AS taken
    FROM cleaned
), tried AS (
    SELECT *, [base_name || '_' || number || repeat('_', n) FOR n IN range(len(taken))] AS options
    FROM numbered
)
SELECT field, base_name,
    if(number = 1, base_name, [o FOR o IN options IF NOT list_contains(taken, o)][1]) AS xml_name
FROM tried
"""

_CELLS = f"""
WITH filled AS MATERIALIZED ({RECORD_VALUES}),
slots AS (
    SELECT path, unnest((SELECT list(DISTINCT field) FROM filled)) AS field
    FROM (SELECT DISTINCT path FROM filled)
)
SELECT path, field, coalesce(value, '') AS value FROM slots LEFT JOIN filled USING (path, field)
UNION ALL
SELECT DISTINCT path, 'filename', {NAME} FROM filled
"""


def _json_string_sql(expr: str) -> str:
    escape = r"""CASE WHEN unicode(c) < 127 THEN c
        WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
        ELSE printf('\u%04x\u%04x', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024) END"""
    return f"array_to_string([{escape} FOR c IN string_split(to_json({expr})::VARCHAR, '')], '')"


EXPORT_JSON = f"""
SELECT path, '{{' || chr(10) || string_agg(
    '  ' || {_json_string_sql("field")} || ': ' || {_json_string_sql("value")}, ',' || chr(10)
    ORDER BY field <> 'filename', field) || chr(10) || '}}' AS payload
FROM ({_CELLS}) GROUP BY path
"""

EXPORT_XML = rf"""
WITH escaped AS (
    SELECT path, field, regexp_replace(
        value.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
            .replace(chr(13), '&#13;'),
        '[\x00-\x08\x0B\x0C\x0E-\x1F\x{{FFFE}}\x{{FFFF}}]', chr(65533), 'g') AS text
    FROM ({_CELLS})
)
SELECT path, concat_ws(chr(10), '<?xml version="1.0" encoding="UTF-8"?>', '<timesheet>',
    string_agg('  <' || xml_name || '>' || text || '</' || xml_name || '>', chr(10)
        ORDER BY field <> 'filename', field),
    '</timesheet>') AS payload
FROM escaped JOIN ({XML_FIELD_NAMES}) USING (field) GROUP BY path
"""

EXPORT_CSV = f"""
SELECT path,
    string_agg('"' || replace(field, '"', '""') || '"', ',' ORDER BY field) || chr(10)
    || string_agg('"' || replace(value, '"', '""') || '"', ',' ORDER BY field) || chr(10) AS payload
FROM ({_CELLS}) WHERE field <> 'filename' GROUP BY path
"""

EXPORT_NAMED_FILES = f"""
WITH payloads AS (
    SELECT 'json' AS output_format, * FROM ({EXPORT_JSON})
    UNION ALL SELECT 'xml', * FROM ({EXPORT_XML})
    UNION ALL SELECT 'csv', * FROM ({EXPORT_CSV})
), files AS (
    SELECT path, output_file_name AS file_name, strlen(payload) AS file_length,
        sha256(payload) AS file_sha256
    FROM ({FORMAT_ASSIGNMENT}) JOIN payloads USING (path, output_format)
)
SELECT path, file_name, file_length, file_sha256,
    is_processed, output_file_name, output_file_format, error_message
FROM ({CONVERT_DOCUMENTS}) LEFT JOIN files USING (path)
"""

RECONVERT_RESENT_DOCUMENTS = f"""
WITH versions AS MATERIALIZED (
    SELECT {NAME} AS sheet, path, record, count(*) OVER (PARTITION BY sheet) AS n_versions,
        row_number() OVER (PARTITION BY sheet ORDER BY modification_time, path) AS number
    FROM parsed_documents LEFT JOIN ({WIDE_RECORDS}) USING (path) WHERE {IS_PDF}
), taken AS (
    SELECT DISTINCT ON (sheet) * FROM versions WHERE record IS NOT NULL ORDER BY sheet, number DESC
)
SELECT sheet AS filename, if(earliest.record = taken.record, earliest.path, taken.path) AS path,
    taken.n_versions,
    CASE WHEN earliest.record IS NULL THEN 'inserted'
        WHEN earliest.record = taken.record THEN 'kept' ELSE 'updated' END AS change,
    taken.record
FROM taken JOIN (FROM versions WHERE number = 1) earliest USING (sheet)
"""
