"""DuckDB reference SQL for the bronze queries.

DuckDB has no XML reader, so these statements support only simple elements and predefined entities.
"""

from sheetmill.queries.common_sql import parse_number_sql, trim_sql

_CSV_CELL = '"((?:[^"]|"")*)"'
_CSV_ROW = f"{_CSV_CELL}(?:,{_CSV_CELL})*"
_XML_NAME = r"([\pL_][\pL0-9_.-]*)"
_XML_CHILD = f"<{_XML_NAME}>((?:[^<&]|&(?:amp|lt|gt|quot|apos);)*)</{_XML_NAME}>"

BRONZE_LOAD = rf"""
WITH csv_files AS (
    SELECT path, [replace(c, '""', '"') FOR c IN regexp_extract_all(content, '{_CSV_CELL}', 1)]
            AS cells,
        len(regexp_extract_all(regexp_extract(content, '^{_CSV_ROW}'), '{_CSV_CELL}')) AS width
    FROM flat_files
    WHERE suffix(path, '.csv') AND regexp_full_match(content, '{_CSV_ROW}\r?\n{_CSV_ROW}(\r?\n)?')
), json_files AS (
    SELECT path, CASE WHEN json_valid(content) THEN content END AS body
    FROM flat_files WHERE suffix(path, '.json')
), files AS (
    SELECT path, 'csv' AS file_format, cells[:width] AS fields, cells[width + 1:] AS texts
    FROM csv_files WHERE len(cells) = 2 * width
    UNION ALL
    SELECT path, 'json', json_keys(body), json_extract_string(body, '$.*')
    FROM json_files WHERE list_distinct(json_type(body, '$.*')) = ['VARCHAR']
    UNION ALL
    SELECT path, 'xml', regexp_extract_all(content, '{_XML_CHILD}', 1) AS tags,
        [replace(replace(replace(replace(replace(t, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'),
            '&apos;', chr(39)), '&amp;', '&')
            FOR t IN regexp_extract_all(content, '{_XML_CHILD}', 2)]
    FROM flat_files
    WHERE suffix(path, '.xml') AND tags = regexp_extract_all(content, '{_XML_CHILD}', 3)
        AND regexp_full_match(
            content, '(<\?xml [^>]*\?>)?\s*<timesheet>(\s*{_XML_CHILD})+\s*</timesheet>\s*')
)
SELECT path, file_format, unnest(fields) AS field, unnest(texts) AS value
FROM files WHERE list_unique(fields) = len(fields)
"""

BRONZE_SCHEMA_EVOLUTION = f"""
SELECT lower(regexp_replace(regexp_replace(field, '[ /]', '_', 'g'), '[()]', '', 'g'))
        AS column_name,
    list(DISTINCT field ORDER BY field) AS spellings,
    list(DISTINCT file_format ORDER BY file_format) AS formats,
    count(DISTINCT path) AS n_files, count(DISTINCT path) FILTER (value <> '') AS n_filled,
    min(modification_time) AS first_seen, max(modification_time) AS last_seen
FROM ({BRONZE_LOAD}) JOIN flat_files USING (path) GROUP BY column_name
"""

_TEXT_CELLS = f"""
SELECT column_name, raw, {trim_sql("raw")} AS text
FROM (SELECT * EXCLUDE (line_no, loaded_at) FROM bronze_lines)
UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
"""

BRONZE_COLUMN_PROFILE = f"""
SELECT column_name, count(*) AS n_rows, count(*) - count(raw) AS n_null,
    count(*) FILTER (text = '') AS n_blank, count(*) FILTER (text NOT IN ('', raw)) AS n_padded,
    count(DISTINCT nullif(text, '')) AS n_distinct, max(length(raw))::INT AS max_length
FROM ({_TEXT_CELLS}) WHERE column_name <> 'source_file' GROUP BY column_name
"""

CONFIGURED_EXPECTATIONS = f"""
WITH judged AS (
    SELECT rule_name, ({parse_number_sql("text")})::DOUBLE AS number,
        CASE WHEN coalesce(text, '') = '' THEN check_kind <> 'present'
            WHEN check_kind = 'between'
                THEN number BETWEEN coalesce(min_value, number) AND coalesce(max_value, number)
            WHEN check_kind = 'one_of' THEN list_contains(allowed, text)
            WHEN check_kind = 'max_length' THEN coalesce(length(text) <= max_value, true)
            ELSE true END AS passes
    FROM ({_TEXT_CELLS}) JOIN quality_rules USING (column_name)
    WHERE check_kind IN ('present', 'between', 'one_of', 'max_length')
), counted AS (
    SELECT rule_name, count(*) FILTER (passes IS NOT TRUE) AS n_failed FROM judged GROUP BY ALL
)
SELECT rule_name, n_failed,
    CASE WHEN n_failed IS NULL THEN 'invalid' WHEN n_failed = 0 THEN 'passed' ELSE on_failure END
        AS outcome
FROM quality_rules LEFT JOIN counted USING (rule_name)
"""
