"""DuckDB SQL equivalents of the upload queries."""

from sheetmill.queries.common_sql import (
    IS_PDF,
    NAME,
    connected_components_sql,
    with_periods_sql,
)

FILE_INVENTORY = f"""
SELECT path, {NAME} AS filename, modification_time, length,
    CASE WHEN NOT {IS_PDF} THEN 'not_pdf'
        WHEN octet_length(content) = 0 THEN 'empty'
        WHEN NOT prefix(hex(content), hex('%PDF-')) THEN 'bad_header'
        WHEN NOT regexp_matches(right(hex(content), 2048), '^(..)*' || hex('%%EOF'))
            THEN 'truncated'
        ELSE 'ok' END AS verdict
FROM pdf_files
"""

PERIOD_FROM_FILENAME = f"""
SELECT path, name AS filename, name_period, period_label, period_start, period_end
FROM {with_periods_sql("pdf_files")}
"""

DUPLICATE_FILE_NAMES = f"""
SELECT {NAME} AS filename, count(*) AS n_files, count(DISTINCT content) AS n_contents,
    first(path ORDER BY modification_time DESC, path DESC) AS latest_path
FROM pdf_files WHERE {IS_PDF} GROUP BY filename HAVING n_files > 1
"""

DUPLICATE_UPLOAD_GROUPS = f"""
WITH uploads AS (
    SELECT *, {NAME} AS node FROM pdf_files
), copies AS (
    SELECT node, min(node) OVER (PARTITION BY content) AS original
    FROM uploads WHERE octet_length(content) > 0
), links AS MATERIALIZED (
    SELECT node AS a, original AS b FROM copies UNION SELECT original, node FROM copies
)
SELECT path, min(path) OVER grouped AS group_path, count(*) OVER grouped AS group_size,
    row_number() OVER (grouped ORDER BY modification_time DESC, path DESC) = 1 AS is_latest
FROM uploads JOIN {connected_components_sql("uploads", "links")} USING (node)
WINDOW grouped AS (PARTITION BY component)
"""
