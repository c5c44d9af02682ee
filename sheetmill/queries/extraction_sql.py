"""DuckDB reference SQL for the extraction queries, using joins and windows instead of arrays."""

from sheetmill.queries.common_sql import (
    IS_PDF,
    NAME,
    parse_date_sql,
    parse_number_sql,
    connected_components_sql,
    lower_sql,
    trim_sql,
    utc_date_sql,
    with_periods_sql,
)

_READING_ORDER = "element_pos, row_pos, cell_pos"
_CELL_TEXT = trim_sql("regexp_replace(cell, '<[^>]+>', '', 'g')")

DOCUMENT_ELEMENTS = """
WITH lists AS (
    SELECT path, CASE WHEN json_valid(parsed_content)
        THEN json_extract(parsed_content, '$.document.elements[*]') END AS items
    FROM parsed_documents
), items AS (
    SELECT path, generate_subscripts(items, 1) - 1 AS element_pos, unnest(items) AS item FROM lists
)
SELECT path, element_pos::INT AS element_pos,
    json_extract_string(item, '$.type') AS element_type,
    json_extract_string(item, '$.content') AS content
FROM items
"""

TABLE_ROWS = f"""
WITH tables AS (
    SELECT path, element_pos, regexp_extract_all(content, '(?s)<tr[^>]*>(.*?)</tr>', 1) AS trs
    FROM ({DOCUMENT_ELEMENTS}) WHERE element_type = 'table' AND contains(content, '<table')
), trs AS (
    SELECT path, element_pos, generate_subscripts(trs, 1) - 1 AS row_pos, unnest(trs) AS tr
    FROM tables
), cells AS (
    SELECT *,
        [{_CELL_TEXT} FOR cell IN regexp_extract_all(tr, '(?s)<th[^>]*>(.*?)</th>', 1)] AS ths,
        [{_CELL_TEXT} FOR cell IN regexp_extract_all(tr, '(?s)<td[^>]*>(.*?)</td>', 1)] AS tds
    FROM trs
)
SELECT path, element_pos, row_pos::INT AS row_pos,
    CASE WHEN len(ths) > 0 AND list_max(tds) <> '' THEN 'mixed'
        WHEN len(ths) > 0 THEN 'header'
        WHEN len(tds) = 2 AND list_min(tds) <> '' THEN 'pair'
        WHEN len(tds) > 2 THEN 'grid'
        ELSE 'skip' END AS kind,
    ths, tds
FROM cells
"""

_ROWS_UNDER_HEADERS = f"""
SELECT *, last_value(CASE WHEN kind = 'header' THEN [th FOR th IN ths IF th <> ''] END IGNORE NULLS)
    OVER (PARTITION BY path, element_pos ORDER BY row_pos) AS headers
FROM ({TABLE_ROWS})
"""

TABLE_PAIRS_LONG = f"""
WITH sides AS (
    SELECT path, element_pos, row_pos,
        CASE kind WHEN 'mixed' THEN ths WHEN 'pair' THEN tds[1:1] ELSE headers END AS labels,
        CASE kind WHEN 'mixed' THEN [td FOR td IN tds IF td <> ''] WHEN 'pair' THEN tds[2:2]
            WHEN 'grid' THEN tds END AS cells
    FROM ({_ROWS_UNDER_HEADERS})
), zipped AS (
    SELECT path, element_pos, row_pos, (generate_subscripts(cells, 1) - 1)::INT AS cell_pos,
        unnest(labels) AS field, unnest(cells) AS value
    FROM sides
)
SELECT * FROM zipped WHERE field <> '' AND value <> ''
"""

GRID_ROWS = f"""
SELECT path, element_pos, row_pos,
    nullif(tds[list_position(headers, 'Date')], '') AS work_date,
    nullif(tds[list_position(headers, 'Task')], '') AS task,
    nullif(tds[list_position(headers, 'Hours')], '') AS hours,
    nullif(tds[list_position(headers, 'Comments')], '') AS comments
FROM ({_ROWS_UNDER_HEADERS})
WHERE kind = 'grid' AND list_has_all(headers, ['Date', 'Hours'])
"""

DOCUMENT_OUTCOMES = f"""
WITH elements AS (
    SELECT path, count(*) AS found, count(*) FILTER (element_type = 'table') AS tables
    FROM ({DOCUMENT_ELEMENTS}) GROUP BY path
), pairs AS (
    SELECT path, count(*) AS paired FROM ({TABLE_PAIRS_LONG}) GROUP BY path
)
SELECT path,
    CASE WHEN NOT {IS_PDF} THEN 'not_pdf'
        WHEN json_valid(parsed_content) IS NOT TRUE THEN 'unparsed'
        WHEN found IS NULL THEN 'no_elements'
        WHEN tables = 0 THEN 'no_tables'
        WHEN paired IS NULL THEN 'no_pairs'
        ELSE 'ok' END AS outcome,
    coalesce(found, 0) AS n_elements, coalesce(tables, 0) AS n_tables,
    coalesce(paired, 0) AS n_pairs
FROM parsed_documents LEFT JOIN elements USING (path) LEFT JOIN pairs USING (path)
"""

RECORD_VALUES = f"""
SELECT path, CASE field WHEN 'filename' THEN 'filename_field' ELSE field END AS field,
    first(value ORDER BY {_READING_ORDER}) AS value
FROM ({TABLE_PAIRS_LONG}) WHERE {IS_PDF} GROUP BY 1, 2
"""

WIDE_RECORDS = f"""
SELECT path, {NAME} AS filename, list({{'field': field, 'value': value}} ORDER BY field) AS record
FROM ({RECORD_VALUES}) GROUP BY path
"""

_LOWERCASE_LABEL_PAIRS = f"""
SELECT *, translate(field, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS label
FROM ({TABLE_PAIRS_LONG}) WHERE {IS_PDF}
"""

DOCUMENT_DAY_LINES = f"""
WITH firsts AS (
    SELECT path, label, first(value ORDER BY {_READING_ORDER}) AS value
    FROM ({_LOWERCASE_LABEL_PAIRS}) GROUP BY path, label
), heads AS (
    SELECT path, map_from_entries(list((label, value))) AS head FROM firsts GROUP BY path
)
SELECT path AS source_file,
    row_number() OVER (PARTITION BY path ORDER BY element_pos, row_pos) AS line_no,
    modification_time AS loaded_at, head['employee id'] AS employee_id,
    head['employee name'] AS employee_name, head['site'] AS site, head['buyer'] AS buyer,
    head['supplier'] AS supplier, head['status'] AS status, head['submit date'] AS submit_date,
    work_date, task, hours, head['rate (usd/hr)'] AS rate, comments
FROM ({GRID_ROWS}) JOIN parsed_documents USING (path) LEFT JOIN heads USING (path) WHERE {IS_PDF}
"""

WIDE_DECLARED_COLUMNS = f"""
SELECT path, {NAME} AS filename,
    first(value ORDER BY {_READING_ORDER}) FILTER (label = 'employee id') AS employee_id,
    first(value ORDER BY {_READING_ORDER}) FILTER (label = 'site') AS site,
    first(value ORDER BY {_READING_ORDER}) FILTER (label = 'buyer') AS buyer,
    first(value ORDER BY {_READING_ORDER}) FILTER (label = 'supplier') AS supplier,
    first(value ORDER BY {_READING_ORDER}) FILTER (label = 'status') AS status,
    first(value ORDER BY {_READING_ORDER}) FILTER (label = 'submit date') AS submit_date,
    first(value ORDER BY {_READING_ORDER}) FILTER (label = 'total hours') AS total_hours,
    count(DISTINCT field) FILTER (label NOT IN
        ('employee id', 'site', 'buyer', 'supplier', 'status', 'submit date', 'total hours'))
        AS n_other_fields
FROM ({_LOWERCASE_LABEL_PAIRS}) GROUP BY path
"""

ROW_KIND_COUNTS = f"""
WITH pairs AS (
    SELECT path, element_pos, row_pos, count(*) AS paired FROM ({TABLE_PAIRS_LONG}) GROUP BY ALL
)
SELECT kind, count(*) AS n_rows, count(DISTINCT path) AS n_documents,
    sum(len([td FOR td IN tds IF td <> '']))::BIGINT AS n_filled,
    coalesce(sum(paired), 0)::BIGINT AS n_pairs,
    CASE kind WHEN 'pair' THEN 0 ELSE n_filled - n_pairs END AS n_lost
FROM ({TABLE_ROWS}) LEFT JOIN pairs USING (path, element_pos, row_pos) GROUP BY kind
"""

FIELD_CATALOGUE = f"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY field, value) AS uses FROM ({TABLE_PAIRS_LONG})
)
SELECT field, count(*) AS n_values, count(DISTINCT path) AS n_documents,
    count(DISTINCT value) AS n_distinct, first(value ORDER BY uses DESC, value) AS top_value,
    max(length(value))::INT AS max_length
FROM counted GROUP BY field ORDER BY field
"""

FIELD_VALUE_CONFLICTS = f"""
WITH firsts AS (
    SELECT path, field, value, count(*) AS uses, min([{_READING_ORDER}]) AS place
    FROM ({TABLE_PAIRS_LONG}) GROUP BY ALL
)
SELECT path, field, first(value ORDER BY place) AS kept_value,
    list(value ORDER BY place)[2:] AS lost_values, sum(uses)::BIGINT AS n_values
FROM firsts GROUP BY path, field HAVING count(*) > 1
"""

LAYOUT_SIGNATURES = f"""
WITH layouts AS (
    SELECT path, list(DISTINCT field ORDER BY field) AS fields
    FROM ({TABLE_PAIRS_LONG}) GROUP BY path
)
SELECT min(path) AS example_path, fields, count(*) AS n_documents,
    min(modification_time) AS first_seen, max(modification_time) AS last_seen
FROM layouts JOIN parsed_documents USING (path) GROUP BY fields
"""

FIELD_DRIFT_MONTHLY = f"""
WITH seen AS (
    SELECT date_trunc('month', {utc_date_sql("modification_time")})::DATE AS seen_in, field,
        count(DISTINCT path) AS n_documents
    FROM ({TABLE_PAIRS_LONG}) JOIN parsed_documents USING (path) GROUP BY ALL
), steps AS (
    SELECT seen_in AS later, lag(seen_in) OVER (ORDER BY seen_in) AS earlier
    FROM (SELECT DISTINCT seen_in FROM seen) QUALIFY earlier IS NOT NULL
), debuts AS (
    SELECT field, min(seen_in) AS debut FROM seen GROUP BY field
)
SELECT later AS month_start, field,
    CASE WHEN min(seen_in) < later THEN 'vanished' WHEN min(debut) = later THEN 'new'
        ELSE 'returned' END AS change,
    min(n_documents) AS n_documents
FROM steps JOIN seen ON seen_in IN (earlier, later) JOIN debuts USING (field)
GROUP BY later, field HAVING count(*) = 1
"""

PERIOD_CONTENT_CHECK = f"""
WITH dated AS (SELECT path, {parse_date_sql("work_date")} AS worked FROM ({GRID_ROWS}))
SELECT path, period_start, period_end, min(worked) AS first_date, max(worked) AS last_date,
    CASE WHEN period_start IS NOT NULL AND period_end IS NOT NULL
        THEN count(*) FILTER (worked < period_start OR worked > period_end) END AS n_outside,
    CASE WHEN n_outside IS NULL THEN 'undated' WHEN n_outside = 0 THEN 'ok' ELSE 'mismatch' END
        AS verdict
FROM {with_periods_sql("dated")} WHERE worked IS NOT NULL GROUP BY path, period_start, period_end
"""

SHEET_TOTAL_CHECK = f"""
WITH totals AS (
    SELECT path, max({parse_number_sql("value")}) FILTER (field = 'Total Hours') AS stated
    FROM ({RECORD_VALUES}) GROUP BY path
), lines AS (
    SELECT path, row_pos, {parse_number_sql("hours")} AS booked FROM ({GRID_ROWS})
)
SELECT path, stated::DOUBLE AS stated_hours, sum(booked)::DOUBLE AS line_hours,
    count(row_pos) AS n_lines, count(row_pos) - count(booked) AS n_unread,
    CASE WHEN stated IS NULL THEN 'no_total' WHEN count(booked) = 0 THEN 'no_lines'
        WHEN stated = sum(booked) THEN 'ok' ELSE 'mismatch' END AS verdict
FROM totals LEFT JOIN lines USING (path) GROUP BY path, stated
"""

FIELD_LABEL_CLUSTERS = f"""
WITH labels AS MATERIALIZED (
    SELECT field AS node, {lower_sql("field")} AS text, count(DISTINCT path) AS n_documents
    FROM ({TABLE_PAIRS_LONG}) GROUP BY field
), shortened AS (
    SELECT *, [text[:i - 1] || text[i + 1:] FOR i IN range(1, length(text) + 1)] AS cuts FROM labels
), links AS MATERIALIZED (
    SELECT l.node AS a, r.node AS b FROM shortened l JOIN shortened r
    ON l.text = r.text OR least(length(l.text), length(r.text)) >= 5 AND (
        list_contains(l.cuts, r.text) OR list_contains(r.cuts, l.text)
        OR list_bool_or([cut[1] = cut[2] FOR cut IN list_zip(l.cuts, r.cuts)]))
)
SELECT node AS field, n_documents,
    first(node) OVER (PARTITION BY component ORDER BY n_documents DESC, node) AS canonical_field,
    count(*) OVER (PARTITION BY component) AS cluster_size
FROM labels JOIN {connected_components_sql("labels", "links")} USING (node)
"""
