"""Shared DuckDB SQL fragments. Each function takes and returns SQL strings."""

RUN_TIME = "TIMESTAMPTZ '2026-10-01 00:00:00+00'"
UNDATED_PERIOD = "'20261001_to_20261001'"

NAME = "string_split(path, '/')[-1]"
IS_PDF = "suffix(path, '.pdf')"
WEEK = "date_trunc('week', work_date)::DATE"
MONTH = "date_trunc('month', work_date)::DATE"
GRAINS = "unnest(['week', 'month', 'year'])"

LINE_TOTALS = """
    sum(nullif(hours, -1))::DOUBLE AS hours,
    sum(nullif(hours, -1)::DECIMAL(20, 2) * nullif(rate, -1))::DOUBLE AS amount,
    count(*) AS n_lines,
    count(*) FILTER (hours = -1) AS n_missing
"""


def trim_sql(expr: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    whitespace = r"[\p{Z}\t-\r\x{85}]"
    return f"regexp_replace({expr}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def lower_sql(expr: str) -> str:
    """Lowercase a string. A dotted capital I keeps its dot, per Unicode; DuckDB would drop it."""
    return f"lower(replace({expr}, chr(304), 'i' || chr(775)))"


def parse_id_sql(expr: str) -> str:
    """Parse a trimmed string as an employee ID, or null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,18}}') THEN {expr}::BIGINT END"
    )


def parse_number_sql(expr: str) -> str:
    """Parse a trimmed string as a decimal rounded to two places, or null if invalid."""
    pattern = r"-?[0-9]{1,9}(\.[0-9]{1,9})?"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') "
        f"THEN round({expr}::DECIMAL(20, 9), 2)::DECIMAL(18, 2) END"
    )


def parse_timestamp_sql(expr: str, fmt: str) -> str:
    """Parse a trimmed string as a timestamp.

    The result is null if the year is before 1900 or the string doesn't round-trip through ``fmt``.
    """
    timestamp = f"try_strptime({expr}, '{fmt}')"
    return (
        f"CASE WHEN strftime({timestamp}, '{fmt}') = {expr} AND year({timestamp}) >= 1900 "
        f"THEN {timestamp} END"
    )


def parse_date_sql(expr: str) -> str:
    """Parse a trimmed string as a date, or null if invalid."""
    return f"coalesce({parse_timestamp_sql(expr, '%m/%d/%Y')}, {parse_timestamp_sql(expr, '%Y-%m-%d')})::DATE"


def utc_date_sql(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def with_periods_sql(files: str) -> str:
    """Build a subquery that adds the file name, period labels and period dates from ``path``."""
    month_day_pattern = (
        "([a-zA-Z]+)([0-9]{1,2})(?:[sS][tT]|[nN][dD]|[rR][dD]|[tT][hH])?"
    )

    def format_yyyymmdd_sql(month_group: str, day_group: str) -> str:
        month = f"month(try_strptime(parts['{month_group}'], ['%B', '%b']))"
        return f"parts['y'] || lpad({month}::VARCHAR, 2, '0') || lpad(parts['{day_group}'], 2, '0')"

    def parse_yyyymmdd_sql(digits: str) -> str:
        iso_date = f"{digits}[1:4] || '-' || {digits}[5:6] || '-' || {digits}[7:8]"
        return (
            f"CASE WHEN {digits}[1:4] <> '0000' THEN try_cast({iso_date} AS DATE) END"
        )

    return f"""(
    SELECT * EXCLUDE (parts, first_day) FROM (
        SELECT *,
            {NAME} AS name,
            regexp_extract(name, '{month_day_pattern}_{month_day_pattern}_([0-9]{{4}})', ['m1', 'd1', 'm2', 'd2', 'y'])
                AS parts,
            {format_yyyymmdd_sql("m1", "d1")} || '_to_' || {format_yyyymmdd_sql("m2", "d2")} AS name_period,
            coalesce(nullif(regexp_extract(name, '[0-9]{{8}}_to_[0-9]{{8}}'), ''), name_period)
                AS period_label,
            {parse_yyyymmdd_sql("period_label[1:8]")} AS first_day,
            {parse_yyyymmdd_sql("period_label[13:20]")} AS period_end,
            CASE WHEN first_day > period_end THEN (first_day - INTERVAL 1 YEAR)::DATE
                ELSE first_day END AS period_start
        FROM {files}
    ))"""


def connected_components_sql(nodes: str, edges: str) -> str:
    """Build a subquery mapping each ``node`` to the smallest one reachable via ``edges(a, b)``."""
    return f"""(
    WITH RECURSIVE reached(node, other) AS (
        SELECT node, node FROM {nodes}
        UNION
        SELECT node, b FROM reached JOIN {edges} ON other = a
    )
    SELECT node, min(other) AS component FROM reached GROUP BY node)"""
