"""Parse a table element's HTML into rows, field-value pairs and day lines.

Each element is a single value, so all operations work on arrays within one DataFrame row.
Forward-filling headers needs no window function, and the extraction requires no shuffle.

Rows and cells are defined as matches of ``<tag[^>]*>(.*?)</tag>``. The patterns below find the same
matches without rescanning the text, so markup with many unclosed tags still parses in linear time.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    array_remove,
    btrim,
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from sheetmill.functions.arrays import bind, running_last_index
from sheetmill.functions.records import entries, entry
from sheetmill.functions.text import WHITE_SPACE

# Maps each day line column to its header in the timesheet grid.
DAY_LINE_HEADERS = {
    "work_date": "Date",
    "task": "Task",
    "hours": "Hours",
    "comments": "Comments",
}

_ROW_SEPARATOR = r"(?s)</tr>(?:(?>.*?<tr)[^>]*+>|.*)"
_NEXT_CELL = (
    r"(?sU)\G(?>.*?<{tag})[^>]*+>"
    r"\s*+((?:[^<]*+<(?!/{tag}>))*+[^<]*(?<!\s)|)\s*+"  # Capture the trimmed cell content.
    r"</{tag}>"
)
_TAG_OR_UNCLOSED_TAIL = r"<[^>]++>|(<[^>]*+\z)"

RowFunction = Callable[[Column, Column], Column]


def table_rows(html: Column) -> Column:
    """Parse table HTML into an array of row structs with ``kind``, ``ths`` and ``tds``."""

    def add_row_kind(cells: Column) -> Column:
        ths, tds = cells["ths"], cells["tds"]
        return struct(
            _classify_row(ths, tds).alias("kind"), ths.alias("ths"), tds.alias("tds")
        )

    def parse_row(row_html: Column) -> Column:
        ths = _extract_cell_texts(row_html, "th")
        tds = _extract_cell_texts(row_html, "td")
        return bind(struct(ths.alias("ths"), tds.alias("tds")), add_row_kind)

    fragments = split(concat(lit("</tr>"), html), _ROW_SEPARATOR)
    return transform(
        bind(fragments, lambda arr: F.slice(arr, 2, size(arr) - 2)), parse_row
    )


def map_rows(html: Column, convert: RowFunction) -> Column:
    """Apply ``convert(row, headers)`` to each row of an HTML table.

    A row's headers are the non-blank cells of the last header row at or before it, if any.
    """

    def convert_rows(rows: Column) -> Column:
        def get_headers(idx: Column) -> Column:
            return when(idx < 0, array()).otherwise(array_remove(rows[idx]["ths"], ""))

        header_indices = running_last_index(rows, lambda row: row["kind"] == "header")
        return zip_with(
            rows, header_indices, lambda row, idx: convert(row, get_headers(idx))
        )

    return bind(table_rows(html), convert_rows)


def labelled_cells(row: Column, headers: Column) -> Column:
    """Zip a row's labels and values into structs of ``field`` and ``value``.

    Either may be blank or null. Filter with :func:`is_pair` to keep only complete pairs.
    """
    kind, tds = row["kind"], row["tds"]
    return (
        when(kind == "grid", entries(F.slice(headers, 1, size(tds)), tds))
        .when(kind == "mixed", entries(row["ths"], array_remove(tds, "")))
        .when(kind == "pair", array(entry(tds[0], tds[1])))
        .otherwise(array())
    )


def is_pair(cell: Column) -> Column:
    """Check whether a struct from :func:`labelled_cells` has a non-empty field and value."""
    return (cell["value"] != "") & (cell["field"] != "")


def is_day_line(row: Column, headers: Column) -> Column:
    """Check whether a row belongs to a grid with both date and hours headers."""
    return (
        (row["kind"] == "grid")
        & array_contains(headers, DAY_LINE_HEADERS["work_date"])
        & array_contains(headers, DAY_LINE_HEADERS["hours"])
    )


def day_line(row: Column, headers: Column, *columns: str) -> Column:
    """Extract a day line's ``columns`` (all by default) as a struct, or null for other rows."""

    def build_struct(header_names: Column) -> Column:
        def get_cell(name: str) -> Column:
            position = array_position(header_names, DAY_LINE_HEADERS[name]).cast("int")
            text = get(row["tds"], position - 1)
            return when(text != "", text).alias(name)

        return when(
            is_day_line(row, header_names),
            struct(*map(get_cell, columns or DAY_LINE_HEADERS)),
        )

    return bind(headers, build_struct)


def _classify_row(ths: Column, tds: Column) -> Column:
    has_value = array_max(tds) != ""
    return (
        when(size(ths) > 0, when(has_value, "mixed").otherwise("header"))
        .when(size(tds) > 2, "grid")
        .when((size(tds) == 2) & ~array_contains(tds, ""), "pair")
        .otherwise("skip")
    )


def _extract_cell_texts(row: Column, tag: str) -> Column:
    def strip_tags(cell: Column) -> Column:
        without_tags = regexp_replace(cell, _TAG_OR_UNCLOSED_TAIL, "$1")
        cleaned = btrim(without_tags, lit(WHITE_SPACE))
        return when(cell.contains("<"), cleaned).otherwise(cell)

    cells = regexp_extract_all(row, lit(_NEXT_CELL.format(tag=tag)))
    return when(row.contains(f"<{tag}"), transform(cells, strip_tags)).otherwise(
        array()
    )
