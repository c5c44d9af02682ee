"""Extract a timesheet's header fields and day lines from the text positions in a PDF.

Each file is processed within its own row, so no shuffle is needed and streaming is supported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    forall,
    get,
    isnull,
    lit,
    regexp_extract,
    replace,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from sheetmill.functions.arrays import bind, flat_map, running_last_index
from sheetmill.functions.records import entry, get_field_value
from sheetmill.functions.values import matches_fully
from sheetmill.operators.day_lines import HEADER_LABELS, explode_sheet_lines
from sheetmill.operators.extraction import filter_pdfs
from sheetmill.operators.frames import select_with_pushdown_barrier
from sheetmill.operators.pdf_layout import DATE_CELL, EMPLOYEE_LINE, extract_text_lines

# Maps each output column to its header text in the day grid.
_GRID_HEADERS = {
    "work_date": "Date",
    "task": "Task",
    "hours": "Hours",
    "comments": "Comments",
}

# Relative to the font size: the maximum horizontal offset of a cell from its column, and the
# maximum vertical gap from a label row to its values. A blank line between them exceeds that gap.
_COLUMN_TOLERANCE = 0.5
_MAX_NEXT_LINE_GAP = 2.25


def parse_pdf_sheets(files: DataFrame) -> DataFrame:
    """Return one row per ``.pdf`` file, with its header values, day ``lines`` and ``error``.

    A file with an error has no lines, even if some of its pages are readable.
    """
    passthrough_cols = ["path", "modification_time", "error"]
    lines = when(isnull("error"), transform("lines", _with_role)).otherwise(array())
    classified = select_with_pushdown_barrier(
        extract_text_lines(filter_pdfs(files)), passthrough_cols, lines=lines
    )
    header_lines = F.filter("lines", lambda line: line["role"] == "head")
    sheets = select_with_pushdown_barrier(
        classified,
        passthrough_cols,
        pairs=bind(header_lines, _extract_header_pairs),
        named_id=_extract_employee_id(header_lines),
        lines=_extract_day_lines(col("lines")),
    )
    values = {
        column: get_field_value(col("pairs"), label)
        for column, label in HEADER_LABELS.items()
    }
    values["employee_id"] = coalesce(values["employee_id"], "named_id")
    values["error"] = coalesce("error", when(size("lines") == 0, "no_day_lines"))
    return sheets.withColumns(values).drop("pairs", "named_id")


def printed_day_lines(files: DataFrame) -> DataFrame:
    """Return the raw day lines of all readable PDFs, each with its sheet's header values."""
    return explode_sheet_lines(parse_pdf_sheets(files))


def _with_role(line: Column) -> Column:
    texts = line["cells"]["text"]
    headers = F.filter(texts, lambda text: text.isin(*_GRID_HEADERS.values()))
    role = when(matches_fully(texts[0], DATE_CELL), "day").when(
        size(headers) > 1, "header"
    )
    return line.withField("role", role.otherwise("head"))


def _extract_day_lines(lines: Column) -> Column:
    """Parse day lines using the preceding grid header; without one, the second cell is hours."""

    def parse_day_line(line: Column, header_index: Column) -> Column:
        headers = get(lines, header_index)["cells"]
        texts = line["cells"]["text"]

        def get_column_value(column: str) -> Column:
            position = array_position(headers["text"], _GRID_HEADERS[column]).cast(
                "int"
            )
            return _text_at(line, get(headers, position - 1)["x"])

        values = {
            name: when(header_index >= 0, get_column_value(name))
            for name in ("task", "comments")
        }
        values["hours"] = when(header_index < 0, get(texts, 1)).otherwise(
            get_column_value("hours")
        )
        fields = (value.alias(name) for name, value in values.items())
        return when(line["role"] == "day", struct(texts[0].alias("work_date"), *fields))

    header_indices = running_last_index(lines, lambda line: line["role"] == "header")
    return array_compact(zip_with(lines, header_indices, parse_day_line))


def _extract_header_pairs(lines: Column) -> Column:
    """Pair each label with the value to its right, or below it if the row contains only labels."""

    def extract_line_pairs(line: Column, line_index: Column) -> Column:
        cells = line["cells"]
        next_line = get(lines, line_index + 1)

        def is_aligned_value(cell: Column) -> Column:
            return ~_is_label(cell) & _text_at(line, cell["x"]).isNotNull()

        def pair_with_next_cell(cell: Column, cell_index: Column) -> Column:
            next_cell = get(cells, cell_index + 1)
            return entry(
                _normalize_label(cell), when(~_is_label(next_cell), next_cell["text"])
            )

        has_values_below = (
            forall(cells, lambda cell: cell["bold"])
            & (next_line["page"] == line["page"])
            & (next_line["depth"] - line["depth"] <= line["size"] * _MAX_NEXT_LINE_GAP)
            & forall(next_line["cells"], is_aligned_value)
        )
        vertical_pairs = transform(
            cells,
            lambda cell: entry(_normalize_label(cell), _text_at(next_line, cell["x"])),
        )
        return when(has_values_below, vertical_pairs).otherwise(
            transform(cells, pair_with_next_cell)
        )

    return F.filter(
        flat_map(lines, extract_line_pairs), lambda pair: pair["value"].isNotNull()
    )


def _extract_employee_id(lines: Column) -> Column:
    def extract_id(line: Column) -> Column:
        text = array_join(line["cells"]["text"], " ")
        return regexp_extract(text, rf"\A{EMPLOYEE_LINE}\z", 1)

    return get(array_remove(transform(lines, extract_id), ""), 0)


def _text_at(line: Column, x: Column) -> Column:
    def find_aligned_cells(column_x: Column) -> Column:
        tolerance = line["size"] * _COLUMN_TOLERANCE
        return F.filter(
            line["cells"], lambda cell: F.abs(cell["x"] - column_x) <= tolerance
        )

    return get(bind(x, find_aligned_cells), 0)["text"]


def _normalize_label(cell: Column) -> Column:
    return replace(cell["text"], lit("Worker"), lit("Employee"))


def _is_label(cell: Column) -> Column:
    return cell["bold"] | _normalize_label(cell).isin(*HEADER_LABELS.values())
