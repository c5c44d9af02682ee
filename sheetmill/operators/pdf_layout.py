"""Layout analysis: convert PDF phrases into titles, text, page numbers and HTML tables.

Phrases are grouped into lines by baseline, lines are split into cells at wide gaps, and adjacent
multi-cell lines form a table. The output matches the columns and JSON schema that extraction
expects, so this parser is interchangeable with an external one. No shuffle is required.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    forall,
    format_string,
    isnotnull,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
)

from sheetmill.functions.arrays import bind, split_runs
from sheetmill.functions.pdf_text import pdf_phrases
from sheetmill.functions.values import matches_fully
from sheetmill.functions.xml_syntax import escaped
from sheetmill.operators.frames import select_with_pushdown_barrier
from sheetmill.operators.uploads import detect_content_error

# Patterns for a printed timesheet date and for a line that identifies the employee.
DATE_CELL = "[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}"
EMPLOYEE_LINE = "(?:Employee|Worker) ([0-9]+)"

# Maximum baseline difference within a line, as a fraction of the font size.
_BASELINE_TOLERANCE = 0.3
# Minimum gap between cells in characters: two, minus a margin for kerning.
_CELL_GAP = 1.9

_FILE_KEYS = ("path", "modification_time", "length")
_PAGE_NUMBER = "(?i)(?:page )?[0-9]{1,4}(?: (?:of|/) [0-9]{1,4})?"


def extract_text_lines(files: DataFrame) -> DataFrame:
    """Extract each file's ``lines`` in reading order, or an ``error`` if it can't be read.

    A line has a ``page``, a ``depth``, a font ``size`` and ``cells`` of ``x``, ``bold`` and
    ``text``. A truncated file is an error, since its readable part would look like a valid sheet
    with fewer hours.
    """
    content_error = detect_content_error(col("content"))
    pdf = pdf_phrases(when(content_error.isNull(), col("content")))
    no_text_error = when(size("pdf.phrases") == 0, "no_text")
    return select_with_pushdown_barrier(
        files.select(*_FILE_KEYS, content_error.alias("fault"), pdf.alias("pdf")),
        _FILE_KEYS,
        error=coalesce("fault", "pdf.error", no_text_error),
        lines=_group_into_lines(col("pdf.phrases")),
    )


def parse_pdfs(files: DataFrame) -> DataFrame:
    """Parse every file into a document, regardless of its file name.

    An unreadable file gets a null document, with the reason in ``errors``.
    """
    extracted = extract_text_lines(files)
    pages = transform(
        array_distinct("lines.page"), lambda page: struct(page.alias("id"))
    )
    elements = transform(
        split_runs(transform("lines", _classify_line), _is_block_start), _build_element
    )
    document = struct(pages.alias("pages"), elements.alias("elements"))
    has_error = isnotnull("error")
    output = struct(
        when(~has_error, document).alias("document"),
        when(has_error, array(struct(col("error").alias("message")))).alias("errors"),
    )
    output_json = to_json(output, {"ignoreNullFields": "false"})
    return extracted.select(*_FILE_KEYS, output_json.alias("parsed_content"))


def _group_into_lines(phrases: Column) -> Column:
    def is_line_start(phrase: Column, above: Column) -> Column:
        is_lower = (
            phrase["depth"] - above["depth"] > phrase["size"] * _BASELINE_TOLERANCE
        )
        return (phrase["page"] != above["page"]) | is_lower

    def build_line(line_phrases: Column) -> Column:
        line_attrs = (
            line_phrases[0][name].alias(name) for name in ("page", "depth", "size")
        )
        return struct(*line_attrs, _group_into_cells(line_phrases).alias("cells"))

    return split_runs(sort_array(phrases), is_line_start, build_line)


def _group_into_cells(line_phrases: Column) -> Column:
    def is_cell_start(phrase: Column, previous: Column) -> Column:
        return (
            phrase["x"]
            > previous["x"] + (length(previous["text"]) + _CELL_GAP) * previous["pitch"]
        )

    def build_cell(cell_phrases: Column) -> Column:
        cell_attrs = (cell_phrases[0][name].alias(name) for name in ("x", "bold"))
        return struct(*cell_attrs, array_join(cell_phrases["text"], " ").alias("text"))

    # Phrases are already sorted by depth, then x, so a line with uniform depth needs no re-sort.
    has_uniform_depth = (
        line_phrases[0]["depth"] == element_at(line_phrases, -1)["depth"]
    )
    normalized = transform(
        line_phrases, lambda phrase: phrase.withField("depth", lit(0.0))
    )
    sorted_phrases = when(has_uniform_depth, line_phrases).otherwise(
        sort_array(normalized)
    )
    return split_runs(sorted_phrases, is_cell_start, build_cell)


def _classify_line(line: Column, position: Column) -> Column:
    """Classify a line, returning a struct of ``page``, ``kind``, ``is_heading`` and ``cells``."""
    cells = line["cells"]
    first_cell = line["cells"][0]
    is_employee_line = (size(cells) == 1) & matches_fully(
        first_cell["text"], EMPLOYEE_LINE
    )
    label_value_cells = transform(
        split(first_cell["text"], " "), lambda word: first_cell.withField("text", word)
    )
    kind = (
        when((size(cells) > 1) | is_employee_line, "table")
        .when(matches_fully(first_cell["text"], _PAGE_NUMBER), "page_number")
        .when(position == 0, "title")
        .otherwise("text")
    )
    return struct(
        line["page"].alias("page"),
        kind.alias("kind"),
        ((size(cells) > 2) & forall(cells["text"], _is_label)).alias("is_heading"),
        when(is_employee_line, label_value_cells).otherwise(cells).alias("cells"),
    )


def _is_label(text: Column) -> Column:
    return ~text.rlike("[0-9]")


def _is_block_start(line: Column, above: Column) -> Column:
    starts_new_table = line["is_heading"] & (
        size(line["cells"]) != size(above["cells"])
    )
    # Tables continue across page breaks so that their rows stay with their headers.
    splits_at_page_break = (line["page"] != above["page"]) & (line["kind"] != "table")
    return (line["kind"] != above["kind"]) | starts_new_table | splits_at_page_break


def _build_element(block: Column, position: Column) -> Column:
    kind = block[0]["kind"]
    text = array_join(flatten(block["cells"])["text"], "\n")
    return struct(
        position.alias("id"),
        block[0]["page"].alias("page_id"),
        kind.alias("type"),
        when(kind == "table", _render_html_table(block))
        .otherwise(text)
        .alias("content"),
    )


def _render_html_table(block: Column) -> Column:
    """Render an HTML table with the widest line's columns, padding shorter lines with blanks."""

    def render_cells(texts: Column, tag: str) -> Column:
        inner_html = array_join(transform(texts, escaped), f"</{tag}><{tag}>")
        return concat(lit(f"<{tag}>"), inner_html, lit(f"</{tag}>"))

    def render_rows(column_positions: Column) -> Column:
        def render_row(line: Column, position: Column) -> Column:
            texts = line["cells"]["text"]
            pair = (texts[0], texts[1])
            data_cells = render_cells(texts, "td")
            label_and_value = format_string(
                "<th>%s</th><td>%s</td>", *map(escaped, pair)
            )
            # Date/hours rows need explicit headers, or every date would be parsed as a label.
            is_date_hours_row = (size(column_positions) == 2) & matches_fully(
                pair[0], DATE_CELL
            )
            return (
                when((position == 0) & line["is_heading"], render_cells(texts, "th"))
                .when(
                    is_date_hours_row,
                    concat(lit("<th>Date</th><th>Hours</th>"), data_cells),
                )
                .when(size(texts) == size(column_positions), data_cells)
                .when((size(texts) == 2) & _is_label(pair[0]), label_and_value)
                .otherwise(
                    render_cells(
                        _align_to_columns(line["cells"], column_positions), "td"
                    )
                )
            )

        return array_join(transform(block, render_row), "</tr><tr>")

    row_layouts = transform(
        block["cells"],
        lambda cells: struct(size(cells).alias("n"), cells["x"].alias("x")),
    )
    html = bind(array_max(row_layouts)["x"], render_rows)
    return concat(lit("<table><tr>"), html, lit("</tr></table>"))


def _align_to_columns(cells: Column, column_positions: Column) -> Column:
    def snap_to_nearest_column(cell: Column) -> Column:
        distances = transform(
            column_positions,
            lambda x: struct(F.abs(x - cell["x"]).alias("distance"), x.alias("x")),
        )
        return cell.withField("x", array_min(distances)["x"])

    return bind(
        transform(cells, snap_to_nearest_column),
        lambda aligned_cells: transform(
            column_positions,
            lambda x: array_join(
                F.filter(aligned_cells, lambda c: c["x"] == x)["text"], " "
            ),
        ),
    )
