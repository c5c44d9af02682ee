"""Extract raw day lines from parsed documents, so the day-line pipeline can start from PDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    flatten,
    min_by,
    posexplode,
    struct,
    when,
)

from sheetmill.functions.html_tables import day_line, is_pair, labelled_cells
from sheetmill.operators.extraction import map_document_rows, filter_pdfs
from sheetmill.operators.frames import select_with_pushdown_barrier, join_lookup
from sheetmill.operators.wide import first_values_by_label, with_lowercase_labels

# Maps raw day-line columns to the sheet header labels that populate them.
HEADER_LABELS = {
    "employee_id": "Employee ID",
    "employee_name": "Employee Name",
    "site": "Site",
    "buyer": "Buyer",
    "supplier": "Supplier",
    "status": "Status",
    "submit_date": "Submit Date",
    "rate": "Rate (USD/Hr)",
}


def extract_pairs_and_lines(documents: DataFrame, *keep: str) -> DataFrame:
    """Return one row per PDF with its ``pairs`` and day ``lines``, parsing its tables only once."""

    def parse_row(row: Column, headers: Column) -> Column:
        cells = labelled_cells(row, headers)
        line = day_line(row, headers)
        return struct(cells.alias("cells"), line.alias("line"))

    return select_with_pushdown_barrier(
        map_document_rows(filter_pdfs(documents), parse_row, *keep),
        ["path", *keep],
        pairs=F.filter(flatten("rows.cells"), is_pair),
        lines=array_compact("rows.line"),
    )


def as_bronze_lines(documents: DataFrame) -> DataFrame:
    """Return untyped day lines with their header fields, using the upload time as ``loaded_at``."""
    sheets = with_lowercase_labels(
        extract_pairs_and_lines(documents, "modification_time")
    )
    header_cols = first_values_by_label(HEADER_LABELS)
    return explode_sheet_lines(
        sheets.select("path", "modification_time", "lines", *header_cols)
    )


def map_to_bronze_lines(sheets: DataFrame, mapping: DataFrame) -> DataFrame:
    """Like :func:`as_bronze_lines`, but fill each header column from any ``field`` mapped to that
    ``silver_column``. ``sheets`` is stored :func:`extract_pairs_and_lines` output with timestamps.
    """
    is_header_column = col("silver_column").isin(*HEADER_LABELS)
    header_mapping = mapping.filter(is_header_column).select("field", "silver_column")
    pairs = sheets.select("path", posexplode("pairs").alias("position", "pair"))
    mapped = join_lookup(
        pairs.select("path", "position", "pair.*"), header_mapping, ["field"], "inner"
    )

    def get_first_value(column: str) -> Column:
        is_target_column = col("silver_column") == column
        return min_by("value", when(is_target_column, col("position"))).alias(column)

    headers = mapped.groupBy("path").agg(*map(get_first_value, HEADER_LABELS))
    return explode_sheet_lines(sheets.drop("pairs").join(headers, "path", "left"))


def explode_sheet_lines(sheets: DataFrame) -> DataFrame:
    """Explode sheets with one column per header label and a ``lines`` array into raw day lines."""
    return sheets.select("*", posexplode("lines").alias("position", "line")).select(
        col("path").alias("source_file"),
        (col("position") + 1).cast("bigint").alias("line_no"),
        col("modification_time").alias("loaded_at"),
        *(name for name in HEADER_LABELS if name != "rate"),
        "line.work_date",
        "line.task",
        "line.hours",
        "rate",
        "line.comments",
    )
