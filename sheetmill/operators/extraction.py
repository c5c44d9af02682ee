"""Extract elements, table rows, field-value pairs and records from parsed documents.

Every operator takes rows with a ``path`` and the parser's JSON as ``parsed_content``. Each document
is one row and is processed independently, so no operator shuffles and all support streaming.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, posexplode, size, when

from sheetmill.functions import html_tables
from sheetmill.functions.documents import (
    get_elements,
    holds_html_table,
    is_table,
    map_table_rows,
    extract_pairs,
    parse_document,
)
from sheetmill.functions.filenames import file_name, is_pdf
from sheetmill.functions.records import build_sheet_record
from sheetmill.operators.frames import select_with_pushdown_barrier

_ROW_KEY = ("path", "element_pos", "row_pos")


def extract_document_elements(documents: DataFrame) -> DataFrame:
    """Return one row per layout element. Malformed documents produce no rows."""
    return documents.select(
        "path", posexplode(_parse_elements()).alias("element_pos", "item")
    ).select(
        "path", "element_pos", col("item.type").alias("element_type"), "item.content"
    )


def extract_table_rows(documents: DataFrame) -> DataFrame:
    """Return one row per HTML table row, with its kind and its cleaned header and data cells."""
    return _explode_table_rows(documents, html_tables.table_rows).select(
        *_ROW_KEY, "row.*"
    )


def table_pairs(documents: DataFrame) -> DataFrame:
    """Return one row per field-value pair (long format), with its position in the document."""
    parse_cells = partial(html_tables.map_rows, convert=html_tables.labelled_cells)
    return (
        _explode_table_rows(documents, parse_cells)
        .select(*_ROW_KEY, posexplode("row").alias("cell_pos", "cell"))
        .filter(html_tables.is_pair(col("cell")))
        .select(*_ROW_KEY, "cell_pos", "cell.*")
    )


def day_lines(documents: DataFrame) -> DataFrame:
    """Return one row per day-grid line, with its date, task, hours and comments as strings."""
    lines = _explode_table_rows(
        documents, partial(html_tables.map_rows, convert=html_tables.day_line)
    )
    return lines.filter(isnotnull("row")).select(*_ROW_KEY, "row.*")


def map_document_rows(
    documents: DataFrame, convert: html_tables.RowFunction, *keep: str
) -> DataFrame:
    """Apply ``convert(row, headers)`` to every table row, giving a ``rows`` array per document."""
    return select_with_pushdown_barrier(
        documents, ["path", *keep], rows=map_table_rows(_parse_elements(), convert)
    )


def extract_document_pairs(documents: DataFrame, *keep: str) -> DataFrame:
    """Return one row per document that has pairs, with its ``pairs`` in reading order."""
    extracted = select_with_pushdown_barrier(
        documents, ["path", *keep], pairs=extract_pairs(_parse_elements())
    )
    return extracted.filter(size("pairs") > 0)


def extract_documents(documents: DataFrame, *keep: str) -> DataFrame:
    """Return one row per document, with its ``record``, counts and extraction ``outcome``.

    The outcome is ``ok`` or identifies the first stage at which extraction failed.
    """
    passthrough_cols = ["path", *keep]
    parsed = select_with_pushdown_barrier(
        documents, passthrough_cols, document=parse_document(col("parsed_content"))
    )
    elements = get_elements(col("document"))
    extracted = select_with_pushdown_barrier(
        parsed,
        passthrough_cols,
        is_parsed=isnotnull("document"),
        n_elements=size(elements).cast("bigint"),
        n_tables=size(F.filter(elements, is_table)).cast("bigint"),
        pairs=extract_pairs(elements),
    )
    outcome = (
        when(~is_pdf(col("path")), "not_pdf")
        .when(~col("is_parsed"), "unparsed")
        .when(col("n_elements") == 0, "no_elements")
        .when(col("n_tables") == 0, "no_tables")
        .when(size("pairs") == 0, "no_pairs")
        .otherwise("ok")
    )
    return extracted.select(
        *passthrough_cols,
        file_name("path").alias("filename"),
        outcome.alias("outcome"),
        "n_elements",
        "n_tables",
        size("pairs").cast("bigint").alias("n_pairs"),
        build_sheet_record(col("pairs")).alias("record"),
    )


def get_extraction_outcomes(documents: DataFrame) -> DataFrame:
    """Report whether extraction succeeded for each document and, if not, which stage failed."""
    return extract_documents(documents).drop("filename", "record")


def extract_pdfs(documents: DataFrame, *keep: str) -> DataFrame:
    """Return the ``path``, ``filename``, ``outcome`` and ``record`` of each file named as a PDF."""
    extracted = extract_documents(filter_pdfs(documents), *keep)
    return extracted.select("path", "filename", "outcome", "record", *keep)


def filter_extracted_records(extracted: DataFrame) -> DataFrame:
    """Keep the rows from :func:`extract_pdfs` that have a record."""
    return extracted.filter(col("outcome") == "ok").drop("outcome")


def wide_records(documents: DataFrame) -> DataFrame:
    """Return one record per PDF that has pairs, keeping the first value of each field."""
    return extract_document_pairs(filter_pdfs(documents)).select(
        "path",
        file_name("path").alias("filename"),
        build_sheet_record(col("pairs")).alias("record"),
    )


def filter_pdfs(files: DataFrame) -> DataFrame:
    """Keep the rows whose ``path`` has a PDF extension."""
    return files.filter(is_pdf(col("path")))


def _parse_elements() -> Column:
    return get_elements(parse_document(col("parsed_content")))


def _explode_table_rows(
    documents: DataFrame, parse_rows: Callable[[Column], Column]
) -> DataFrame:
    """Explode ``parse_rows(html)`` into one ``row`` per item, for every HTML table."""
    return (
        documents.select(
            "path", posexplode(_parse_elements()).alias("element_pos", "item")
        )
        .filter(holds_html_table(col("item")))
        .select("path", "element_pos", col("item.content").alias("html"))
        .select(
            "path",
            "element_pos",
            posexplode(parse_rows(col("html"))).alias("row_pos", "row"),
        )
    )
