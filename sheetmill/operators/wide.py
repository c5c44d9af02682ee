"""Wide tables: one row per PDF and one column per field.

A document's fields are already in one row, so pivoting is a projection rather than an aggregation.
"""

from collections.abc import Iterable, Mapping
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    col,
    explode,
    get,
    size,
    transform,
)

from sheetmill.functions.arrays import string_array_literal
from sheetmill.functions.filenames import file_name
from sheetmill.functions.records import align_values_to_fields
from sheetmill.functions.text import ascii_lower
from sheetmill.operators.extraction import extract_document_pairs, filter_pdfs
from sheetmill.operators.frames import select_with_pushdown_barrier

# Sheet header labels that downstream layers depend on, keyed by target column.
DECLARED_LABELS = {
    "employee_id": "Employee ID",
    "site": "Site",
    "buyer": "Buyer",
    "supplier": "Supplier",
    "status": "Status",
    "submit_date": "Submit Date",
    "total_hours": "Total Hours",
}

KEY_COLUMNS = ("path", "filename")


def get_distinct_fields(records: DataFrame) -> DataFrame:
    """Return the distinct ``field`` names across all records."""
    return records.select(explode("record.field").alias("field")).distinct()


def run_fields(records: DataFrame) -> list[str]:
    """Collect the distinct field names, sorted by code point, for use as columns.

    Every exported record includes all fields, so this list is never larger than one output row.
    """
    return sorted(field for (field,) in get_distinct_fields(records).collect())


def make_unique_column_names(
    fields: Iterable[str], reserved: Iterable[str]
) -> list[str]:
    """Return a column name per field, adding a numeric suffix on case-insensitive collisions."""

    def normalize_case(name: str) -> str:
        # Spark also treats the dotted and dotless forms of the letter i as equal.
        return name.upper().casefold().replace("\N{COMBINING DOT ABOVE}", "")

    used_names = {normalize_case(name) for name in reserved}
    names = []
    for field in fields:
        candidates = chain([field], (f"{field}_{suffix}" for suffix in count(2)))
        name = next(
            name for name in candidates if normalize_case(name) not in used_names
        )
        used_names.add(normalize_case(name))
        names.append(name)
    return names


def pivot_records(records: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot records using a field-to-column mapping sorted by field. Missing fields are null."""
    cells = align_values_to_fields(col("record"), list(columns), absent=None)
    cell_exprs = (f"cells[{position}]" for position in range(len(columns)))
    wide = select_with_pushdown_barrier(records, KEY_COLUMNS, cells=cells).selectExpr(
        *KEY_COLUMNS, *cell_exprs
    )
    return wide.toDF(*KEY_COLUMNS, *columns.values())


def declared_columns(
    documents: DataFrame, labels: Mapping[str, str] = DECLARED_LABELS
) -> DataFrame:
    """Extract a fixed set of columns from each PDF, ignoring ASCII case when matching labels.

    ``n_other_fields`` counts the document's fields that don't map to any column.
    """
    sheets = with_lowercase_labels(extract_document_pairs(filter_pdfs(documents)))
    declared_labels = string_array_literal(map(_ascii_lower, labels.values()))
    unmapped_fields = F.filter(
        "pairs.field", lambda _, i: ~array_contains(declared_labels, col("folded")[i])
    )
    return sheets.select(
        "path",
        file_name("path").alias("filename"),
        *first_values_by_label(labels),
        size(array_distinct(unmapped_fields)).cast("bigint").alias("n_other_fields"),
    )


def with_lowercase_labels(sheets: DataFrame) -> DataFrame:
    """Add a ``folded`` column with the ASCII-lowercased label of each entry in ``pairs``."""
    return select_with_pushdown_barrier(
        sheets, sheets.columns, folded=transform("pairs.field", ascii_lower)
    )


def first_values_by_label(labels: Mapping[str, str]) -> list[Column]:
    """Return columns that select each label's first value from :func:`with_lowercase_labels` rows."""

    def get_first_value(label: str) -> Column:
        position = array_position("folded", _ascii_lower(label)).cast("int")
        return get("pairs", position - 1)["value"]

    return [get_first_value(label).alias(column) for column, label in labels.items()]


def _ascii_lower(label: str) -> str:
    return label.encode().lower().decode()
