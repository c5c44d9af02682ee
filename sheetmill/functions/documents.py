"""Extract elements, tables and fields from a layout parser's JSON output."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    lit,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from sheetmill.functions.arrays import bind, flat_map, group_by_first_field
from sheetmill.functions.html_tables import (
    RowFunction,
    is_pair,
    labelled_cells,
    map_rows,
)
from sheetmill.functions.records import enumerate_pairs

_END_SENTINEL = "sheetmill: end of parser output"
_ELEMENT_TYPE = "struct<type:string,content:string>"
_STRICT_UNLIMITED_JSON_OPTIONS = {
    **dict.fromkeys(["maxStringLen", "maxNestingDepth", "maxNumLen"], str(2**31 - 1)),
    **dict.fromkeys(["allowSingleQuotes", "allowNonNumericNumbers"], "false"),
}


def parse_document(text: Column) -> Column:
    """Parse a document into a struct with an ``elements`` array, or null for invalid JSON.

    Elements are structs of ``type`` and ``content``; non-object items become null.
    Spark's JSON reader ignores trailing content after the first value, so the text is wrapped in an
    array and is valid only if the end sentinel immediately follows it.
    """

    def extract_document(parsed: Column) -> Column:
        elements = try_variant_get(
            parsed, "$[0].document.elements", f"array<{_ELEMENT_TYPE}>"
        )
        is_valid = try_variant_get(parsed, "$[1].end", "string") == _END_SENTINEL
        return when(is_valid, struct(coalesce(elements, array()).alias("elements")))

    wrapped = concat(lit("["), text, lit(f',{{"end":"{_END_SENTINEL}"}}]'))
    return coalesce(
        bind(try_parse_json(wrapped), extract_document),
        _parse_oversized_document(text, wrapped),
    )


def _parse_oversized_document(text: Column, wrapped: Column) -> Column:
    """Parse a document that exceeds the variant parser's string length or nesting limits."""

    def parse_json(json: Column, schema: str) -> Column:
        return from_json(json, schema, _STRICT_UNLIMITED_JSON_OPTIONS)

    def parse_elements(item_type: str) -> Column:
        document = parse_json(text, f"document struct<elements:array<{item_type}>>")[
            "document"
        ]
        return document["elements"]

    # A single non-object item nulls the typed array, so fall back to parsing items individually.
    fallback = transform(
        parse_elements("string"), lambda item: parse_json(item, _ELEMENT_TYPE)
    )
    is_valid = (
        get(parse_json(wrapped, "array<struct<end:string>>"), 1)["end"] == _END_SENTINEL
    )
    elements = coalesce(parse_elements(_ELEMENT_TYPE), fallback, array())
    return when(is_valid, struct(elements.alias("elements")))


def get_elements(document: Column) -> Column:
    """Return the elements of a parsed document, or an empty array if parsing failed."""
    return coalesce(document["elements"], array())


def is_table(element: Column) -> Column:
    """Check whether the parser classified the element as a table."""
    return element["type"] == "table"


def holds_html_table(element: Column) -> Column:
    """Check whether the element is a table that contains HTML table markup."""
    return is_table(element) & element["content"].contains("<table")


def map_table_rows(elements: Column, convert: RowFunction) -> Column:
    """Apply ``convert(row, headers)`` to every table row in a document, in reading order."""
    tables = F.filter(elements, holds_html_table)
    return flat_map(tables, lambda table: map_rows(table["content"], convert))


def extract_pairs(elements: Column) -> Column:
    """Extract the field-value pairs from all tables in a document, in reading order."""
    return F.filter(flatten(map_table_rows(elements, labelled_cells)), is_pair)


def group_values_by_field(pairs: Column) -> Column:
    """Group pairs into ``(field, values)`` structs sorted by field. Values keep reading order."""
    return transform(
        group_by_first_field(enumerate_pairs(pairs), "field"),
        lambda group: struct(
            group[0]["field"].alias("field"), group["value"].alias("values")
        ),
    )
