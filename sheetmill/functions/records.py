"""Column functions for records: arrays of ``field``/``value`` structs with unique field names.

Fields vary between sheets, so they are stored as key-value data rather than as columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    concat,
    concat_ws,
    exists,
    format_string,
    get,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from sheetmill.functions.arrays import bind, flat_map, binary_search

RECORD_TYPE = "array<struct<field:string,value:string>>"

# Exports reserve this field for the source filename, so a sheet field of the same name is renamed.
FILENAME_FIELD = "filename"
RENAMED_FILENAME_FIELD = "filename_field"


def entry(field: Column, value: Column) -> Column:
    """Build a single record entry."""
    return struct(field.alias("field"), value.alias("value"))


def entries(fields: Column, values: Column) -> Column:
    """Zip field and value arrays into entries, padding the shorter array with nulls."""
    return arrays_zip(fields.alias("field"), values.alias("value"))


def enumerate_pairs(pairs: Column) -> Column:
    """Return ``field``, ``position``, ``value`` structs, which sort by field, then input order."""
    return transform(
        pairs,
        lambda pair, position: struct(
            pair["field"].alias("field"),
            position.alias("position"),
            pair["value"].alias("value"),
        ),
    )


def first_values(pairs: Column) -> Column:
    """Deduplicate pairs by field, keeping the first occurrence, and sort them by field."""

    def deduplicate(sorted_pairs: Column) -> Column:
        def is_first(pair: Column, index: Column) -> Column:
            return (index == 0) | (
                pair["field"] != get(sorted_pairs, index - 1)["field"]
            )

        first_pairs = F.filter(sorted_pairs, is_first)
        return transform(first_pairs, lambda pair: entry(pair["field"], pair["value"]))

    return bind(sort_array(enumerate_pairs(pairs)), deduplicate)


def build_sheet_record(pairs: Column) -> Column:
    """Build a record from each field's first value, renaming the reserved filename field."""

    def rename_reserved_field(pair: Column) -> Column:
        renamed_pair = entry(lit(RENAMED_FILENAME_FIELD), pair["value"])
        return when(pair["field"] == FILENAME_FIELD, renamed_pair).otherwise(pair)

    has_reserved_field = array_contains(pairs["field"], FILENAME_FIELD)
    return bind(
        when(has_reserved_field, transform(pairs, rename_reserved_field)).otherwise(
            pairs
        ),
        first_values,
    )


def get_field_value(record: Column, field: Column | str) -> Column:
    """Return the first value whose field matches exactly, or null. Also accepts arrays of pairs."""
    return get(record, array_position(record["field"], field).cast("int") - 1)["value"]


def align_values_to_fields(
    record: Column,
    fields: Sequence[str],
    encode: Callable[[Column], Column] | None = None,
    absent: str | None = "",
) -> Column:
    """Return the encoded value for each of the sorted ``fields``, or ``absent`` where missing.

    Records are sparse relative to a run's fields, so only the values present are looked up, and the
    gaps between them are filled in bulk.
    """
    fill_value = lit(absent).cast("string")

    def with_position(item: Column) -> Column:
        position = binary_search(fields, item["field"]) + 1
        value = encode(item["value"]) if encode else item["value"]
        return struct(position.alias("place"), value.alias("value"))

    def to_dense(items: Column) -> Column:
        def get_position(index: Column) -> Column:
            return coalesce(get(items, index)["place"], lit(0))

        def with_leading_padding(item: Column, index: Column) -> Column:
            padding = array_repeat(
                fill_value, item["place"] - get_position(index - 1) - 1
            )
            return concat(padding, array(item["value"]))

        trailing_padding = array_repeat(
            fill_value, len(fields) - get_position(size(items) - 1)
        )
        return concat(flat_map(items, with_leading_padding), trailing_padding)

    matched_items = F.filter(
        transform(record, with_position), lambda item: item["place"] > 0
    )
    return bind(sort_array(matched_items), to_dense)


def has_distinct_fields(record: Column) -> Column:
    """Return whether all field names in the record are unique."""
    return size(array_distinct(record["field"])) == size(record)


def record_validation_error(filename: Column, record: Column) -> Column:
    """Return an error message if a record can't be written losslessly to a flat file, else null."""
    fields, values = record["field"], record["value"]
    has_null = exists(
        record, lambda item: item["field"].isNull() | item["value"].isNull()
    )
    has_duplicate_field = ~has_distinct_fields(record) | array_contains(
        fields, FILENAME_FIELD
    )
    reason = (
        when(coalesce(array_size(record), lit(0)) == 0, "no fields")
        .when(filename.isNull() | has_null, "a null name, label or value")
        .when(has_duplicate_field, "a label twice")
        .when(
            ~is_valid_utf8(concat_ws(" ", filename, fields, values)),
            "text that isn't UTF-8",
        )
    )

    def format_message(error: Column) -> Column:
        labels = make_valid_utf8(concat_ws(", ", fields))
        message = format_string("Record has %s (labels: %s)", error, labels)
        return when(error.isNotNull(), message)

    return bind(reason, format_message)
