"""Serialize a single record as JSON, XML or CSV file content.

Every payload includes all fields in the run, so all files from a run share the same schema. Parts
that depend only on the field names are literals; only the record's own values are escaped per row.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    encode,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    when,
    zip_with,
)

from sheetmill.functions import xml_syntax
from sheetmill.functions.arrays import string_array_literal
from sheetmill.functions.records import FILENAME_FIELD, align_values_to_fields
from sheetmill.functions.text import replace_each

XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'

# Characters with a two-character JSON escape sequence, and characters that need no escaping.
_JSON_SHORT_ESCAPED = '"\\\n\r\t\b\f'
_JSON_PLAIN = r" !#-\[\]-~"


def json_payload(filename: Column, record: Column, fields: Sequence[str]) -> Column:
    """Build an indented, ASCII-only JSON object with the source filename, then every field."""
    key_prefixes = [f'  {json.dumps(key)}: "' for key in (FILENAME_FIELD, *fields)]
    values = concat(
        array(_escape_json(filename)),
        align_values_to_fields(record, fields, _escape_json),
    )
    prefixes = [
        "{\n" + key_prefixes[0],
        *('",\n' + prefix for prefix in key_prefixes[1:]),
    ]
    return _interleave(prefixes, values, '"\n}')


def xml_payload(
    filename: Column, record: Column, fields: Sequence[str], xml_names: Sequence[str]
) -> Column:
    """Build an XML document with one child element for the source filename and one per field."""
    tags = [FILENAME_FIELD, *xml_names]
    boundaries = [
        f"{XML_DECLARATION}\n<{xml_syntax.ROOT_TAG}>",
        *(f"</{tag}>" for tag in tags),
    ]
    prefixes = [f"{boundary}\n  <{tag}>" for boundary, tag in zip(boundaries, tags)]
    values = align_values_to_fields(record, fields, _escape_xml)
    suffix = f"{boundaries[-1]}\n</{xml_syntax.ROOT_TAG}>"
    return _interleave(prefixes, concat(array(_escape_xml(filename)), values), suffix)


def csv_payload(record: Column, fields: Sequence[str]) -> Column:
    """Build a CSV header and one data row, fully quoted. The source filename is not included."""
    return concat(lit(f"{csv_header(fields)}\n"), csv_row(record, fields), lit("\n"))


def csv_header(names: Sequence[str]) -> str:
    """Build a CSV header row with every name quoted."""
    return '"' + '","'.join(name.replace('"', '""') for name in names) + '"'


def csv_row(record: Column, fields: Sequence[str], *leading_cols: Column) -> Column:
    """Build a fully quoted CSV row: the leading columns, then the record's value for each field."""

    def escape_quotes(text: Column) -> Column:
        return replace_each(text, {'"': '""'})

    cells = concat_ws(
        '","',
        *map(escape_quotes, leading_cols),
        align_values_to_fields(record, fields, escape_quotes),
    )
    return concat(lit('"'), cells, lit('"'))


def _interleave(prefixes: Sequence[str], values: Column, suffix: str) -> Column:
    parts = zip_with(
        string_array_literal(prefixes),
        values,
        lambda prefix, value: concat(prefix, value),
    )
    return concat(array_join(parts, ""), lit(suffix))


def _escape_xml(text: Column) -> Column:
    return xml_syntax.escaped(xml_syntax.legal_text(text))


def _escape_json(text: Column) -> Column:
    short_escapes = map_from_arrays(
        string_array_literal(_JSON_SHORT_ESCAPED),
        string_array_literal(
            [json.dumps(character)[1:-1] for character in _JSON_SHORT_ESCAPED]
        ),
    )

    def escape_token(token: Column) -> Column:
        code_units = translate(F.hex(encode(token, "UTF-16BE")), "ABCDEF", "abcdef")
        unicode_escape = regexp_replace(code_units, "....", r"\\u$0")
        return when(token.rlike(f"[{_JSON_PLAIN}]"), token).otherwise(
            coalesce(short_escapes[token], unicode_escape)
        )

    tokens = regexp_extract_all(text, lit(f"(?s)[{_JSON_PLAIN}]++|."), 0)
    escaped = array_join(transform(tokens, escape_token), "")
    return when(text.rlike(f"[^{_JSON_PLAIN}]"), escaped).otherwise(text)
