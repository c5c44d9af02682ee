"""Parse the content of single-record JSON, XML and CSV files.

Bronze must distinguish valid files from malformed ones, and Spark's readers are too permissive:
they accept trailing text, stray quotes and nested values. The full content is therefore validated
with a regex first. The patterns use possessive quantifiers, which keeps matching time linear and
stack depth constant regardless of value length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    conv,
    decode,
    exists,
    from_json,
    get,
    is_valid_utf8,
    length,
    lit,
    lpad,
    map_entries,
    regexp_count,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    translate,
    unhex,
    when,
    zip_with,
)

from sheetmill.functions.arrays import bind
from sheetmill.functions.records import RECORD_TYPE, entry, has_distinct_fields
from sheetmill.functions.text import replace_each
from sheetmill.functions.values import matches_fully
from sheetmill.functions.xml_syntax import VALID_CHAR, NAME_CHAR, NAME_START, ROOT_TAG

_SPACE = r"[ \t\r\n]"

# Reject unpaired surrogates, which are not valid characters and cannot be stored.
_HEX_BYTE = "[0-9a-fA-F]{2}"
_JSON_CODE = rf"(?![dD][89a-fA-F]){_HEX_BYTE * 2}|[dD][89abAB]{_HEX_BYTE}\\u[dD][c-fC-F]{_HEX_BYTE}"
_JSON_STRING = rf'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u(?:{_JSON_CODE}))*+"'
_JSON_MEMBER = f"{_SPACE}*+{_JSON_STRING}{_SPACE}*+:{_SPACE}*+{_JSON_STRING}{_SPACE}*+"
_JSON_FILE = rf"{_SPACE}*+\{{{_JSON_MEMBER}(?:,{_JSON_MEMBER})*+\}}{_SPACE}*+"

_CSV_CELL = '"((?:[^"]++|"")*+)"'
_CSV_ROW = f"{_CSV_CELL}(?:,{_CSV_CELL})*+"
_CSV_FILE = rf"{_CSV_ROW}\r?\n{_CSV_ROW}(?:\r?\n)?"

_XML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}
_XML_NAME = f"[:{NAME_START}][:{NAME_CHAR}]*+"
_XML_ESCAPE = "&(?:lt|gt|quot|apos|amp|#0*+[0-9]{1,7}|#x0*+[0-9a-fA-F]{1,6});"
_XML_CDATA = r"(?><!\[CDATA\[.*?\]\]>)"
_XML_COMMENT_OR_PI = (
    rf"(?><!--.*?--)>|(?><\?(?!(?i:xml)[ \t\r\n?]){_XML_NAME}(?:{_SPACE}.*?)?\?>)"
)
_XML_EQUALS = f"{_SPACE}*+={_SPACE}*+"
_XML_QUOTED = f"""(?:"(?:[^<&"]++|{_XML_ESCAPE})*+"|'(?:[^<&']++|{_XML_ESCAPE})*+')"""
_XML_ATTRIBUTES = f"(?:{_SPACE}++{_XML_NAME}{_XML_EQUALS}{_XML_QUOTED})*+{_SPACE}*+"
_XML_TEXT = (
    rf"(?:[^<&\]]++|\](?!\]>)|{_XML_ESCAPE}|{_XML_CDATA}|{_XML_COMMENT_OR_PI})*+"
)
_XML_MISC = f"(?:{_SPACE}++|{_XML_COMMENT_OR_PI})*+"
_XML_DECLARATION = r"<\?xml{}(?:{})?(?:{})?{space}*+\?>".format(
    *(
        f"""{_SPACE}++{name}{_XML_EQUALS}(?:"(?:{value})"|'(?:{value})')"""
        for name, value in (
            ("version", r"1\.[0-9]++"),
            ("encoding", "[A-Za-z][A-Za-z0-9._-]*+"),
            ("standalone", "yes|no"),
        )
    ),
    space=_SPACE,
)
# DTD declarations are skipped, not applied, so references to declared entities are invalid.
_DTD_TEXT = r"""(?:[^<>\["']++|"[^"]*+"|'[^']*+')++"""
_DTD_MARKUP = f"<!(?:ELEMENT|ATTLIST|ENTITY|NOTATION){_SPACE}{_DTD_TEXT}>"
_DTD_SUBSET = (
    rf"\[(?:{_SPACE}++|{_XML_COMMENT_OR_PI}|{_DTD_MARKUP}|%{_XML_NAME};)*+\]{_SPACE}*+"
)
_XML_PROLOG = (
    rf"\ufeff?(?:{_XML_DECLARATION})?{_XML_MISC}"
    f"(?:<!DOCTYPE{_SPACE}{_DTD_TEXT}(?:{_DTD_SUBSET})?>{_XML_MISC})?"
)
_XML_OPENING = f"{_XML_PROLOG}<{ROOT_TAG}{_XML_ATTRIBUTES}>"
_XML_TAG_ATTRIBUTES = rf"(?s)(?:\A{_XML_PROLOG})?<{_XML_NAME}({_XML_ATTRIBUTES})|{_XML_CDATA}|{_XML_COMMENT_OR_PI}"
_XML_CHILD = (
    rf"{_XML_TEXT}<({_XML_NAME}){_XML_ATTRIBUTES}(?:/>|>({_XML_TEXT})</\1{_SPACE}*+>)"
)
_XML_FILE = (
    f"(?s){_XML_OPENING}(?:{_XML_CHILD})++{_XML_TEXT}</{ROOT_TAG}{_SPACE}*+>{_XML_MISC}"
)
_XML_NEXT_CHILD = rf"(?s)\G(?:\A{_XML_OPENING})?+{_XML_CHILD}"

# Matches a child element written without escaping: on its own line, indented by two spaces.
_UNESCAPED_XML_CHILD = r"(?s)\n[ ]{2}<([^<>\n]++)>(.*?)</\1>"


def parse_record(content: Column, file_format: Column) -> Column:
    """Parse a file into field-value pairs sorted by field, or null if the file is malformed.

    Only the format's own escape sequences are decoded. A valid file is UTF-8, has at least one
    field and has no duplicate fields.
    """
    record = (
        when(~is_valid_utf8(content), None)
        .when(file_format == "csv", _parse_csv_record(content))
        .when(file_format == "json", _parse_json_record(content))
        .when(file_format == "xml", _parse_xml_record(content))
    )
    return bind(
        record, lambda pairs: when(has_distinct_fields(pairs), sort_array(pairs))
    )


def recover_unescaped_pairs(content: Column, file_format: Column) -> Column:
    """Recover field-value pairs from an XML or CSV file that was written without escaping.

    Relies on the writer's fixed layout and returns the pairs in file order, without decoding. The
    result is null or empty if the file is truncated or does not match that layout.
    """
    is_xml = (file_format == "xml") & content.endswith(f"</{ROOT_TAG}>")
    is_csv = (file_format == "csv") & content.startswith('"') & content.endswith('"\n')
    csv_body = content.substr(lit(2), length(content) - 3)
    rows = transform(split(csv_body, '"\n"', 2), lambda row: split(row, '","'))
    return when(is_xml, _extract_regex_pairs(content, _UNESCAPED_XML_CHILD)).when(
        is_csv, bind(rows, lambda cells: _zip_if_same_size(cells[0], get(cells, 1)))
    )


def parse_csv_cells(text: Column) -> Column:
    """Extract and unescape all cell values from fully quoted CSV text."""
    cells = regexp_extract_all(text, lit(_CSV_CELL))
    return transform(cells, lambda cell: replace_each(cell, {'""': '"'}))


def _zip_if_same_size(fields: Column, values: Column) -> Column:
    return when(size(fields) == size(values), zip_with(fields, values, entry))


def _extract_regex_pairs(content: Column, pattern: str) -> Column:
    fields, values = (
        regexp_extract_all(content, lit(pattern), group) for group in (1, 2)
    )
    return zip_with(fields, values, entry)


def _parse_json_record(content: Column) -> Column:
    pairs = map_entries(from_json(content, "map<string,string>"))
    return when(matches_fully(content, _JSON_FILE), pairs.cast(RECORD_TYPE))


def _parse_csv_record(content: Column) -> Column:
    num_columns = regexp_count(content, lit(rf"\G,?{_CSV_CELL}"))

    def to_pairs(cells: Column) -> Column:
        mid = shiftright(size(cells), 1)
        pairs = zip_with(F.slice(cells, 1, mid), F.slice(cells, mid + 1, mid), entry)
        return when(num_columns * 2 == size(cells), pairs)

    return when(
        matches_fully(content, _CSV_FILE), bind(parse_csv_cells(content), to_pairs)
    )


def _parse_xml_record(content: Column) -> Column:
    invalid_char = f"[^{VALID_CHAR}]"
    children = transform(
        _extract_regex_pairs(content, _XML_NEXT_CHILD),
        lambda child: entry(child["field"], _decode_xml_text(child["value"])),
    )

    def validate_char_refs(pairs: Column) -> Column:
        values = array_join(pairs["value"], "")
        return when(~(content.contains("&#") & values.rlike(invalid_char)), pairs)

    def has_duplicate_names(attributes: Column) -> Column:
        names = regexp_extract_all(
            attributes, lit(f"({_XML_NAME}){_XML_EQUALS}{_XML_QUOTED}")
        )
        return (attributes != "") & (size(array_distinct(names)) < size(names))

    has_duplicate_attrs = exists(
        regexp_extract_all(content, lit(_XML_TAG_ATTRIBUTES)), has_duplicate_names
    )
    is_well_formed = (
        matches_fully(content, _XML_FILE)
        & ~content.rlike(invalid_char)
        & ~has_duplicate_attrs
    )
    return when(is_well_formed, bind(children, validate_char_refs))


def _decode_xml_text(text: Column) -> Column:
    def decode_token(token: Column) -> Column:
        digits = translate(token, "&#x;", "")
        return (
            when(
                token.startswith("<![CDATA["), token.substr(lit(10), length(token) - 12)
            )
            .when(token.startswith("<"), "")
            .when(token.startswith("&#x"), _decode_code_point(digits))
            .when(token.startswith("&#"), _decode_code_point(conv(digits, 10, 16)))
            .otherwise(replace_each(token, _XML_ENTITIES))
        )

    pattern = f"(?s)[^<&]++|{_XML_ESCAPE}|{_XML_CDATA}|{_XML_COMMENT_OR_PI}"
    tokens = transform(regexp_extract_all(text, lit(pattern), 0), decode_token)
    return when(
        text.contains("&") | text.contains("<"), array_join(tokens, "")
    ).otherwise(text)


def _decode_code_point(hex_digits: Column) -> Column:
    """Decode a hex code point. Invalid code points become U+0000, which is illegal in XML."""
    code = lpad(conv(hex_digits, 16, 16), 8, "0")
    is_valid = (code <= "0010FFFF") & ~code.between("0000D800", "0000DFFF")
    hex_with_bom = concat(lit("0000FEFF"), when(is_valid, code).otherwise("00000000"))
    return decode(unhex(hex_with_bom), "UTF-32")
