"""Sanitize element names and escape text according to XML 1.0 (fifth edition)."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate

from sheetmill.functions.text import replace_each

# The XML spec's NameStartChar, NameChar and Char classes, with the colon excluded from names.
NAME_START = (
    r"A-Z_a-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02ff\u0370-\u037d\u037f-\u1fff\u200c-\u200d"
    r"\u2070-\u218f\u2c00-\u2fef\u3001-\ud7ff\uf900-\ufdcf\ufdf0-\ufffd\x{10000}-\x{EFFFF}"
)
NAME_CHAR = NAME_START + r"\-.0-9\u00b7\u0300-\u036f\u203f-\u2040"
VALID_CHAR = r"\t\n\r -\ud7ff\ue000-\ufffd\x{10000}-\x{10FFFF}"

ROOT_TAG = "timesheet"


def normalize_label(label: Column) -> Column:
    """Replace spaces and slashes with underscores and remove parentheses."""
    return translate(label, " /()", "__")


def sanitize_element_name(label: Column) -> Column:
    """Convert a label to a valid element name. Different labels may map to the same name."""
    name = regexp_replace(normalize_label(label), f"[^{NAME_CHAR}]", "_")
    return regexp_replace(name, rf"\A(?![{NAME_START}])", "_")


def legal_text(text: Column) -> Column:
    """Replace characters that are invalid in XML, even when escaped, with U+FFFD."""
    return regexp_replace(text, f"[^{VALID_CHAR}]", "\ufffd")


def escaped(text: Column) -> Column:
    """Escape markup, plus carriage returns because parsers normalize them to line feeds."""
    return replace_each(text, {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"})
