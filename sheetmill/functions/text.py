"""Text standardisation shared by every layer."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    nullif,
    replace,
    sha2,
    substring,
    translate,
    unhex,
    when,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: Column) -> Column:
    """Trim Unicode whitespace, including non-breaking spaces, from both ends of a plain column.

    Spark's trim with a custom character set is slow even when there is nothing to remove, so it is
    skipped for strings that start and end with visible ASCII.
    """
    ends_with_visible_ascii = substring(text.cast("binary"), -1, 1).between(b"!", b"~")
    return when(
        _starts_with_visible_ascii(text) & ends_with_visible_ascii, text
    ).otherwise(btrim(text, lit(WHITE_SPACE)))


def is_filled(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character; false for null."""
    return text.isNotNull() & (
        _starts_with_visible_ascii(text) | text.rlike(r"\P{IsWhite_Space}")
    )


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def trimmed_or_null(text: Column) -> Column:
    """Trim text, returning null if the result is empty.

    Spark's codegen extracts an expression referenced twice in a condition into its own method. With
    many columns, this keeps the generated code small enough for the JVM to compile.
    """
    trimmed_text = trimmed(text)
    return when(trimmed_text.isNotNull() & (trimmed_text != ""), trimmed_text)


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def replace_each(text: Column, replacements: dict[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def fingerprint(content: Column) -> Column:
    """Hash text or bytes with SHA-256, so shuffles compare 32 bytes instead of whole files."""
    return unhex(sha2(content, 256))


def _starts_with_visible_ascii(text: Column) -> Column:
    return text.between("!", "~")
