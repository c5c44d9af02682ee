"""Strict parsers that convert strings to typed values.

Each returns null unless the entire string, ignoring surrounding whitespace, matches its format.
Spark's casts alone are too lenient: they accept ``1e3`` as a number and ``2025`` as a date.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    timestamp_seconds,
    when,
)

from sheetmill.functions.calendar import SECONDS_PER_DAY
from sheetmill.functions.text import null_if_empty

NUMBER_TYPE = "decimal(18,2)"
UNKNOWN = -1

_PADDING = r"\p{IsWhite_Space}*+"
_TWO_DIGITS = "([0-9]{2})"
_YEAR_FROM_1900 = "((?:19|[2-9][0-9])[0-9]{2})"
_US_DATE = f"{_TWO_DIGITS}/{_TWO_DIGITS}/{_YEAR_FROM_1900}"
_ISO_DATE = f"{_YEAR_FROM_1900}-{_TWO_DIGITS}-{_TWO_DIGITS}"
_US_TIMESTAMP = f"{_US_DATE} ((?:0[1-9]|1[0-2]):[0-5][0-9]) [AP]M"


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def read_id(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint."""
    return _extract_trimmed(text, "[0-9]{1,18}").cast("bigint")


def read_number(text: Column) -> Column:
    """Parse a plain decimal number to two decimal places, rounding half away from zero."""
    return _extract_trimmed(text, r"-?[0-9]{1,9}(?:\.[0-9]{1,9})?").cast(NUMBER_TYPE)


def read_date(text: Column) -> Column:
    """Parse a valid date from 1900 onwards in MM/dd/yyyy or yyyy-MM-dd format."""
    return _reformat(text, f"{_US_DATE}|{_ISO_DATE}", "$3$4-$1$5-$2$6").try_cast("date")


def read_timestamp(text: Column) -> Column:
    """Parse ``MM/dd/yyyy hh:mm AM`` or ``PM`` as UTC, regardless of the session time zone."""
    naive_timestamp = _reformat(text, _US_TIMESTAMP, "$3-$1-$2 $4").try_cast(
        "timestamp_ntz"
    )
    epoch_seconds = (naive_timestamp - expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
        "bigint"
    )
    half_day_offset = text.contains("PM").cast("int") - text.contains(" 12:").cast(
        "int"
    )
    return timestamp_seconds(epoch_seconds + half_day_offset * (SECONDS_PER_DAY // 2))


def fill_unknown(number: Column) -> Column:
    """Replace null with the silver layer's ``UNKNOWN`` sentinel."""
    return coalesce(number, lit(UNKNOWN).cast(NUMBER_TYPE))


def known(number: Column) -> Column:
    """Convert the silver layer's ``UNKNOWN`` sentinel back to null so aggregations ignore it."""
    return when(number != UNKNOWN, number)


def _extract_trimmed(text: Column, pattern: str) -> Column:
    return null_if_empty(
        regexp_extract(text, rf"\A{_PADDING}({pattern}){_PADDING}\z", 1)
    )


def _reformat(text: Column, pattern: str, replacement: str) -> Column:
    """Substitute capture groups into ``replacement``. A mismatch leaves them empty, giving null."""
    result = regexp_replace(
        text, rf"(?s)\A(?:{_PADDING}(?:{pattern}){_PADDING}\z|.*)", replacement
    )
    return nullif(result, lit(re.sub(r"\$[0-9]", "", replacement)))
