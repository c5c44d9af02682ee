"""Derive the file format, reporting period and output name from a file name."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    concat,
    concat_ws,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    size,
    split,
    str_to_map,
    struct,
    substring_index,
    try_element_at,
    when,
)

from sheetmill.functions.arrays import bind
from sheetmill.functions.text import ascii_lower, null_if_empty

# Flat file formats in ascending order of priority, for periods with multiple outputs.
FLAT_FORMATS = ("json", "xml", "csv")

OUTPUT_PREFIX = "timesheets_"

# English month names. File names may use the full name or its three-letter abbreviation.
MONTHS = (
    "january february march april may june july august september october november december"
).split()

# Period formats: textual (March17th_March23rd_2025) and numeric (20250317_to_20250323).
_MONTH_AND_DAY = "([a-z]+)([0-9]{1,2})(?:st|nd|rd|th)?"
_PERIOD_IN_WORDS = _MONTH_AND_DAY + "_" + _MONTH_AND_DAY + "_([0-9]{4})"
_PERIOD_IN_DIGITS = "[0-9]{8}_to_[0-9]{8}"

_MONTH_NUMBERS = ",".join(
    f"{spelling}:{number:02d}"
    for number, month in enumerate(MONTHS, start=1)
    for spelling in sorted({month, month[:3]})
)


def file_name(path: Column | str) -> Column:
    """Return the basename of a path, or the whole path if it contains no slash."""
    return substring_index(path, "/", -1)


def is_pdf(path: Column) -> Column:
    """Check whether the path ends in ``.pdf`` (case-sensitive)."""
    return path.endswith(".pdf")


def file_format(path: Column, formats: Sequence[str] = FLAT_FORMATS) -> Column:
    """Return the file extension if it is one of ``formats`` (case-sensitive), otherwise null."""
    return coalesce(*(when(path.endswith(f".{name}"), name) for name in formats))


def name_period(name: Column) -> Column:
    """Extract the textual period from a file name and format it as ``YYYYMMDD_to_YYYYMMDD``.

    Only the first match is used. Its year applies to both dates, and days are not validated.
    Returns null if there is no match or either month name is invalid.
    """
    month_numbers = str_to_map(lit(_MONTH_NUMBERS))

    def format_label(groups: Column) -> Column:
        def format_date(month_idx: int) -> Column:
            month = try_element_at(month_numbers, ascii_lower(groups[month_idx]))
            return concat(groups[4], month, lpad(groups[month_idx + 1], 2, "0"))

        return when(
            size(groups) == 5, concat(format_date(0), lit("_to_"), format_date(2))
        )

    # Capture all five groups in one pass. "/" is a safe delimiter as file names cannot contain it.
    pattern = rf"(?is)\A.*?(?<![a-z]){_PERIOD_IN_WORDS}.*"
    return bind(
        split(regexp_replace(name, pattern, "$1/$2/$3/$4/$5"), "/"), format_label
    )


def extract_numeric_period(name: Column) -> Column:
    """Return the first numeric period in a file name, or null if there is none."""
    return null_if_empty(regexp_extract(name, _PERIOD_IN_DIGITS, 0))


def period_label(name: Column) -> Column:
    """Return the numeric period in a file name, falling back to the textual period."""
    return coalesce(extract_numeric_period(name), name_period(name))


def period_dates(label: Column) -> Column:
    """Parse a label into a struct of ``period_start`` and ``period_end``. Invalid dates are null.

    File names include only the end date's year, so a start after the end is moved back one year.
    """

    def parse_date(text: Column, pos: int) -> Column:
        year, month, day = (
            text.substr(pos + offset, n) for offset, n in ((0, 4), (4, 2), (6, 2))
        )
        return when(year != "0000", concat_ws("-", year, month, day).try_cast("date"))

    def to_period(dates: Column) -> Column:
        start, end = dates[0], dates[1]
        prior_year_start = when(F.year(start) > 1, add_months(start, -12))
        return struct(
            when(start > end, prior_year_start).otherwise(start).alias("period_start"),
            end.alias("period_end"),
        )

    return bind(
        bind(label, lambda s: array(parse_date(s, 1), parse_date(s, 13))), to_period
    )


def output_file_name(name: Column, output_format: Column, run_date: date) -> Column:
    """Build a PDF's output file name from its textual period, falling back to the run date."""
    period = coalesce(name_period(name), lit(f"{run_date:%Y%m%d}_to_{run_date:%Y%m%d}"))
    return concat(lit(OUTPUT_PREFIX), period, lit("."), output_format)
