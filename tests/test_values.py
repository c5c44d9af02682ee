"""Tests for parsing numbers, dates and periods from strings."""

from datetime import date, datetime
from decimal import Decimal

from sheetmill.functions.filenames import period_dates, period_label
from sheetmill.functions.text import WHITE_SPACE, is_filled, trimmed
from sheetmill.functions.values import read_date, read_id, read_number, read_timestamp
from tests.building import apply


def assert_parses(spark, parser, valid_cases, invalid_inputs=()):
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert apply(spark, parser, expected) == expected


def test_trims_exactly_the_unicode_whitespace_characters(spark):
    characters = [chr(code) for code in range(0x3100)] + [
        "\N{ZERO WIDTH NO-BREAK SPACE}"
    ]
    padded = [
        text for c in characters for text in (c, f"{c}a", f"a{c}", f"{c}é{c}b{c}")
    ]
    assert_parses(spark, trimmed, {text: text.strip(WHITE_SPACE) for text in padded})
    assert_parses(
        spark, is_filled, {c: c not in WHITE_SPACE for c in characters} | {None: False}
    )
    parsed_ids = apply(
        spark, read_id, (f"{c}7{c}" for c in characters if c not in "0123456789")
    )
    assert {text[0] for text, parsed_id in parsed_ids.items() if parsed_id} == set(
        WHITE_SPACE
    )


def test_ids(spark):
    valid_cases = {"007": 7, "9" * 18: 10**18 - 1}
    assert_parses(
        spark, read_id, valid_cases, [None, "", "9" * 19, "-1", "+1", "1.0", "1 2", "٧"]
    )


def test_numbers_round_half_away_from_zero(spark):
    valid_cases = {
        "7.5": "7.50",
        "2.675": "2.68",
        "-2.675": "-2.68",
        "0.004999999": "0",
        " 8 ": "8",
    }
    invalid_inputs = [
        "",
        ".5",
        "5.",
        "+5",
        "1e3",
        "7,5",
        "NaN",
        "1234567890",
        "1.1234567890",
    ]
    assert_parses(
        spark,
        read_number,
        {k: Decimal(v) for k, v in valid_cases.items()},
        invalid_inputs,
    )


def test_dates(spark):
    valid_cases = {"02/29/2024": date(2024, 2, 29), " 1900-01-01\n": date(1900, 1, 1)}
    invalid_inputs = [
        "",
        "--",
        "02/29/2025",
        "7/14/2025",
        "1899-12-31",
        "2025",
        "2025-07-14 x",
    ]
    assert_parses(spark, read_date, valid_cases, invalid_inputs)


def test_timestamps_parse_12_hour_format_as_utc(spark):
    valid_cases = {
        "07/18/2025 12:05 AM": datetime(2025, 7, 18, 0, 5),
        "07/18/2025 12:05 PM": datetime(2025, 7, 18, 12, 5),
        " 12/12/2025 11:12 PM ": datetime(2025, 12, 12, 23, 12),
        "03/09/2025 02:30 AM": datetime(2025, 3, 9, 2, 30),
    }
    invalid_times = ["00:05 AM", "13:05 PM", "05:60 PM", "05:10 pm", "5:10 PM", "05:10"]
    invalid_inputs = [
        "",
        "02/30/2025 05:10 PM",
        *(f"07/18/2025 {time}" for time in invalid_times),
    ]
    assert_parses(spark, read_timestamp, valid_cases, invalid_inputs)


def test_period_labels(spark):
    valid_cases = {
        "March17th_March23rd_2025.pdf": "20250317_to_20250323",
        "JAN5TH_jan11_2025.pdf": "20250105_to_20250111",
        "Dec29th_Jan4th_2026.pdf": "20261229_to_20260104",
        "Feb31_Mar99_2025.pdf": "20250231_to_20250399",
        "Emp_March17th_March23rd_20251.pdf": "20250317_to_20250323",
        "Week1_March17th_March23rd_2025.pdf": "20250317_to_20250323",
        "May5_May11_2025\n20250317_to_20250323.pdf": "20250317_to_20250323",
    }
    invalid_inputs = [
        "Sept1st_Sept7th_2025.pdf",
        "EmpMarch17th_March23rd_2025.pdf",
        "March 17th_March 23rd_2025.pdf",
        "March170th_March23rd_2025.pdf",
        "A1_B2_2024_March17th_March23rd_2025.pdf",
        "20250317_TO_20250323.pdf",
        "",
    ]
    assert_parses(spark, period_label, valid_cases, invalid_inputs)


def test_period_dates(spark):
    expected = {
        "20261229_to_20260104": (date(2025, 12, 29), date(2026, 1, 4)),
        "20240229_to_20240104": (date(2023, 2, 28), date(2024, 1, 4)),
        "20250228_to_20250104": (date(2024, 2, 28), date(2025, 1, 4)),
        "20250500_to_20250506": (None, date(2025, 5, 6)),
        "20251229_to_20250199": (date(2025, 12, 29), None),
        "00000101_to_00010101": (None, date(1, 1, 1)),
        None: (None, None),
    }
    assert_parses(spark, period_dates, expected)
