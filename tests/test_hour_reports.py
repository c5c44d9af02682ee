"""Test the hours dashboards and anomaly reports on synthetic data with hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from tests.building import make_silver_line

DEC, JAN = date(2024, 12, 1), date(2025, 1, 1)


def day(week, weekday=0):
    """Return the date for a week and weekday. Week 0 starts on Monday, 30 December 2024."""
    return date(2024, 12, 30) + timedelta(weeks=week, days=weekday)


def make_sheet_lines(*lines):
    """Build the silver lines of one timesheet from (employee, date, hours[, rate]) tuples."""
    return [make_silver_line("a", line_no, *line) for line_no, line in enumerate(lines)]


def make_weekly_hours(employee_id, weekly_hours):
    return [
        (employee_id, day(week), hours)
        for week, hours in enumerate(weekly_hours)
        if hours is not None
    ]


def test_week_day_matrix_distinguishes_zero_from_unknown_across_year_boundary(answer):
    lines = [
        (1, day(0), 2),
        (1, day(0), "1.5"),
        (1, day(0, 1), 0),
        (1, day(0, 2), -1),
        (1, day(0, 6), 4),
    ]
    assert answer(
        "week_day_matrix", posted_hours=make_sheet_lines(*lines, (1, day(1), -1))
    ) == [
        (1, day(0), 3.5, 0, None, None, None, None, 4, 7.5),
        (1, day(1), *[None] * 8),
    ]


def test_trend_skips_gaps_and_assigns_year_by_week_start(answer):
    lines = make_sheet_lines(
        (1, day(0, 3), 10), *make_weekly_hours(1, [None, 20, -1, 30, 40])
    )
    assert answer("weekly_hours_trend", posted_hours=lines) == [
        (1, day(0), 10, None, 10, 10),
        (1, day(1), 20, 10, 15, 20),
        (1, day(3), 30, None, 20, 50),
        (1, day(4), 40, 30, 30, 90),
    ]


def test_top_employees_breaks_ties_by_id_and_computes_share_of_all_hours(answer):
    lines = [(employee_id, day(0), 10) for employee_id in (6, 5, 4, 3, 2)]
    lines += [(9, day(0), 20), (9, day(0, 1), 10), (1, day(0), -1), (1, day(1), 0)]
    assert answer("weekly_top_employees", posted_hours=make_sheet_lines(*lines)) == [
        (day(0), 1, 9, 30, 0.375),
        *((day(0), rank, rank, 10, 0.125) for rank in (2, 3, 4, 5)),
        (day(1), 1, 1, 0, None),
    ]


def test_rollup_distinguishes_null_buyer_or_site_from_subtotal(answer):
    lines = make_sheet_lines((1, JAN, 2, "1.25"), (1, JAN, 3, -1), (2, JAN, -1))
    dimensions = [{"buyer": "B", "site": "S"}, {"buyer": "B"}, {}]
    assert answer(
        "hours_by_buyer_site", posted_hours=[a | b for a, b in zip(lines, dimensions)]
    ) == [
        ("all", JAN, None, None, 5, 2.5, 2),
        ("buyer", JAN, None, None, None, None, 1),
        ("buyer", JAN, "B", None, 5, 2.5, 1),
        ("site", JAN, None, None, None, None, 1),
        ("site", JAN, "B", None, 3, None, 1),
        ("site", JAN, "B", "S", 2, 2.5, 1),
    ]


def test_submission_is_late_from_eighth_utc_day(answer):
    submit_times = [
        datetime(2025, 1, 8, 23, 59),
        datetime(2025, 1, 9),
        datetime(2024, 12, 30),
        datetime(2025, 1, 3),
    ]
    lines = [
        make_silver_line(f"sheet {n}", 1, 1, JAN, 8, submitted=ts)
        for n, ts in enumerate([*submit_times, None])
    ]
    lines += [
        make_silver_line("sheet 0", 2, 1, DEC, 8),
        make_silver_line("other", 1, 1, DEC, 8) | {"supplier": "Z"},
    ]
    lines += [make_silver_line("other", 2, 1, DEC, 8) | {"supplier": "a"}]
    assert answer("submission_delay", posted_hours=lines) == [
        (None, JAN, 5, 1, 4.5, 8),
        ("Z", DEC, 1, 0, None, None),
    ]


def test_forecast_requires_eight_weeks_and_clamps_to_zero(answer):
    lines = make_sheet_lines(
        *make_weekly_hours(1, [21, 19, 17, None, 13, 11, 9, 7, 5]),
        *make_weekly_hours(2, [8] * 7 + [-1]),
    )
    assert answer("weekly_hours_forecast", posted_hours=lines) == [
        (1, day(week), pytest.approx(hours), 8)
        for week, hours in [(9, 3), (10, 1), (11, 0), (12, 0)]
    ]


def test_double_booked_days_flags_multiple_sheets_or_more_than_24_hours(answer):
    lines = make_sheet_lines(
        (1, JAN, 12), (1, JAN, 12), (2, JAN, 24), (2, JAN, "0.01"), (3, JAN, -1)
    )
    assert answer(
        "double_booked_days",
        posted_hours=[*lines, make_silver_line("B", 1, 3, JAN, -1)],
    ) == [
        (2, JAN, 1, 2, 24.01, "a", "a"),
        (3, JAN, 2, 2, None, "B", "a"),
    ]


def test_overtime_starts_strictly_above_threshold(answer):
    daily_hours = [(0, 20), (1, 20), (2, -1), (4, "0.25"), (6, 1)]
    lines = [(1, day(0, weekday), hours) for weekday, hours in daily_hours]
    lines += [(2, day(0), 20), (2, day(0, 6), 20), (2, day(1), 1)]
    actual = answer("weekly_overtime", posted_hours=make_sheet_lines(*lines))
    assert actual == [(1, day(0), 41.25, 1.25, day(0, 4))]


def test_missing_weeks_reports_only_interior_gaps_and_treats_unknown_hours_as_present(
    answer,
):
    lines = make_sheet_lines(
        (1, day(-2, 6), 8),
        *make_weekly_hours(1, [None, -1, 8, None, 0]),
        (2, day(9), 8),
    )
    assert answer("missing_timesheet_weeks", posted_hours=lines) == [
        (1, day(-1), day(0), 2),
        (1, day(3), day(3), 1),
    ]


def test_outlier_must_strictly_exceed_both_thresholds(answer):
    steady = [10] * 6 + [18, "1.5"]
    varied = [9, 9, 9, 13, 13, 13, 1, "21.5"]
    lines = make_sheet_lines(
        *make_weekly_hours(1, steady),
        *make_weekly_hours(2, varied),
        *make_weekly_hours(3, [1] * 6 + [24, -1]),
    )
    assert answer("weekly_hours_outliers", posted_hours=lines) == [
        (1, day(7), 1.5, 10, 0),
        (2, day(7), 21.5, 11, 2),
    ]
