"""Test the bronze and silver reports on synthetic data with hand-computed results."""

from datetime import date

from tests.building import at, file, line


def test_schema_evolution_counts_field_name_variants_once_per_file(answer):
    files = [
        file("a.json", '{"É/B (x)": "", "é_b_x": "1"}', 1),
        file("b.xml", "<timesheet><É_B_x/></timesheet>", 2),
        # Intentionally truncated.
        file("c.csv", '"É B x"\n"', 3),
    ]
    assert answer("bronze_schema_evolution", flat_files=files) == [
        ("é_b_x", ("É/B (x)", "É_B_x", "é_b_x"), ("json", "xml"), 2, 1, at(1), at(2))
    ]


def test_column_profile_distinguishes_null_blank_and_padded_values(answer):
    sites = [None, "", " \N{NO-BREAK SPACE}", "a", "\N{NO-BREAK SPACE}a\t", "A", "😀😀"]
    lines = [line("a", line_no, site=site) for line_no, site in enumerate(sites)]
    profile = {
        name: stats
        for name, *stats in answer("bronze_column_profile", bronze_lines=lines)
    }
    assert len(profile) == 12
    assert (profile["site"], profile["task"]) == (
        [7, 1, 2, 1, 3, 3],
        [7, 7, 0, 0, 0, None],
    )


def make_deliveries(line_no, *hours):
    return [
        line("a", line_no, delivery, hours=value)
        for delivery, value in enumerate(hours)
    ]


def test_error_recovery_uses_first_valid_delivery_after_last_failure(answer):
    lines = make_deliveries(1, "8", "x", "8", "24.01", "24", "8") * 2 + make_deliveries(
        2, "8", "-1"
    )
    assert answer(
        "silver_error_recovery", bronze_lines=lines + make_deliveries(3, "0", None)
    ) == [
        ("a", 1, 6, 2, at(1), at(4)),
        ("a", 2, 2, 1, at(1), None),
    ]


def test_change_history_adds_version_only_when_typed_values_change(answer):
    def make_version_row(version, hours, valid_from, valid_to):
        return (
            "a",
            1,
            version,
            17,
            date(2025, 7, 14),
            hours,
            20.5,
            "approved",
            valid_from,
            valid_to,
        )

    lines = make_deliveries(1, "8", " 8.00", None, "x", "8") * 2
    assert answer("line_change_history", bronze_lines=lines) == [
        make_version_row(1, 8, at(0), at(2)),
        make_version_row(2, None, at(2), at(4)),
        make_version_row(3, 8, at(4), None),
    ]


def test_lineage_accounts_for_every_row(answer):
    lines = (
        make_deliveries(1, "x", "7.5") * 2
        + make_deliveries(2, "8", "25")
        + make_deliveries(3, None)
    )
    assert answer(
        "layer_lineage_audit", bronze_lines=[*lines, line("b", 1, hours="")]
    ) == [
        ("a", 7, 2, 2, 2, 1, 7.5),
        ("b", 1, 0, 0, 1, 0, None),
    ]
