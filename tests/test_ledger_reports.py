"""Test the upload, output and ledger reports on synthetic data with hand-computed results."""

from datetime import date

from tests.building import at, make_ledger_entry, file

MAY = "20250505_to_20250511"
JUNE = "20250602_to_20250608"
JULY = "20250707_to_20250713"
UPLOADS = [
    "1/May5_May11_2025.pdf",
    f"{MAY}.pdf",
    f"{JUNE}.pdf",
    f"{JULY}.PDF",
    "a/x.pdf",
    "b/x.pdf",
]
# The XML file is intentionally truncated.
OUTPUTS = {
    f"a/a_{MAY}.csv": "",
    f"b/a_{MAY}.csv": "",
    f"B_{MAY}.csv": "",
    f"z_{MAY}.xml": f"<timesheet><filename>{MAY}.pdf</filename>",
    f"{JULY}.json": '{"filename": "x.pdf"}',
    f"{JUNE}.txt": "",
    f"{JUNE}.CSV": "",
}
FOLDERS = {
    "pdf_files": [file(path, b"") for path in UPLOADS],
    "flat_files": [file(*output) for output in OUTPUTS.items()],
}


def test_run_summary_counts_duplicates_and_is_case_sensitive(answer):
    ledger = [make_ledger_entry("a.pdf", flag, 0) for flag in "YYNy"]
    summary = answer("run_summary", processing_ledger=ledger, **FOLDERS)
    assert summary == [(6, 5, 1, 1, 3, 1, 6, 2, 3, 4, 2, 1)]


def test_period_coverage_prefers_csv_then_max_file_name(answer):
    assert answer("period_coverage", **FOLDERS) == [
        (MAY, 2, 4, f"a_{MAY}.csv", "csv", "covered"),
        (JUNE, 1, 0, None, None, "no_output"),
        (JULY, 0, 1, f"{JULY}.json", "json", "orphan"),
    ]


def test_reconciliation_confirms_only_pdfs_referenced_by_well_formed_output(answer):
    assert answer("reconcile_by_source", **FOLDERS) == [
        ("1/May5_May11_2025.pdf", 0, "period_only"),
        (f"{MAY}.pdf", 0, "period_only"),
        (f"{JUNE}.pdf", 0, "none"),
        ("a/x.pdf", 1, "confirmed"),
        ("b/x.pdf", 1, "confirmed"),
    ]


def test_duplicate_file_names_selects_latest_by_timestamp_then_max_path(answer):
    files = [
        file("a/x.pdf", b"", 1),
        file("b/x.pdf", b"", 1),
        file("c/x.pdf", b"1"),
        file("X.pdf", b""),
    ]
    files += [file("a/x.PDF", b""), file("b/x.PDF", b"")]
    assert answer("duplicate_file_names", pdf_files=files) == [
        ("x.pdf", 3, 2, "b/x.pdf")
    ]


def test_status_counts_include_null_format_group_per_status(answer):
    ledger = [
        make_ledger_entry("a", "Y", 0, output=name)
        for name in ("a.csv", "a.csv", "a.CSV", None)
    ]
    assert answer(
        "ledger_status_counts",
        processing_ledger=[*ledger, make_ledger_entry("a", "N", 0)],
    ) == [
        ("N", None, 1, 1),
        ("Y", None, 1, 4),
        ("Y", "CSV", 1, 4),
        ("Y", "csv", 2, 4),
    ]


def test_duplicate_successes_count_toward_ten_row_limit(answer):
    ledger = [
        make_ledger_entry("a", "N", 0),
        make_ledger_entry("z", "Y", 1),
        make_ledger_entry("B", "Y", 2, output="b.csv"),
        make_ledger_entry("B", "Y", 2),
    ]
    ledger += [make_ledger_entry("a", "Y", 2)] * 9
    assert answer("ledger_first_successes", processing_ledger=ledger) == [
        (1, "z", None, None, at(1)),
        (2, "B", None, None, at(2)),
        (3, "B", "b.csv", "csv", at(2)),
        *((rank, "a", None, None, at(2)) for rank in range(4, 11)),
    ]


def test_failure_with_same_timestamp_as_success_counts_as_neither_before_nor_after(
    answer,
):
    attempts = {"tie": "N0 N0 N1 Y1", "relapse": "Y0 N1 Y2", "stuck": "N0 y1"}
    ledger = [
        make_ledger_entry(name, a[0], int(a[1]))
        for name, history in attempts.items()
        for a in history.split()
    ]
    assert answer("ledger_retry_history", processing_ledger=ledger) == [
        ("relapse", 3, at(0), at(2), at(0), 0, True),
        ("stuck", 2, at(0), at(1), None, 2, False),
        ("tie", 3, at(0), at(1), at(1), 1, False),
    ]


def test_audit_detects_each_issue_and_treats_empty_string_as_present(answer):
    ledger = [
        make_ledger_entry("x.pdf", "Y", 9, output=f"a_{MAY}.csv"),
        make_ledger_entry("x.pdf", "N", 9, message=""),
        *[make_ledger_entry("x.pdf", "Y", 1, message="")] * 2,
        ("gone.pdf", "N", "acsv", "csv", at(2), None),
    ]
    assert answer("ledger_audit", processing_ledger=ledger, **FOLDERS) == [
        ("gone.pdf", "failure_without_message", 1, at(2)),
        ("gone.pdf", "format_mismatch", 1, at(2)),
        ("gone.pdf", "output_missing", 1, at(2)),
        ("gone.pdf", "source_missing", 1, at(2)),
        ("x.pdf", "success_with_message", 2, at(1)),
        ("x.pdf", "success_without_output", 2, at(1)),
    ]


def test_backlog_includes_inactive_days_and_ignores_successes_before_upload(answer):
    uploads = [
        file("1/a.pdf", b"", 15.99),
        file("2/a.pdf", b"", 65),
        file("b.pdf", b"", 16),
    ]
    ledger = [
        make_ledger_entry("a.pdf", "N", 20),
        make_ledger_entry("a.pdf", "Y", 64),
        make_ledger_entry("b.pdf", "Y", 16),
        make_ledger_entry("b.pdf", "Y", 200),
    ]
    assert answer("backlog_by_day", pdf_files=uploads, processing_ledger=ledger) == [
        (date(2025, 7, 14), 1, 0, 1),
        (date(2025, 7, 15), 1, 1, 1),
        (date(2025, 7, 16), 0, 0, 1),
        (date(2025, 7, 17), 1, 1, 1),
    ]
