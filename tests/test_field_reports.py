"""Tests for reports on synthetic documents and their exports, with hand-computed expectations."""

from datetime import date

from tests.building import at, file, parsed, sheet
from tests.test_extraction import table, td, th

GRID_HEADER = th("Date", "Task", "Hours")
WEEK = "Dec30th_Jan5th_2025"


def document(path, *rows, hours=0):
    return file(path, parsed(table(*rows)), hours)


def test_field_catalogue_counts_duplicates_and_breaks_ties_by_smallest_value(answer):
    documents = [
        document("a", td("K", "b"), td("K", "b"), td("k", "😀😀")),
        document("b", td("K", "B"), td("K", "B"), td("K", "abc")),
    ]
    assert answer("field_catalogue", parsed_documents=documents) == [
        ("K", 5, 2, 3, "B", 3),
        ("k", 1, 1, 1, "😀😀", 2),
    ]


def test_conflicting_values_are_deduplicated_in_document_order(answer):
    rows = [td("K", value) for value in "mzmaz"] + [td("k", 1), td("k", 1)]
    actual = answer("field_value_conflicts", parsed_documents=[document("a", *rows)])
    assert actual == [("a", "K", "m", ("z", "a"), 5)]


def test_layout_signature_ignores_field_order_and_duplicates(answer):
    documents = [
        document("b", td("x", 1), td("Y", 1), hours=1),
        document("a", td("Y", 2), td("x", 2), td("Y", 3), hours=2),
        document("c", td("x", 1)),
        document("d", td("no pair")),
    ]
    assert answer("layout_signatures", parsed_documents=documents) == [
        ("a", ("Y", "x"), 2, at(1), at(2)),
        ("c", ("x",), 1, at(0), at(0)),
    ]


def test_field_drift_compares_with_previous_non_empty_utc_month(answer):
    hours_until_august = 17 * 24 + 16
    documents = [
        document("a", td("old", 1), td("old", 2), hours=hours_until_august - 0.01),
        document("b", td("old", 1)),
        document("c", td("Old", 1), hours=hours_until_august),
        document("d", td("old", 1), td("Old", 1), hours=100 * 24),
    ]
    assert answer("field_drift_monthly", parsed_documents=documents) == [
        (date(2025, 8, 1), "Old", "new", 1),
        (date(2025, 8, 1), "old", "vanished", 2),
        (date(2025, 10, 1), "old", "returned", 1),
    ]


def test_row_kind_counts_cover_all_non_empty_cells(answer):
    rows = [th("A", "B"), td(1, "", 3), th("C") + td(4, 5), td("k", "v"), td("alone")]
    documents = [document("a", *rows), document("b", td("k", "v"), td("k", "v"))]
    assert answer("row_kind_counts", parsed_documents=documents) == [
        ("grid", 1, 1, 2, 1, 1),
        ("header", 1, 1, 0, 0, 0),
        ("mixed", 1, 1, 2, 1, 1),
        ("pair", 3, 2, 6, 3, 0),
        ("skip", 1, 1, 1, 0, 1),
    ]


def test_period_spanning_year_boundary_has_inclusive_bounds(answer):
    def make_dated_doc(path, *days):
        return document(path, GRID_HEADER, *(td(day, "x", 8) for day in days))

    documents = [
        make_dated_doc(f"a/{WEEK}.pdf", "12/30/2024", "2025-01-05", "02/30/2025"),
        make_dated_doc(f"b/{WEEK}.pdf", "01/06/2025", "01/06/2025"),
        make_dated_doc("c.pdf", "01/06/2025"),
        make_dated_doc(f"d/{WEEK}.pdf", "Monday"),
    ]
    start = date(2024, 12, 30)
    end = date(2025, 1, 5)
    after_end = date(2025, 1, 6)
    assert answer("period_content_check", parsed_documents=documents) == [
        (f"a/{WEEK}.pdf", start, end, start, end, 0, "ok"),
        (f"b/{WEEK}.pdf", start, end, after_end, after_end, 2, "mismatch"),
        ("c.pdf", None, None, after_end, after_end, None, "undated"),
    ]


def test_totals_are_compared_after_rounding_each_line(answer):
    def make_doc_with_total(path, total, *hours):
        return document(
            path,
            td("Total Hours", total),
            GRID_HEADER,
            *(td("Mon", "x", h) for h in hours),
        )

    documents = [
        make_doc_with_total("a.pdf", "2.02", "1.005", "1.005", "1e1", ""),
        make_doc_with_total("b.pdf", "29.01", "30", "-1"),
        make_doc_with_total("c.pdf", "8"),
        make_doc_with_total("d.pdf", "8 h", "8"),
    ]
    assert answer("sheet_total_check", parsed_documents=documents) == [
        ("a.pdf", 2.02, 2.02, 4, 2, "ok"),
        ("b.pdf", 29.01, 29, 2, 0, "mismatch"),
        ("c.pdf", 8, None, 0, 0, "no_lines"),
        ("d.pdf", None, 8, 1, 0, "no_total"),
    ]


def test_declared_columns_are_case_insensitive_for_ascii_only(answer):
    rows = [
        td("SITE", "first"),
        td("Site", "second"),
        td("ſtatus", "x"),
        td("K", 1),
        td("k", 1),
        td("K", 2),
    ]
    documents = [document("x/a.pdf", *rows), document("b.PDF", *rows)]
    actual = answer("wide_declared_columns", parsed_documents=documents)
    assert actual == [
        ("x/a.pdf", "a.pdf", None, "first", None, None, None, None, None, 3)
    ]


def test_xml_field_names_are_valid_and_unique(answer):
    fields = dict.fromkeys(["A B", "A/B", "A_B_2", "1:é#", "()", "(filename)"], 1)
    assert answer("xml_field_names", parsed_documents=[sheet("a.pdf", fields)]) == [
        ("()", "_", "_"),
        ("(filename)", "filename", "filename_2"),
        ("1:é#", "_1_é_", "_1_é_"),
        ("A B", "A_B", "A_B"),
        ("A/B", "A_B", "A_B_2_"),
        ("A_B_2", "A_B_2", "A_B_2"),
        ("filename", "filename", "filename"),
    ]


def test_reports_output_name_collisions_per_format_and_for_run_date_fallback(answer):
    dated_docs = [sheet(f"{n}/{WEEK}.pdf", {"K": min(n, 1)}) for n in range(5)]
    undated_docs = [sheet(f"{name}.pdf", {"K": 1}) for name in "xy"]
    name = "timesheets_20251230_to_20250105"
    assert answer(
        "output_name_collisions", parsed_documents=dated_docs + undated_docs
    ) == [
        (f"{name}.json", 2, 2, f"0/{WEEK}.pdf", f"1/{WEEK}.pdf"),
        (f"{name}.xml", 2, 1, f"2/{WEEK}.pdf", f"3/{WEEK}.pdf"),
        ("timesheets_20261001_to_20261001.csv", 2, 1, "x.pdf", "y.pdf"),
    ]


def test_json_xml_and_csv_payloads_match_expected_text(answer):
    documents = [
        sheet("a&.pdf", {'b "c"': 'é😀\\ "x"\r\n&amp; >\x01.'}),
        sheet("z.pdf", {"A": 1}),
    ]
    assert answer("export_json", parsed_documents=documents)[0][1].split("\n") == [
        "{",
        '  "filename": "a&.pdf",',
        '  "A": "",',
        r'  "b \"c\"": "\u00e9\ud83d\ude00\\ \"x\"\r\n&amp; >\u0001."',
        "}",
    ]
    assert answer("export_xml")[0][1].split("\n") == [
        '<?xml version="1.0" encoding="UTF-8"?>',
        "<timesheet>",
        "  <filename>a&amp;.pdf</filename>",
        "  <A></A>",
        '  <b__c_>é😀\\ "x"&#13;',
        "&amp;amp; &gt;\N{REPLACEMENT CHARACTER}.</b__c_>",
        "</timesheet>",
    ]
    assert (
        answer("export_csv")[0][1]
        == '"A","b ""c"""\n"","é😀\\ ""x""\r\n&amp; >\x01."\n'
    )
