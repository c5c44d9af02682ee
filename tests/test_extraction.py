"""Tests for extracting pairs and records from synthetic HTML, with hand-computed expectations."""

import json

import pytest

from sheetmill.operators import extraction
from sheetmill.plans.export import write_wide_table
from tests.building import file, make_df, parsed, sheet
from tests.comparing import bag


def th(*texts):
    return "".join(f"<th>{text}</th>" for text in texts)


def td(*texts):
    return "".join(f"<td>{text}</td>" for text in texts)


def table(*rows):
    return "<table>" + "".join(f"<tr>{row}</tr>" for row in rows) + "</table>"


CASES = {
    "two cells": (table(td("Submit Date", "06/26/2026")), ["Submit Date=06/26/2026"]),
    "label and value": (table(th("Site") + td("North")), ["Site=North"]),
    "blank values close up": (table(th("A", "B") + td("", 1, 2, 3)), ["A=1", "B=2"]),
    "blank label keeps its place": (table(th("", "B") + td(1, 2)), ["B=2"]),
    "labels without values head a grid": (
        table(th("A", "B") + td(""), td("x", "y", "z")),
        ["A=x", "B=y"],
    ),
    "grid": (
        table(th(*"DHN"), td(1, "", 3), td(4, 5, 6)),
        ["D=1", "N=3", "D=4", "H=5", "N=6"],
    ),
    "blank header shifts the others": (
        table(th("A", "", "C"), td(1, 2, 3)),
        ["A=1", "C=2"],
    ),
    "two cells ignore headers": (table(th("A", "B"), td(1, 2)), ["1=2"]),
    "two cells with a blank": (table(th("A", "B"), td(1, "")), []),
    "grid without headers": (table(td(1, 2, 3)), []),
    "blank header row resets": (table(th("A", "B"), th(" "), td(1, 2, 3)), []),
    "labelled row keeps headers": (
        table(th("A"), th("B") + td(0), td(1, 2, 3)),
        ["B=0", "A=1"],
    ),
    "one cell": (table(td("only")), []),
    "tags go and entities stay": (
        "<table class='x'>\n<tr id=1><td><b>Net</b>\n</td><td>\t5 &amp; 6 </td></tr></table>",
        ["Net=5 &amp; 6"],
    ),
    "no table tag": ("<div><tr>" + td("a", "b") + "</tr></div>", []),
    "upper-case tags": (table(td("a", "b")).upper(), []),
    "unicode padding": (table(td("\N{NO-BREAK SPACE}K\N{EM SPACE}", "v")), ["K=v"]),
    "headers pass between tables": (
        table(th("A", "B")) + table(td(1, 2, 3)),
        ["A=1", "B=2"],
    ),
    "thead opens a header": (table("<thead>" + th("A"), td(1, 2, 3)), ["A=1"]),
    "null": (None, []),
    "empty": ("", []),
}


def documents(spark, *rows):
    return make_df(spark, rows, "parsed_documents")


@pytest.fixture(scope="module")
def pairs(spark):
    rows = (file(name, parsed(html)) for name, (html, _) in CASES.items())
    return sorted(extraction.table_pairs(documents(spark, *rows)).collect())


@pytest.mark.parametrize("name", CASES)
def test_extracts_field_value_pairs(pairs, name):
    assert [
        f"{pair.field}={pair.value}" for pair in pairs if pair.path == name
    ] == CASES[name][1]


def test_headers_do_not_propagate_across_elements(spark):
    first_page = table(th("Date", "Task", "Hours"), td("Mon", "", 8))
    docs_df = documents(
        spark, file("a.pdf", parsed(first_page, table(td("Tue", "x", 7))))
    )
    assert extraction.day_lines(docs_df).collect() == [
        ("a.pdf", 0, 1, "Mon", None, "8", None)
    ]


def test_large_tables_and_cells_are_not_truncated(spark):
    comment = "word <i>and</i> " * 50_000
    rows = [th("Date", "Hours", "Comments"), *(td(n, 1, "") for n in range(30_000))]
    docs_df = documents(
        spark, file("a.pdf", parsed(table(*rows, td("last", 2, comment))))
    )
    assert extraction.day_lines(docs_df).count() == 30_001
    record = dict(extraction.wide_records(docs_df).first().record)
    assert record == {
        "Comments": ("word and " * 50_000).strip(),
        "Date": "0",
        "Hours": "1",
    }


def test_many_unclosed_tags_do_not_stall_the_job(spark):
    n_tags = 300_000
    tables = [
        table(td("k", "<" * n_tags), "<td>" * n_tags, "<th" * n_tags),
        "<table>" + "<tr>" * n_tags,
    ]
    pairs_df = extraction.table_pairs(documents(spark, file("a.pdf", parsed(*tables))))
    assert bag(pairs_df, "field", "value") == {("k", "<" * n_tags): 1}


def test_wide_table_resolves_column_name_collisions(spark, warehouse):
    docs_df = documents(
        spark,
        sheet("x/a.pdf", {"Site": "1", "SITE": "2", "Path": "3"}),
        sheet("y/a.pdf", {"filename": "4", "a.b `c`": "5"}),
    )
    wide_df = write_wide_table(extraction.wide_records(docs_df), warehouse)[0].read()
    assert wide_df.columns[2:] == [
        "Path_2",
        "SITE",
        "Site_2",
        "a.b `c`",
        "filename_field",
    ]
    assert sorted(wide_df.collect()) == [
        ("x/a.pdf", "a.pdf", "3", "2", "1", None, None),
        ("y/a.pdf", "a.pdf", None, None, None, "5", "4"),
    ]


def test_parses_documents_exceeding_variant_parser_limits(spark):
    table_element = json.dumps({"type": "table", "content": table(td("Site", "North"))})
    long_text = json.dumps({"type": "text", "content": "x" * 21_000_000})
    nested_array = "[" * 1500 + "]" * 1500
    contents = {
        "long.pdf": f'{{"document": {{"elements": [{long_text}, 7, {table_element}]}}}}',
        "deep.pdf": f'{{"extra": {nested_array}, "document": {{"elements": [{table_element}]}}}}',
    }
    # These two documents are intentionally malformed.
    contents |= {
        "cut.pdf": contents["deep.pdf"][:-1],
        "trailing.pdf": contents["deep.pdf"] + ",1",
    }
    outcomes_df = extraction.get_extraction_outcomes(
        documents(spark, *(file(*item) for item in contents.items()))
    )
    assert bag(outcomes_df, "path", "outcome", "n_elements", "n_pairs") == {
        ("long.pdf", "ok", 3, 1): 1,
        ("deep.pdf", "ok", 1, 1): 1,
        ("cut.pdf", "unparsed", 0, 0): 1,
        ("trailing.pdf", "unparsed", 0, 0): 1,
    }
