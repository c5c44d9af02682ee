"""Tests for parsing PDF bytes into elements and key-value pairs. Inline timesheets are synthetic."""

import json
import random
import re
import sys
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql.functions import array_size, col, transform
from sheetmill.functions.arrays import split_runs
from sheetmill.operators import extraction
from sheetmill.operators.pdf_layout import parse_pdfs, extract_text_lines
from sheetmill.queries.uploads import pdf_parse_documents, pdf_table_pairs
from sheetmill.sources.datasets import load
from tests.building import file, make_df, page, pdf
from tests.comparing import bag

FIRST_PAGE = page(
    ["Weekly time record"],
    ["Employee ID", "17"],
    ["Rate (USD/Hr)", "20.50"],
    ["Date", "Task", "Hours"],
    ["07/14/2025", "Café \\ bar", "8.00"],
    ["07/15/2025", "", "7.50"],
)
SECOND_PAGE = page(
    ["07/16/2025", "Audit", "1.00"], ["Total Hours", "", "16.50"], ["2 of 2"]
)


def parse(spark, *contents):
    files = [file(f"{index}.pdf", content) for index, content in enumerate(contents)]
    return parse_pdfs(make_df(spark, files, "pdf_files"))


@pytest.mark.parametrize("filters", [(), ("Flate", "Flate"), (None, "ASCIIHex")])
def test_parsing_preserves_two_page_sheet_layout(spark, filters):
    parsed_df = parse(spark, pdf(FIRST_PAGE, SECOND_PAGE, filters=filters))
    element_types = [
        row.element_type
        for row in extraction.extract_document_elements(parsed_df).collect()
    ]
    assert element_types == ["title", "table", "table", "page_number"]
    assert extraction.day_lines(parsed_df).select(
        "work_date", "task", "hours"
    ).collect() == [
        ("07/14/2025", "Café \\ bar", "8.00"),
        ("07/15/2025", None, "7.50"),
        ("07/16/2025", "Audit", "1.00"),
    ]
    header_fields = {
        ("Employee ID", "17"),
        ("Rate (USD/Hr)", "20.50"),
        ("Total Hours", "16.50"),
    }
    assert header_fields < set(extraction.wide_records(parsed_df).first().record)


def test_text_fragments_are_sorted_by_position_and_concatenated(spark):
    stream = "BT /F1 10 Tf 200 700 Td <4e6f727468> Tj -150 0 Td [(Wo) 20 (rk) -300 (site)] TJ ET"
    pairs_df = extraction.table_pairs(parse(spark, pdf(stream)))
    assert bag(pairs_df, "field", "value") == {("Work site", "North"): 1}


def test_cells_are_sorted_left_to_right_on_aligned_and_uneven_baselines(spark):
    def make_text_line(*y_coords):
        fragments = zip((300, 80, 50), y_coords, ("North", "site", "Work"))
        return " ".join(f"1 0 0 1 {x} {y} Tm ({text}) Tj" for x, y, text in fragments)

    stream = f"BT /F1 10 Tf {make_text_line(700, 700, 700)} {make_text_line(681, 680, 679)} {make_text_line(660, 661, 660)} ET"
    files = [file("a.pdf", pdf(stream))] * 2 + [
        file("b.pdf", pdf("")),
        file(None, None),
    ]
    lines_df = extract_text_lines(make_df(spark, files, "pdf_files"))
    assert bag(
        lines_df, "path", transform("lines", lambda line: line["cells"]["text"])
    ) == {
        ("a.pdf", (("Work site", "North"),) * 3): 2,
        ("b.pdf", ()): 1,
        (None, ()): 1,
    }


def test_split_runs_applies_transform_to_each_run(spark):
    df = make_df(
        spark, [([1, 1, 2, 3, 3, 3],), ([7],), ([],), (None,)], "items array<int>"
    )
    sizes_col = split_runs(
        col("items"), lambda item, previous: item != previous, array_size
    )
    assert [sizes for (sizes,) in df.select(sizes_col).collect()] == [
        [2, 1, 3],
        [1],
        [],
        None,
    ]


def test_unreadable_files_report_errors_without_failing_the_job(spark):
    valid_pdf = pdf(FIRST_PAGE, filters=["Flate"])
    # All files except the last are intentionally corrupted.
    contents = {
        "empty": b"",
        "bad_header": b"PK" + valid_pdf,
        "truncated": valid_pdf[:-20],
        "damaged": valid_pdf.replace(b"stream\n", b"stream\n??", 1),
        "unsupported": valid_pdf.replace(b"/Root", b"/Encrypt 9 0 R/Root"),
        "no_text": pdf("0 0 m 10 10 l S"),
    }
    rows = sorted(parse(spark, *contents.values()).collect())
    outputs = [json.loads(row.parsed_content) for row in rows]
    assert [output["errors"][0]["message"].split(":")[0] for output in outputs] == list(
        contents
    )
    assert not any(output["document"] for output in outputs)


def test_unreadable_page_is_reported_instead_of_skipped(spark):
    # Cases: an unsupported filter, a form XObject, and an intentionally corrupted last page.
    contents = [
        pdf(FIRST_PAGE, SECOND_PAGE, filters=[None, "LZW"]),
        pdf(FIRST_PAGE, "/X1 Do").replace(
            b"/Type/Catalog", b"/Type/Catalog/X1<</Subtype/Form>>"
        ),
        pdf(FIRST_PAGE, SECOND_PAGE, filters=[None, "Flate"]).replace(b"x\x9c", b"??"),
    ]
    outputs = [
        json.loads(row.parsed_content)
        for row in sorted(parse(spark, *contents).collect())
    ]
    messages = [output["errors"][0]["message"] for output in outputs]
    assert messages[:2] == ["unsupported: LZWDecode", "unsupported: Form"]
    assert messages[2].startswith("damaged")


def test_random_corruption_does_not_fail_the_job(spark):
    rng, contents = random.Random(9), []
    fuzz_tokens = [
        b"(",
        b")",
        b"<",
        b"\\",
        b"9" * 400,
        b" Q ",
        b" cm ",
        b"stream\n",
        b"\xff",
    ]
    for _ in range(1000):
        content = bytearray(
            pdf(FIRST_PAGE, SECOND_PAGE, filters=["Flate"] * (rng.random() < 0.2))
        )
        for _ in range(5):
            offset = rng.randrange(9, len(content) - 20)
            content[offset : offset + rng.randrange(4)] = rng.choice(fuzz_tokens)
        contents.append(bytes(content))
    outputs = [
        json.loads(row.parsed_content) for row in parse(spark, *contents).collect()
    ]
    assert len(outputs) == len(contents)
    assert all(bool(output["document"]) != bool(output["errors"]) for output in outputs)


def test_extracts_all_day_lines_from_intact_uploads(spark, data_dir):
    files = load(spark, data_dir, "pdf_files").collect()
    field_patterns = {
        "Employee": rb"\(Employee (\d+)\) '",
        "Date": rb"\((\d\d/\d\d/\d{4})  +[\d.]+\) '",
        "Hours": rb"\(\d\d/\d\d/\d{4}  +([\d.]+)\) '",
    }
    expected = [
        (upload.path, field, value.decode())
        for upload in files
        if upload.content.startswith(b"%PDF-") and b"%%EOF" in upload.content[-1024:]
        for field, pattern in field_patterns.items()
        for value in re.findall(pattern, upload.content)
    ]
    actual = bag(pdf_table_pairs(spark, data_dir), "path", "field", "value")
    assert len(expected) > len(files) and sorted(actual.elements()) == sorted(expected)
    assert pdf_parse_documents(spark, data_dir).count() == len(files)
