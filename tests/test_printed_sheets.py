"""Tests for the pipeline from PDF bytes to day lines and gold. Inline timesheets are synthetic."""

import re
import zlib
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count_distinct, lit

from sheetmill.functions.calendar import GRAINS, truncate_date
from sheetmill.operators.gold import count_sheets_by_grain
from sheetmill.operators.printed_sheets import printed_day_lines
from sheetmill.plans import medallion
from sheetmill.queries.gold import pdfs_to_gold
from sheetmill.queries.uploads import pdf_day_lines
from sheetmill.sources import layouts
from sheetmill.sources.flat_output import OutputFolder
from tests.building import (
    RUN_TIME,
    SimulatedCrash,
    append_parquet_file,
    at,
    file,
    make_df,
    page,
    pdf,
    stop,
)
from tests.comparing import bag

HEADERS = ["*Date", "*Task", "*Hours", "*Comments"]
DAY = ["07/14/2025", "Audit", "8.00"]
SHEET_HEADER_CASES = {
    "one pair a line": [
        ["Employee ID", "17"],
        ["Site", "North"],
        ["Buyer"],
        ["Status", "Approved"],
    ],
    "bold labels": [
        ["*Buyer"],
        ["*Worker ID", "17"],
        ["*Site", "North"],
        ["*Status", "Approved"],
    ],
    "two pairs a line": [
        ["*Buyer", "", "*Cost Center", "CC-1"],
        ["*Supplier", "", "*Project"],
        ["*Site", "North", "*Employee ID", "17"],
        ["*Status", "Approved"],
    ],
    "below labels": [
        ["*Buyer", "*Status", "*Site"],
        ["", "Approved", "North"],
        ["Employee ID", "17"],
    ],
    "a line of text": [
        ["Employee 17"],
        ["*Buyer", "*Supplier"],
        [],
        ["A remark"],
        ["Site  North"],
        ["Status", "Approved"],
    ],
}


def uploads(spark, **contents):
    return make_df(
        spark,
        [file(f"{name}.pdf", data, 0.001) for name, data in contents.items()],
        "pdf_files",
    )


def test_all_layouts_yield_the_same_header_fields(spark):
    files_df = uploads(
        spark,
        **{
            name: pdf(page(*rows, HEADERS, DAY))
            for name, rows in SHEET_HEADER_CASES.items()
        },
    )
    actual = bag(
        printed_day_lines(files_df),
        "employee_id",
        "site",
        "buyer",
        "supplier",
        "status",
    )
    assert actual == {("17", "North", None, None, "Approved"): len(SHEET_HEADER_CASES)}


def test_cells_map_to_latest_column_headers_across_pages(spark):
    pages = [
        page(
            ["07/13/2025", "1.5"],
            HEADERS,
            ["02/30/2025", "", "", "07/01/2025"],
            ["Page 1 of 3"],
        ),
        page(
            DAY,
            DAY,
            ["2025-07-15", "R&D <x>", "n/a", "Backup/Encrypt endstream endobj (x"],
        ),
        page(
            ["*Date", "*Hours", "*Task"],
            ["07/16/2025", "2", "Site"],
            ["*Total Hours", "19.5"],
        ),
    ]
    lines_df = printed_day_lines(
        uploads(spark, a=pdf(*pages, filters=["Flate", None, "ASCIIHex"]))
    )
    assert lines_df.select(
        "line_no", "work_date", "task", "hours", "comments"
    ).collect() == [
        (1, "07/13/2025", None, "1.5", None),
        (2, "02/30/2025", None, None, "07/01/2025"),
        (3, *DAY, None),
        (4, *DAY, None),
        (5, "2025-07-15", "R&D <x>", "n/a", "Backup/Encrypt endstream endobj (x"),
        (6, "07/16/2025", "Site", "2", None),
    ]


def test_pipeline_logs_each_pdf_only_after_writing_and_recovers_from_crash(
    spark, output, warehouse, monkeypatch
):
    readable_page = page(["Employee ID", "17"], HEADERS, DAY, ["07/15/2025", "", "25"])
    # One file is intentionally truncated.
    files_df = uploads(
        spark,
        good=pdf(readable_page),
        cut=pdf(readable_page)[:-9],
        letter=pdf(page(["Dear all"])),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(OutputFolder, "seal", stop)
        medallion.pdfs_to_gold(files_df, output, warehouse, RUN_TIME)
    ledger = warehouse.table(layouts.LEDGER)
    assert ledger.read().isEmpty()

    for _ in range(2):
        medallion.pdfs_to_gold(files_df, output, warehouse, RUN_TIME)
    assert bag(
        ledger.read(), "pdf_source_file_name", "is_processed", "error_message"
    ) == {
        ("good.pdf", "Y", None): 1,
        ("cut.pdf", "N", "truncated"): 1,
        ("letter.pdf", "N", "no_day_lines"): 1,
    }
    bronze_df = warehouse.table(layouts.BRONZE_LINES).read()
    assert bag(bronze_df, "source_file", "loaded_at") == {("good.pdf", at(0.001)): 2}
    assert bag(warehouse.table(layouts.SILVER_ERRORS).read(), "hours") == {("25",): 1}
    assert bag(warehouse.table(layouts.GOLD_YEARLY).read(), "employee_id", "hours") == {
        (17, 8): 1
    }


@pytest.mark.parametrize("n_readable, n_empty", [(0, 0), (0, 1), (2, 1)])
def test_sealed_batch_records_written_pdf_count(
    spark, output, warehouse, n_readable, n_empty
):
    readable_file = file("a.pdf", pdf(page(["Employee ID", "17"], HEADERS, DAY)))
    files_df = make_df(
        spark,
        [readable_file] * n_readable + [file("b.pdf", b"")] * n_empty,
        "pdf_files",
    )
    result = medallion.pdfs_to_gold(files_df, output, warehouse, RUN_TIME)
    assert output.export().saved == {"lines": n_readable}
    assert [row.n_values for row in output.manifest().collect()] == [1] * n_readable
    assert (result.matched, result.unmatched) == (n_readable, n_empty)


def test_report_scans_silver_once_for_all_grains(spark, tmp_path):
    content = pdf(page(["Employee ID", "17"], ["12/31/2025", "8"], ["01/02/2026", "4"]))
    for table in ("pdf_files", "pdf_forms"):
        append_parquet_file(
            tmp_path / f"{table}.parquet", [file(f"{table}.pdf", content)], table
        )
    report_df = pdfs_to_gold(spark, str(tmp_path))
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet \[source_file", plan)) == 1
    assert bag(report_df, "grain", "grain_start", "hours", "n_sheets") == {
        ("week", date(2025, 12, 29), 24, 2): 1,
        ("month", date(2025, 12, 1), 16, 2): 1,
        ("month", date(2026, 1, 1), 8, 2): 1,
        ("year", date(2025, 1, 1), 16, 2): 1,
        ("year", date(2026, 1, 1), 8, 2): 1,
    }


def test_sheet_is_counted_once_per_period(spark):
    days = [
        None,
        *(date(2025, 11, 20) + timedelta(days=offset) for offset in range(80)),
    ]
    rows = [
        (employee_id, source_file, day)
        for employee_id in (17, 18, None)
        for source_file, step in {
            "a.pdf": 1,
            "b.pdf": 9,
            "c.pdf": 43,
            "": 60,
            None: 5,
        }.items()
        for day in days[employee_id or 0 :: step] * 2
    ]
    lines_df = make_df(
        spark, rows, "employee_id bigint, source_file string, work_date date"
    )
    expected = Counter()
    for grain in GRAINS:
        by_period = lines_df.groupBy(
            lit(grain), "employee_id", truncate_date(grain, "work_date")
        )
        expected += bag(by_period.agg(count_distinct("source_file")))
    assert bag(count_sheets_by_grain(lines_df)) == expected
    assert count_sheets_by_grain(lines_df.limit(0)).isEmpty()


def reference_parse_lines(content):
    """Yield each line as an {x position: text} dict. Supports only what the sample PDFs use."""
    objects = dict(re.findall(rb"(?s)\n(\d+) 0 obj\n(.*?)\nendobj", content))
    for page_id in re.findall(rb"(\d+) 0 R", objects[b"2"]):
        stream = objects[re.search(rb"/Contents (\d+)", objects[page_id])[1]]
        header, _, data = stream.removesuffix(b"\nendstream").partition(b"\nstream\n")
        data = zlib.decompress(data) if b"Flate" in header else data
        data = bytes.fromhex(data[:-1].decode()) if b"Hex" in header else data
        lines, x, y = defaultdict(dict), 0, 0
        op_pattern = rb"(BT\s)|(-?\d+) (-?\d+) (T[dm])|([\[(<].*?[\])>]) (Tj|TJ|')"
        for begin_op, dx, dy, move_op, operand, show_op in re.findall(
            op_pattern, data.partition(b"BI")[0]
        ):
            x, y = (
                (0, 0) if begin_op or move_op == b"Tm" else (x, y - (show_op == b"'"))
            )
            x, y = x + int(dx or 0), y + int(dy or 0)
            if operand:
                text = b"".join(re.findall(rb"\(((?:[^\\)]|\\.)*)\)", operand))
                text = (
                    re.sub(rb"\\([()])", rb"\1", text)
                    .decode("unicode_escape")
                    .encode("latin-1")
                )
                text = (
                    bytes.fromhex(operand[1:-1].decode())
                    if operand[:1] == b"<"
                    else text
                )
                lines[-y].update(
                    enumerate(re.split("  +", text.decode("cp1252").strip()), start=x)
                )
        yield from (dict(sorted(cells.items())) for _, cells in sorted(lines.items()))


def reference_parse_sheet(content):
    try:
        lines = list(reference_parse_lines(content))
    except (zlib.error, ValueError):
        return
    header, columns = {}, None
    for cells, next_cells in zip(lines, [*lines[1:], {}]):
        min_x, *texts = min(cells), *cells.values()
        if re.fullmatch(r"\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d", texts[0]):
            positions = columns or {"Hours": min_x + 1}
            yield header, texts[0], *(
                cells.get(positions.get(name)) for name in ("Task", "Hours", "Comments")
            )
        elif texts[0] == "Date":
            columns = {text: x for x, text in cells.items()}
        elif min_x + 170 in cells:
            header |= {text: next_cells.get(x) for x, text in cells.items()}
        elif employee_match := re.fullmatch(r"Employee (\d+)", texts[0]):
            header["Employee ID"] = employee_match[1]
        else:
            header |= {
                text.replace("Worker", "Employee"): cells.get(x + 100)
                for x, text in cells.items()
            }


@pytest.fixture(scope="module")
def given_lines(data_dir):
    return [
        (upload["path"], line_no, *line)
        for table in ("pdf_files", "pdf_forms")
        for upload in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        if upload["path"].endswith(".pdf")
        and (content := upload["content"]).startswith(b"%PDF-")
        if b"%%EOF" in content[-1024:]
        and b"/Encrypt" not in content.rpartition(b"trailer")[2]
        for line_no, line in enumerate(reference_parse_sheet(content), start=1)
    ]


def test_sample_pdf_day_lines_match_reference_parser(spark, data_dir, given_lines):
    labels = "Employee ID,Employee Name,Site,Buyer,Supplier,Status,Submit Date".split(
        ","
    )
    expected = Counter(
        (
            path,
            line_no,
            *map(header.get, labels),
            work_date,
            task,
            hours,
            header.get("Rate (USD/Hr)"),
            comments,
        )
        for path, line_no, header, work_date, task, hours, comments in given_lines
    )
    actual = bag(pdf_day_lines(spark, data_dir).drop("loaded_at"))
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])
    assert len(actual) > 10_000


def test_gold_hours_per_employee_match_sample_pdfs(spark, data_dir, given_lines):
    def is_valid_datetime(text, *formats):
        for fmt in formats:
            try:
                return datetime.strptime(text, fmt).strftime(fmt) == text
            except ValueError:
                pass
        return False

    def is_valid_line(header, work_date, hours):
        numbers = (hours, header.get("Rate (USD/Hr)") or "0")
        return (
            (header.get("Employee ID") or "").isdigit()
            and is_valid_datetime(work_date, "%m/%d/%Y", "%Y-%m-%d")
            and (
                not header.get("Submit Date")
                or is_valid_datetime(header["Submit Date"], "%m/%d/%Y %I:%M %p")
            )
            and all(re.fullmatch(r"\d+(\.\d+)?", number) for number in numbers)
            and Decimal(hours) <= 24
        )

    expected = defaultdict(Decimal)
    for _, _, header, work_date, _, hours, _ in given_lines:
        if hours and is_valid_line(header, work_date, hours):
            expected[int(header["Employee ID"])] += Decimal(hours).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
    rows = pdfs_to_gold(spark, data_dir).filter("hours IS NOT NULL").collect()
    for grain in ("week", "month", "year"):
        actual = defaultdict(Decimal)
        for row in (row for row in rows if row.grain == grain):
            actual[row.employee_id] += Decimal(str(row.hours))
            assert 1 <= row.n_sheets <= row.n_lines and row.grain_start >= date(
                2023, 1, 1
            )
        assert actual == expected
