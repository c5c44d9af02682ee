"""Synthetic edge-case rows for the input tables. Many are intentionally malformed."""

import random
from datetime import date

from tests.building import (
    at,
    make_ledger_entry,
    file,
    line,
    parsed,
    make_silver_line,
    sheet,
)

WEEK = "March17th_March23rd_2031"

MARKUP_FRAGMENTS = [
    *["<tr>", "</tr>", "</tr><tr>", "<td>", "</td>", "</td><td>", "<th>", "</th>"] * 3,
    *["<td>7.5</td>", "<td></td>", "<td>07/14/2025</td>", "<th>Date</th><th>Hours</th>"]
    * 3,
    *[
        "<tr",
        "<td",
        "<th",
        "<",
        ">",
        "<>",
        "<b>",
        "</b>",
        "<thead>",
        "<track>",
        "<TD>",
        "<td a=1>",
    ],
    *[
        "a",
        "b",
        "Task",
        "filename",
        "é",
        "\U0001f600",
        " ",
        "\n",
        "\u00a0",
        "\u2003",
        "&amp;",
    ],
]


def _generate_malformed_html_docs(count):
    rng = random.Random(7)

    def random_table():
        return "<table>" + "".join(rng.choices(MARKUP_FRAGMENTS, k=rng.randrange(90)))

    return [
        file(f"/soup/{n}_{WEEK}.pdf", parsed(random_table(), random_table()), n * 30)
        for n in range(count)
    ]


EDGE_CASE_ROWS = {
    "pdf_files": [
        file("no_folder.pdf", b"%PDF-1.4 %%EOF"),
        file("/odd/.pdf", b""),
        file("/odd/also empty.pdf", b""),
        file("/odd/end too early.pdf", b"%PDF-%%EOF" + b"\xff" * 1020),
        file("/odd/end just in reach.pdf", b"%PDF-%%EOF" + b"\xff" * 1019),
        file("/odd/Feb29_Jan4_2024.pdf", b"\x00\xfe"),
        file("/odd/00000101_to_99991231.pdf", b"one"),
        file("/odd/20250231_to_20250101\n.pdf", b"two"),
        file(f"/odd/{WEEK}.PDF", b"three"),
        *(file(f"/odd/{n}/{WEEK}.pdf", b"same", n // 2) for n in range(6)),
        *(
            file(f"/chain/{n}/link{n // 2}.pdf", b"link%d" % ((n + 1) // 2))
            for n in range(40)
        ),
    ],
    "pdf_forms": [file("/odd/forms/empty.pdf", b"")],
    "parsed_documents": [
        *_generate_malformed_html_docs(150),
        file("/odd/blank.pdf", "  "),
        file("/odd/scalar.pdf", "7"),
        file("/odd/null.pdf", "null"),
        file(
            "/odd/trailing text.pdf",
            parsed("<table><tr><td>a</td><td>b</td></tr>") + " x",
        ),
        file("/odd/two values.pdf", parsed() + "," + parsed()),
        file("/odd/upper case key.pdf", '{"document":{"Elements":[{"type":"text"}]}}'),
        file(
            "/odd/items.pdf",
            '{"document":{"elements":[1,null,[],{"type":5,"content":[true]}]}}',
        ),
        sheet(
            "/odd/labels.pdf",
            {"A B": 1, "A/B": 2, "A_B_2": 3, "a b": 4, "1st": 5, "()": 6},
        ),
        sheet(
            "/odd/own name.pdf", {"filename_field": "x", "filename": "y", "PATH": "z"}
        ),
        sheet(
            "/odd/quotes.pdf",
            {"it's `x`.y": 'a"b\\c\r\nd', "SITE": "\x7f\U0001f600 & <"},
        ),
        sheet("/odd/dotted i.pdf", {"SİTE": "1", "sıte": "2", "Total Hours": "1.005"}),
        sheet(f"/odd/{WEEK}.pdf", {"Employee ID": "007", "Total Hours": "168"}),
        sheet(f"/odd/over/{WEEK}.pdf", {"Employee ID": "7", "Total Hours": "168.005"}),
        sheet(f"/odd/without/{WEEK}.pdf", {"Employee ID": "7"}),
    ],
    "flat_files": [
        file(
            "/odd/timesheets_20310317_to_20310323.json", '{"filename": "no_folder.pdf"}'
        ),
        file(
            f"/odd/{WEEK}.xml", "<timesheet><Employee_ID> 7 </Employee_ID></timesheet>"
        ),
        file(f"/odd/a_{WEEK}.xml", "<timesheet></timesheet>"),
        file("/odd/spellings.csv", '"A B","A/B","É"\r\n"","x""y","1\n2"'),
        file("/odd/twice.json", '{"a": "1", "a": "2"}'),
        file("/odd/number.json", '{"a": 1}'),
        file("/odd/uneven.csv", '"a"\n"1","2","3"\n'),
    ],
    "processing_ledger": [
        make_ledger_entry(f"{WEEK}.pdf", "Y", 0, output="x.csv"),
        make_ledger_entry(f"{WEEK}.pdf", "Y", 50, output="x.csv"),
        make_ledger_entry(f"{WEEK}.pdf", "Y", 50, output="x.csv"),
        make_ledger_entry(f"{WEEK}.pdf", "N", 50, "at the same instant"),
        make_ledger_entry("no_folder.pdf", "Y", -1, ""),
        make_ledger_entry("no_folder.pdf", "y", 2),
        make_ledger_entry("no_folder.pdf", "y", 2, "a flag in lower case"),
        make_ledger_entry("", "", 3),
    ],
    "bronze_lines": [
        line("/odd/a", 1),
        line("/odd/a", 1),
        line("/odd/a", 1, 1, hours="-1"),
        line("/odd/a", 1, 9, hours="\u00a08.004\u2003"),
        line("/odd/a", 2, 5, hours="24.004", rate="-0.004", status=" ÉTÉ\u0085"),
        line("/odd/a", 3, 6, hours="24.005"),
        line("/odd/a", 4, work_date="02/29/2025", submit_date="07/18/2025 00:10 AM"),
        line("/odd/a", 5, work_date="1900-01-01", submit_date="01/01/1900 12:00 AM"),
        line("/odd/a", 6, work_date="12/31/1899", submit_date="03/09/2025 02:30 AM"),
        line("/odd/a", 7, employee_id="9" * 18, hours=" ", rate=None, site="\u200b"),
        line("/odd/a", 8, employee_id="9" * 19, hours="1e1", rate="١"),
        line("/odd/a", 9, rate="999999999.995", submit_date=" 12/31/2025 12:59 PM\n"),
        {"source_file": "", "line_no": -1, "loaded_at": at(0)},
    ],
    "posted_hours": [
        make_silver_line("/odd/a", 1, 1, date(2019, 12, 31), "8"),
        make_silver_line("/odd/a", 2, 1, date(2020, 1, 1), "-1", submitted=at(0)),
        make_silver_line("/odd/a", 3, 1, date(2021, 1, 3), "0", rate="-1"),
        make_silver_line("/odd/b", 1, 2, date(2021, 2, 1), "-1"),
    ],
    "quality_rules": [
        ("no_bounds", "rate", "between", None, None, None, "warn"),
        ("no_list", "task", "one_of", None, None, None, "warn"),
        ("null_in_list", "site", "one_of", None, None, [None, "North"], "warn"),
        ("no_limit", "task", "max_length", None, None, None, "drop"),
        ("not_text", "line_no", "present", None, None, None, "fail"),
        ("other_case", "Site", "present", None, None, None, "fail"),
        ("other_kind", "site", "unique", None, None, None, "fail"),
    ],
}
