"""Tests for conversion and its processing ledger, covering idempotency and crash recovery."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from sheetmill.operators.ledger import NAME, enforce_required_columns
from sheetmill.operators.uploads import build_file_inventory
from sheetmill.plans import conversion
from sheetmill.plans.bronze import read_current_records
from sheetmill.plans.conversion import (
    convert_documents,
    convert_resubmitted_documents,
    resume_conversion,
)
from sheetmill.plans.ledger import reconcile_uploads, upsert_status
from sheetmill.sources.flat_output import OutputFolder
from sheetmill.sources.folders import read_files
from sheetmill.sources.layouts import BRONZE_RECORDS, LEDGER, LEDGER_STATUS
from sheetmill.sources.tables import CatalogTable, Table
from tests.building import (
    RUN_TIME,
    SimulatedCrash,
    at,
    make_ledger_entry,
    file,
    make_df,
    page,
    pdf,
    sheet,
    stop,
)
from tests.comparing import bag

WEEK = "May5_May11_2025"
OUTPUT = "timesheets_20250505_to_20250511"


@pytest.fixture
def documents(spark):
    rows = [
        sheet(f"/in/a_{WEEK}.pdf", {"Site": "North"}),
        file(f"/in/b_{WEEK}.pdf", '{"document": '),
        sheet("/in/undated.pdf", {"Hours": "8"}),
        sheet("/in/notes.txt", {"Site": "South"}),
    ]
    return make_df(spark, rows, "parsed_documents")


def read_exported_paths(output):
    rows = (
        row for batch in output.sealed_batches() for row in output.read(batch).collect()
    )
    return sorted(row.path for row in rows)


def test_conversion_is_idempotent(spark, documents, output):
    ledger = CatalogTable(spark, "conversion_ledger", LEDGER)
    for _ in range(2):
        result = convert_documents(documents, output, ledger, RUN_TIME)
    assert (
        result.export.saved["json"],
        result.logged.matched,
        result.logged.unmatched,
    ) == (2, 2, 1)
    assert read_exported_paths(output) == [f"/in/a_{WEEK}.pdf", "/in/undated.pdf"]
    message = "No matching output file found (PDF date: unknown)"
    assert sorted(ledger.read().collect()) == [
        (f"a_{WEEK}.pdf", "Y", f"{OUTPUT}.json", "json", RUN_TIME, None),
        (f"b_{WEEK}.pdf", "Y", f"{OUTPUT}.json", "json", RUN_TIME, None),
        ("undated.pdf", "N", None, None, RUN_TIME, message),
    ]


@pytest.mark.parametrize(("owner", "step"), [(OutputFolder, "seal"), (Table, "append")])
def test_resume_after_crash_writes_each_record_exactly_once(
    documents, output, warehouse, monkeypatch, owner, step
):
    ledger = warehouse.table(LEDGER)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, step, stop)
        resume_conversion(documents, output, ledger, RUN_TIME)
    assert not ledger.exists()

    resume_conversion(documents, output, ledger, RUN_TIME)
    assert read_exported_paths(output) == [f"/in/a_{WEEK}.pdf", "/in/undated.pdf"]
    assert bag(ledger.read(), "is_processed", "error_message") == {
        ("Y", None): 2,
        ("N", "unparsed"): 1,
    }


def test_resume_preserves_existing_outputs_and_ledger_entries(
    spark, documents, output, warehouse
):
    ledger = warehouse.table(LEDGER)
    convert_documents(documents.filter("path LIKE '/in/a_%'"), output, ledger, at(0))
    resume_conversion(documents, output, ledger, RUN_TIME, max_broadcast_bytes=0)
    resume_conversion(documents, output, ledger, RUN_TIME)
    assert read_exported_paths(output) == [f"/in/a_{WEEK}.pdf", "/in/undated.pdf"]
    assert bag(ledger.read(), NAME, "processing_timestamp") == {
        (f"a_{WEEK}.pdf", at(0)): 1,
        (f"b_{WEEK}.pdf", RUN_TIME): 1,
        ("undated.pdf", RUN_TIME): 1,
    }


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_resume_does_not_parse_processed_files(
    spark, output, warehouse, monkeypatch, max_broadcast_bytes
):
    def guarded_parse(files_df, parse=conversion.parse_pdfs):
        content_or_error = when(
            col("path") == "a.pdf", raise_error("parsed")
        ).otherwise(col("content"))
        return parse(files_df.withColumn("content", content_or_error))

    monkeypatch.setattr(conversion, "parse_pdfs", guarded_parse)
    uploads_df = make_df(
        spark,
        [file(f"{n}.pdf", pdf(page(["Site", "North"]))) for n in "ab"],
        "pdf_files",
    )
    ledger = warehouse.replace(
        LEDGER, make_df(spark, [make_ledger_entry("a.pdf", "Y", 0)], LEDGER.schema)
    )
    resume_conversion(uploads_df, output, ledger, RUN_TIME, max_broadcast_bytes)
    assert read_exported_paths(output) == ["b.pdf"]


def test_resume_reexports_pdf_resubmitted_with_changes(spark, output, warehouse):
    ledger = warehouse.table(LEDGER)
    for run_index, hours in enumerate(["1", "40", "1"]):
        ledger.append(
            make_df(
                spark, [make_ledger_entry("a.pdf", "N", 2 * run_index)], LEDGER.schema
            )
        )
        submitted_df = make_df(
            spark, [sheet("a.pdf", {"Hours": hours})], "parsed_documents"
        )
        assert (
            resume_conversion(
                submitted_df, output, ledger, at(2 * run_index + 1)
            ).logged.matched
            == 1
        )
        assert output.read(output.sealed_batches()[-1]).first().record == [
            ("Hours", hours)
        ]
    assert output.current().count() == 1


@pytest.mark.parametrize(
    "crash",
    [(OutputFolder, "seal"), (Table, "append_once"), (conversion, "load_exports")],
)
def test_resubmitted_sheets_are_upserted_exactly_once(
    spark, output, warehouse, monkeypatch, crash
):
    initial_rows = [
        sheet("1/same.pdf", {"A": 1}),
        sheet("1/new.pdf", {"A": 1, "B": 2}),
        file("1/late.pdf", None),
    ]
    resubmitted_rows = [
        sheet("2/same.pdf", {"A": 1}),
        sheet("2/new.pdf", {"A": 3}),
        sheet("2/late.pdf", {"C": 4}),
    ]
    all_docs_df = make_df(
        spark,
        [*initial_rows, *resubmitted_rows, file("3/new.pdf", "{")],
        "parsed_documents",
    )
    convert_resubmitted_documents(
        make_df(spark, initial_rows, "parsed_documents"), output, warehouse, at(1)
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(*crash, stop)
        convert_resubmitted_documents(all_docs_df, output, warehouse, at(2))
    convert_resubmitted_documents(all_docs_df, output, warehouse, at(3))

    assert bag(read_current_records(warehouse), "path", "record") == {
        ("1/same.pdf", (("A", "1"),)): 1,
        ("2/new.pdf", (("A", "3"),)): 1,
        ("2/late.pdf", (("C", "4"),)): 1,
    }
    assert warehouse.table(BRONZE_RECORDS).read().count() == 4
    ledger_counts = bag(warehouse.table(LEDGER).read(), NAME, "is_processed")
    assert ledger_counts == {
        ("same.pdf", "Y"): 1,
        ("new.pdf", "Y"): 2,
        ("late.pdf", "Y"): 1,
    }


def test_stale_flat_file_aborts_conversion_before_reset(documents, output, warehouse):
    ledger = warehouse.table(LEDGER)
    convert_documents(documents, output, ledger, RUN_TIME)
    stale_file = Path(output.path, "old", "timesheets_20200106_to_20200112.csv")
    stale_file.parent.mkdir()
    stale_file.touch()
    with pytest.raises(FileExistsError, match=stale_file.name):
        convert_documents(documents, output, ledger, RUN_TIME)
    assert stale_file.exists() and ledger.read().count() == 3 and output.is_sealed(None)


def test_read_files_includes_empty_and_hidden_files(spark, tmp_path):
    valid_pdf = pdf(page(["x"]))
    contents = {
        "empty.pdf": b"",
        "_a.pdf": valid_pdf,
        "a/.b 100%#/c/d/é.pdf": valid_pdf,
        "a/e.pdf.gz": b"x",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    files_df = read_files(spark, str(tmp_path))
    assert bag(files_df, "path", "content") == {
        (f"file:{tmp_path}/{n}", c): 1 for n, c in contents.items()
    }
    assert bag(build_file_inventory(files_df), "verdict") == {
        ("empty",): 1,
        ("ok",): 2,
        ("not_pdf",): 1,
    }
    assert bag(read_files(spark, f"{tmp_path}/a/*.gz")) <= bag(files_df)

    filtered_df = read_files(
        spark, str(tmp_path), only=lambda listing_df: listing_df.filter("length = 1")
    )
    (tmp_path / "_a.pdf").unlink()
    assert bag(filtered_df, "content") == {(b"x",): 1}


def test_reconciliation_appends_to_ledger_and_upserts_status(spark, warehouse):
    uploads_df = make_df(
        spark, [file(f"{folder}/{WEEK}.pdf", b"") for folder in "ab"], "pdf_files"
    )
    outputs_df = make_df(
        spark, [file(f"{OUTPUT}.{ext}", "") for ext in ("csv", "xml")], "flat_files"
    )
    existing_df = make_df(
        spark,
        [
            make_ledger_entry(f"{WEEK}.pdf", "N", 0),
            make_ledger_entry("gone.pdf", "N", 0),
        ],
        LEDGER.schema,
    )
    ledger = warehouse.table(LEDGER)
    for hours in (1, 2):
        result = reconcile_uploads(uploads_df, outputs_df, ledger, at(hours))
        upsert_status(warehouse, existing_df, result.entries)
    assert bag(ledger.read(), "output_file_name") == {(f"{OUTPUT}.csv",): 4}
    status_df = warehouse.table(LEDGER_STATUS).read()
    assert bag(status_df, NAME, "is_processed", "processing_timestamp") == {
        (f"{WEEK}.pdf", "Y", at(1)): 1,
        ("gone.pdf", "N", at(0)): 1,
    }


def test_null_is_processed_fails_entire_append(spark, warehouse):
    entries_df = make_df(
        spark,
        [make_ledger_entry("a.pdf", "Y", 0), make_ledger_entry("b.pdf", None, 0)],
        LEDGER.schema,
    )
    ledger = warehouse.table(LEDGER)
    with pytest.raises(SparkRuntimeException, match="has no is_processed"):
        ledger.append(enforce_required_columns(entries_df))
    assert ledger.read().isEmpty()
