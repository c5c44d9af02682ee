"""End-to-end CLI tests, from a directory of synthetic PDFs to reports."""

from datetime import date
from pathlib import Path

import pytest

from sheetmill import cli
from sheetmill.sources import layouts
from tests.building import append_parquet_file, file, line, page, pdf
from tests.comparing import bag


@pytest.fixture
def run(spark):
    def run_command(command, **options):
        flags = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        return cli.main([command, *flags], spark)

    return run_command


@pytest.fixture
def uploads(tmp_path):
    uploads_dir = tmp_path / "uploads"
    uploads_dir.mkdir()
    for i in range(5):
        rows = [
            ["Employee ID", str(i % 2)],
            ["07/15/2025", "20"],
            ["Total Hours", "20"],
        ]
        content = pdf(page(*rows))
        (uploads_dir / f"#{i} July14th_July20th_2025.pdf").write_bytes(content)
    (uploads_dir / "scan.pdf").write_bytes(b"not a PDF")
    return uploads_dir


def read_weekly_hours(warehouse):
    return sorted(warehouse.table(layouts.GOLD_SHEETS["week"]).read().collect())


EXPECTED_WEEKLY_HOURS = [
    (0, date(2025, 7, 14), 60, 3, 0),
    (1, date(2025, 7, 14), 40, 2, 0),
]


def test_run_command_loads_pdfs_into_gold(run, uploads, warehouse, output, capsys):
    assert (
        run("run", uploads=uploads, output=output.path, warehouse=warehouse.location)
        == 0
    )
    weekly_df = warehouse.table(layouts.GOLD_WEEKLY).read()
    displayed = ["employee_id", "week_start", "hours", "n_lines", "n_missing"]
    assert sorted(bag(weekly_df, *displayed)) == EXPECTED_WEEKLY_HOURS
    run(
        "reconcile",
        uploads=uploads,
        flat_files=output.path,
        warehouse=warehouse.location,
    )
    assert bag(warehouse.table(layouts.LEDGER).read(), "is_processed") == {
        ("Y",): 10,
        ("N",): 2,
    }
    run("report", warehouse=warehouse.location)
    displayed = capsys.readouterr().out
    assert (
        "bad_header" in displayed
        and "No matching output file found (PDF date: unknown)" in displayed
    )


@pytest.mark.parametrize(
    "command", ["convert", "resume", "reconvert", "watch-documents", "export-files"]
)
def test_every_export_can_be_reconciled_and_loaded(
    run, uploads, warehouse, output, command
):
    run(command, uploads=uploads, output=output.path, warehouse=warehouse.location)
    run(
        "reconcile",
        uploads=uploads,
        flat_files=output.path,
        warehouse=warehouse.location,
    )
    for _ in range(2):
        run("load-files", flat_files=output.path, warehouse=warehouse.location)
    assert warehouse.table(layouts.BRONZE_QUARANTINE).read().isEmpty()
    assert read_weekly_hours(warehouse) == EXPECTED_WEEKLY_HOURS
    status_df = warehouse.table(layouts.LEDGER_STATUS).read()
    assert bag(status_df, "is_processed") == {("Y",): 5, ("N",): 1}


def test_pivot_convert_and_resume_accept_parsed_documents(
    spark, run, uploads, warehouse, output
):
    run("parse", uploads=uploads, warehouse=warehouse.location)
    parsed_path = warehouse.table(layouts.PARSED_DOCUMENTS).path
    run("pivot", parsed=parsed_path, warehouse=warehouse.location)
    wide_df = spark.read.parquet(f"{warehouse.location}/wide_records")
    assert bag(wide_df, "Total Hours") == {("20",): 5}

    options = {
        "output": output.path,
        "warehouse": warehouse.location,
        "ledger_table": "cli_ledger",
    }
    run("convert", parsed=parsed_path, run_time="2026-10-01", **options)
    run("resume", parsed=parsed_path, **options)
    assert bag(spark.table("cli_ledger"), "is_processed") == {("Y",): 5, ("N",): 2}


def test_streams_consume_ledger_written_by_upstream_stream(
    run, uploads, warehouse, output
):
    run(
        "watch-documents",
        uploads=uploads,
        output=output.path,
        warehouse=warehouse.location,
    )
    ledger_path = warehouse.table(layouts.LEDGER).path
    run("watch-ledger", entries=ledger_path, warehouse=warehouse.location)
    run(
        "watch-latency",
        uploads=uploads,
        entries=ledger_path,
        warehouse=warehouse.location,
    )
    state_df = warehouse.table(layouts.LEDGER_STATE).read()
    assert bag(state_df, "is_processed", "n_rows") == {("Y", 1): 5, ("N", 1): 1}
    latency_df = warehouse.table(layouts.CONVERSION_LATENCY).read()
    assert bag(latency_df, "on_time") == {(True,): 5, (False,): 1}


def test_watch_files_accepts_parquet_source(run, warehouse, tmp_path):
    source_path = tmp_path / "files.parquet"
    append_parquet_file(
        source_path,
        [file("a.json", '{"Site": "North"}'), file("notes.txt", "")],
        "flat_files",
    )
    run("watch-files", flat_files=source_path, warehouse=warehouse.location)
    assert bag(warehouse.table(layouts.BRONZE_FILES).read(), "path") == {("a.json",): 1}


def test_week_report_reflects_refreshed_and_merged_lines(
    spark, run, warehouse, tmp_path
):
    append_parquet_file(
        tmp_path / "first", [line("a", 1), line("a", 2)], "bronze_lines"
    )
    append_parquet_file(
        tmp_path / "second", [line("a", 2, 1, hours="1")], "bronze_lines"
    )
    run("refresh", lines=tmp_path / "first", warehouse=warehouse.location)
    run("merge", lines=tmp_path / "second", warehouse=warehouse.location)
    run(
        "week",
        warehouse=warehouse.location,
        day="2025-07-20",
        save_to=tmp_path / "week",
    )
    assert bag(spark.read.parquet(str(tmp_path / "week")), "hours") == {(9,): 1}


def test_streamed_day_lines_are_loaded_into_gold_and_scored(
    run, warehouse, tmp_path, capsys
):
    rows = [
        ["Employee ID", "7"],
        ["Date", "Task", "Hours"],
        ["07/14/2025", "Audit", "7.5"],
    ]
    (tmp_path / "uploads").mkdir()
    (tmp_path / "uploads" / "a.pdf").write_bytes(pdf(page(*rows)))
    run("watch-lines", uploads=tmp_path / "uploads", warehouse=warehouse.location)
    monthly_df = warehouse.table(layouts.GOLD_MONTHLY).read()
    assert bag(monthly_df, "employee_id", "hours") == {(7, 7.5): 1}

    run("train", warehouse=warehouse.location, cutoff="2025-01-01")
    [model_path] = Path(warehouse.location, "models").iterdir()
    run("score", warehouse=warehouse.location, model=model_path)
    assert "| 0.5|" in capsys.readouterr().out


def test_fail_rule_violation_returns_exit_code_one(run, warehouse, tmp_path):
    lines_path = tmp_path / "lines"
    rules_path = tmp_path / "rules"
    append_parquet_file(lines_path, [line("a", 1)], "bronze_lines")
    append_parquet_file(
        rules_path,
        [("task_given", "task", "present", None, None, None, "fail")],
        "quality_rules",
    )
    assert (
        run("enforce", lines=lines_path, rules=rules_path, warehouse=warehouse.location)
        == 1
    )


def test_runs_query_by_name(run, tiny_dir, capsys):
    run("query", name="output_format_counts", data=tiny_dir)
    assert "n_files" in capsys.readouterr().out
