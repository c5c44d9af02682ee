"""Test reruns, merges and crash recovery for the persisted bronze, silver and gold tables."""

from datetime import date
from operator import attrgetter
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import (
    assert_true,
    col,
    input_file_name,
    monotonically_increasing_id,
)

from sheetmill.operators.gold import (
    monthly_totals,
    aggregate_weekly_totals,
    yearly_totals,
)
from sheetmill.plans import medallion
from sheetmill.plans.bronze import enforce_rules, rescue_files
from sheetmill.plans.gold import build_monthly, read_week
from sheetmill.plans.silver import build_silver, merge_corrections
from sheetmill.sources import filesystem, layouts
from sheetmill.sources.tables import Table, infer_layout
from sheetmill.sources.triage import triaged
from sheetmill.sources.warehouse import IncompleteRebuildError, Warehouse
from tests.building import (
    RUN_TIME,
    SimulatedCrash,
    at,
    file,
    make_df,
    line,
    sheet,
    stop,
)
from tests.comparing import assert_same_rows, bag
from tests.measuring import measured

POSTED = [
    line("a", 1, work_date="2024-12-31"),
    line("a", 2, work_date="2025-01-01"),
    line("b", 1, work_date="2025-03-03"),
    line("c", 1, work_date="2025-05-05"),
    line("c", 2, work_date="2025-05-06"),
    line("d", 1, work_date="2025-07-14"),
    line("d", 2, hours="many"),
]
CORRECTIONS = [
    line("a", 1, 1, work_date="2025-02-01"),
    line("b", 1, -1, hours="1", work_date="2025-03-03"),
    line("c", 1, 1, hours=None, work_date="2025-05-05"),
    line("c", 2, 1, hours="25"),
    line("d", 2, 1, hours="2"),
]
EXPECTED_MERGED = [
    ("a", 1, 8),
    ("a", 2, 8),
    ("b", 1, 8),
    ("c", 1, -1),
    ("c", 2, 8),
    ("d", 1, 8),
    ("d", 2, 2),
]


@pytest.fixture
def posted(spark, warehouse):
    medallion.refresh_medallion(make_df(spark, POSTED, "bronze_lines"), warehouse)
    return warehouse


@pytest.fixture
def corrections(spark):
    return make_df(spark, CORRECTIONS * 2, "bronze_lines")


def list_data_files(warehouse):
    return set(Path(warehouse.location).glob("*/*=*/**/*.parquet"))


def assert_merged(warehouse):
    lines_df = warehouse.table(layouts.SILVER_LINES).read()
    assert bag(lines_df, *layouts.LINE_KEY, "hours") == dict.fromkeys(
        EXPECTED_MERGED, 1
    )
    errors_df = warehouse.table(layouts.SILVER_ERRORS).read()
    assert bag(errors_df, *layouts.LINE_KEY, "failed_rules") == {
        ("c", 2, ("hours_range",)): 1
    }
    expected_totals = {
        layouts.GOLD_WEEKLY: aggregate_weekly_totals(lines_df),
        layouts.GOLD_MONTHLY: monthly_totals(lines_df),
        layouts.GOLD_YEARLY: yearly_totals(monthly_totals(lines_df)),
    }
    for layout, expected_df in expected_totals.items():
        assert_same_rows(warehouse.table(layout).read(), expected_df)


def test_merge_matches_rebuild_and_rewrites_only_affected_months(posted, corrections):
    files_before = list_data_files(posted)
    months = merge_corrections(corrections, posted)
    assert months == ["2024-12-01", "2025-02-01", "2025-05-01", "2025-07-01"]
    assert_merged(posted)
    files_after = list_data_files(posted)
    assert {
        path.relative_to(posted.location).parts[1]
        for path in files_before & files_after
    } == {
        "work_month=2025-01-01",
        "work_month=2025-03-01",
        "work_month=2025-07-01",
        "month_start=2025-01-01",
        "month_start=2025-03-01",
    }
    assert bag(read_week(posted, date(2025, 1, 5)), "week_start", "hours") == {
        (date(2024, 12, 30), 8): 1
    }

    assert merge_corrections(corrections, posted) == []
    assert list_data_files(posted) == files_after
    assert list(Path(posted.location).glob("staging/*/*")) == []


def publish_and_stop(table, *arguments, take_over=Table.take_over):
    take_over(table, *arguments)
    raise SimulatedCrash


@pytest.mark.parametrize(
    "crash",
    [
        (filesystem, "create_text", stop),
        (filesystem, "move_files", stop),
        (Table, "take_over", publish_and_stop),
    ],
    ids=["before publishing", "while publishing", "after publishing"],
)
def test_restart_completes_interrupted_merge(posted, corrections, monkeypatch, crash):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(*crash)
        merge_corrections(corrections, posted)
    assert len(bag(posted.table(layouts.SILVER_LINES).read(), *layouts.LINE_KEY)) >= 6
    merge_corrections(corrections, posted)
    assert_merged(posted)


@pytest.mark.parametrize(
    "layout", layouts.get_update_group(layouts.SILVER_LINES), ids=attrgetter("name")
)
def test_merge_raises_on_incomplete_rebuild(spark, posted, corrections, layout):
    df = make_df(
        spark, posted.table(layout).read().collect(), layout.schema
    ).repartition(2)
    failing_df = df.filter(
        assert_true(monotonically_increasing_id() < 0, "stopped").isNull()
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        posted.replace(layout, failing_df)
    with pytest.raises(IncompleteRebuildError, match=layout.name):
        merge_corrections(corrections, posted)
    posted.replace(layout, df)
    merge_corrections(corrections, posted)
    assert_merged(posted)


def test_crash_after_silver_build_leaves_gold_marked_incomplete(
    spark, posted, corrections, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(medallion, "build_gold", stop)
        medallion.refresh_medallion(corrections, posted)
    with pytest.raises(IncompleteRebuildError, match="gold_weekly"):
        read_week(posted, date(2025, 1, 5))
    medallion.refresh_medallion(make_df(spark, POSTED, "bronze_lines"), posted)
    merge_corrections(corrections, posted)
    assert_merged(posted)


def test_single_correction_reads_and_rewrites_only_its_bucket(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), buckets=16)
    lines = [
        line(f"sheet {n}", 1, work_date=f"2025-0{1 + n % 2}-01") for n in range(400)
    ]
    table = build_silver(make_df(spark, lines, "bronze_lines"), warehouse)
    target_file = (
        table.read()
        .filter("source_file = 'sheet 7'")
        .select(input_file_name())
        .first()[0]
    )
    other_files = {
        path: path.read_bytes()
        for path in list_data_files(warehouse)
        if not target_file.endswith(str(path))
    }
    # Corrupt the files in all other buckets so the merge fails if it reads any of them.
    for path in (
        path for path in other_files if f"/{path.parent.name}/" not in target_file
    ):
        path.write_bytes(b"spoilt")

    reopened = Warehouse(spark, str(tmp_path))
    correction = line("sheet 7", 1, 1, work_date="2025-02-01", hours="1")
    merge_corrections(make_df(spark, [correction], "bronze_lines"), reopened)
    assert (
        len(other_files) == 31
        and len(list_data_files(warehouse) ^ other_files.keys()) == 1
    )
    for path, content in other_files.items():
        path.write_bytes(content)
    assert bag(table.read(), "hours") == {(8,): 399, (1,): 1}


def test_reassigned_line_is_removed_from_previous_employee_totals(spark, warehouse):
    lines = [line("a", n, employee_id=str(n)) for n in (1, 5, 7, 9)]
    medallion.refresh_medallion(make_df(spark, lines, "bronze_lines"), warehouse)
    merge_corrections(
        make_df(spark, [line("a", 5, 1, employee_id="7")], "bronze_lines"), warehouse
    )
    for layout in (layouts.GOLD_WEEKLY, layouts.GOLD_MONTHLY, layouts.GOLD_YEARLY):
        totals = bag(warehouse.table(layout).read(), "employee_id", "hours")
        assert totals == {(1, 8): 1, (7, 16): 1, (9, 8): 1}


def test_build_silver_and_enforce_rules_each_scan_input_once(spark, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines_df = make_df(spark, POSTED, "bronze_lines")
    rules_df = make_df(
        spark, [("known", "hours", "between", 0.0, None, None, "drop")], "quality_rules"
    )
    enforce_rules(lines_df.mapInArrow(count_rows, lines_df.schema), rules_df, warehouse)
    build_silver(lines_df.mapInArrow(count_rows, lines_df.schema), warehouse)
    assert rows_read.value == 2 * len(POSTED)


def test_merge_backfills_missing_gold_table(spark, warehouse):
    silver_table = build_silver(make_df(spark, POSTED, "bronze_lines"), warehouse)
    build_monthly(silver_table.read(), warehouse)
    merge_corrections(make_df(spark, [line("z", 1)], "bronze_lines"), warehouse)
    yearly_df = warehouse.table(layouts.GOLD_YEARLY).read()
    assert bag(yearly_df, "work_year", "hours") == {(2024, 8): 1, (2025, 48): 1}


def test_refresh_overwrites_all_existing_rows(spark, posted):
    medallion.refresh_medallion(
        make_df(spark, [line("z", 1)] * 2, "bronze_lines"), posted
    )
    rebuilt_layouts = [
        layouts.SILVER_LINES,
        layouts.GOLD_WEEKLY,
        layouts.GOLD_MONTHLY,
        layouts.GOLD_YEARLY,
    ]
    assert [
        bag(posted.table(layout).read(), "hours") for layout in rebuilt_layouts
    ] == [{(8,): 1}] * 4
    assert posted.table(layouts.SILVER_ERRORS).read().isEmpty()
    metrics_df = posted.table(layouts.SILVER_RULE_METRICS).read()
    assert bag(metrics_df, "n_checked", "n_failed") == {(1, 0): 8}


def test_flat_files_are_loaded_once_and_malformed_files_are_quarantined(
    spark, warehouse
):
    header = '"Employee ID","Total Hours"\n'
    name = "timesheets_20250714_to_20250720.csv"
    # The last two files are intentionally malformed.
    rows = ['"1","40"\n', '"1","200"\n', '"1","5" h"\n', '"1","4']
    files = [file(f"{i}/{name}", header + row) for i, row in enumerate(rows)]
    medallion.load_flat_files_to_gold(
        make_df(spark, files[::2], "flat_files"), warehouse, at(1)
    )
    medallion.load_flat_files_to_gold(
        make_df(spark, files, "flat_files"), warehouse, at(2)
    )

    def read_sorted_rows(layout, *columns):
        return sorted(bag(warehouse.table(layout).read(), *columns).elements())

    assert read_sorted_rows(layouts.BRONZE_FILES, "loaded_at") == [(at(1),), (at(2),)]
    assert read_sorted_rows(layouts.BRONZE_QUARANTINE, "loaded_at") == [
        (at(1),),
        (at(2),),
    ]
    assert read_sorted_rows(layouts.SILVER_SHEET_ERRORS, "hours") == [("200",)]
    assert read_sorted_rows(layouts.GOLD_SHEETS["week"], "hours", "n_sheets") == [
        (40, 1)
    ]

    rescue_files(warehouse.table(layouts.BRONZE_QUARANTINE).read(), warehouse)
    assert read_sorted_rows(layouts.BRONZE_RESCUED, "value") == [("1",), ('5" h',)]
    assert read_sorted_rows(layouts.BRONZE_UNRECOVERABLE, "content") == [
        (header + rows[3],)
    ]


def test_modified_flat_file_is_reloaded_without_double_counting(spark, warehouse):
    # The last version is intentionally truncated.
    for hour, (cells, expected_hours) in enumerate(
        [('"1","1"', [1]), ('"1","4"', [4]), ('"1","5', [])]
    ):
        content = f'"Employee ID","Total Hours"\n{cells}'
        files_df = make_df(
            spark, [file("20250714_to_20250720.csv", content, hour)], "flat_files"
        )
        medallion.load_flat_files_to_gold(files_df, warehouse, at(9))
        weekly_df = warehouse.table(layouts.GOLD_SHEETS["week"]).read()
        assert [row.hours for row in weekly_df.collect()] == expected_hours


def test_end_to_end_pipeline_recovers_from_crash(spark, output, warehouse, monkeypatch):
    header_fields = {"Employee ID": "1", "Total Hours": "10"}
    sheets = [sheet(f"{i}/Dec29_Jan4_2026.pdf", header_fields) for i in range(5)]
    documents_df = make_df(spark, sheets, "parsed_documents")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(medallion, "run_together", stop)
        medallion.documents_to_gold(documents_df, output, warehouse, RUN_TIME)
    medallion.documents_to_gold(documents_df, output, warehouse, RUN_TIME)

    bronze_rows = (
        warehouse.table(layouts.BRONZE_RECORDS).read().orderBy("path").collect()
    )
    assert [
        row.source_file.split(".")[-1] for row in bronze_rows
    ] == "json json xml xml csv".split()
    assert warehouse.table(layouts.LEDGER).read().count() == 5
    yearly_df = warehouse.table(layouts.GOLD_SHEETS["year"]).read()
    assert yearly_df.collect() == [(1, date(2025, 1, 1), 50, 5, 0)]


def test_fail_rule_violation_preserves_previously_published_data(spark, warehouse):
    rules = [
        ("site_given", "site", "present", None, None, None, "warn"),
        ("hours_in_day", "hours", "between", 0.0, 24.0, None, "drop"),
        ("status_listed", "status", "one_of", None, None, ["Approved"], "fail"),
    ]
    rules_df = make_df(spark, rules, "quality_rules")
    lines = [line("a", 1), line("a", 2, site=" "), line("a", 3, hours="25")]
    first_run = enforce_rules(
        make_df(spark, lines, "bronze_lines"), rules_df, warehouse
    )
    assert bag(first_run.errors.read(), "line_no", "failed_rules") == {
        (3, ("hours_in_day",)): 1
    }

    invalid_status_df = make_df(
        spark, [line("a", 4), line("a", 5, status="Lost")], "bronze_lines"
    )
    second_run = enforce_rules(invalid_status_df, rules_df, warehouse)
    assert second_run.published is None
    assert bag(second_run.outcomes, "outcome") == {("passed",): 2, ("fail",): 1}
    assert bag(first_run.published.read(), "line_no") == {(1,): 1, (2,): 1}


def test_triage_separates_rejected_rows_without_buffering_in_memory(spark, warehouse):
    df = spark.range(1000, numPartitions=2)
    layout = infer_layout("numbers", df)
    is_rejected = col("id") % 10 == 0
    with measured(spark) as tasks, triaged(
        df, is_rejected, warehouse, layout
    ) as result:
        assert bag(result.rejected) == {(n,): 1 for n in range(0, 1000, 10)}
        assert bag(result.accepted.read()) == {(n,): 1 for n in range(1000) if n % 10}
    assert max(task.memory for task in tasks) == 0
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
