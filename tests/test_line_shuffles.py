"""Test shuffle volume and skew in the line-level jobs, using synthetic timesheets."""

import random
from datetime import date

import pytest

from sheetmill.operators import frames, silver
from sheetmill.operators.changes import describe_changes
from sheetmill.plans.silver import merge_corrections
from sheetmill.sources.layouts import LINE_KEY, SILVER_ERRORS, SILVER_LINES
from sheetmill.sources.warehouse import Warehouse
from tests.building import at, make_df, line, make_silver_line
from tests.comparing import assert_same_rows, bag
from tests.measuring import measured

DAY = date(2025, 7, 14)


def make_week_lines(sheet_ids, delivery=0):
    """Build seven lines per sheet ID, with header values unique to each sheet."""
    headers = {
        sheet_id: random.Random(sheet_id).randbytes(30).hex() for sheet_id in sheet_ids
    }
    return [
        line(header[:30], day, delivery, site=header[30:], employee_id=str(sheet_id))
        for sheet_id, header in headers.items()
        for day in range(1, 8)
    ]


def test_large_merge_shuffle_volume_is_close_to_single_batch_shuffle(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 40)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(frames, "_BYTES_PER_ROW", frames.MAX_BROADCAST_BYTES)
    warehouse = Warehouse(session, str(tmp_path), buckets=1)
    existing_df = silver.validate_lines(
        make_df(session, make_week_lines(range(500)), "bronze_lines")
    )
    table = warehouse.replace(SILVER_LINES, silver.clean_lines(existing_df))
    batch_df = make_df(
        session, make_week_lines(range(450, 3000), delivery=1), "bronze_lines"
    )

    with measured(session) as baseline_tasks:
        silver.validate_latest_lines(batch_df).write.format("noop").mode(
            "append"
        ).save()
    with measured(session) as merge_tasks:
        merge_corrections(batch_df, warehouse)
    assert bag(table.read(), "loaded_at") == {(at(0),): 450 * 7, (at(1),): 2550 * 7}
    merge_bytes, baseline_bytes = (
        sum(task.bytes_shuffled for task in tasks)
        for tasks in (merge_tasks, baseline_tasks)
    )
    assert merge_bytes < 1.25 * baseline_bytes


@pytest.mark.parametrize(
    "bytes_per_row", [0, frames.MAX_BROADCAST_BYTES], ids=["small", "large"]
)
def test_hot_key_does_not_skew_merge_tasks(
    spark, warehouse, monkeypatch, bytes_per_row
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(frames, "_BYTES_PER_ROW", bytes_per_row)
    keys = [("hot", 1), ("hot", 2), ("a", 1), ("a", 1), ("a", 2), ("a", 3), ("a", None)]
    existing_df = make_df(
        spark, [make_silver_line(*key, 17, DAY, "1") for key in keys], "posted_hours"
    )
    table = warehouse.replace(SILVER_LINES, existing_df)
    batch = [line("hot", 1, delivery) for delivery in range(3000)]
    batch += [
        line("hot", 2, 5),
        line("a", 1, 6),
        line("a", 2, 6, hours="x"),
        line("a", None, 6),
    ]
    with measured(spark) as tasks:
        merge_corrections(make_df(spark, batch, "bronze_lines"), warehouse)
    unchanged = [
        ("hot", 2, at(5)),
        ("a", 2, at(5)),
        ("a", 3, at(5)),
        ("a", None, at(5)),
    ]
    upserted = [("hot", 1, at(2999)), ("a", 1, at(6)), ("a", None, at(6))]
    assert bag(table.read(), *silver.DELIVERY_KEY) == dict.fromkeys(
        unchanged + upserted, 1
    )
    assert bag(warehouse.table(SILVER_ERRORS).read(), *LINE_KEY) == {("a", 2): 1}
    assert max(task.rows_received for task in tasks) < 200


def test_describe_changes_distinguishes_lines_in_same_block(spark):
    schema = "source_file string, line_no bigint, hours int"
    before_df = make_df(
        spark, [("a", n, 1) for n in (*range(-20, 40, 2), None, 2**63 - 1)], schema
    )
    line_numbers = (*range(-20, 40), None, 2**63 - 2, 2**63 - 1)
    after_df = make_df(
        spark, [(name, n, (n or 0) % 3) for name in "ab" for n in line_numbers], schema
    )
    by_block_df = describe_changes(
        before_df, after_df, LINE_KEY, ["hours"], silver.line_block
    )
    assert_same_rows(
        by_block_df, describe_changes(before_df, after_df, LINE_KEY, ["hours"])
    )


def test_audit_bounds_rows_per_task_on_large_input(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 300)
    audit_df = silver.audit_lineage(
        make_df(spark, make_week_lines(range(2000)), "bronze_lines")
    )
    with measured(spark) as tasks:
        actual = bag(audit_df.drop("source_file"))
    assert actual == {(7, 0, 0, 7, 0, 56): 2000}
    assert max(task.rows_received for task in tasks) < 600


def test_audit_splits_large_file_across_tasks_without_changing_results(
    spark, monkeypatch
):
    rows = [line("large", 0, i % 3, hours=str(i % 3)) for i in range(3000)]
    rows += [line("large", 1), line("large", 1, 1, hours="x"), line("small", 1)]
    lines_df = make_df(spark, rows, "bronze_lines")
    expected = {("large", 3002, 2997, 3, 1, 1, 2): 1, ("small", 1, 0, 0, 1, 0, 8): 1}
    assert bag(silver.audit_lineage(lines_df)) == expected
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 300)
    with measured(spark) as tasks:
        assert bag(silver.audit_lineage(lines_df)) == expected
    assert max(task.rows_received for task in tasks) < 300
