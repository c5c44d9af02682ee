"""Tests for cluster scalability: physical plans, data skew and scratch storage."""

import random
import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from sheetmill.operators import (
    bronze,
    expectations,
    extraction,
    gold,
    reconciliation,
    sheet_checks,
    silver,
    turnaround,
    wide,
)
from sheetmill.operators.frames import join_lookup, apply_join_hint
from sheetmill.operators.history import line_history
from sheetmill.operators.naming import assign_outputs
from sheetmill.plans.gold import build_weekly, read_week
from sheetmill.sources import scratch
from sheetmill.sources.datasets import load
from tests.building import RUN_TIME, at, make_df, line
from tests.comparing import assert_same_rows


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "operator",
    [
        extraction.table_pairs,
        extraction.day_lines,
        extraction.wide_records,
        extraction.extract_pdfs,
        wide.declared_columns,
        sheet_checks.sheet_total_check,
        sheet_checks.period_content_check,
    ],
)
def test_extraction_parses_once_without_shuffle_or_python_udfs(
    spark, tiny_dir, operator
):
    plan = get_physical_plan(operator(load(spark, tiny_dir, "parsed_documents")))
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_bronze_parses_each_file_once_without_shuffle(spark, tiny_dir):
    plan = get_physical_plan(
        bronze.get_valid_files(load(spark, tiny_dir, "flat_files"))
    )
    assert plan.count("from_json") == 1 and "Exchange" not in plan


def test_reconciliation_scans_only_the_path_column(spark, tiny_dir):
    outputs_df = reconciliation.get_output_names(load(spark, tiny_dir, "flat_files"))
    preferred_df = reconciliation.select_preferred_outputs(outputs_df)
    plan = get_physical_plan(
        reconciliation.reconcile(
            load(spark, tiny_dir, "pdf_files"), preferred_df, RUN_TIME
        )
    )
    assert (
        plan.count("ReadSchema") == plan.count("ReadSchema: struct<path:string>") == 2
    )


def test_lines_are_reduced_map_side_before_a_single_shuffle(spark, tiny_dir):
    latest_plan = get_physical_plan(
        silver.validate_latest_lines(load(spark, tiny_dir, "bronze_lines"))
    )
    _, before_shuffle = latest_plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle
    weekly_plan = get_physical_plan(
        gold.aggregate_weekly_totals(load(spark, tiny_dir, "posted_hours"))
    )
    _, before_shuffle = weekly_plan.split("Exchange")
    assert "partial_sum" in before_shuffle


@pytest.mark.parametrize("spread", [False, True])
def test_codegen_methods_stay_below_jit_size_limit(spark, tiny_dir, spread):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    lines_df = load(session, tiny_dir, "bronze_lines", spread)
    rules_df = load(session, tiny_dir, "quality_rules")
    for df in (
        silver.parse_distinct_deliveries(lines_df),
        silver.validate_latest_lines(lines_df),
        silver.audit_lineage(lines_df),
        expectations.evaluate_rules(
            lines_df, rules_df, bronze.get_string_columns(lines_df)
        ),
    ):
        code = session._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "codegen"
        )
        assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_read_week_uses_partition_pruning_and_predicate_pushdown(
    spark, tiny_dir, warehouse
):
    build_weekly(load(spark, tiny_dir, "posted_hours"), warehouse)
    plan = get_physical_plan(read_week(warehouse, date(2024, 12, 31)))
    assert re.search(r"PartitionFilters: \[[^\]]*array_contains\(\[2025\]", plan)
    assert "EqualTo(week_start,2024-12-30)" in plan


def test_formats_and_first_values_do_not_depend_on_partitioning(spark, tiny_dir):
    documents_df = load(spark, tiny_dir, "parsed_documents")
    single_partition_df, multi_partition_df = (
        assign_outputs(
            extraction.wide_records(documents_df.repartition(n_partitions)),
            RUN_TIME.date(),
        )
        for n_partitions in (1, 17)
    )
    assert_same_rows(multi_partition_df, single_partition_df)


def test_lookup_too_large_to_broadcast_uses_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(90_000).selectExpr("id", "if(id % 10 > 0, 0, id) AS key")
    joined_df = join_lookup(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
    )
    totals_df = joined_df.groupBy("key").sum("id", "count")
    assert len(totals_df.collect()) == 9000 and "skew=true" in get_physical_plan(
        totals_df
    )


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10**6, "BroadcastHash"), (100, "SortMerge")]
)
def test_join_keys_are_broadcast_only_within_size_threshold(
    spark, tiny_dir, max_bytes, join
):
    files_df = load(spark, tiny_dir, "pdf_files")
    keys_df = apply_join_hint(files_df.select("path"), "path", max_bytes)
    assert f"{join}Join" in get_physical_plan(
        join_lookup(files_df, keys_df, ["path"], "inner")
    )


def test_line_history_is_unchanged_when_hot_keys_are_split(spark):
    rng = random.Random(4)
    deliveries = [
        line("hot", 1, minute / 60, hours=rng.choices(["1", "2", None], [12, 1, 1])[0])
        for minute in rng.choices(range(6000), k=600)
    ]
    deliveries += [line("calm", 1), line("calm", 1, 1, rate="")]
    lines_df = make_df(spark, deliveries, "bronze_lines")
    assert_same_rows(line_history(lines_df, hot_line_rows=50), line_history(lines_df))


def test_hot_key_uploads_match_next_success_across_time_buckets(spark):
    rng = random.Random(6)
    timestamps = [
        at(rng.randrange(9) + rng.randrange(-40, 40) / 360_000) for _ in range(700)
    ]
    upload_times = timestamps[:680]
    success_times = timestamps[675:]
    actual_df = turnaround.find_next_successes(
        make_df(
            spark,
            [("a", ts) for ts in upload_times],
            "name string, uploaded_at timestamp",
        ),
        make_df(
            spark,
            [("a", ts) for ts in success_times],
            "name string, succeeded_at timestamp",
        ),
    )
    expected = {
        upload_ts: min((ts for ts in success_times if ts >= upload_ts), default=None)
        for upload_ts in upload_times
    }
    assert dict(actual_df.select("uploaded_at", "converted_at").collect()) == expected


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope():
        assert scratch.materialize(spark.range(3)).count() == 3
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
