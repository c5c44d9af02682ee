"""Tests for approximate aggregation accuracy and rejection model ranking on held-out sheets."""

import math
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from sheetmill.operators.rejection import fit_model, score_sheets, build_sheet_features
from sheetmill.plans.rejection import score_with_saved_model, train_rejection_model
from sheetmill.queries import dashboards, extraction, extraction_sql
from sheetmill.sources.datasets import load
from tests.building import make_df, make_silver_line
from tests.comparing import bag, connect_duckdb
from tests.odd_rows import EDGE_CASE_ROWS


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


@pytest.fixture(scope="module", params=["odd_dir", "large_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def employee_weeks(tables):
    sql = """
        SELECT date_trunc('week', work_date)::DATE, employee_id, sum(nullif(hours, -1)), count(*)
        FROM posted_hours GROUP BY ALL
    """
    return connect_duckdb(tables).sql(sql).fetchall()


def test_field_cardinality(spark, tables):
    pairs_sql = extraction_sql.TABLE_PAIRS_LONG
    sql = f"SELECT field, count(*), count(DISTINCT value) FROM ({pairs_sql}) GROUP BY field"
    expected = sorted(connect_duckdb(tables).sql(sql).fetchall())
    actual = sorted(extraction.approx_field_cardinality(spark, tables).collect())
    assert actual == [
        (field, n_values, approx_count(n_distinct))
        for field, n_values, n_distinct in expected
    ]


def test_active_employees(spark, tables, employee_weeks):
    employees_by_week = defaultdict(set)
    n_lines = defaultdict(int)
    for week, employee_id, _, count in employee_weeks:
        employees_by_week[week].add(employee_id)
        n_lines[week] += count

    def approx_headcount(week, n_weeks):
        return approx_count(
            len(
                set().union(
                    *(
                        employees_by_week[week - timedelta(weeks=n)]
                        for n in range(n_weeks)
                    )
                )
            )
        )

    assert sorted(dashboards.approx_active_employees(spark, tables).collect()) == [
        (week, n_lines[week], approx_headcount(week, 1), approx_headcount(week, 13))
        for week in sorted(n_lines)
    ]


def test_percentile_rank_error_is_within_one_percent(spark, tables, employee_weeks):
    hours_by_month = defaultdict(list)
    for week, _, hours, _ in employee_weeks:
        if hours is not None:
            hours_by_month[week.replace(day=1)].append(float(hours))

    actual = dashboards.approx_weekly_hours_percentiles(spark, tables).collect()
    assert {row.month_start: row.n_weeks for row in actual} == {
        month: len(values) for month, values in hours_by_month.items()
    }
    for month, n, *estimates in actual:
        values = sorted(hours_by_month[month])
        for q, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((q - 0.01) * n), 1)
            max_rank = min(math.ceil((q + 0.01) * n + 1), n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_rejection_model_ranks_held_out_sheets_without_label_leakage(
    spark, large_dir, warehouse
):
    lines_df = load(spark, large_dir, "posted_hours")
    result = train_rejection_model(lines_df, warehouse, dashboards.TRAINING_CUTOFF)
    counts = bag(result.risks.dropna(), "rejected", "risk")
    pairwise_scores = [
        ((pos_risk > neg_risk) + (pos_risk == neg_risk) / 2, n_pos * n_neg)
        for (pos_label, pos_risk), n_pos in counts.items()
        for (neg_label, neg_risk), n_neg in counts.items()
        if pos_label and not neg_label
    ]
    auc = sum(score * n for score, n in pairwise_scores) / sum(
        n for _, n in pairwise_scores
    )
    assert auc >= 0.73 and result.area_under_roc == pytest.approx(auc)

    holdout_df = lines_df.join(result.risks, "source_file", "left_semi")
    relabelled_df = holdout_df.withColumn("status", lit("rejected"))
    modified_df = lines_df.join(result.risks, "source_file", "left_anti").unionByName(
        relabelled_df
    )
    expected_risks = bag(result.risks, "source_file", "risk")
    assert (
        bag(
            score_with_saved_model(holdout_df, result.model_path), "source_file", "risk"
        )
        == expected_risks
    )
    retrained = train_rejection_model(
        modified_df, warehouse, dashboards.TRAINING_CUTOFF
    )
    assert bag(retrained.risks, "source_file", "risk") == expected_risks


def test_rejection_model_learns_synthetic_signal_despite_edge_cases(spark, warehouse):
    def make_single_line_sheet(index):
        is_long_shift = index % 4 == 0
        work_date = date(2024 + index // 100, 3, 4)
        row = make_silver_line(
            f"/planted/{index}", 1, index, work_date, "14" if is_long_shift else "8"
        )
        return row | {"status": "rejected" if is_long_shift else "approved"}

    unlabelled_row = make_silver_line(
        "/unknown", 1, -5, date(2025, 1, 1), "-1", rate="-1"
    )
    rows = [
        *map(make_single_line_sheet, range(200)),
        unlabelled_row,
        *EDGE_CASE_ROWS["posted_hours"],
    ]
    lines_df = make_df(spark, rows, "posted_hours")
    result = train_rejection_model(lines_df, warehouse, dashboards.TRAINING_CUTOFF)
    assert result.area_under_roc == 1
    assert bag(result.risks.filter("risk BETWEEN 0 AND 1"), "rejected") == {
        (True,): 25,
        (False,): 75,
        (None,): 1,
    }


@pytest.mark.parametrize("status", [None, "approved"])
def test_risk_scores_are_valid_without_positive_labels(spark, tiny_dir, status):
    lines_df = load(spark, tiny_dir, "posted_hours").withColumn(
        "status", lit(status).cast("string")
    )
    features_df = build_sheet_features(lines_df)
    assert all(
        0 < row.risk < 1
        for row in score_sheets(fit_model(features_df), features_df).collect()
    )
