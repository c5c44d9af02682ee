"""Check that every query with a SQL equivalent matches DuckDB, including on edge-case input."""

import shutil
from importlib import import_module

import pytest

from sheetmill.commands import QUERIES
from tests.comparing import assert_matches_sql

STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


@pytest.fixture(scope="module")
def with_odd_rows(data_dir, odd_dir, tmp_path_factory):
    combined_dir = shutil.copytree(odd_dir, tmp_path_factory.mktemp("both") / "tables")
    for table_dir in combined_dir.iterdir():
        shutil.copyfile(f"{data_dir}/{table_dir.name}", table_dir / "given.parquet")
    return str(combined_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(spark, with_odd_rows, name):
    assert_matches_sql(
        QUERIES[name](spark, with_odd_rows), STATEMENTS[name], with_odd_rows
    )


def test_only_approximations_models_and_parsers_lack_reference_sql():
    assert QUERIES.keys() - STATEMENTS.keys() == {
        "approx_active_employees",
        "approx_field_cardinality",
        "approx_weekly_hours_percentiles",
        "bronze_rescue_malformed",
        "field_label_mapping",
        "mapped_documents_to_silver",
        "pdf_day_lines",
        "pdf_parse_documents",
        "pdf_table_pairs",
        "pdfs_to_gold",
        "sheet_rejection_model",
    }
