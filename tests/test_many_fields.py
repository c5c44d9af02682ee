"""Test that jobs scale to thousands of fields and rules, using synthetic data."""

import json

import pytest

from sheetmill.operators.extraction import wide_records
from sheetmill.plans import medallion
from sheetmill.plans.bronze import read_current_records, enforce_rules
from sheetmill.plans.export import write_wide_table
from sheetmill.queries.conversion import export_json
from sheetmill.queries.streams import stream_convert_documents
from sheetmill.sources.datasets import load
from sheetmill.sources.scratch import materialize
from tests.building import RUN_TIME, append_parquet_file, make_df, line, sheet
from tests.comparing import bag

WIDE_RECORD = {f"Label {i}": str(i) for i in range(10_001)}
RECORDS = {
    f"{i}.pdf": WIDE_RECORD if i % 2 == 0 else {f"Own {i}": "x"} for i in range(6)
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("many")
    sheets = [sheet(*record) for record in RECORDS.items()]
    append_parquet_file(
        data_dir / "parsed_documents.parquet", sheets, "parsed_documents"
    )
    return str(data_dir)


def test_wide_records_round_trip_to_bronze_in_all_formats(
    spark, tables, output, warehouse
):
    documents_df = load(spark, tables, "parsed_documents")
    run = medallion.documents_to_gold(documents_df, output, warehouse, RUN_TIME)
    assert run.export.saved == {"json": 2, "xml": 2, "csv": 2}
    assert {
        row.path: dict(row.record) for row in read_current_records(warehouse).collect()
    } == RECORDS


def test_json_export_and_streaming_conversion_preserve_all_fields(spark, tables):
    payload = json.loads(
        export_json(spark, tables).filter("path = '0.pdf'").first().payload
    )
    assert payload == {
        "filename": "0.pdf",
        "Own 1": "",
        "Own 3": "",
        "Own 5": "",
        **WIDE_RECORD,
    }
    ledger_df = stream_convert_documents(spark, tables)
    assert bag(ledger_df, "is_processed", "n_fields") == {
        ("Y", len(WIDE_RECORD)): 3,
        ("Y", 1): 3,
    }


def test_wide_table_is_written_in_column_groups(spark, tables, warehouse):
    records_df = materialize(wide_records(load(spark, tables, "parsed_documents")))
    part_dfs = [table.read() for table in write_wide_table(records_df, warehouse)]
    columns = [name for part_df in part_dfs for name in part_df.columns[2:]]
    assert columns == sorted(set().union(*RECORDS.values()))
    assert bag(part_dfs[-1], "Label 9999", "Own 1") == {
        ("9999", None): 3,
        (None, "x"): 1,
        (None, None): 2,
    }


def test_evaluates_thousands_of_quality_rules(spark, warehouse):
    rules = [
        (f"at most {n}", "hours", "between", None, n / 100, None, "warn")
        for n in range(3000)
    ]
    lines_df = make_df(
        spark, [line("a", 1, hours="8"), line("a", 2, hours="20")], "bronze_lines"
    )
    result = enforce_rules(lines_df, make_df(spark, rules, "quality_rules"), warehouse)
    assert bag(result.outcomes, "n_failed") == {(2,): 800, (1,): 1200, (0,): 1000}
    assert result.published.read().count() == 2
