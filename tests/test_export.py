"""Export round-trip tests, using synthetic records that cover serialization edge cases."""

import csv
import json
from pathlib import Path
from xml.etree import ElementTree

import pyarrow as pa
import pytest

from sheetmill.functions.records import RECORD_TYPE
from sheetmill.operators.bronze import get_valid_files
from sheetmill.plans.export import export_named_files, export_records, plan_named_files
from sheetmill.sources import folders
from sheetmill.sources.scratch import materialize
from tests.building import RUN_TIME, make_df
from tests.comparing import bag

RUN_DATE = RUN_TIME.date()
NAME = "July14th_July20th_2025.pdf"
VALUES = ['a"b', "p,q", "x\ny", "x\r\ny", "x\ry", "<t>&amp;", " z "]
VALUES += ["é😀", "\\", "null", "#1", "]]>", '"\n"timesheets_1","', "line\n"]
LABELS = [
    "Site",
    "SITE",
    "A B",
    "A/B",
    "1st (x)",
    'say "hi", or\nnot',
    "source_path",
    "Größe",
]
RECORDS = {
    f"/in/{i} %#/{NAME}": dict(zip(LABELS[i % 3 :], VALUES[i:] + VALUES))
    for i in range(len(VALUES))
}


def make_records_df(spark, records):
    rows = [(path, NAME, sorted(record.items())) for path, record in records.items()]
    return make_df(spark, rows, f"path string, filename string, record {RECORD_TYPE}")


def read_exported_records(output):
    return {row.path: dict(row.record) for row in output.read().collect()}


def values_in_json(path):
    for line in path.read_text().splitlines():
        sheet = json.loads(line)
        yield sheet["source_path"], list(sheet["timesheet"].values())[1:]


def values_in_xml(path):
    for sheet in ElementTree.parse(path).getroot():
        yield sheet.findtext("source_path"), [
            child.text for child in sheet.find("timesheet")
        ][1:]


def values_in_csv(path):
    with path.open(newline="") as csv_file:
        _header, *rows = csv.reader(csv_file)
    return [(row[1], row[2:]) for row in rows]


@pytest.mark.parametrize(
    ("output_format", "values_in"),
    [("json", values_in_json), ("xml", values_in_xml), ("csv", values_in_csv)],
)
def test_multi_record_files_round_trip(spark, output, output_format, values_in):
    records_df = make_records_df(spark, RECORDS)
    export = export_records(records_df, output, RUN_DATE, None, (), output_format)
    stdlib_records = {
        source: {
            field: value
            for field, value in zip(export.fields, values, strict=True)
            if value
        }
        for path in Path(output.folder(output_format)).glob(f"*.{output_format}")
        for source, values in values_in(path)
    }
    assert stdlib_records == RECORDS
    assert read_exported_records(output) == RECORDS


def test_export_keeps_records_with_same_filename_and_overwrites_previous_output(
    spark, output
):
    export = export_records(make_records_df(spark, RECORDS), output, RUN_DATE)
    assert export.saved == {"json": 2, "xml": 2, "csv": 10}
    assert read_exported_records(output) == RECORDS

    export_records(make_records_df(spark, {"new.pdf": {"a": "1"}}), output, RUN_DATE)
    assert read_exported_records(output) == {"new.pdf": {"a": "1"}}
    part_files = (path for path in Path(output.path).rglob("part-*"))
    assert not any(b"/in/" in path.read_bytes() for path in part_files)


def test_export_does_not_overwrite_unmanaged_directories(spark, output):
    unmanaged_file = Path(output.folder("csv"), "budget.csv")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("1")
    with pytest.raises(FileExistsError, match="csv"):
        export_records(make_records_df(spark, RECORDS), output, RUN_DATE)
    assert unmanaged_file.read_text() == "1"


def test_invalid_records_are_reported_without_failing_export(spark, output):
    records = {"bad.pdf": {"x" * 600: None}, "empty.pdf": {}, "good.pdf": {"a": "1"}}
    export = export_records(make_records_df(spark, records), output, RUN_DATE)
    assert (export.failed, export.fields) == (2, ["a"])
    assert read_exported_records(output) == {"good.pdf": {"a": "1"}}
    messages = dict(output.manifest().select("path", "error_message").collect())
    assert len(messages["bad.pdf"]) == 500 and "no fields" in messages["empty.pdf"]


def test_named_files_pass_bronze_validation(spark, tmp_path):
    output_dir = str(tmp_path / "named files")
    records_df = make_records_df(spark, RECORDS | {"bad.pdf": {"x": None}})
    for _ in range(2):
        planned_df = plan_named_files(records_df, output_dir, RUN_DATE)
        assert export_named_files(planned_df, output_dir).failed == 1
    assert "a null" in planned_df.filter("file_path IS NULL").first().error_message
    valid_df = get_valid_files(
        folders.decode_content(folders.read_files(spark, output_dir))
    )
    assert bag(valid_df, "file_format") == {("json",): 2, ("xml",): 2, ("csv",): 10}
    files = valid_df.collect()
    assert {Path(file.path).stem for file in files} == {
        "timesheets_20250714_to_20250720"
    }
    actual = (
        sorted(value for _, value in file.record if value not in ("", NAME))
        for file in files
    )
    assert sorted(actual) == sorted(
        sorted(record.values()) for record in RECORDS.values()
    )

    with pytest.raises(FileExistsError, match="would outlive"):
        plan_named_files(
            make_records_df(spark, {"other.pdf": {"a": "1"}}), output_dir, RUN_DATE
        )


def test_validation_and_file_naming_are_not_recomputed(spark, tmp_path):
    materialized_df = materialize(make_records_df(spark, RECORDS))
    planned_df = plan_named_files(materialized_df, str(tmp_path), RUN_DATE)
    optimized_plan = planned_df._jdf.queryExecution().optimizedPlan().toString()
    assert not any(
        func in optimized_plan for func in ("regexp_replace", "array_distinct", "sha2")
    )


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_export_counts_include_invalid_and_duplicate_records(spark, tmp_path, copies):
    rows = [
        ("good.pdf", NAME, [("a", "1")]),
        ("nameless.pdf", None, [("a", "1")]),
        ("empty.pdf", "empty.pdf", []),
        ("null.pdf", "null.pdf", None),
    ]
    records_df = make_df(
        spark, rows * copies, f"path string, filename string, record {RECORD_TYPE}"
    )
    planned_df = plan_named_files(records_df, str(tmp_path), RUN_DATE)
    export = export_named_files(planned_df, str(tmp_path))
    assert (sum(export.saved.values()), export.failed) == (copies, 3 * copies)
    assert bag(planned_df, *records_df.columns) == bag(records_df)
    assert len(list(tmp_path.rglob("timesheets_*"))) == min(copies, 1)


@pytest.mark.parametrize("deep", [False, True])
def test_small_directory_listings_are_batched_together(tmp_path, deep):
    dir_names = [f"/{i}" for i in range(1200)]
    for name in [*dir_names, "/empty"]:
        Path(f"{tmp_path}{name}").mkdir()
    for name in dir_names:
        Path(f"{tmp_path}{name}/a.csv").touch()

    def list_directories(relative_paths):
        input_batch = pa.record_batch(
            {"relative": relative_paths, "is_folder": [True] * len(relative_paths)}
        )
        return list(
            folders._expand_folders(iter([input_batch]), tmp_path.as_uri(), deep)
        )

    batches = list_directories([*dir_names, "/empty"])
    assert len(batches) == 2 and not list_directories(["/empty"])
    actual = pa.Table.from_batches(batches)["relative"].to_pylist()
    assert sorted(actual) == sorted(f"{name}/a.csv" for name in dir_names)
