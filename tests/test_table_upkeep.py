"""Tests for warehouse table bucketing and small-file compaction."""

from pathlib import Path

from sheetmill import cli
from sheetmill.operators.silver import validate_lines, clean_lines
from sheetmill.sources.layouts import SILVER_LINES
from sheetmill.sources.warehouse import Warehouse
from tests.building import make_df, line
from tests.comparing import bag


def test_bucket_count_is_fixed_by_initial_input_size(spark, tmp_path, monkeypatch):
    def get_bucket_count(name, *inputs, **options):
        paths = [str(tmp_path / path) for path in inputs]
        warehouse = Warehouse(spark, str(tmp_path / name), inputs=paths, **options)
        return warehouse.table(SILVER_LINES).buckets

    monkeypatch.setattr("sheetmill.sources.warehouse.INPUT_BYTES_PER_BUCKET", 100)
    (tmp_path / "lines/july").mkdir(parents=True)
    (tmp_path / "lines/july/large").write_bytes(bytes(600))
    (tmp_path / "lines/small").write_bytes(bytes(1))
    assert get_bucket_count("sized", "lines") == 7
    assert get_bucket_count("sized", "lines/small") == 7
    assert get_bucket_count("by_pattern", "lines/j*", "absent") == 6
    assert get_bucket_count("with_room", "lines/small") == 4
    assert get_bucket_count("tight", "lines/small", min_buckets=1) == 1
    assert get_bucket_count("chosen", "lines", buckets=2) == 2


def test_compaction_rewrites_only_fragmented_partitions(spark, warehouse, capsys):
    def append_lines(*lines):
        table.append(clean_lines(validate_lines(make_df(spark, lines, "bronze_lines"))))

    def list_partition_files(month):
        return set(Path(table.path).glob(f"work_month={month}/*/*.parquet"))

    table = warehouse.table(SILVER_LINES)
    append_lines(line("a", 0, work_date="2025-01-06"))
    for line_no in range(1, 9):
        append_lines(line("a", line_no, work_date="2025-02-03"))
    expected_rows = bag(table.read())
    january_files = list_partition_files("2025-01-01")
    assert len(list_partition_files("2025-02-01")) == 8

    assert cli.main(["compact", f"--warehouse={warehouse.location}"], spark) == 0
    assert "silver_lines: 1 partitions rewritten" in capsys.readouterr().out
    assert (
        len(list_partition_files("2025-02-01")) == 1
        and list_partition_files("2025-01-01") == january_files
    )
    assert bag(table.read()) == expected_rows
    assert warehouse.compact(SILVER_LINES) == []
