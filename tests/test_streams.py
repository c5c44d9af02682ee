"""Check that streaming results match batch results regardless of arrival order or replays."""

import os
import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq

from sheetmill.operators import bronze, extraction, gold, ledger, silver, turnaround
from sheetmill.sources import folders, layouts
from sheetmill.sources.datasets import load, load_stream
from sheetmill.streaming.files import convert_arriving_documents, load_arriving_files
from sheetmill.streaming.ledger import maintain_ledger_state, track_conversion_latency
from sheetmill.streaming.lines import upsert_silver_stream
from tests.building import (
    append_parquet_file,
    at,
    make_ledger_entry,
    file,
    make_df,
    line,
)
from tests.comparing import assert_same_rows, bag


def read_shuffled_rows(data_dir, table_name):
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    random.Random(5).shuffle(rows)
    return rows


def delete_last_commit(warehouse):
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    last_commit = max(Path(warehouse.location).glob("checkpoints/*/commits/[0-9]"))
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


def run_two_batches_with_replay(start, warehouse, source_dir, **tables):
    """Process the even-indexed rows, then the odd-indexed rows, then replay the last batch."""
    for batch_index in (0, 1):
        for name, rows in tables.items():
            append_parquet_file(
                source_dir / f"{name}.parquet", rows[batch_index::2], name
            )
        start().awaitTermination()
    delete_last_commit(warehouse)
    replay = start()
    replay.awaitTermination()
    assert (
        replay.recentProgress[0].numInputRows > 0
        and not replay.recentProgress[0].stateOperators
    )


def test_upserts_move_lines_between_tables_and_month_partitions(
    spark, warehouse, tmp_path
):
    rng = random.Random(11)
    lines = [
        line(
            rng.choice("abcd"),
            rng.randrange(10),
            day_offset * 24,
            employee_id=rng.choice(["1", "2", "3", "unknown"]),
            work_date=rng.choice(["2024-12-31", "2025-01-01", "2025-02-01"]),
            hours=rng.choice(["1", "7.5", None, "30"]),
        )
        for day_offset in rng.sample(range(120), 120)
    ]
    sole_2020_line_versions = [
        line("e", 1, work_date="2020-01-01"),
        line("e", 1, 1, hours="x"),
    ]
    lines = sole_2020_line_versions + lines + lines[1:20]

    def start_query():
        stream_df = load_stream(spark, str(tmp_path), "bronze_lines")
        return upsert_silver_stream(stream_df, warehouse, with_gold=True)

    run_two_batches_with_replay(start_query, warehouse, tmp_path, bronze_lines=lines)
    latest_df = silver.validate_latest_lines(make_df(spark, lines, "bronze_lines"))
    monthly_df = gold.monthly_totals(silver.clean_lines(latest_df))
    assert_same_rows(
        warehouse.table(layouts.SILVER_LINES).read(), silver.clean_lines(latest_df)
    )
    assert_same_rows(
        warehouse.table(layouts.SILVER_ERRORS).read(), silver.error_lines(latest_df)
    )
    assert_same_rows(warehouse.table(layouts.GOLD_MONTHLY).read(), monthly_df)
    assert_same_rows(
        warehouse.table(layouts.GOLD_YEARLY).read(), gold.yearly_totals(monthly_df)
    )


def test_ledger_state_does_not_double_count_on_replay(
    spark, warehouse, tiny_dir, tmp_path
):
    def start_query():
        return maintain_ledger_state(
            load_stream(spark, str(tmp_path), "processing_ledger"), warehouse
        )

    entries = read_shuffled_rows(tiny_dir, "processing_ledger")
    run_two_batches_with_replay(
        start_query, warehouse, tmp_path, processing_ledger=entries
    )
    expected_df = ledger.get_latest_entries(load(spark, tiny_dir, "processing_ledger"))
    assert_same_rows(warehouse.table(layouts.LEDGER_STATE).read(), expected_df)


def test_uploads_join_successes_regardless_of_arrival_order(
    spark, warehouse, tiny_dir, tmp_path
):
    table_names = ("pdf_files", "processing_ledger")

    def start_query():
        streams = (load_stream(spark, str(tmp_path), name) for name in table_names)
        return track_conversion_latency(*streams, warehouse)

    tables = {name: read_shuffled_rows(tiny_dir, name) for name in table_names}
    run_two_batches_with_replay(start_query, warehouse, tmp_path, **tables)
    files_df, ledger_df = map(partial(load, spark, tiny_dir), table_names)
    uploads_df = turnaround.select_pdf_uploads(files_df)
    successes_df = turnaround.select_ledger_successes(ledger_df)
    expected_df = turnaround.conversion_latency(uploads_df, successes_df)
    assert_same_rows(warehouse.table(layouts.CONVERSION_LATENCY).read(), expected_df)


def test_conversion_deadline_applies_across_month_boundary(spark, warehouse, tmp_path):
    def start_query():
        table_names = ("pdf_files", "processing_ledger")
        streams = (load_stream(spark, str(tmp_path), name) for name in table_names)
        return track_conversion_latency(*streams, warehouse)

    july_31 = 17 * 24
    uploads = [file(f"{name}.pdf", b"", july_31) for name in "abc"]
    latencies = [("b", 48), ("a", 48), ("c", 48.001), ("b", 49)]
    entries = [
        make_ledger_entry(f"{name}.pdf", "Y", july_31 + hours)
        for name, hours in latencies
    ]
    run_two_batches_with_replay(
        start_query, warehouse, tmp_path, pdf_files=uploads, processing_ledger=entries
    )
    assert bag(
        warehouse.table(layouts.CONVERSION_LATENCY).read(), "path", "converted_at"
    ) == {
        ("a.pdf", at(july_31 + 48)): 1,
        ("b.pdf", at(july_31 + 48)): 1,
        ("c.pdf", None): 1,
    }


def test_concurrent_streams_on_different_tables_share_a_warehouse(
    spark, warehouse, tmp_path
):
    def append_batch(index):
        lines = [line("corrected", 1, index, hours=str(index)), line("growing", index)]
        append_parquet_file(tmp_path / "bronze_lines.parquet", lines, "bronze_lines")
        entries = [make_ledger_entry("a.pdf", "NY"[index], index * 1000)]
        append_parquet_file(
            tmp_path / "processing_ledger.parquet", entries, "processing_ledger"
        )

    append_batch(0)
    read_stream = partial(load_stream, spark, str(tmp_path))
    queries = [
        upsert_silver_stream(read_stream("bronze_lines"), warehouse, True, "1 second"),
        maintain_ledger_state(read_stream("processing_ledger"), warehouse, "1 second"),
    ]
    try:
        queries[1].processAllAvailable()
        append_batch(1)
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert bag(warehouse.table(layouts.GOLD_YEARLY).read(), "hours", "n_lines") == {
        (17, 3): 1
    }
    state_df = warehouse.table(layouts.LEDGER_STATE).read()
    assert bag(state_df, "is_processed", "n_rows") == {("Y", 2): 1}


def test_documents_are_converted_and_logged_once(
    spark, warehouse, output, tiny_dir, tmp_path
):
    def start_query():
        stream_df = load_stream(spark, str(tmp_path), "parsed_documents")
        return convert_arriving_documents(stream_df, output, warehouse)

    rows = read_shuffled_rows(tiny_dir, "parsed_documents")
    run_two_batches_with_replay(start_query, warehouse, tmp_path, parsed_documents=rows)
    documents_df = load(spark, tiny_dir, "parsed_documents")
    first_df, second_df = map(output.read, output.sealed_batches())
    assert_same_rows(
        first_df.union(second_df),
        extraction.wide_records(documents_df).drop("filename"),
    )
    assert (
        warehouse.table(layouts.LEDGER).read().count()
        == extraction.filter_pdfs(documents_df).count()
    )


def test_files_are_loaded_once_regardless_of_modification_time(
    spark, warehouse, tmp_path
):
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()

    def run_query():
        files_df = folders.decode_content(
            folders.stream_files(spark, str(source_dir), files_per_batch=1)
        )
        load_arriving_files(files_df, warehouse).awaitTermination()

    (source_dir / "new 100%.json").write_text('{"Site": "North"}')
    run_query()
    (source_dir / "old.csv").write_text('"Hours"\n"8"\n')
    os.utime(source_dir / "old.csv", (1e9, 1e9))
    (source_dir / "cut off.xml").write_text("<timesheet>")
    run_query()
    stored_files = set(Path(warehouse.location).rglob("*.parquet"))
    delete_last_commit(warehouse)
    run_query()
    run_query()
    assert set(Path(warehouse.location).rglob("*.parquet")) == stored_files
    loaded_df = bronze.explode_fields(warehouse.table(layouts.BRONZE_FILES).read())
    assert bag(loaded_df, "path", "value") == {
        (f"file:{source_dir}/new 100%.json", "North"): 1,
        (f"file:{source_dir}/old.csv", "8"): 1,
    }
    quarantined_df = warehouse.table(layouts.BRONZE_QUARANTINE).read()
    assert bag(quarantined_df, "content") == {("<timesheet>",): 1}
