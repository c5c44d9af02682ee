"""Jobs that span several medallion layers. Every step can be rerun without creating duplicates."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, size

from sheetmill.concurrency import run_together
from sheetmill.functions.calendar import GRAINS, get_run_date
from sheetmill.functions.filenames import file_name
from sheetmill.operators import sheets
from sheetmill.operators.day_lines import (
    map_to_bronze_lines,
    extract_pairs_and_lines,
    explode_sheet_lines,
)
from sheetmill.operators.labels import field_label_mapping
from sheetmill.operators.ledger import build_entries
from sheetmill.operators.naming import with_outputs
from sheetmill.operators.printed_sheets import parse_pdf_sheets
from sheetmill.plans.bronze import (
    read_current_files,
    read_current_records,
    load_exports,
    load_flat_files,
    unloaded_files,
)
from sheetmill.plans.conversion import ConversionResult, convert_documents
from sheetmill.plans.gold import build_gold
from sheetmill.plans.ledger import LedgerWriteResult, log_entries
from sheetmill.plans.silver import build_silver
from sheetmill.sources import folders, layouts
from sheetmill.sources.flat_output import DAY_LINES_FOLDER, ExportMetadata, OutputFolder
from sheetmill.sources.scratch import materialized
from sheetmill.sources.tables import Table
from sheetmill.sources.warehouse import Warehouse


def refresh_medallion(bronze_lines: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild silver, its error table, its rule metrics and all gold tables from raw day lines."""
    with warehouse.rebuilding(*layouts.get_update_group(layouts.SILVER_LINES)):
        build_gold(build_silver(bronze_lines, warehouse).read(), warehouse)


def load_flat_files_to_gold(
    flat_files: DataFrame, warehouse: Warehouse, load_time: datetime
) -> None:
    """Load new flat files into bronze and rebuild the sheet-level silver and gold tables."""
    load_flat_files(flat_files, warehouse, load_time)
    _build_sheet_layers(warehouse)


def load_folder_to_gold(
    output: OutputFolder, warehouse: Warehouse, load_time: datetime
) -> None:
    """Load a folder's exports, then run :func:`load_flat_files_to_gold` on its single-record files."""
    load_exports(output, warehouse, load_time)
    files = output.loose_files(only=partial(unloaded_files, warehouse=warehouse))
    load_flat_files_to_gold(folders.decode_content(files), warehouse, load_time)


def documents_to_gold(
    documents: DataFrame, output: OutputFolder, warehouse: Warehouse, run_time: datetime
) -> ConversionResult:
    """Export documents, write the ledger, load the exports into bronze and build silver and gold."""
    conversion = convert_documents(
        documents, output, warehouse.table(layouts.LEDGER), run_time
    )
    load_exports(output, warehouse, run_time)
    _build_sheet_layers(warehouse)
    return conversion


def pdfs_to_gold(
    files: DataFrame, output: OutputFolder, warehouse: Warehouse, run_time: datetime
) -> LedgerWriteResult:
    """Run a full refresh of the day-line pipeline, from raw PDF bytes to gold.

    A PDF is logged as processed only after its lines are written to flat files. Failed PDFs are
    logged with their error. Bronze is loaded from the flat files, then silver and gold are rebuilt.
    """
    ledger = warehouse.table(layouts.LEDGER)
    output.check(kinds=[DAY_LINES_FOLDER])
    ledger.replace(ledger.no_rows())
    stamp = output.begin(kinds=[DAY_LINES_FOLDER])
    parsed_sheets = parse_pdf_sheets(files).withColumns(
        {"filename": file_name("path"), "n_values": size("lines")}
    )
    with materialized(
        with_outputs(parsed_sheets, {}, "json", get_run_date(run_time))
    ) as output_sheets:
        valid_sheets = output_sheets.filter(isnull("error"))
        manifest_columns = {"stamp": lit(stamp), "by_name": lit(False)}
        n_written, *_ = run_together(
            warehouse.spark,
            valid_sheets.count,
            partial(output.write_lines, explode_sheet_lines(valid_sheets)),
            partial(
                output.write_manifest, valid_sheets.withColumns(manifest_columns), None
            ),
        )
        output.seal(
            ExportMetadata(
                [], [], {DAY_LINES_FOLDER: n_written}, failed=0, stamp=stamp
            ),
            None,
        )
        ledger_result = log_entries(
            build_entries(output_sheets, col("error"), run_time), ledger
        )
    bronze = warehouse.replace(layouts.BRONZE_LINES, output.read_lines())
    refresh_medallion(bronze.read(), warehouse)
    return ledger_result


def mapped_documents_to_silver(
    documents: DataFrame, warehouse: Warehouse, mapping: DataFrame | None = None
) -> Table:
    """Rebuild bronze and silver from documents whose labels may be reworded or misread.

    If no ``mapping`` from ``field`` to ``silver_column`` is given, one is inferred from the
    documents and saved to ``label_mapping``, where it can be reviewed and reused in later runs.
    """
    if mapping is None:
        mapping = warehouse.replace(
            layouts.LABEL_MAPPING, field_label_mapping(documents)
        ).read()
    with materialized(
        extract_pairs_and_lines(documents, "modification_time")
    ) as extracted:
        bronze = warehouse.replace(
            layouts.BRONZE_LINES, map_to_bronze_lines(extracted, mapping)
        )
    return build_silver(bronze.read(), warehouse)


def _build_sheet_layers(warehouse: Warehouse) -> None:
    file_sheets = sheets.validate_sheets(
        read_current_files(warehouse), col("file_format") == "xml"
    )
    export_sheets = sheets.validate_sheets(read_current_records(warehouse))
    with materialized(file_sheets.union(export_sheets)) as validated:
        valid_sheets = warehouse.replace(
            layouts.SILVER_SHEETS, sheets.select_valid_sheets(validated)
        ).read()
        tables = {
            layouts.GOLD_SHEETS[grain]: sheets.aggregate_sheet_totals(
                valid_sheets, grain
            )
            for grain in GRAINS
        }
        tables[layouts.SILVER_SHEET_ERRORS] = sheets.select_invalid_sheets(validated)
        write_tasks = (
            partial(warehouse.replace, layout, df) for layout, df in tables.items()
        )
        run_together(warehouse.spark, *write_tasks)
