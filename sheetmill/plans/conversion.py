"""Jobs that convert PDFs to flat files and update the ledger: full, resumed and resubmission runs.

Every job accepts either parsed documents or uploaded files, which go through the built-in parser.
Documents are parsed once per run. Downstream steps read the much smaller materialized records.
"""

import logging
from dataclasses import dataclass
from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from sheetmill.functions.calendar import as_utc, get_run_date
from sheetmill.operators.extraction import (
    extract_pdfs,
    filter_pdfs,
    filter_extracted_records,
)
from sheetmill.operators.frames import MAX_BROADCAST_BYTES, apply_join_hint
from sheetmill.operators.ledger import (
    TIMESTAMP_COLUMN,
    build_entries,
    build_conversion_entries,
    pending_files,
    enforce_required_columns,
)
from sheetmill.operators.naming import DEFAULT_FORMAT
from sheetmill.operators.pdf_layout import parse_pdfs
from sheetmill.operators.reconciliation import select_preferred_outputs, reconcile
from sheetmill.plans.bronze import load_exports
from sheetmill.plans.export import (
    export_named_files,
    export_records,
    plan_named_files,
    record_digest,
)
from sheetmill.plans.ledger import (
    Ledger,
    LedgerWriteResult,
    count_entries,
    log_entries,
    reconcile_uploads,
)
from sheetmill.sources import folders
from sheetmill.sources.flat_output import (
    ExportMetadata,
    OutputFolder,
    get_latest_versions,
)
from sheetmill.sources.layouts import LEDGER, PARSED_DOCUMENTS
from sheetmill.sources.scratch import materialize, materialized
from sheetmill.sources.tables import Table
from sheetmill.sources.warehouse import Warehouse

_RESENT = "resent"
_FAILURES_LOGGED = 20

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConversionResult:
    """Export metadata and ledger write result of a conversion run."""

    export: ExportMetadata
    logged: LedgerWriteResult


@dataclass(frozen=True)
class NamedConversionResult(ConversionResult):
    """Conversion result with each record's ``file_path`` or ``error_message`` and a file listing."""

    records: DataFrame
    files: DataFrame


def parse_uploads(files: DataFrame, warehouse: Warehouse) -> Table:
    """Parse the layout of every uploaded file and overwrite the parsed documents table."""
    return warehouse.replace(PARSED_DOCUMENTS, parse_pdfs(files))


def ensure_parsed_documents(sources: DataFrame) -> DataFrame:
    """Return the input unchanged if it is already parsed; otherwise parse the PDFs in it."""
    return (
        sources
        if "parsed_content" in sources.columns
        else parse_pdfs(filter_pdfs(sources))
    )


def convert_documents(
    sources: DataFrame, output: OutputFolder, ledger: Ledger, run_time: datetime
) -> ConversionResult:
    """Export every PDF's record and rebuild the ledger by reconciling PDFs with the outputs.

    This is a full refresh. A PDF counts as processed if any output exists for its period. Each
    entry's ``has_record`` indicates whether the document itself was exported.
    """
    output.check()
    ledger.replace(ledger.no_rows())
    output.begin()
    with materialized(extract_pdfs(ensure_parsed_documents(sources))) as extracted:
        export = export_records(
            filter_extracted_records(extracted), output, get_run_date(run_time)
        )
        exported = output.manifest([None]).filter(isnull("error_message"))
        pdfs = extracted.select("path", (col("outcome") == "ok").alias("has_record"))
        with materialized(select_preferred_outputs(exported)) as preferred_outputs:
            ledger_result = log_entries(
                reconcile(pdfs, preferred_outputs, run_time, "has_record"), ledger
            )
    return ConversionResult(export, ledger_result)


def convert_to_named_files(
    sources: DataFrame, folder: str, ledger: Ledger, run_time: datetime
) -> NamedConversionResult:
    """Write one file per record, named by period, and rebuild the ledger from the folder listing."""
    extracted = materialize(extract_pdfs(ensure_parsed_documents(sources)))
    planned_files = plan_named_files(
        filter_extracted_records(extracted), folder, get_run_date(run_time)
    )
    ledger.replace(ledger.no_rows())
    export = export_named_files(planned_files, folder)
    records = planned_files.select("path", "file_path", "error_message")
    if export.failed:
        for failure in records.filter(isnull("file_path")).take(_FAILURES_LOGGED):
            log.error("%s wasn't written: %s", failure.path, failure.error_message)
    files = folders.read_files(ledger.spark, folder)
    ledger_result = reconcile_uploads(extracted, files, ledger, run_time)
    return NamedConversionResult(export, ledger_result, records, files)


def resume_conversion(
    sources: DataFrame,
    output: OutputFolder,
    ledger: Ledger,
    run_time: datetime,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> ConversionResult:
    """Parse and convert only the PDFs still pending in the ledger, preserving existing results.

    Records are written, then committed to the manifest, then logged in the ledger. On restart, an
    uncommitted batch is rewritten in place, and a record already exported with the same digest is
    only logged, so an interruption at any step causes no data loss or duplicates.
    """
    with materialized(pending_files(sources, ledger.read()).select("path")) as pending:
        pending_paths = apply_join_hint(pending, "path", max_broadcast_bytes)
        pending_sources = sources.join(pending_paths, "path", "left_semi")
        with materialized(
            extract_pdfs(ensure_parsed_documents(pending_sources))
        ) as extracted:
            records = filter_extracted_records(extracted).withColumn(
                "digest", record_digest()
            )
            records_to_export = records.join(
                output.current(), ["path", "digest"], "left_anti"
            )
            batch = _next_batch_name(output, "resume")
            export = export_records(
                records_to_export, output, get_run_date(run_time), batch
            )
            latest_versions = get_latest_versions(output.manifest())
            entries = materialize(
                build_conversion_entries(extracted, latest_versions, run_time)
            )

    existing_entries = enforce_required_columns(
        ledger.read().filter(col(TIMESTAMP_COLUMN) == lit(as_utc(run_time)))
    )
    ledger.append(enforce_required_columns(entries).exceptAll(existing_entries))
    return ConversionResult(export, count_entries(entries))


def convert_resubmitted_documents(
    sources: DataFrame,
    output: OutputFolder,
    warehouse: Warehouse,
    run_time: datetime,
    output_format: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Sync the outputs, ledger and bronze layer with the latest readable version of each sheet.

    PDFs with the same filename are versions of one sheet. Only new or changed records are written,
    superseding the sheet's earlier records. Each step resumes any work left by an interrupted run.
    Returns each sheet's ``filename``, ``n_versions`` and ``change`` (inserted, updated or kept).
    """
    extracted = extract_pdfs(ensure_parsed_documents(sources), "modification_time")
    readable_version = when(
        col("outcome") == "ok", struct("modification_time", "path", "record")
    )
    latest_versions = (
        extracted.groupBy("filename")
        .agg(F.count("*").alias("n_versions"), F.max(readable_version).alias("last"))
        .filter(isnotnull("last"))
        .select("filename", "n_versions", "last.path", "last.record")
    )
    existing = (
        output.current()
        .groupBy("filename")
        .agg(F.count("*").alias("n"), F.min("digest").alias("digest"))
    )
    is_unchanged = (col("n") == 1) & (col("digest") == record_digest())
    change_type = (
        when(isnull("n"), "inserted").when(is_unchanged, "kept").otherwise("updated")
    )
    sheets = materialize(
        latest_versions.join(existing, "filename", "left").withColumn(
            "change", change_type
        )
    )

    if not (changed := sheets.filter(col("change") != "kept")).isEmpty():
        batch = _next_batch_name(output, _RESENT)
        export_records(
            changed,
            output,
            get_run_date(run_time),
            batch,
            (),
            output_format,
            by_name=True,
        )
    for batch in output.sealed_batches():
        if batch and batch.startswith(_RESENT):
            _log_batch_if_absent(output, batch, warehouse.table(LEDGER), run_time)
    load_exports(output, warehouse, run_time)
    return sheets.select("filename", "n_versions", "change")


def _next_batch_name(output: OutputFolder, kind: str) -> str:
    committed_batches = set(output.sealed_batches())
    return next(
        name
        for number in count(1)
        if (name := f"{kind}-{number:05d}") not in committed_batches
    )


def _log_batch_if_absent(
    output: OutputFolder, batch: str, ledger: Table, run_time: datetime
) -> None:
    if not ledger.has_batch(batch_id := f"{batch}-{output.export(batch).stamp}"):
        entries = build_entries(
            output.manifest([batch]), col("error_message"), run_time
        )
        ledger.append_once(enforce_required_columns(entries), batch_id)
