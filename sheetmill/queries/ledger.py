"""Queries that reconcile uploads with outputs and report on the processing ledger."""

from pyspark.sql import DataFrame, SparkSession

from sheetmill.operators import ledger, reconciliation, turnaround
from sheetmill.operators.changes import describe_changes
from sheetmill.plans.ledger import reconcile_uploads, upsert_status
from sheetmill.queries.common import (
    RUN_TIME,
    load_flat_files_for_parsing,
    create_scratch_warehouse,
)
from sheetmill.sources.datasets import load
from sheetmill.sources.layouts import LEDGER, LEDGER_STATUS
from sheetmill.sources.scratch import materialize


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match PDFs to outputs by period, record the results and return the new ledger entries."""
    table = create_scratch_warehouse(spark, data_dir).table(LEDGER)
    uploads = _load_uploads(spark, data_dir)
    outputs = _load_outputs(spark, data_dir)
    return reconcile_uploads(uploads, outputs, table, RUN_TIME).entries


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a new reconciliation into the status table and return rows with their change type."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    existing_entries = _load_ledger(spark, data_dir)
    uploads = _load_uploads(spark, data_dir)
    preferred_outputs = _materialize_preferred_outputs(spark, data_dir)
    upsert_status(
        warehouse,
        existing_entries,
        reconciliation.reconcile(uploads, preferred_outputs, RUN_TIME),
    )
    before = ledger.get_latest_entries(existing_entries)
    after = warehouse.table(LEDGER_STATUS).read()
    changes = describe_changes(before, after, LEDGER_STATUS.key, ledger.OUTCOME_COLUMNS)
    return changes.select(*ledger.COLUMNS, "change")


def reconcile_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PDFs whose period has an output."""
    return reconciliation.find_matched_pdfs(
        _load_uploads(spark, data_dir), _materialize_preferred_outputs(spark, data_dir)
    )


def reconcile_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PDFs with no output for their period or no period in their file name."""
    return reconciliation.find_unmatched_pdfs(
        _load_uploads(spark, data_dir), _materialize_preferred_outputs(spark, data_dir)
    )


def reconcile_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each PDF matches an output by source file name or only by period."""
    outputs = load_flat_files_for_parsing(spark, data_dir)
    return reconciliation.reconcile_by_source(_load_uploads(spark, data_dir), outputs)


def output_period_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preferred output file for each period."""
    return _materialize_preferred_outputs(spark, data_dir)


def output_format_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count output files per format and in total."""
    return reconciliation.output_format_counts(_load_outputs(spark, data_dir))


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare input and output file counts for each period."""
    return reconciliation.period_coverage(
        _load_uploads(spark, data_dir), _materialize_preferred_outputs(spark, data_dir)
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of summary metrics for a run."""
    uploads = _load_uploads(spark, data_dir)
    outputs = _load_outputs(spark, data_dir)
    return reconciliation.run_summary(uploads, outputs, _load_ledger(spark, data_dir))


def ledger_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ledger rows by status and format, with a subtotal for each status."""
    return ledger.status_counts(_load_ledger(spark, data_dir))


def ledger_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all failed processing attempts."""
    return ledger.failures(_load_ledger(spark, data_dir))


def ledger_first_successes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest successful processing attempts."""
    return ledger.first_successes(_load_ledger(spark, data_dir))


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PDFs that were never processed or whose latest attempt failed."""
    return ledger.pending_files(
        _load_uploads(spark, data_dir), _load_ledger(spark, data_dir)
    )


def ledger_retry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the processing attempts for each file."""
    return ledger.summarize_retries(_load_ledger(spark, data_dir))


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ledger rows that are internally inconsistent or reference missing files."""
    uploads = _load_uploads(spark, data_dir)
    outputs = _load_outputs(spark, data_dir)
    return ledger.audit_entries(_load_ledger(spark, data_dir), uploads, outputs)


def backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of uploaded, processed and pending PDFs."""
    return turnaround.backlog_by_day(
        _load_uploads(spark, data_dir), _load_ledger(spark, data_dir)
    )


def _load_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "pdf_files")


def _load_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "flat_files")


def _load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "processing_ledger")


def _materialize_preferred_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the preferred output for each period.

    This tells the planner how small the result is, so it avoids shuffling the uploads.
    """
    output_names = reconciliation.get_output_names(_load_outputs(spark, data_dir))
    return materialize(reconciliation.select_preferred_outputs(output_names))
