"""Jobs that write the ledger and the status table derived from it."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, struct

from sheetmill.concurrency import run_together
from sheetmill.operators.changes import join_stored_rows
from sheetmill.operators.ledger import (
    OUTCOME_COLUMNS,
    get_latest_entries,
    is_successful,
    enforce_required_columns,
)
from sheetmill.operators.reconciliation import (
    get_output_names,
    select_preferred_outputs,
    reconcile,
)
from sheetmill.sources.layouts import LEDGER_STATUS
from sheetmill.sources.scratch import materialize, materialized
from sheetmill.sources.tables import CatalogTable, Table
from sheetmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Ledger = Table | CatalogTable


@dataclass(frozen=True)
class LedgerWriteResult:
    """A run's ledger entries, including their PDF paths, with success and failure counts."""

    entries: DataFrame
    matched: int
    unmatched: int


def count_entries(entries: DataFrame) -> LedgerWriteResult:
    """Count a run's successful and failed entries and log the totals."""
    matched, unmatched = entries.agg(
        count_if(is_successful()), count_if(~is_successful())
    ).first()
    log.info("logged %d PDFs as processed and %d as not processed", matched, unmatched)
    return LedgerWriteResult(entries, matched, unmatched)


def log_entries(entries: DataFrame, ledger: Ledger) -> LedgerWriteResult:
    """Append a run's entries in a single commit, creating the ledger if it is missing."""
    entries = materialize(entries)
    _, result = run_together(
        ledger.spark,
        partial(ledger.append, enforce_required_columns(entries)),
        partial(count_entries, entries),
    )
    return result


def reconcile_uploads(
    uploads: DataFrame, flat_files: DataFrame, ledger: Ledger, run_time: datetime
) -> LedgerWriteResult:
    """Match uploads to flat files by period and record each PDF's status in the ledger.

    The preferred outputs are materialized first so that the planner knows their size and can
    broadcast them when they are small, which avoids shuffling the uploads.
    """
    with materialized(
        select_preferred_outputs(get_output_names(flat_files))
    ) as preferred_outputs:
        return log_entries(reconcile(uploads, preferred_outputs, run_time), ledger)


def upsert_status(
    warehouse: Warehouse, ledger_rows: DataFrame, entries: DataFrame
) -> None:
    """Upsert reconciliation entries into the status table, which has one row per filename.

    A missing table is initialized with the latest ledger row per filename. Rows whose outcome is
    unchanged are not updated, so the timestamp shows when the current outcome took effect.
    """
    status_table = warehouse.table(LEDGER_STATUS)
    with warehouse.update(LEDGER_STATUS) as update:
        if not status_table.exists():
            update.insert(LEDGER_STATUS, get_latest_entries(ledger_rows))

    with warehouse.update(LEDGER_STATUS) as update:
        source = enforce_required_columns(entries).distinct()
        joined = join_stored_rows(
            source, status_table.read(), LEDGER_STATUS.key, OUTCOME_COLUMNS, "stored"
        )
        has_changed = ~col("stored").eqNullSafe(struct(*OUTCOME_COLUMNS))
        with materialized(joined.filter(has_changed).drop("stored")) as changed_rows:
            update.upsert(LEDGER_STATUS, changed_rows)
