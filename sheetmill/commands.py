"""CLI command handlers. Each handler's docstring is used as its help text."""

import inspect
from argparse import Namespace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sheetmill.operators.day_lines import as_bronze_lines
from sheetmill.operators.extraction import wide_records
from sheetmill.operators.ledger import (
    failures,
    first_successes,
    pending_files,
    status_counts,
)
from sheetmill.operators.printed_sheets import printed_day_lines
from sheetmill.plans import medallion
from sheetmill.plans.bronze import enforce_rules, rescue_files
from sheetmill.plans.conversion import (
    ensure_parsed_documents,
    convert_documents,
    convert_resubmitted_documents,
    convert_to_named_files,
    parse_uploads,
    resume_conversion,
)
from sheetmill.plans.export import write_wide_table
from sheetmill.plans.gold import build_gold, read_week
from sheetmill.plans.ledger import Ledger, reconcile_uploads, upsert_status
from sheetmill.plans.rejection import score_with_saved_model, train_rejection_model
from sheetmill.plans.silver import merge_corrections
from sheetmill.queries import (
    bronze,
    conversion,
    dashboards,
    extraction,
    gold,
    ledger,
    silver,
    streams,
    uploads,
)
from sheetmill.sources import folders
from sheetmill.sources.datasets import read_table, stream_table
from sheetmill.sources.flat_output import OutputFolder
from sheetmill.sources.layouts import (
    BRONZE_QUARANTINE,
    LEDGER,
    MERGE_TARGETS,
    SILVER_LINES,
)
from sheetmill.sources.scratch import materialized
from sheetmill.sources.tables import CatalogTable
from sheetmill.sources.warehouse import Warehouse
from sheetmill.streaming.files import convert_arriving_documents, load_arriving_files
from sheetmill.streaming.ledger import maintain_ledger_state, track_conversion_latency
from sheetmill.streaming.lines import upsert_silver_stream

_INPUTS = ("lines", "uploads", "parsed", "entries")
_QUERY_MODULES = (
    bronze,
    conversion,
    dashboards,
    extraction,
    gold,
    ledger,
    silver,
    streams,
    uploads,
)

QUERIES = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


class Job:
    """Resolves a command's inputs and outputs from its CLI options."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self.options = options
        self.run_time = getattr(options, "run_time", None) or datetime.now(UTC)

    def warehouse(self) -> Warehouse:
        """Return the warehouse. By default, a new one derives its bucket count from input size."""
        input_paths = [
            path for name in _INPUTS if (path := getattr(self.options, name, None))
        ]
        return Warehouse(
            self.spark, self.options.warehouse, self.options.buckets, input_paths
        )

    def output(self) -> OutputFolder:
        """Return the output folder for exported records."""
        return OutputFolder(self.spark, self.options.output)

    def ledger(self) -> Ledger:
        """Return the ``--ledger-table`` catalog table if set, otherwise the warehouse ledger."""
        name = self.options.ledger_table
        return (
            CatalogTable(self.spark, name, LEDGER)
            if name
            else self.warehouse().table(LEDGER)
        )

    def uploads(self, as_stream: bool = False) -> DataFrame:
        """Read the uploaded files with their binary content."""
        return self._files(self.options.uploads, "pdf_files", as_stream)

    def flat_files(self, as_stream: bool = False) -> DataFrame:
        """Read the single-record flat files and decode their content as text."""
        return folders.decode_content(
            self._files(self.options.flat_files, "flat_files", as_stream)
        )

    def flat_folder(self) -> OutputFolder | None:
        """Return the flat file folder, or None if ``--flat-files`` is a Parquet table."""
        path = self.options.flat_files
        return None if _is_parquet_path(path) else OutputFolder(self.spark, path)

    def sources(self, as_stream: bool = False) -> DataFrame:
        """Read externally parsed documents if ``--parsed`` is set, otherwise the uploads."""
        if self.options.parsed:
            return self.table(
                self.options.parsed, "parsed_documents", as_stream, spread=True
            )
        return self.uploads(as_stream)

    def documents(self, as_stream: bool = False) -> DataFrame:
        """Return the sources as parsed documents, parsing them if needed."""
        return ensure_parsed_documents(self.sources(as_stream))

    def lines(self, as_stream: bool = False) -> DataFrame:
        """Read raw day lines from ``--lines`` if set, otherwise extract them from the sources."""
        if self.options.lines:
            return self.table(
                self.options.lines, "bronze_lines", as_stream, spread=True
            )
        extract_lines = as_bronze_lines if self.options.parsed else printed_day_lines
        return extract_lines(self.sources(as_stream))

    def table(
        self, path: str, name: str, as_stream: bool = False, spread: bool = False
    ) -> DataFrame:
        """Read a Parquet table using the schema of the input table ``name``."""
        return (stream_table if as_stream else read_table)(
            self.spark, path, name, spread
        )

    def present(self, df: DataFrame) -> None:
        """Write the result to Parquet if ``--save-to`` is set, otherwise show the first rows."""
        if self.options.save_to:
            df.write.parquet(self.options.save_to)
        else:
            df.show(truncate=60)

    def _files(self, path: str, name: str, as_stream: bool) -> DataFrame:
        if _is_parquet_path(path):
            return self.table(path, name, as_stream)
        return (folders.stream_files if as_stream else folders.read_files)(
            self.spark, path
        )


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def parse(job: Job) -> None:
    """Parse all uploads and store the parsed documents."""
    parse_uploads(job.uploads(), job.warehouse())


def pivot(job: Job) -> None:
    """Write a wide table with one row per PDF and one column per extracted field."""
    with materialized(wide_records(job.documents())) as records:
        write_wide_table(records, job.warehouse())


def convert(job: Job) -> None:
    """Run a full conversion: export every PDF's record and rebuild the ledger."""
    convert_documents(job.sources(), job.output(), job.ledger(), job.run_time)


def resume(job: Job) -> None:
    """Convert only the PDFs that are not marked as completed in the ledger."""
    ledger_table = job.ledger()
    uploads_path = job.options.uploads
    if uploads_path and not _is_parquet_path(uploads_path):
        filter_pending = partial(pending_files, ledger=ledger_table.read())
        sources = folders.read_files(job.spark, uploads_path, only=filter_pending)
    else:
        sources = job.sources()
    resume_conversion(sources, job.output(), ledger_table, job.run_time)


def reconvert(job: Job) -> None:
    """Convert new and resubmitted timesheets, and update the ledger and bronze."""
    changes = convert_resubmitted_documents(
        job.sources(), job.output(), job.warehouse(), job.run_time
    )
    changes.groupBy("change").count().orderBy("change").show()


def export_files(job: Job) -> None:
    """Export each PDF's record to a separate file named by period, and rebuild the ledger."""
    convert_to_named_files(
        job.sources(), job.options.output, job.ledger(), job.run_time
    )


def reconcile(job: Job) -> None:
    """Log whether each PDF's period has an output, and upsert the status table."""
    outputs = folder.listing() if (folder := job.flat_folder()) else job.flat_files()
    result = reconcile_uploads(job.uploads(), outputs, job.ledger(), job.run_time)
    upsert_status(job.warehouse(), job.ledger().read(), result.entries)


def report(job: Job) -> None:
    """Show status counts, sample failures and the first successes from the ledger."""
    entries = job.ledger().read()
    for build_report in (status_counts, failures, first_successes):
        build_report(entries).show(truncate=False)


def run_all(job: Job) -> None:
    """Run the end-to-end pipeline: flat files, ledger, bronze, silver and gold."""
    run_pipeline = (
        medallion.documents_to_gold if job.options.parsed else medallion.pdfs_to_gold
    )
    run_pipeline(job.sources(), job.output(), job.warehouse(), job.run_time)


def load_files(job: Job) -> None:
    """Load new flat files into bronze, silver and gold, and recover quarantined files."""
    warehouse = job.warehouse()
    if folder := job.flat_folder():
        medallion.load_folder_to_gold(folder, warehouse, job.run_time)
    else:
        medallion.load_flat_files_to_gold(job.flat_files(), warehouse, job.run_time)
    rescue_files(warehouse.table(BRONZE_QUARANTINE).read(), warehouse)


def enforce(job: Job) -> int:
    """Validate raw day lines against quality rules. Exit with 1 if a rule blocks publishing."""
    rules = job.table(job.options.rules, "quality_rules")
    result = enforce_rules(job.lines(), rules, job.warehouse())
    result.outcomes.orderBy("rule_name").show(truncate=False)
    return 0 if result.published else 1


def refresh(job: Job) -> None:
    """Rebuild silver, its error table and all gold tables from raw day lines."""
    medallion.refresh_medallion(job.lines(), job.warehouse())


def map_labels(job: Job) -> None:
    """Rebuild silver and gold from documents using an inferred or saved label mapping."""
    warehouse = job.warehouse()
    mapping_path = job.options.mapping
    mapping = job.spark.read.parquet(mapping_path) if mapping_path else None
    silver_table = medallion.mapped_documents_to_silver(
        job.documents(), warehouse, mapping
    )
    build_gold(silver_table.read(), warehouse)


def merge(job: Job) -> None:
    """Merge new and corrected day lines into silver, and refresh the affected gold periods."""
    merge_corrections(job.lines(), job.warehouse())


def compact(job: Job) -> None:
    """Compact the small files left by merge and streaming jobs. Stop those jobs first."""
    warehouse = job.warehouse()
    for layout in MERGE_TARGETS:
        print(f"{layout.name}: {len(warehouse.compact(layout))} partitions rewritten")


def week(job: Job) -> None:
    """Report hours per employee for one week."""
    job.present(read_week(job.warehouse(), job.options.day))


def train(job: Job) -> None:
    """Train the timesheet rejection model on silver and save it."""
    warehouse = job.warehouse()
    train_rejection_model(
        warehouse.table(SILVER_LINES).read(), warehouse, job.options.cutoff
    )


def score(job: Job) -> None:
    """Score the rejection risk of every timesheet in silver with a saved model."""
    lines = job.warehouse().table(SILVER_LINES).read()
    job.present(score_with_saved_model(lines, job.options.model))


def watch_documents(job: Job) -> None:
    """Convert and log PDFs as they arrive."""
    convert_arriving_documents(
        job.documents(as_stream=True),
        job.output(),
        job.warehouse(),
        interval=job.options.interval,
    ).awaitTermination()


def watch_files(job: Job) -> None:
    """Load flat files into bronze as they arrive."""
    if (folder := job.flat_folder()) and folder.is_marked():
        raise ValueError(
            f"{folder.path} holds packed exports; load-files takes each new one once"
        )
    files = job.flat_files(as_stream=True)
    load_arriving_files(files, job.warehouse(), job.options.interval).awaitTermination()


def watch_lines(job: Job) -> None:
    """Upsert day lines into silver as they arrive, and refresh gold."""
    upsert_silver_stream(
        job.lines(as_stream=True),
        job.warehouse(),
        with_gold=True,
        interval=job.options.interval,
    ).awaitTermination()


def watch_ledger(job: Job) -> None:
    """Update each PDF's current status as ledger entries arrive."""
    entries = job.table(job.options.entries, "processing_ledger", as_stream=True)
    maintain_ledger_state(
        entries, job.warehouse(), job.options.interval
    ).awaitTermination()


def watch_latency(job: Job) -> None:
    """Track which uploads are converted within two days."""
    entries = job.table(job.options.entries, "processing_ledger", as_stream=True)
    track_conversion_latency(
        job.uploads(as_stream=True),
        entries,
        job.warehouse(),
        interval=job.options.interval,
    ).awaitTermination()


def query(job: Job) -> None:
    """Run a predefined query on a folder of input tables."""
    job.present(QUERIES[job.options.name](job.spark, job.options.data))
