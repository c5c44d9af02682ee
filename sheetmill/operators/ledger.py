"""Build processing ledger entries, find the latest entry per file, and report on them.

A repeatedly failing file can have any number of entries, so per-file logic always uses aggregations
with a map-side combine, never a window partitioned by file name.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    raise_error,
    row_number,
    struct,
    when,
)

from sheetmill.functions.arrays import true_condition_names
from sheetmill.functions.calendar import as_utc
from sheetmill.functions.filenames import file_name
from sheetmill.operators.extraction import filter_pdfs
from sheetmill.operators.frames import join_lookup

NAME = "pdf_source_file_name"
TIMESTAMP_COLUMN = "processing_timestamp"
OUTCOME_COLUMNS = (
    "is_processed",
    "output_file_name",
    "output_file_format",
    "error_message",
)
COLUMNS = (
    NAME,
    "is_processed",
    "output_file_name",
    "output_file_format",
    TIMESTAMP_COLUMN,
    "error_message",
)
REQUIRED_COLUMNS = (NAME, "is_processed", TIMESTAMP_COLUMN)
MAX_MESSAGE_LENGTH = 500


def is_successful() -> Column:
    """Return whether an entry records a success."""
    return col("is_processed") == "Y"


def build_entries(
    files: DataFrame, error: Column, run_time: datetime, *passthrough_cols: str
) -> DataFrame:
    """Build ledger entries, including ``path``, from files with an output name and format.

    If ``error`` is not null, the file is logged as failed and its output columns are null.
    """
    succeeded = error.isNull()
    return files.select(
        "path",
        file_name("path").alias(NAME),
        when(succeeded, "Y").otherwise("N").alias("is_processed"),
        when(succeeded, col("output_file_name")).alias("output_file_name"),
        when(succeeded, col("output_format")).alias("output_file_format"),
        lit(as_utc(run_time)).alias(TIMESTAMP_COLUMN),
        error.substr(1, MAX_MESSAGE_LENGTH).alias("error_message"),
        *passthrough_cols,
    )


def build_conversion_entries(
    extracted: DataFrame,
    manifest: DataFrame,
    run_time: datetime,
    *passthrough_cols: str,
) -> DataFrame:
    """Build entries for extracted PDFs, successful only if the manifest lists them as written.

    Any other PDF is logged as failed, with its export error or the stage at which it was dropped.
    """
    outcomes = extracted.select("path", "outcome").join(manifest, "path", "left")
    error = when(isnull("output_format"), col("outcome")).otherwise(
        col("error_message")
    )
    return build_entries(outcomes, error, run_time, *passthrough_cols)


def enforce_required_columns(entries: DataFrame) -> DataFrame:
    """Select the ledger columns, failing the write if a required column is null.

    Parquet doesn't enforce NOT NULL. A failed write commits nothing.
    """
    null_checks = {
        column: coalesce(column, raise_error(f"a ledger entry has no {column}"))
        for column in REQUIRED_COLUMNS
    }
    return entries.select(*COLUMNS).withColumns(null_checks)


def get_latest_entries(ledger: DataFrame) -> DataFrame:
    """Return the latest entry for each file name, with its entry count as ``n_rows``.

    On equal timestamps a success takes precedence; the other columns break any remaining ties.
    """
    return merge_latest_entries(ledger.withColumn("n_rows", lit(1)))


def merge_latest_entries(partial_results: DataFrame) -> DataFrame:
    """Merge partial :func:`get_latest_entries` results into the result for the whole ledger."""
    latest = F.max(struct(TIMESTAMP_COLUMN, *OUTCOME_COLUMNS))
    per_file = partial_results.groupBy(NAME).agg(
        latest.alias("latest"), F.sum("n_rows").alias("n_rows")
    )
    return per_file.select(NAME, "latest.*", "n_rows").select(*COLUMNS, "n_rows")


def pending_files(uploads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the PDFs that were never attempted or whose latest attempt failed."""
    latest = F.max(struct(TIMESTAMP_COLUMN, "is_processed", "error_message"))
    latest_entries = (
        ledger.groupBy(NAME).agg(latest.alias("latest")).select(NAME, "latest.*")
    )
    pdfs = filter_pdfs(uploads).select("path", file_name("path").alias(NAME))
    return (
        join_lookup(pdfs, latest_entries, [NAME], "left")
        .filter(isnull(TIMESTAMP_COLUMN) | ~is_successful())
        .select(
            "path",
            NAME,
            when(isnull(TIMESTAMP_COLUMN), "never_tried")
            .otherwise("failed")
            .alias("reason"),
            col(TIMESTAMP_COLUMN).alias("last_attempt"),
            col("error_message").alias("last_error"),
        )
    )


def status_counts(ledger: DataFrame) -> DataFrame:
    """Return entry counts grouped and sorted by status and format, with a total per status."""
    group_cols = ["is_processed", "output_file_format"]
    counts = ledger.groupBy(*group_cols).agg(count("*").alias("n_rows"))
    status_total = F.sum("n_rows").over(Window.partitionBy("is_processed"))
    return counts.withColumn("n_status_rows", status_total).orderBy(*group_cols)


def failures(ledger: DataFrame) -> DataFrame:
    """Return every failed attempt with its error message and timestamp."""
    return ledger.filter(col("is_processed") == "N").select(
        NAME, "error_message", TIMESTAMP_COLUMN
    )


def first_successes(ledger: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` earliest successful entries, ranked from 1."""
    report_cols = [NAME, "output_file_name", "output_file_format"]
    earliest = (
        ledger.filter(is_successful()).orderBy(TIMESTAMP_COLUMN, *report_cols).limit(k)
    )
    rank = row_number().over(Window.orderBy(TIMESTAMP_COLUMN, *report_cols))
    return earliest.select(rank.alias("place"), *report_cols, TIMESTAMP_COLUMN)


def summarize_retries(ledger: DataFrame) -> DataFrame:
    """Summarize attempts per file to find stuck files, retries and failures after a success."""
    timestamp = col(TIMESTAMP_COLUMN)
    first_success = col("first_success")
    successes = (
        ledger.filter(is_successful())
        .groupBy(NAME)
        .agg(F.min(timestamp).alias("first_success"))
    )
    attempts = join_lookup(
        ledger.select(*COLUMNS).distinct(), successes, [NAME], "left"
    )
    is_before_success = first_success.isNull() | (timestamp < first_success)
    return attempts.groupBy(NAME).agg(
        count("*").alias("n_attempts"),
        F.min(timestamp).alias("first_attempt"),
        F.max(timestamp).alias("last_attempt"),
        F.min(first_success).alias("first_success"),
        count_if(~is_successful() & is_before_success).alias("failures_before_success"),
        (count_if(~is_successful() & (timestamp > first_success)) > 0).alias(
            "relapsed"
        ),
    )


def audit_entries(
    ledger: DataFrame, uploads: DataFrame, flat_files: DataFrame
) -> DataFrame:
    """Report inconsistent entries and references to missing files, per file name and problem."""

    def with_exists_flag(
        entries: DataFrame, files: DataFrame, join_key: str, flag_col: str
    ) -> DataFrame:
        names = files.select(file_name("path").alias(join_key)).distinct()
        return join_lookup(
            entries, names.withColumn(flag_col, lit(True)), [join_key], "left"
        )

    entries = with_exists_flag(ledger, uploads, NAME, "source_found")
    entries = with_exists_flag(entries, flat_files, "output_file_name", "output_found")
    output_name = col("output_file_name")
    extension = concat(lit("."), "output_file_format")
    checks = {
        "success_without_output": is_successful()
        & (output_name.isNull() | extension.isNull()),
        "success_with_message": is_successful() & isnotnull("error_message"),
        "failure_without_message": (col("is_processed") == "N")
        & isnull("error_message"),
        "format_mismatch": ~output_name.endswith(extension),
        "source_missing": isnull("source_found"),
        "output_missing": output_name.isNotNull() & isnull("output_found"),
    }
    return (
        entries.select(
            NAME,
            TIMESTAMP_COLUMN,
            explode(true_condition_names(checks)).alias("problem"),
        )
        .groupBy(NAME, "problem")
        .agg(count("*").alias("n_rows"), F.max(TIMESTAMP_COLUMN).alias("last_seen"))
    )
