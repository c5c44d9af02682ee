"""Layouts of all warehouse tables.

Merge targets are partitioned by month, because changes cluster in recent months, and then by a hash
bucket of their key. A merge scans only the buckets of its keys and rewrites only the partitions in
which rows are replaced or deleted.
"""

from sheetmill.functions.records import RECORD_TYPE
from sheetmill.sources.datasets import SCHEMAS
from sheetmill.sources.flat_output import VERSION_COLUMNS
from sheetmill.sources.tables import TableLayout, Partitioning

LINE_KEY = ("source_file", "line_no")


def _partition_by_utc(
    grain: str, partition_column: str, timestamp_column: str
) -> Partitioning:
    utc_date = (
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_column}) / 86400)))"
    )
    return Partitioning(partition_column, "date", f"trunc({utc_date}, '{grain}')")


PARSED_DOCUMENTS = TableLayout("parsed_documents", SCHEMAS["parsed_documents"])

LEDGER = TableLayout("ledger", SCHEMAS["processing_ledger"])
LEDGER_STATUS = TableLayout(
    "ledger_status",
    LEDGER.columns,
    key=("pdf_source_file_name",),
    partitioning=_partition_by_utc("month", "entry_month", "processing_timestamp"),
    bucketed_by="pdf_source_file_name",
)
LEDGER_STATE = TableLayout(
    "ledger_state",
    f"{LEDGER.columns}, n_rows bigint, last_batch string",
    key=LEDGER_STATUS.key,
    partitioning=LEDGER_STATUS.partitioning,
    bucketed_by=LEDGER_STATUS.bucketed_by,
)
CONVERSION_LOG = TableLayout(
    "conversion_log", f"path string, {LEDGER.columns}, n_fields bigint"
)
CONVERSION_SUCCESSES = TableLayout(
    "conversion_successes",
    "name string, succeeded_at timestamp",
    partitioning=_partition_by_utc("month", "success_month", "succeeded_at"),
    bucketed_by="name",
)
CONVERSION_LATENCY = TableLayout(
    "conversion_latency",
    "path string, name string, uploaded_at timestamp, converted_at timestamp, on_time boolean",
    key=("path",),
    partitioning=_partition_by_utc("month", "upload_month", "uploaded_at"),
    bucketed_by="name",
)

_LOADED_FILE_COLUMNS = (
    "path string, file_format string, modification_time timestamp, length bigint, "
    "loaded_at timestamp"
)
BRONZE_FILES = TableLayout(
    "bronze_files", f"{_LOADED_FILE_COLUMNS}, record {RECORD_TYPE}"
)
BRONZE_QUARANTINE = TableLayout(
    "bronze_quarantine", f"{_LOADED_FILE_COLUMNS}, content string"
)
BRONZE_RESCUED = TableLayout(
    "bronze_rescued", "path string, field_pos int, field string, value string"
)
BRONZE_UNRECOVERABLE = TableLayout(
    "bronze_unrecoverable", "path string, file_format string, content string"
)
BRONZE_RECORDS = TableLayout(
    "bronze_records",
    "path string, source_file string, file_format string, loaded_at timestamp, "
    f"record {RECORD_TYPE}, {VERSION_COLUMNS}",
)
BRONZE_LINES = TableLayout("bronze_lines", SCHEMAS["bronze_lines"])
LABEL_MAPPING = TableLayout(
    "label_mapping",
    "field string, n_documents bigint, mapped_field string, silver_column string, "
    "method string, agreement double",
)

RULE_OUTCOMES = TableLayout(
    "rule_outcomes", "rule_name string, n_failed bigint, outcome string"
)

SILVER_LINES = TableLayout(
    "silver_lines",
    SCHEMAS["posted_hours"],
    key=LINE_KEY,
    partitioning=Partitioning("work_month", "date", "trunc(work_date, 'month')"),
    sorted_by=("employee_id",),
    bucketed_by="source_file",
)
SILVER_ERRORS = TableLayout(
    "silver_errors",
    f"{SCHEMAS['bronze_lines']}, failed_rules array<string>",
    key=LINE_KEY,
    # Few lines fail validation, so monthly partitions would only create many small files.
    partitioning=_partition_by_utc("year", "load_year", "loaded_at"),
    bucketed_by="source_file",
)
SILVER_RULE_METRICS = TableLayout(
    "silver_rule_metrics",
    "rule_name string, on_failure string, n_checked bigint, n_failed bigint, n_failed_kept bigint",
)
LINE_HISTORY = TableLayout(
    "line_history",
    "source_file string, line_no bigint, version int, employee_id bigint, work_date date, "
    "hours decimal(18,2), rate decimal(18,2), status string, "
    "valid_from timestamp, valid_to timestamp",
)
SILVER_SHEETS = TableLayout(
    "silver_sheets",
    "path string, employee_id bigint, period_start date, hours decimal(18,2)",
)
SILVER_SHEET_ERRORS = TableLayout(
    "silver_sheet_errors",
    "path string, employee_id string, hours string, period_start date, failed_rules array<string>",
)

# Gold tables use exact decimals so that totals match regardless of how they are rolled up.
_TOTALS_COLUMNS = (
    "hours decimal(38,2), amount decimal(38,4), n_lines bigint, n_missing bigint"
)
GOLD_WEEKLY = TableLayout(
    "gold_weekly",
    f"employee_id bigint, week_start date, iso_week int, {_TOTALS_COLUMNS}, n_days bigint",
    key=("employee_id", "week_start"),
    partitioning=Partitioning("iso_year", "int", "extract(yearofweek from week_start)"),
    sorted_by=("week_start",),
)
GOLD_MONTHLY = TableLayout(
    "gold_monthly",
    f"employee_id bigint, {_TOTALS_COLUMNS}",
    partitioning=Partitioning("month_start", "date", "month_start"),
)
GOLD_YEARLY = TableLayout(
    "gold_yearly",
    f"employee_id bigint, {_TOTALS_COLUMNS}, n_months bigint",
    partitioning=Partitioning("work_year", "int", "work_year"),
)
GOLD_SHEETS = {
    grain: TableLayout(
        f"gold_sheets_{grain}ly",
        "employee_id bigint, grain_start date, hours decimal(38,2), n_sheets bigint, "
        "n_missing bigint",
    )
    for grain in ("week", "month", "year")
}

REJECTION_RISKS = TableLayout(
    "rejection_risks", "source_file string, rejected boolean, risk double"
)

# Tables that accumulate files with every merge or batch.
MERGE_TARGETS = (
    SILVER_LINES,
    SILVER_ERRORS,
    LEDGER_STATUS,
    LEDGER_STATE,
    CONVERSION_LATENCY,
    CONVERSION_SUCCESSES,
)

_UPDATE_GROUPS = (
    (SILVER_LINES, SILVER_ERRORS, GOLD_WEEKLY, GOLD_MONTHLY, GOLD_YEARLY),
    (CONVERSION_LATENCY, CONVERSION_SUCCESSES),
)


def get_update_group(layout: TableLayout) -> tuple[TableLayout, ...]:
    """Return the layouts of a table and of any tables that may be updated together with it."""
    return next((group for group in _UPDATE_GROUPS if layout in group), (layout,))
