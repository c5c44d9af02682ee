"""Silver transforms for day lines: parsing, validation, deduplication and audits.

Lines are parsed and validated before the single shuffle that selects each line's latest delivery.
Only invalid lines retain their raw text, so long comments on valid lines are never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    lag,
    lit,
    lower,
    max_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from sheetmill.functions.arrays import true_condition_names
from sheetmill.functions.calendar import utc_date
from sheetmill.functions.text import is_filled, trimmed_or_null
from sheetmill.functions.values import (
    fill_unknown,
    read_date,
    read_id,
    read_number,
    read_timestamp,
)
from sheetmill.operators.expectations import (
    WARN,
    Expectation,
    count_rule_failures,
    passes_rules,
    with_failed_rules,
    with_warnings,
)
from sheetmill.operators.frames import (
    cast_to_double,
    repartition_by_key,
    is_frequent,
    join_lookup,
    union_all,
)
from sheetmill.sources.layouts import LINE_KEY
from sheetmill.sources.scratch import materialize

DELIVERY_KEY = (*LINE_KEY, "loaded_at")
VALUE_COLUMNS = (
    "employee_id",
    "site",
    "buyer",
    "supplier",
    "status",
    "submitted_at",
    "work_date",
    "task",
    "hours",
    "rate",
)

_TEXT_COLUMNS = ("site", "buyer", "supplier", "status", "task")
_LINES_PER_BLOCK = 16

# Maps each typed column to its bronze source column and parser.
_COLUMN_PARSERS = {
    "employee_id": ("employee_id", read_id),
    "submitted_at": ("submit_date", read_timestamp),
    "work_date": ("work_date", read_date),
    "hours": ("hours", read_number),
    "rate": ("rate", read_number),
}


def get_line_expectations() -> list[Expectation]:
    """Return the silver data quality rules for parsed lines, applied before filling null numbers."""
    return [
        Expectation("all_parsed", expr("size(unparsed) = 0")),
        Expectation("date_known", expr("work_date IS NOT NULL")),
        Expectation("employee_known", expr("employee_id IS NOT NULL")),
        Expectation("hours_range", expr("hours IS NULL OR hours BETWEEN 0 AND 24")),
        Expectation("rate_range", expr("rate IS NULL OR rate >= 0")),
        Expectation("hours_present", expr("hours IS NOT NULL"), WARN),
        Expectation("rate_present", expr("rate IS NOT NULL"), WARN),
        Expectation(
            "submitted_after_work", utc_date("submitted_at") >= col("work_date"), WARN
        ),
    ]


def parse_lines(bronze: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Normalize and parse each bronze row; ``unparsed`` lists the columns that failed to parse."""
    values = {name: trimmed_or_null(col(name)) for name in _TEXT_COLUMNS}
    values["status"] = lower(values["status"])
    values |= {
        name: parse(col(source)) for name, (source, parse) in _COLUMN_PARSERS.items()
    }
    parse_failures = {
        source: isnull(f"typed_{name}") & is_filled(col(source))
        for name, (source, _) in _COLUMN_PARSERS.items()
    }
    return bronze.withColumns(
        {f"typed_{name}": value for name, value in values.items()}
    ).select(
        *DELIVERY_KEY,
        *(col(f"typed_{name}").alias(name) for name in VALUE_COLUMNS),
        true_condition_names(parse_failures).alias("unparsed"),
        *passthrough_columns,
    )


def parse_distinct_deliveries(bronze: DataFrame) -> DataFrame:
    """Parse all deliveries of every line and drop exact duplicates."""
    return parse_lines(bronze).distinct()


def validate_lines(bronze: DataFrame) -> DataFrame:
    """Parse and validate bronze rows, adding ``failed_rules`` and, if invalid, ``raw`` values."""
    raw = struct(*(name for name in bronze.columns if name not in DELIVERY_KEY))
    parsed = parse_lines(bronze.withColumn("raw", raw), "raw")
    validated = with_failed_rules(parsed, get_line_expectations())
    return validated.withColumn("raw", when(~passes_rules(), col("raw")))


def validate_latest_lines(bronze: DataFrame) -> DataFrame:
    """Return the :func:`validate_lines` row for each line's latest delivery, valid or not.

    Spark also applies the one-row-per-line limit on the map side, so each task shuffles at most
    one row even for a line with very many deliveries.
    """
    latest_first = Window.partitionBy(*LINE_KEY).orderBy(desc("loaded_at"))
    ranked = validate_lines(bronze).withColumn(
        "recency", row_number().over(latest_first)
    )
    return ranked.filter(col("recency") == 1).drop("recency")


def line_block(source_file: Column, line_no: Column) -> Column:
    """Return a partition key shared by a small block of consecutive lines in a sheet.

    These lines have most values in common, so colocating them greatly improves shuffle compression.
    """
    return xxhash64(source_file, call_function("div", line_no, lit(_LINES_PER_BLOCK)))


def match_latest_to_stored(
    bronze: DataFrame, stored: DataFrame, in_large_file: Column, n_rows: int
) -> DataFrame:
    """Return :func:`validate_latest_lines` rows, each with an array of its line's ``stored`` values.

    Both inputs, ``n_rows`` in total, are matched in a single shuffle on :func:`line_block`. Large
    files are first deduplicated to their latest deliveries, so a line with very many deliveries
    can't skew a partition.
    """
    small_file_lines = validate_lines(bronze.filter(~in_large_file))
    rows = union_all(
        [small_file_lines, validate_latest_lines(bronze.filter(in_large_file)), stored]
    )
    rows = rows.withColumns(
        {"block": line_block(*map(col, LINE_KEY)), "is_delivery": isnull("stored")}
    )
    line_window = Window.partitionBy("block", *LINE_KEY)
    latest_first = line_window.orderBy(desc("is_delivery"), desc("loaded_at"))
    unbounded_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = repartition_by_key(rows, "block", n_rows).withColumns(
        {
            "recency": row_number().over(latest_first),
            "stored": collect_list("stored").over(unbounded_window),
        }
    )
    return ranked.filter("is_delivery AND recency = 1").drop(
        "block", "is_delivery", "recency"
    )


def to_silver_with_rule_results(checked: DataFrame) -> DataFrame:
    """Convert validated lines to silver rows with ``raw``, ``failed_rules`` and ``warnings``."""
    rule_results = with_warnings(checked, get_line_expectations()).drop("unparsed")
    return rule_results.withColumns(
        {name: fill_unknown(col(name)) for name in ("hours", "rate")}
    )


def clean_lines(checked: DataFrame) -> DataFrame:
    """Return the lines that passed validation, with unknown hours and rates set to -1."""
    return (
        to_silver_with_rule_results(checked)
        .filter(passes_rules())
        .select(*DELIVERY_KEY, *VALUE_COLUMNS)
    )


def error_lines(checked: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with all their raw values and failed rules."""
    return checked.filter(~passes_rules()).select(
        *DELIVERY_KEY, "raw.*", "failed_rules"
    )


def compute_rule_metrics(rule_results: DataFrame) -> DataFrame:
    """Count failures per expectation in the output of :func:`to_silver_with_rule_results`."""
    return count_rule_failures(rule_results, get_line_expectations())


def get_line_destinations(silver: DataFrame, errors: DataFrame) -> DataFrame:
    """Union silver lines and parsed error lines, with ``destination`` and ``failed_rules``."""
    columns = [*DELIVERY_KEY, *VALUE_COLUMNS]
    invalid_lines = parse_lines(errors, "failed_rules").withColumn(
        "destination", lit("error")
    )
    valid_lines = silver.select(*columns, lit("silver"), array())
    return invalid_lines.select(*columns, "destination", "failed_rules").union(
        valid_lines
    )


def summarize_error_recovery(bronze: DataFrame) -> DataFrame:
    """Summarize each line that ever failed, with its first valid delivery after the last failure."""
    flagged_deliveries = validate_lines(bronze).select(
        *DELIVERY_KEY, passes_rules().alias("is_good")
    )
    deliveries = materialize(flagged_deliveries.distinct())
    failures = (
        deliveries.filter(~col("is_good"))
        .groupBy(*LINE_KEY)
        .agg(F.max("loaded_at").alias("last_failed_at"))
    )
    loaded_at = col("loaded_at")
    is_invalid = ~col("is_good")
    return (
        join_lookup(deliveries, failures, LINE_KEY, "inner")
        .groupBy(*LINE_KEY)
        .agg(
            count("*").alias("n_deliveries"),
            count_if(is_invalid).alias("n_failed"),
            F.min(when(is_invalid, loaded_at)).alias("first_failed_at"),
            F.min(when(loaded_at > col("last_failed_at"), loaded_at)).alias(
                "recovered_at"
            ),
        )
    )


def audit_lineage(bronze: DataFrame) -> DataFrame:
    """Reconcile each source file's bronze rows as duplicate, superseded, quarantined or clean.

    Nearly all files are small. They are shuffled once into partitions of a target size, and each
    is aggregated within one task. A file too large for one task is aggregated by line across many.
    """
    in_large_file = is_frequent(bronze, "source_file")
    small_file_rows = repartition_by_key(
        _flag_valid_deliveries(bronze.filter(~in_large_file)),
        "source_file",
        bronze.count(),
    )
    large_file_rows = _flag_valid_deliveries(bronze.filter(in_large_file))
    return _summarize_by_file(_compute_row_contributions(small_file_rows)).union(
        _summarize_by_file(_count_by_line(large_file_rows))
    )


def _flag_valid_deliveries(bronze: DataFrame) -> DataFrame:
    return validate_lines(bronze).select(
        *DELIVERY_KEY, "hours", passes_rules().alias("is_good")
    )


def _count_by_line(flagged_deliveries: DataFrame) -> DataFrame:
    return flagged_deliveries.groupBy(*LINE_KEY).agg(
        count("*").alias("n_rows"),
        count_distinct("loaded_at").alias("n_deliveries"),
        lit(1).alias("n_lines"),
        max_by("is_good", "loaded_at").alias("is_good"),
        max_by("hours", "loaded_at").alias("hours"),
    )


def _compute_row_contributions(flagged_deliveries: DataFrame) -> DataFrame:
    """Compute each row's contribution to the counts in :func:`_count_by_line`.

    Only a line's latest row retains its ``is_good`` flag.
    """
    latest_first = Window.partitionBy(*LINE_KEY).orderBy(desc("loaded_at"))
    loaded_at = col("loaded_at")
    is_latest = row_number().over(latest_first) == 1
    is_duplicate = loaded_at.eqNullSafe(lag(loaded_at).over(latest_first))
    return flagged_deliveries.withColumns(
        {
            "n_rows": lit(1),
            "n_deliveries": (loaded_at.isNotNull() & ~is_duplicate).cast("int"),
            "n_lines": is_latest.cast("int"),
            "is_good": when(loaded_at.isNotNull() & is_latest, col("is_good")),
        }
    )


def _summarize_by_file(counts: DataFrame) -> DataFrame:
    is_valid = col("is_good")
    file_summaries = counts.groupBy("source_file").agg(
        F.sum("n_rows").alias("n_bronze"),
        F.sum(col("n_rows") - col("n_deliveries")).alias("n_repeats"),
        F.sum(col("n_deliveries") - col("n_lines")).alias("n_superseded"),
        count_if(is_valid).alias("n_clean"),
        count_if(~is_valid).alias("n_errors"),
        F.sum(when(is_valid, col("hours"))).alias("clean_hours"),
    )
    return cast_to_double(file_summaries, "clean_hours")
