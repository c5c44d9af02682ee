"""Match uploaded PDFs to output files by the period in their file names.

Only the ``path`` column of a listing is read. Outputs are deduplicated to one per period before
being joined to the PDFs, so periods with many files don't cause join fan-out.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from sheetmill.functions.arrays import string_array_literal
from sheetmill.functions.filenames import (
    FLAT_FORMATS,
    file_format,
    file_name,
    is_pdf,
    period_label,
)
from sheetmill.functions.records import FILENAME_FIELD, get_field_value
from sheetmill.operators.bronze import get_valid_files
from sheetmill.operators.extraction import filter_pdfs
from sheetmill.operators.frames import (
    select_with_pushdown_barrier,
    join_lookup,
    union_all,
)
from sheetmill.operators.ledger import NAME, build_entries
from sheetmill.sources.scratch import materialize

# Formats counted in the run summary. Text files are counted but never matched or loaded.
COUNTED_FORMATS = (*FLAT_FORMATS, "txt")


def get_output_names(flat_files: DataFrame) -> DataFrame:
    """Return the ``output_file_name`` of each file in a listing of the output folder."""
    return flat_files.select(file_name("path").alias("output_file_name"))


def select_preferred_outputs(outputs: DataFrame) -> DataFrame:
    """Select one output per period by format preference, breaking ties by greatest file name."""
    name = col("output_file_name")
    # Names repeat heavily across folders, so aggregate first to parse each name only once.
    name_counts = outputs.filter(file_format(name).isNotNull()).groupBy(name).count()
    parsed = select_with_pushdown_barrier(
        name_counts,
        [name, "count"],
        period_label=period_label(name),
        output_format=file_format(name),
    )
    preference = array_position(
        string_array_literal(FLAT_FORMATS), col("output_format")
    )
    preferred_output = F.max(
        struct(preference.alias("preference"), name, "output_format")
    )
    return (
        parsed.filter(isnotnull("period_label"))
        .groupBy("period_label")
        .agg(F.sum("count").alias("n_outputs"), preferred_output.alias("winner"))
        .select(
            "period_label",
            "n_outputs",
            "winner.output_file_name",
            "winner.output_format",
        )
    )


def extract_pdf_periods(uploads: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the path, file name and ``period_label`` of each uploaded PDF."""
    name = file_name("path")
    return select_with_pushdown_barrier(
        filter_pdfs(uploads),
        ["path", name.alias(NAME), *passthrough_cols],
        period_label=period_label(name),
    )


def reconcile(
    uploads: DataFrame,
    preferred_outputs: DataFrame,
    run_time: datetime,
    *passthrough_cols: str,
) -> DataFrame:
    """Build one ledger entry per PDF: processed if its period has an output, otherwise failed."""
    joined = join_lookup(
        extract_pdf_periods(uploads, *passthrough_cols),
        preferred_outputs,
        ["period_label"],
        "left",
    )
    message = format_string(
        "No matching output file found (PDF date: %s)",
        coalesce("period_label", lit("unknown")),
    )
    return build_entries(
        joined, when(isnull("output_file_name"), message), run_time, *passthrough_cols
    )


def find_matched_pdfs(uploads: DataFrame, preferred_outputs: DataFrame) -> DataFrame:
    """Return the PDFs whose period has an output."""
    matched = join_lookup(
        extract_pdf_periods(uploads), preferred_outputs, ["period_label"], "left_semi"
    )
    return matched.select("path", NAME, "period_label")


def find_unmatched_pdfs(uploads: DataFrame, preferred_outputs: DataFrame) -> DataFrame:
    """Return the PDFs whose period has no output, or whose file name contains no period."""
    unmatched = join_lookup(
        extract_pdf_periods(uploads), preferred_outputs, ["period_label"], "left_anti"
    )
    return unmatched.select("path", NAME, "period_label")


def period_coverage(uploads: DataFrame, preferred_outputs: DataFrame) -> DataFrame:
    """Count each period's PDFs and outputs and mark it ``covered``, ``no_output`` or ``orphan``."""
    pdf_counts = (
        extract_pdf_periods(uploads)
        .filter(isnotnull("period_label"))
        .groupBy("period_label")
        .agg(count("*").alias("n_pdfs"))
    )
    coverage = (
        when(isnull("n_outputs"), "no_output")
        .when(isnull("n_pdfs"), "orphan")
        .otherwise("covered")
    )
    periods = pdf_counts.join(preferred_outputs, "period_label", "full").withColumn(
        "coverage", coverage
    )
    return periods.fillna(0, ["n_pdfs", "n_outputs"])


def reconcile_by_source(uploads: DataFrame, flat_files: DataFrame) -> DataFrame:
    """Distinguish PDFs that an output lists as its source from those matched only by period."""
    source_name = get_field_value(col("record"), FILENAME_FIELD).alias(NAME)
    outputs_per_source = (
        get_valid_files(flat_files)
        .groupBy(source_name)
        .agg(count("*").alias("n_own_outputs"))
    )
    preferred_outputs = materialize(
        select_preferred_outputs(get_output_names(flat_files))
    )
    pdfs = join_lookup(
        extract_pdf_periods(uploads), preferred_outputs, ["period_label"], "left"
    )
    match_type = (
        when(isnotnull("n_own_outputs"), "confirmed")
        .when(isnotnull("n_outputs"), "period_only")
        .otherwise("none")
    )
    return (
        join_lookup(pdfs, outputs_per_source, [NAME], "left")
        .select("path", "n_own_outputs", match_type.alias("evidence"))
        .fillna(0, ["n_own_outputs"])
    )


def output_format_counts(flat_files: DataFrame) -> DataFrame:
    """Count output files per format, with the grand total under the format ``all``."""
    formats = flat_files.select(
        file_format(col("path"), COUNTED_FORMATS).alias("output_format")
    )
    counts = formats.dropna().rollup("output_format").agg(count("*").alias("n_files"))
    return counts.fillna("all", ["output_format"])


def run_summary(
    uploads: DataFrame, flat_files: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return a single row of run metrics: input, output, match and ledger counts."""
    path = col("path")
    period_counts = uploads.groupBy(
        period_label(file_name(path)).alias("period_label")
    ).agg(count("*").alias("n_input_files"), count_if(is_pdf(path)).alias("n_pdfs"))
    input_counts = period_counts.join(
        select_preferred_outputs(get_output_names(flat_files)), "period_label", "left"
    ).agg(
        F.sum("n_input_files").alias("n_input_files"),
        F.sum("n_pdfs").alias("n_pdfs"),
        F.sum(when(isnotnull("n_outputs"), col("n_pdfs"))).alias("n_matched"),
        F.sum(when(isnull("n_outputs"), col("n_pdfs"))).alias("n_unmatched"),
    )
    output_counts = flat_files.agg(
        *(count(file_format(path, [fmt])).alias(f"n_{fmt}") for fmt in COUNTED_FORMATS),
        count(file_format(path, COUNTED_FORMATS)).alias("n_outputs"),
    )
    ledger_counts = ledger.agg(
        count("*").alias("n_ledger_rows"),
        count_if(col("is_processed") == "Y").alias("n_ledger_processed"),
        count_if(col("is_processed") == "N").alias("n_ledger_failed"),
    )
    metrics = [
        *input_counts.columns[:2],
        *output_counts.columns,
        *input_counts.columns[2:],
        *ledger_counts.columns,
    ]
    combined = union_all([input_counts, output_counts, ledger_counts])
    return combined.agg(*(F.sum(metric).alias(metric) for metric in metrics)).fillna(0)
