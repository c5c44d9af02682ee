"""Checks on the upload folder before anything is parsed.

File contents are never shuffled: they are validated or fingerprinted on the map side.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    contains,
    count,
    count_distinct,
    inline,
    isnotnull,
    length,
    lit,
    startswith,
    struct,
    substring,
    when,
)

from sheetmill.functions.filenames import (
    extract_numeric_period,
    file_name,
    is_pdf,
    name_period,
    period_dates,
)
from sheetmill.functions.text import fingerprint
from sheetmill.operators.components import link_by_shared_key, with_component
from sheetmill.operators.extraction import filter_pdfs
from sheetmill.operators.frames import join_lookup
from sheetmill.sources.scratch import materialize

# A PDF starts with the header and has the end marker within its last bytes.
_PDF_HEADER = b"%PDF-"
_PDF_END_MARKER = b"%%EOF"
_PDF_TAIL_BYTES = 1024


def detect_content_error(content: Column) -> Column:
    """Return the PDF content error (``empty``, ``bad_header`` or ``truncated``), or null if none."""
    tail = substring(content, -_PDF_TAIL_BYTES, _PDF_TAIL_BYTES)
    return (
        when(length(content) == 0, "empty")
        .when(~startswith(content, lit(_PDF_HEADER)), "bad_header")
        .when(~contains(tail, lit(_PDF_END_MARKER)), "truncated")
    )


def build_file_inventory(files: DataFrame) -> DataFrame:
    """List every upload with a ``verdict`` column indicating whether it is a usable PDF."""
    file_type_error = when(~is_pdf(col("path")), "not_pdf")
    return files.select(
        "path",
        file_name("path").alias("filename"),
        "modification_time",
        "length",
        coalesce(
            file_type_error, detect_content_error(col("content")), lit("ok")
        ).alias("verdict"),
    )


def extract_file_periods(files: DataFrame) -> DataFrame:
    """Extract the reporting period from each file name: its textual form, label and dates."""
    name = file_name("path")
    with_name_period = files.select(
        "path", name.alias("filename"), name_period(name).alias("name_period")
    )
    with_period_label = with_name_period.withColumn(
        "period_label", coalesce(extract_numeric_period(name), "name_period")
    )
    return with_period_label.select(
        "*", inline(array(period_dates(col("period_label"))))
    )


def duplicate_file_names(files: DataFrame) -> DataFrame:
    """Find PDF names that occur in multiple folders. The ledger can't distinguish these files."""
    return (
        filter_pdfs(files)
        .groupBy(file_name("path").alias("filename"))
        .agg(
            count("*").alias("n_files"),
            count_distinct(fingerprint(col("content"))).alias("n_contents"),
            _latest_path().alias("latest_path"),
        )
        .filter(col("n_files") > 1)
    )


def group_duplicate_uploads(files: DataFrame) -> DataFrame:
    """Group uploads into connected components by name or content, and flag the latest in each.

    File names are the graph's nodes, so only identical content under different names needs edges.
    """
    content = col("content")
    uploads = materialize(
        files.select(
            "path",
            "modification_time",
            file_name("path").alias("node"),
            when(length(content) > 0, fingerprint(content)).alias("key"),
        )
    )
    edges = link_by_shared_key(uploads.filter(isnotnull("key")).select("node", "key"))
    members = materialize(with_component(uploads, edges).drop("node", "key"))
    groups = members.groupBy("component").agg(
        F.min("path").alias("group_path"),
        count("*").alias("group_size"),
        _latest_path().alias("latest_path"),
    )
    is_latest = col("path") == col("latest_path")
    return join_lookup(members, groups, ["component"], "inner").select(
        "path", "group_path", "group_size", is_latest.alias("is_latest")
    )


def _latest_path() -> Column:
    return F.max(struct("modification_time", "path"))["path"]
