"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in a data folder."""

import math
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sheetmill.sources import filesystem
from sheetmill.sources.folders import UNLIMITED_FILE_AGE

_FILE_COLUMNS = "path string, modification_time timestamp, length bigint"

SCHEMAS = {
    "pdf_files": f"{_FILE_COLUMNS}, content binary",
    "pdf_forms": f"{_FILE_COLUMNS}, content binary",
    "parsed_documents": f"{_FILE_COLUMNS}, parsed_content string",
    "flat_files": f"{_FILE_COLUMNS}, content string",
    "processing_ledger": (
        "pdf_source_file_name string, is_processed string, output_file_name string, "
        "output_file_format string, processing_timestamp timestamp, error_message string"
    ),
    "bronze_lines": (
        "source_file string, line_no bigint, loaded_at timestamp, employee_id string, "
        "employee_name string, site string, buyer string, supplier string, status string, "
        "submit_date string, work_date string, task string, hours string, rate string, "
        "comments string"
    ),
    "posted_hours": (
        "source_file string, line_no bigint, loaded_at timestamp, employee_id bigint, "
        "site string, buyer string, supplier string, status string, submitted_at timestamp, "
        "work_date date, task string, hours decimal(18,2), rate decimal(18,2)"
    ),
    "quality_rules": (
        "rule_name string, column_name string, check_kind string, min_value double, "
        "max_value double, allowed array<string>, on_failure string"
    ),
}

# Spark's minimum split size for a scan task (the default of spark.sql.files.openCostInBytes).
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_REPARTITION_CHUNK_ROWS = 64


def read_table(
    spark: SparkSession, path: str, name: str, spread: bool = False
) -> DataFrame:
    """Read Parquet files using the schema of the input table ``name``.

    Set ``spread`` before expensive per-row processing to repartition a small table across all
    cores. Tables with more input splits than cores are never repartitioned.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return _repartition_if_small(df, path) if spread else df


def stream_table(
    spark: SparkSession,
    path: str,
    name: str,
    spread: bool = False,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream Parquet files as they are added to the table. See :func:`read_table`."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=UNLIMITED_FILE_AGE,
        recursiveFileLookup=True,
    )
    # The streaming file source only accepts a single-file table if its path is a glob.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    df = reader.parquet(f"{parent}{separator}{{{basename}}}")
    return _repartition_if_small(df, path) if spread else df


def load(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table from a data folder."""
    return read_table(spark, f"{data_dir}/{name}.parquet", name, spread)


def load_stream(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table from a data folder as a stream."""
    return stream_table(spark, f"{data_dir}/{name}.parquet", name, spread)


def _repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition across all cores unless the table has more input splits than cores.

    Partitioning by row index avoids key skew and is deterministic across task retries.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = islice(
        filesystem.iter_file_sizes(df.sparkSession, path), num_cores + 1
    )
    if sum(math.ceil(size / _MIN_SPLIT_BYTES) for size in file_sizes) > num_cores:
        return df
    chunk_id = expr(f"int(_metadata.row_index div {_REPARTITION_CHUNK_ROWS})")
    return df.repartitionById(num_cores, chunk_id)
