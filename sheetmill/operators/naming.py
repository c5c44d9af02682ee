"""Assign export formats and output file names to records, and XML element names to fields."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    length,
    lit,
    repeat,
    row_number,
    rtrim,
    sequence,
    size,
    to_json,
    when,
)

from sheetmill.functions.arrays import string_array_literal
from sheetmill.functions.filenames import output_file_name
from sheetmill.functions.records import FILENAME_FIELD
from sheetmill.functions.text import fingerprint
from sheetmill.functions.xml_syntax import sanitize_element_name
from sheetmill.operators.frames import create_single_row_df
from sheetmill.sources.scratch import materialize

# Formats for the first records in file name order; all other records use the default.
LEADING_FORMATS = ("json", "json", "xml", "xml")
DEFAULT_FORMAT = "csv"


def assign_outputs(
    records: DataFrame,
    run_date: date,
    leading_formats: Sequence[str] = LEADING_FORMATS,
    default_format: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Add each record's ``output_format`` and ``output_file_name``.

    Only the first few records need a rank, so a top-k query avoids a full sort.
    This scans ``records`` an extra time, so the input should be materialized.
    """
    return with_outputs(
        records, leading_paths(records, leading_formats), default_format, run_date
    )


def leading_paths(records: DataFrame, leading_formats: Sequence[str]) -> dict[str, str]:
    """Return a path-to-format mapping for the first records in file name order."""
    if not leading_formats:
        return {}
    first_rows = (
        records.orderBy("filename", "path").select("path").take(len(leading_formats))
    )
    return {row.path: fmt for row, fmt in zip(first_rows, leading_formats)}


def with_outputs(
    records: DataFrame,
    formats_by_path: Mapping[str, str],
    default_format: str,
    run_date: date,
) -> DataFrame:
    """Add ``output_format`` (looked up by path, with a default) and ``output_file_name``."""
    overrides = (
        when(col("path") == path, fmt) for path, fmt in formats_by_path.items()
    )
    with_format = records.withColumn(
        "output_format", coalesce(*overrides, lit(default_format))
    )
    output_name = output_file_name(col("filename"), col("output_format"), run_date)
    return with_format.withColumn("output_file_name", output_name)


def output_name_collisions(records: DataFrame, run_date: date) -> DataFrame:
    """Find output names shared by multiple PDFs, where writing one file per name loses sheets."""
    fingerprints = materialize(
        records.withColumn("record", fingerprint(to_json("record")))
    )
    return (
        assign_outputs(fingerprints, run_date)
        .groupBy("output_file_name")
        .agg(
            count("*").alias("n_records"),
            count_distinct("record").alias("n_distinct"),
            F.min("path").alias("first_path"),
            F.max("path").alias("last_path"),
        )
        .filter(col("n_records") > 1)
    )


def xml_field_names(fields: DataFrame) -> DataFrame:
    """Assign a valid, unique ``xml_name`` to each distinct ``field`` and to ``FILENAME_FIELD``.

    Fields with the same ``base_name`` get a numeric suffix, except the first. If the result
    collides with another field's base name, underscores are appended until it is unique.
    """
    filename_field = create_single_row_df(fields.sparkSession).select(
        lit(FILENAME_FIELD).alias("field")
    )
    sanitized = fields.union(filename_field).withColumn(
        "base_name", sanitize_element_name(col("field"))
    )
    base_name_window = Window.partitionBy("base_name").orderBy(
        col("field") != FILENAME_FIELD, "field"
    )
    numbered = sanitized.withColumn("number", row_number().over(base_name_window))

    stem = rtrim("base_name", lit("_"))
    used_suffixes = sanitized.groupBy(stem.alias("stem")).agg(
        collect_set(length("base_name") - length(stem)).alias("taken_underscores")
    )
    candidates = numbered.withColumn("stem", concat_ws("_", "base_name", "number"))
    n_underscores = _smallest_missing(coalesce("taken_underscores", array()))
    xml_name = when(col("number") == 1, col("base_name")).otherwise(
        concat("stem", repeat(lit("_"), n_underscores))
    )
    return candidates.join(used_suffixes, "stem", "left").select(
        "field", "base_name", xml_name.alias("xml_name")
    )


def get_xml_element_names(spark: SparkSession, fields: Sequence[str]) -> list[str]:
    """Return the XML element names for a run's columns, in the order of ``fields``."""
    fields_df = create_single_row_df(spark).select(
        explode(string_array_literal(fields)).alias("field")
    )
    names_by_field = dict(
        xml_field_names(fields_df).select("field", "xml_name").collect()
    )
    return [names_by_field[field] for field in fields]


def _smallest_missing(numbers: Column) -> Column:
    return array_min(array_except(sequence(lit(0), size(numbers)), numbers))
