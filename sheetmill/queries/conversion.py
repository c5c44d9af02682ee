"""Queries for converting documents to flat files and inspecting the generated names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct

from sheetmill.functions.filenames import file_name
from sheetmill.operators import naming, wide
from sheetmill.operators.extraction import wide_records
from sheetmill.operators.ledger import OUTCOME_COLUMNS
from sheetmill.plans import conversion
from sheetmill.plans.bronze import read_current_records
from sheetmill.plans.export import export_records, payload
from sheetmill.queries.common import (
    RUN_DATE,
    RUN_TIME,
    load_documents_for_parsing,
    create_scratch_output,
    create_scratch_warehouse,
)
from sheetmill.sources.datasets import load
from sheetmill.sources.layouts import LEDGER
from sheetmill.sources.scratch import materialize, materialized


def convert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full conversion and return its ledger entries."""
    ledger = create_scratch_warehouse(spark, data_dir).table(LEDGER)
    documents = load_documents_for_parsing(spark, data_dir)
    run = conversion.convert_documents(
        documents, create_scratch_output(spark), ledger, RUN_TIME
    )
    return run.logged.entries


def resume_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert documents still pending in a copy of the ledger and return the new entries."""
    ledger = create_scratch_warehouse(spark, data_dir).table(LEDGER)
    ledger.append(load(spark, data_dir, "processing_ledger"))
    documents = load_documents_for_parsing(spark, data_dir)
    run = conversion.resume_conversion(
        documents, create_scratch_output(spark), ledger, RUN_TIME
    )
    return run.logged.entries


def export_flat_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each record in its assigned format and return the output directory's manifest."""
    output = create_scratch_output(spark)
    with materialized(_load_records(spark, data_dir)) as records:
        export_records(records, output, RUN_DATE)
    manifest_columns = [
        "path",
        "filename",
        "output_format",
        "output_file_name",
        "n_values",
    ]
    return output.manifest().select(manifest_columns)


def export_named_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one file per record and return each PDF's output file metadata and ledger entry."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    ledger = warehouse.table(LEDGER)
    documents = load_documents_for_parsing(spark, data_dir)
    run = conversion.convert_to_named_files(
        documents, create_scratch_output(spark).path, ledger, RUN_TIME
    )
    file_metadata = run.files.select(
        col("path").alias("file_path"),
        file_name("path").alias("file_name"),
        col("length").alias("file_length"),
        sha2("content", 256).alias("file_sha256"),
    )
    exported_files = (
        run.records.drop("error_message")
        .join(file_metadata, "file_path")
        .drop("file_path")
    )
    entries = run.logged.entries.join(exported_files, "path", "left")
    return entries.select(*exported_files.columns, *OUTCOME_COLUMNS)


def reconvert_resent_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each timesheet's first version, then all versions; return current bronze records."""
    output = create_scratch_output(spark)
    warehouse = create_scratch_warehouse(spark, data_dir)
    documents = load_documents_for_parsing(spark, data_dir)
    earliest_path = F.min(struct("modification_time", "path"))["path"].alias("path")
    first_versions = (
        load(spark, data_dir, "parsed_documents")
        .groupBy(file_name("path"))
        .agg(earliest_path)
    )
    conversion.convert_resubmitted_documents(
        documents.join(first_versions, "path", "left_semi"), output, warehouse, RUN_TIME
    )
    changes = conversion.convert_resubmitted_documents(
        documents, output, warehouse, RUN_TIME
    )
    records = read_current_records(warehouse).withColumn("filename", file_name("path"))
    return changes.join(records, "filename").select(
        "filename", "path", "n_versions", "change", "record"
    )


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all records as JSON and return each record's standalone file payload."""
    return _export_all_as("json", spark, data_dir)


def export_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all records as XML and return each record's standalone file payload."""
    return _export_all_as("xml", spark, data_dir)


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all records as CSV and return each record's standalone file payload."""
    return _export_all_as("csv", spark, data_dir)


def format_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each record's output format and file name without exporting anything."""
    return naming.assign_outputs(
        materialize(_load_records(spark, data_dir).drop("record")), RUN_DATE
    )


def output_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find output file names shared by multiple PDFs."""
    return naming.output_name_collisions(_load_records(spark, data_dir), RUN_DATE)


def xml_field_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each field to a valid, unique XML element name."""
    return naming.xml_field_names(
        materialize(wide.get_distinct_fields(_load_records(spark, data_dir)))
    )


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_records(load_documents_for_parsing(spark, data_dir))


def _export_all_as(output_format: str, spark: SparkSession, data_dir: str) -> DataFrame:
    records = materialize(_load_records(spark, data_dir))
    export = export_records(
        records,
        create_scratch_output(spark),
        RUN_DATE,
        leading_formats=(),
        default_format=output_format,
    )
    payload_col = payload(output_format, export.fields, export.xml_names)
    return records.select("path", payload_col.alias("payload"))
