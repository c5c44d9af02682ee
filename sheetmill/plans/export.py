"""Jobs that export records to flat files or a wide table.

These jobs scan their input several times, so callers should materialize the records first.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    size,
    to_json,
    when,
)

from sheetmill.concurrency import run_together
from sheetmill.functions.filenames import FLAT_FORMATS, file_format
from sheetmill.functions.payloads import csv_payload, json_payload, xml_payload
from sheetmill.functions.records import record_validation_error
from sheetmill.functions.text import fingerprint
from sheetmill.operators.ledger import MAX_MESSAGE_LENGTH
from sheetmill.operators.naming import (
    DEFAULT_FORMAT,
    LEADING_FORMATS,
    assign_outputs,
    leading_paths,
    with_outputs,
    get_xml_element_names,
)
from sheetmill.operators.wide import (
    KEY_COLUMNS,
    make_unique_column_names,
    run_fields,
    pivot_records,
)
from sheetmill.sources import filesystem, folders
from sheetmill.sources.flat_output import ExportMetadata, OutputFolder
from sheetmill.sources.named_files import relative_path, write_named_files
from sheetmill.sources.scratch import materialize
from sheetmill.sources.tables import Table, infer_layout
from sheetmill.sources.warehouse import Warehouse

# Query planning and writes slow down when a table has more columns than this.
FIELDS_PER_TABLE = 1000

log = logging.getLogger(__name__)


def export_records(
    records: DataFrame,
    output: OutputFolder,
    run_date: date,
    batch: str | None = None,
    leading_formats: Sequence[str] = LEADING_FORMATS,
    default_format: str = DEFAULT_FORMAT,
    by_name: bool = False,
) -> ExportMetadata:
    """Assign each record an output format and name, write it, and add it to the manifest.

    Without ``batch``, this overwrites the folder's earlier exports. A batch supersedes earlier
    records with the same path or, with ``by_name``, the same filename. Invalid records don't fail
    the job; they are listed in the manifest with an ``error_message``.
    """
    spark = records.sparkSession
    validated = _with_error_message(records)
    stamp = output.begin(batch)
    leading_outputs, fields = run_together(
        spark,
        partial(leading_paths, records, leading_formats),
        partial(run_fields, validated.filter(_has_no_error())),
    )
    output_records = with_outputs(validated, leading_outputs, default_format, run_date)

    def write_format(output_format: str) -> list[str]:
        field_names = (
            get_xml_element_names(spark, fields) if output_format == "xml" else fields
        )
        rows = output_records.filter(col("output_format") == output_format).filter(
            _has_no_error()
        )
        if output_format != default_format:
            # A filter on path lets the scan skip row groups; one on the derived format does not.
            rows = rows.filter(col("path").isin(list(leading_outputs)))
        output.write(rows, output_format, dict(zip(fields, field_names)), batch)
        return field_names

    def write_manifest() -> tuple[dict[str, int], int]:
        n_non_empty = size(array_remove("record.value", ""))
        manifest_columns = {
            "n_values": when(_has_no_error(), n_non_empty).otherwise(0),
            "digest": record_digest(),
            "stamp": lit(stamp),
            "by_name": lit(by_name),
        }
        output.write_manifest(output_records.withColumns(manifest_columns), batch)
        return _count_saved_and_failed(output.manifest([batch]))

    existing_formats = (name for name in FLAT_FORMATS if output.has(name, batch))
    formats = sorted({default_format, *leading_formats, *existing_formats})
    counts, *names_per_format = run_together(
        spark, write_manifest, *(partial(write_format, f) for f in formats)
    )
    xml_names = dict(zip(formats, names_per_format)).get("xml", [])
    export = _log_export(ExportMetadata(fields, xml_names, *counts, stamp, by_name))
    output.seal(export, batch)
    return export


def record_digest() -> Column:
    """Return a hash of the ``record`` column, stored in the manifest for change detection."""
    return fingerprint(to_json("record"))


def plan_named_files(records: DataFrame, folder: str, run_date: date) -> DataFrame:
    """Assign each record a format, a name, and either a ``file_path`` or an ``error_message``.

    Existing files are never deleted, so this raises ``FileExistsError`` if the folder contains a
    flat file that the export would not overwrite.
    """
    spark = records.sparkSession
    filesystem.create_folder(spark, folder)
    file_path = concat_ws(
        "/", lit(filesystem.qualify_path(spark, folder)), relative_path()
    )
    output_records = _with_error_message(assign_outputs(records, run_date))
    # Materialize so that downstream steps don't recompute the validation results and output names.
    planned_files = materialize(
        output_records.withColumn("file_path", when(_has_no_error(), file_path))
    )
    existing_files = folders.read_files(spark, folder).select(
        col("path").alias("file_path")
    )
    flat_files = existing_files.filter(file_format(col("file_path")).isNotNull())
    if stale := flat_files.join(planned_files, "file_path", "left_anti").first():
        raise FileExistsError(
            f"{stale.file_path} would outlive this export; move it away first"
        )
    return planned_files


def export_named_files(planned_files: DataFrame, folder: str) -> ExportMetadata:
    """Write each valid record from :func:`plan_named_files` to its own file."""
    valid_records = planned_files.filter(_has_no_error())
    fields = run_fields(valid_records)
    xml_names = get_xml_element_names(planned_files.sparkSession, fields)
    format_payloads = (
        when(col("output_format") == name, payload(name, fields, xml_names))
        for name in FLAT_FORMATS
    )
    write_named_files(
        valid_records.withColumn("payload", coalesce(*format_payloads)), folder
    )
    return _log_export(
        ExportMetadata(fields, xml_names, *_count_saved_and_failed(planned_files))
    )


def payload(
    output_format: str, fields: Sequence[str], xml_names: Sequence[str]
) -> Column:
    """Serialize a row's record as the content of a single-record file."""
    filename = col("filename")
    record = col("record")
    if output_format == "json":
        return json_payload(filename, record, fields)
    if output_format == "xml":
        return xml_payload(filename, record, fields, xml_names)
    return csv_payload(record, fields)


def write_wide_table(
    records: DataFrame, warehouse: Warehouse, fields_per_table: int = FIELDS_PER_TABLE
) -> list[Table]:
    """Overwrite ``wide_records`` with one column per field and return the tables written.

    Fields beyond ``fields_per_table`` go to overflow tables in the subfolders ``_columns_2``,
    ``_columns_3`` and so on, each with the same rows and key columns.
    """
    fields = run_fields(records)
    column_groups = batched(
        zip(fields, make_unique_column_names(fields, reserved=KEY_COLUMNS)),
        fields_per_table,
    )
    tables = []
    for part_number, columns in enumerate(list(column_groups) or [()], start=1):
        pivoted = pivot_records(records, dict(columns))
        name = (
            "wide_records"
            if part_number == 1
            else f"wide_records/_columns_{part_number}"
        )
        tables.append(warehouse.replace(infer_layout(name, pivoted), pivoted))
    return tables


def _has_no_error() -> Column:
    return isnull("error_message")


def _count_saved_and_failed(records: DataFrame) -> tuple[dict[str, int], int]:
    counts = dict(
        records.groupBy(when(_has_no_error(), col("output_format"))).count().collect()
    )
    return {name: counts.get(name, 0) for name in FLAT_FORMATS}, counts.get(None, 0)


def _log_export(export: ExportMetadata) -> ExportMetadata:
    log.info(
        "saved %s with %d fields, %d failed",
        export.saved,
        len(export.fields),
        export.failed,
    )
    return export


def _with_error_message(records: DataFrame) -> DataFrame:
    error = record_validation_error(col("filename"), col("record"))
    return records.withColumn("error_message", error.substr(1, MAX_MESSAGE_LENGTH))
