"""Read and write packed files: JSON, XML or CSV files containing multiple records each.

Every record includes its ``output_file_name``, its PDF's ``source_path`` and all fields of its
export. No format requires a Spark column per field, so the number of fields is unlimited.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    get,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    sort_array,
    transform,
    when,
)

from sheetmill.functions.arrays import binary_search, string_array_literal
from sheetmill.functions.filenames import OUTPUT_PREFIX
from sheetmill.functions.flat_formats import parse_csv_cells
from sheetmill.functions.payloads import csv_header, csv_row
from sheetmill.functions.records import (
    FILENAME_FIELD,
    entries,
    entry,
    align_values_to_fields,
)
from sheetmill.functions.xml_syntax import ROOT_TAG, legal_text
from sheetmill.operators.frames import select_with_pushdown_barrier

# Unlike Spark's default underscore prefix, "@" and "#" cannot start an XML element name.
_XML_OPTIONS = {"rowTag": "sheet", "attributePrefix": "@", "valueTag": "#text"}
_READ_OPTIONS = {
    "json": {"maxStringLen": 2**31 - 1},
    "xml": {"ignoreSurroundingSpaces": False, **_XML_OPTIONS},
}
# Quotes inside cells are escaped by doubling, so this prefix after a newline always starts a row.
_CSV_ROW_START = f'"{OUTPUT_PREFIX}'
# The lower 33 bits of monotonically_increasing_id() hold the row number within a partition.
_ROWS_PER_TASK = 1 << 33


def build_packed_writer(
    records: DataFrame, file_format: str, output_names: Mapping[str, str]
) -> DataFrameWriter:
    """Build a record writer. ``output_names`` maps all fields, in sorted order, to output names."""
    path, filename, record = map(col, ("path", "filename", "record"))
    if file_format == "csv":
        header = csv_header(["output_file_name", "source_path", *output_names.values()])
        is_first_row = monotonically_increasing_id() % _ROWS_PER_TASK == 0
        # The barrier's generator ensures rows are numbered per task, even for literal records.
        row = csv_row(record, list(output_names), col("output_file_name"), path)
        df = select_with_pushdown_barrier(records, [], row=row)
        lines = df.select(
            concat_ws("\n", when(is_first_row, header), "row").alias("value")
        )
        return lines.write.format("text").option("maxRecordsPerFile", 0)

    encode = legal_text if file_format == "xml" else lambda text: text
    values = concat(
        array(encode(filename)),
        align_values_to_fields(record, list(output_names), encode),
    )
    # Use a map rather than a struct, because Spark column names cannot differ only by case.
    sheet = map_from_arrays(
        string_array_literal([FILENAME_FIELD, *output_names.values()]), values
    )
    df = records.select(
        encode(path).alias("source_path"), "output_file_name", sheet.alias(ROOT_TAG)
    )
    if file_format == "json":
        return df.write.format("json")
    # Skip Spark's name validation, which follows an older XML edition that allows fewer letters.
    return df.write.format("xml").options(
        rootTag="sheets", validateName=False, **_XML_OPTIONS
    )


def read_packed(
    spark: SparkSession, folder: str, file_format: str, output_names: Mapping[str, str]
) -> DataFrame:
    """Read packed files as ``path``, ``source_file`` and ``record``, dropping empty fields."""
    source_file = col("_metadata.file_path").alias("source_file")
    if file_format == "csv":
        raw_df = spark.read.text(folder, lineSep=f"\n{_CSV_ROW_START}")
        row = concat(lit(_CSV_ROW_START), "value")
        is_header = col("value").startswith('"')
        df = select_with_pushdown_barrier(
            raw_df.filter(~is_header), [source_file], cells=parse_csv_cells(row)
        )
        path = col("cells")[1]
        record = _drop_empty_values(
            entries(
                string_array_literal(output_names),
                F.slice("cells", 3, len(output_names)),
            )
        )
    else:
        options = _READ_OPTIONS[file_format]
        reader = spark.read.schema(f"source_path string, {ROOT_TAG} map<string,string>")
        reader = reader.options(
            mode="FAILFAST", pathGlobFilter=f"*.{file_format}", **options
        )
        df = reader.format(file_format).load(folder).select("*", source_file)
        path = col("source_path")
        record = _restore_field_names(
            _drop_empty_values(F.map_entries(ROOT_TAG)), output_names
        )
    return df.select(path.alias("path"), "source_file", record.alias("record"))


def _drop_empty_values(items: Column) -> Column:
    return F.filter(items, lambda item: item["value"] != "")


def _restore_field_names(
    map_entries: Column, output_names: Mapping[str, str]
) -> Column:
    field_by_output_name = dict(
        sorted((name, field) for field, name in output_names.items())
    )

    def to_record_entry(map_entry: Column) -> Column:
        position = binary_search(list(field_by_output_name), map_entry["key"])
        return entry(
            get(string_array_literal(field_by_output_name.values()), position),
            map_entry["value"],
        )

    return sort_array(
        F.filter(
            transform(map_entries, to_record_entry),
            lambda item: item["field"].isNotNull(),
        )
    )
