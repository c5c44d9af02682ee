"""Bronze layer: raw flat-file ingestion and data profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lower,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from sheetmill.functions.arrays import group_by_first_field, string_array_literal
from sheetmill.functions.filenames import file_format
from sheetmill.functions.flat_formats import recover_unescaped_pairs, parse_record
from sheetmill.functions.text import trimmed
from sheetmill.functions.xml_syntax import normalize_label
from sheetmill.operators.frames import (
    select_with_pushdown_barrier,
    create_single_row_df,
)


def filter_supported_files(flat_files: DataFrame) -> DataFrame:
    """Filter a file listing to supported flat-file formats and add a ``file_format`` column."""
    files_with_format = flat_files.withColumn("file_format", file_format(col("path")))
    return files_with_format.filter(isnotnull("file_format"))


def parse_files(flat_files: DataFrame) -> DataFrame:
    """Parse each JSON, XML or CSV file into one row. Valid files get a ``record``; malformed files
    keep their raw ``content`` and get a null record."""
    files = select_with_pushdown_barrier(
        filter_supported_files(flat_files),
        ["path", "file_format", "modification_time", "length", "content"],
        record=parse_record(col("content"), col("file_format")),
    )
    return files.withColumn("content", when(isnull("record"), col("content")))


def get_valid_files(flat_files: DataFrame) -> DataFrame:
    """Return the files that parse successfully, each with its ``record``."""
    return parse_files(flat_files).filter(isnotnull("record")).drop("content")


def get_malformed_files(flat_files: DataFrame) -> DataFrame:
    """Return the files that fail to parse, each with its raw ``content``."""
    return parse_files(flat_files).filter(isnull("record")).drop("record")


def explode_fields(bronze_files: DataFrame) -> DataFrame:
    """Explode each file's record into one row per field."""
    return bronze_files.select("path", "file_format", inline("record"))


def with_recovered_pairs(quarantined: DataFrame) -> DataFrame:
    """Add the ``pairs`` recovered from each quarantined file, or an empty array if none."""
    pairs = coalesce(
        recover_unescaped_pairs(col("content"), col("file_format")), array()
    )
    return select_with_pushdown_barrier(quarantined, quarantined.columns, pairs=pairs)


def explode_recovered_pairs(recovery_results: DataFrame) -> DataFrame:
    """Explode :func:`with_recovered_pairs` output to one row per pair, with its field position."""
    pairs = recovery_results.select(
        "path", posexplode("pairs").alias("field_pos", "pair")
    )
    return pairs.select("path", "field_pos", "pair.*")


def summarize_schema_evolution(bronze_files: DataFrame) -> DataFrame:
    """Report when each bronze column was in use, normalizing column names across file formats."""
    cells = transform(
        "record",
        lambda item: struct(
            lower(normalize_label(item["field"])).alias("column_name"),
            (item["value"] == "").alias("is_empty"),
            item["field"].alias("spelling"),
        ),
    )
    # Count each file once per column, using its first cell. Non-empty cells sort first.
    per_file = bronze_files.select(
        "file_format",
        "modification_time",
        explode(group_by_first_field(cells, "column_name")).alias("cells"),
    ).select(
        "file_format", "modification_time", posexplode("cells").alias("nth", "cell")
    )
    is_first = col("nth") == 0
    variants = per_file.groupBy("cell.column_name", "cell.spelling", "file_format").agg(
        count_if(is_first).alias("n_files"),
        count_if(is_first & ~col("cell.is_empty")).alias("n_filled"),
        F.min("modification_time").alias("first_seen"),
        F.max("modification_time").alias("last_seen"),
    )
    return variants.groupBy("column_name").agg(
        sort_array(collect_set("spelling")).alias("spellings"),
        sort_array(collect_set("file_format")).alias("formats"),
        F.sum("n_files").alias("n_files"),
        F.sum("n_filled").alias("n_filled"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, data_type in df.dtypes if data_type == "string"]


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile string columns in one scan.

    Reports null, blank, padded and exact distinct counts, and the maximum length.
    """
    cells = df.select(posexplode(array(*columns)).alias("position", "raw"))
    raw = col("raw")
    text = col("text")
    n = col("n")
    value_counts = (
        cells.withColumn("text", trimmed(raw))
        .groupBy("position", "text")
        .agg(
            count("*").alias("n"),
            count_if(raw != text).alias("n_changed"),
            F.max(length(raw)).alias("max_length"),
        )
    )
    count_exprs = {
        "n_rows": F.sum(n),
        "n_null": F.sum(when(text.isNull(), n)),
        "n_blank": F.sum(when(text == "", n)),
        "n_padded": F.sum(when(text != "", col("n_changed"))),
        "n_distinct": count_if(text != ""),
    }
    profiles = value_counts.groupBy("position").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.max("max_length").alias("max_length"),
    )
    names = posexplode(string_array_literal(columns)).alias("position", "column_name")
    all_profiles = (
        create_single_row_df(df.sparkSession)
        .select(names)
        .join(profiles, "position", "left")
    )
    return all_profiles.drop("position").fillna(0, list(count_exprs))
