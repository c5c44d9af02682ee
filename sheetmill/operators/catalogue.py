"""Profiling reports on extracted data: fields, values, row patterns and sheet templates.

Each document is first summarized within its own row. Document counts are then plain counts with
map-side aggregation, which avoids shuffling paths for a distinct count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    col,
    concat,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from sheetmill.functions.calendar import truncate_date, utc_date
from sheetmill.functions.documents import group_values_by_field
from sheetmill.functions.html_tables import is_pair, labelled_cells
from sheetmill.functions.records import entries
from sheetmill.operators.extraction import (
    extract_document_pairs,
    map_document_rows,
    table_pairs,
)
from sheetmill.sources.scratch import materialize

# 2^14 registers give a relative standard error of about 0.8% in at most 16 KB.
SKETCH_PRECISION = 14


def field_catalogue(documents: DataFrame) -> DataFrame:
    """Return document coverage and value statistics for every field, sorted by field."""
    # Add one null-valued marker per document and distinct field, used to count documents.
    document_markers = entries(
        array_distinct("pairs.field"), array().cast("array<string>")
    )
    counts = (
        extract_document_pairs(documents)
        .select(inline(concat("pairs", document_markers)))
        .groupBy("field", "value")
        .agg(count("*").alias("n"))
    )
    n, has_value = col("n"), isnotnull("value")
    most_frequent = F.min(when(has_value, struct((-n).alias("rank"), "value")))["value"]
    field_stats = counts.groupBy("field").agg(
        F.sum(when(has_value, n)).alias("n_values"),
        F.sum(when(~has_value, n)).alias("n_documents"),
        count("value").alias("n_distinct"),
        most_frequent.alias("top_value"),
        F.max(length("value")).alias("max_length"),
    )
    return field_stats.orderBy("field")


def approx_field_cardinality(documents: DataFrame) -> DataFrame:
    """Estimate each field's number of distinct values. Only HLL sketches are shuffled."""
    sketch = hll_sketch_agg(xxhash64("value"), SKETCH_PRECISION)
    return (
        table_pairs(documents)
        .groupBy("field")
        .agg(
            count("*").alias("n_values"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
        )
    )


def field_value_conflicts(documents: DataFrame) -> DataFrame:
    """Report the values dropped from a record because its document repeats a field."""
    distinct_values = array_distinct("values")
    return (
        extract_document_pairs(documents)
        .select("path", inline(group_values_by_field(col("pairs"))))
        .filter((size("values") > 1) & (size(distinct_values) > 1))
        .select(
            "path",
            "field",
            col("values")[0].alias("kept_value"),
            F.slice(distinct_values, 2, size("values")).alias("lost_values"),
            size("values").cast("bigint").alias("n_values"),
        )
    )


def layout_signatures(documents: DataFrame) -> DataFrame:
    """Group documents by their set of fields, which identifies the sheet template."""
    return (
        extract_document_pairs(documents, "modification_time")
        .groupBy(sort_array(array_distinct("pairs.field")).alias("fields"))
        .agg(
            F.min("path").alias("example_path"),
            count("*").alias("n_documents"),
            F.min("modification_time").alias("first_seen"),
            F.max("modification_time").alias("last_seen"),
        )
        .select("example_path", "fields", "n_documents", "first_seen", "last_seen")
    )


def field_drift_monthly(documents: DataFrame) -> DataFrame:
    """Report each month's new, returned and vanished fields since the last month with sheets."""
    occurrences = extract_document_pairs(documents, "modification_time").select(
        truncate_date("month", utc_date("modification_time")).alias("month"),
        explode(array_distinct("pairs.field")).alias("field"),
    )
    counts = materialize(
        occurrences.groupBy("month", "field").agg(count("*").alias("n_documents"))
    )

    # One row per calendar month, so an unpartitioned window stays small.
    month_window = Window.orderBy("month")
    months = counts.select("month").distinct()
    months = months.withColumns(
        {
            "before": lag("month").over(month_window),
            "after": lead("month").over(month_window),
        }
    )
    field_window = Window.partitionBy("field").orderBy("month")
    field_history = counts.withColumns(
        {
            "seen_before": lag("month").over(field_window),
            "seen_after": lead("month").over(field_window),
        }
    ).join(months, "month")

    def build_change(direction: str, month_col: str, change_type: Column) -> Column:
        is_absent = isnotnull(direction) & ~col(direction).eqNullSafe(
            col(f"seen_{direction}")
        )
        change = struct(
            col(month_col).alias("month_start"), change_type.alias("change")
        )
        return when(is_absent, change)

    new_or_returned = when(isnull("seen_before"), "new").otherwise("returned")
    added = build_change("before", "month", new_or_returned)
    removed = build_change("after", "after", lit("vanished"))
    changes = inline(array_compact(array(added, removed)))
    return field_history.select("field", "n_documents", changes).select(
        "month_start", "field", "change", "n_documents"
    )


def row_kind_counts(documents: DataFrame) -> DataFrame:
    """Count table rows by kind, along with their non-empty cells that produce no pair."""

    def count_cells(row: Column, headers: Column) -> Column:
        return struct(
            row["kind"].alias("kind"),
            size(array_remove(row["tds"], "")).alias("filled"),
            size(F.filter(labelled_cells(row, headers), is_pair)).alias("pairs"),
        )

    def build_document_marker(kind: Column) -> Column:
        null_int = lit(None).cast("int")
        return struct(
            kind.alias("kind"), null_int.alias("filled"), null_int.alias("pairs")
        )

    document_markers = transform(array_distinct("rows.kind"), build_document_marker)
    row_stats = map_document_rows(documents, count_cells).select(
        inline(concat("rows", document_markers))
    )
    counts = row_stats.groupBy("kind").agg(
        count("filled").alias("n_rows"),
        count_if(isnull("filled")).alias("n_documents"),
        F.sum("filled").alias("n_filled"),
        F.sum("pairs").alias("n_pairs"),
    )
    n_lost = when(col("kind") == "pair", 0).otherwise(col("n_filled") - col("n_pairs"))
    return counts.withColumn("n_lost", n_lost)
