"""SCD Type 2 history of day lines: one version per change, each with its validity interval."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    size,
    struct,
    when,
)

from sheetmill.functions.calendar import time_bucket
from sheetmill.operators.frames import join_lookup
from sheetmill.operators.silver import parse_lines
from sheetmill.sources.layouts import LINE_KEY
from sheetmill.sources.scratch import materialize

TRACKED_COLUMNS = ("employee_id", "work_date", "hours", "rate", "status")

# Approximate row count at which a line key is split across multiple window partitions.
HOT_KEY_ROW_THRESHOLD = 200_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_BUCKET_SECONDS = 3600
_NUM_QUANTILES = 64


def line_history(
    bronze: DataFrame, hot_line_rows: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Build each line's versions, numbered from 1, skipping updates that change no tracked value.

    Most keys have few updates and fit in one window partition. Hot keys are detected by sampling
    and processed in time buckets of at most an hour. Both paths produce the same versions, so
    sampling only affects how the work is distributed.
    """
    updates = (
        parse_lines(bronze)
        .select(*LINE_KEY, col("loaded_at").alias("valid_from"), *TRACKED_COLUMNS)
        .distinct()
        .select(*LINE_KEY, "valid_from", struct(*TRACKED_COLUMNS).alias("values"))
    )
    hot_keys = _find_hot_keys(bronze, hot_line_rows)
    if hot_keys.isEmpty():
        versions = _build_versions(updates)
    else:
        hot_keys = materialize(hot_keys)
        join_keys = list(LINE_KEY)
        regular_versions = _build_versions(
            join_lookup(updates, hot_keys, join_keys, "left_anti")
        )
        hot_updates = (
            join_lookup(updates, hot_keys, join_keys, "inner")
            .withColumn("slot", _time_bucket_id())
            .drop("cuts")
        )
        versions = regular_versions.unionByName(
            _build_versions_by_bucket(materialize(hot_updates)).drop("slot")
        )
    return versions.select(*LINE_KEY, "version", "values.*", "valid_from", "valid_to")


def _find_hot_keys(bronze: DataFrame, hot_line_rows: int) -> DataFrame:
    """Return the hot line keys, each with its approximate ``loaded_at`` quantiles as ``cuts``."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_line_rows)
    sampled = bronze.select(*LINE_KEY, "loaded_at").sample(fraction, seed=0).distinct()
    quantiles = percentile_approx(
        "loaded_at", [n / _NUM_QUANTILES for n in range(1, _NUM_QUANTILES)]
    )
    hot_keys = (
        sampled.groupBy(*LINE_KEY)
        .count()
        .filter(col("count") >= hot_line_rows * fraction)
    )
    return (
        join_lookup(sampled, hot_keys, LINE_KEY, "inner")
        .groupBy(*LINE_KEY)
        .agg(quantiles.alias("cuts"))
    )


def _time_bucket_id() -> Column:
    """Return a bucket ID that increases at every hour boundary and quantile boundary."""
    quantile_index = size(
        F.filter("cuts", lambda boundary: boundary <= col("valid_from"))
    )
    return time_bucket("valid_from", _BUCKET_SECONDS) + quantile_index


def _build_versions(updates: DataFrame, *extra_partition_cols: str) -> DataFrame:
    window = Window.partitionBy(*LINE_KEY, *extra_partition_cols).orderBy("valid_from")
    is_unchanged = col("values").eqNullSafe(lag("values").over(window))
    changes = (
        updates.withColumn("repeats", is_unchanged)
        .filter("NOT repeats")
        .drop("repeats")
    )
    return changes.withColumns(
        {
            "version": row_number().over(window),
            "valid_to": lead("valid_from").over(window),
        }
    )


def _build_versions_by_bucket(updates: DataFrame) -> DataFrame:
    """Build versions per ``slot`` bucket, then merge across buckets using one summary row each."""
    bucket_versions = _build_versions(updates, "slot")
    version = col("version")
    continues_previous = col("continues")
    summaries = bucket_versions.groupBy(*LINE_KEY, "slot").agg(
        F.max(version).alias("n_local"),
        min_by("values", version).alias("first_values"),
        max_by("values", version).alias("last_values"),
        F.min("valid_from").alias("first_from"),
        F.min(when(version > 1, col("valid_from"))).alias("second_from"),
    )

    line_window = Window.partitionBy(*LINE_KEY)
    preceding_window = line_window.orderBy("slot").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = line_window.orderBy(desc("slot")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_unchanged = col("first_values").eqNullSafe(
        lag("last_values").over(line_window.orderBy("slot"))
    )
    version_offset = coalesce(
        F.sum(col("n_local") - continues_previous).over(preceding_window), lit(0)
    )
    first_change_time = when(continues_previous == 1, col("second_from")).otherwise(
        col("first_from")
    )
    boundaries = summaries.withColumn("continues", is_unchanged.cast("int")).select(
        *LINE_KEY,
        "slot",
        "continues",
        version_offset.alias("n_earlier"),
        F.min(first_change_time).over(following_window).alias("next_opening"),
    )
    return (
        join_lookup(bucket_versions, boundaries, [*LINE_KEY, "slot"], "inner")
        .filter(version > continues_previous)
        .select(
            *updates.columns,
            (col("n_earlier") + version - continues_previous)
            .cast("int")
            .alias("version"),
            coalesce("valid_to", "next_opening").alias("valid_to"),
        )
    )
