"""Upload turnaround metrics: each upload's next successful ledger entry and the daily backlog."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    desc_nulls_first,
    explode,
    expr,
    isnotnull,
    lead,
    posexplode,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from sheetmill.functions.calendar import utc_date
from sheetmill.functions.filenames import file_name
from sheetmill.operators.extraction import filter_pdfs
from sheetmill.operators.frames import join_lookup, union_all
from sheetmill.operators.ledger import NAME, TIMESTAMP_COLUMN, is_successful

DEADLINE = timedelta(hours=48)

# Nested time bucket sizes in microseconds. Each spans at most 100,000 of the next smaller unit.
_BUCKET_MICROS = {"hour": 3_600_000_000, "tick": 100_000}


def select_pdf_uploads(files: DataFrame) -> DataFrame:
    """Return the ``path``, ``name`` and ``uploaded_at`` of each PDF."""
    return filter_pdfs(files).select(
        "path",
        file_name("path").alias("name"),
        col("modification_time").alias("uploaded_at"),
    )


def select_ledger_successes(ledger: DataFrame) -> DataFrame:
    """Return the ``name`` and ``succeeded_at`` of each successful ledger entry."""
    return (
        ledger.filter(is_successful())
        .select(NAME, TIMESTAMP_COLUMN)
        .toDF("name", "succeeded_at")
    )


def find_next_successes(uploads: DataFrame, successes: DataFrame) -> DataFrame:
    """Return ``n_uploads`` per ``name`` and ``uploaded_at``, with the first success at or after
    that time as ``converted_at``.

    This is a forward as-of join. A hot key such as ``timesheet.pdf`` can have very many uploads and
    successes, which rules out a pairwise join or a single window per name. Instead, events are
    pre-aggregated by timestamp, then bucketed per name into hours and 100 ms ticks. A window over
    each name's hours finds the first success after each hour, a window over each hour's ticks does
    the same for each tick, and a window within each tick finds the next success. The time
    granularity therefore bounds the size of every window partition.
    """
    event_time = coalesce("uploaded_at", "succeeded_at").alias("instant")
    buckets = {
        bucket: expr(f"unix_micros(instant) div {micros}")
        for bucket, micros in _BUCKET_MICROS.items()
    }
    events = (
        union_all([uploads, successes])
        .groupBy("name", event_time)
        .agg(
            count("uploaded_at").alias("n_uploads"),
            F.min("succeeded_at").alias("success"),
        )
        .withColumns(buckets)
    )
    # Backfill each bucket's next success as an extra row. Its finer-grained time columns are null,
    # so it sorts as the latest row in the bucket.
    rows, partition_keys = events, ["name"]
    for bucket in _BUCKET_MICROS:
        latest_first = Window.partitionBy(*partition_keys).orderBy(
            desc_nulls_first(bucket)
        )
        later_buckets = latest_first.rowsBetween(Window.unboundedPreceding, -1)
        partition_keys = [*partition_keys, bucket]
        next_successes = (
            rows.groupBy(*partition_keys)
            .agg(
                F.min("success").alias("first_success"),
                F.sum("n_uploads").alias("waiting"),
            )
            .withColumn("success", F.min("first_success").over(later_buckets))
            .filter((col("waiting") > 0) & isnotnull("success"))
        )
        rows = union_all([events, next_successes.select(*partition_keys, "success")])
    event_window = Window.partitionBy(*partition_keys).orderBy(
        desc_nulls_first("instant")
    )
    current_and_later = event_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        rows.withColumn("converted_at", F.min("success").over(current_and_later))
        .filter(col("n_uploads") > 0)
        .select(
            "name", col("instant").alias("uploaded_at"), "n_uploads", "converted_at"
        )
    )


def conversion_latency(
    uploads: DataFrame, successes: DataFrame, deadline: timedelta = DEADLINE
) -> DataFrame:
    """Return each upload with its first success within the deadline, if any, and ``on_time``."""
    on_time_conversions = find_next_successes(uploads, successes).filter(
        col("converted_at") <= deadline_timestamp(deadline)
    )
    return join_lookup(
        uploads, on_time_conversions, ["name", "uploaded_at"], "left"
    ).select(
        *uploads.columns, "converted_at", isnotnull("converted_at").alias("on_time")
    )


def deadline_timestamp(deadline: timedelta) -> Column:
    """Return an upload's deadline, using elapsed time so daylight saving doesn't affect it."""
    return timestamp_micros(
        unix_micros("uploaded_at") + deadline // timedelta(microseconds=1)
    )


def backlog_by_day(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count uploads, completions and pending PDFs for every day from the first event to the last."""
    conversions = find_next_successes(
        select_pdf_uploads(files), select_ledger_successes(ledger)
    )
    events = posexplode(array(utc_date("uploaded_at"), utc_date("converted_at")))
    n_uploads = col("n_uploads")
    is_done = col("is_done")
    daily_counts = (
        conversions.select(n_uploads, events.alias("is_done", "busy_day"))
        .filter(isnotnull("busy_day"))
        .groupBy("busy_day")
        .agg(
            F.sum(n_uploads * (1 - is_done)).alias("n_uploaded"),
            F.sum(n_uploads * is_done).alias("n_done"),
        )
    )
    # At most one row per calendar day remains, so an unpartitioned window stays small.
    date_window = Window.orderBy("busy_day")
    date_ranges = daily_counts.withColumns(
        {
            "backlog": F.sum(col("n_uploaded") - col("n_done")).over(date_window),
            "last_day": coalesce(
                date_sub(lead("busy_day").over(date_window), 1), "busy_day"
            ),
        }
    )
    days = date_ranges.withColumn("day", explode(sequence("busy_day", "last_day")))
    has_events = col("day") == col("busy_day")
    counts = (
        when(has_events, col(name)).otherwise(0).alias(name)
        for name in ("n_uploaded", "n_done")
    )
    return days.select("day", *counts, "backlog")
