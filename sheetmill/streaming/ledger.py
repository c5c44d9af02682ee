"""Ledger streams that track each PDF's current status and upload-to-conversion latency."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from sheetmill.concurrency import run_together
from sheetmill.functions.calendar import truncate_date, utc_date
from sheetmill.operators.frames import join_lookup, union_all
from sheetmill.operators.ledger import NAME, merge_latest_entries, get_latest_entries
from sheetmill.operators.turnaround import (
    DEADLINE,
    conversion_latency,
    select_ledger_successes,
    select_pdf_uploads,
)
from sheetmill.sources.layouts import (
    CONVERSION_LATENCY,
    CONVERSION_SUCCESSES,
    LEDGER_STATE,
)
from sheetmill.sources.scratch import materialized
from sheetmill.sources.tables import in_partitions
from sheetmill.sources.warehouse import Update, Warehouse
from sheetmill.streaming import runner


def maintain_ledger_state(
    ledger: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table with the latest entry and the entry count for each name.

    The table is the only state, so nothing accumulates in executor memory. Each row records the
    last batch merged into it, so a replayed batch skips the rows it has already updated.
    """

    def merge_batch(batch_df: DataFrame, batch_name: str) -> None:
        with (
            materialized(get_latest_entries(batch_df), warehouse.spark) as incoming,
            warehouse.update(LEDGER_STATE) as update,
        ):
            table = warehouse.table(LEDGER_STATE)
            matched = table.read(table.may_hold(incoming)).join(
                incoming, NAME, "left_semi"
            )
            with materialized(matched) as existing:
                is_applied = col("last_batch") == batch_name
                pending = incoming.join(existing.filter(is_applied), NAME, "left_anti")
                merged = merge_latest_entries(
                    union_all([pending, existing.filter(~is_applied)])
                )
                upserts = merged.withColumn("last_batch", lit(batch_name))
                update.merge(LEDGER_STATE, upserts, existing.filter(~is_applied))

    return runner.start(ledger, merge_batch, warehouse, "ledger", interval)


def track_conversion_latency(
    files: DataFrame,
    ledger: DataFrame,
    warehouse: Warehouse,
    deadline: timedelta = DEADLINE,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of each upload's first successful conversion within the deadline.

    A stream-stream outer join needs a watermark and would drop late rows. Instead, both sides are
    partitioned by month and bucketed by name, and a batch reads only its buckets in nearby months.
    """

    def join_batch(batch_df: DataFrame, _batch_name: str) -> None:
        with (
            materialized(batch_df, warehouse.spark) as arrivals,
            warehouse.update(CONVERSION_LATENCY) as update,
        ):
            # A replayed batch inserts duplicate successes, which does not affect the results.
            successes = arrivals.filter(isnotnull("succeeded_at"))
            run_together(
                warehouse.spark,
                partial(update.insert, CONVERSION_SUCCESSES, successes),
                partial(_stage_latency, update, arrivals, deadline),
            )

    events = union_all([select_pdf_uploads(files), select_ledger_successes(ledger)])
    return runner.start(events, join_batch, warehouse, "latency", interval)


def _stage_latency(update: Update, arrivals: DataFrame, deadline: timedelta) -> None:
    """Stage latency for new uploads and for existing uploads whose name has a new success."""
    uploads = arrivals.select("path", "name", "uploaded_at").dropna()
    successes = arrivals.select("name", "succeeded_at").dropna()
    latency_table = update.warehouse.table(CONVERSION_LATENCY)
    month_rows = arrivals.select(_explode_nearby_months(deadline)).distinct().collect()
    months = [month.isoformat() for (month,) in month_rows]
    bucket_filter = latency_table.may_hold(arrivals)
    existing, prior_successes = (
        table.read(
            in_partitions(col(table.layout.partitioning.column), months) & bucket_filter
        )
        for table in (latency_table, update.warehouse.table(CONVERSION_SUCCESSES))
    )

    to_recompute = _semi_join_on_name(existing, successes).join(
        uploads, "path", "left_anti"
    )
    prior_successes = _semi_join_on_name(prior_successes, uploads)
    prior_matches = to_recompute.select(
        "name", col("converted_at").alias("succeeded_at")
    ).dropna()
    results = conversion_latency(
        uploads.union(to_recompute.select(*uploads.columns)),
        union_all([successes, prior_successes, prior_matches]),
        deadline,
    )
    with materialized(results) as upserts:
        update.merge(
            CONVERSION_LATENCY, upserts, existing.join(upserts, "path", "left_semi")
        )


def _explode_nearby_months(deadline: timedelta) -> Column:
    event_date = utc_date(coalesce("uploaded_at", "succeeded_at"))
    window_days = deadline.days + 1
    first, last = (
        truncate_date("month", date_add(event_date, days))
        for days in (-window_days, window_days)
    )
    return explode(sequence(first, last, expr("INTERVAL 1 MONTH")))


def _semi_join_on_name(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    return join_lookup(df, lookup_df.select("name").distinct(), ["name"], "left_semi")
