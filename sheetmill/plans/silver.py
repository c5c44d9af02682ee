"""Silver layer jobs for day lines: full builds, incremental merges and version history.

A merge reads key columns only from the buckets of the incoming lines. For a small batch, a
broadcast semi-join drops unmatched stored rows before the shuffle. A single shuffle both selects
each line's latest delivery and matches it to its stored locations. The parts of a month partition
that contain superseded rows are then rewritten. Existing gold tables are refreshed in the same
update, so they stay consistent with silver.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exists, explode, lit, struct

from sheetmill.concurrency import run_together
from sheetmill.operators import silver
from sheetmill.operators.expectations import passes_rules
from sheetmill.operators.frames import fits_broadcast, is_frequent, union_all
from sheetmill.operators.history import line_history
from sheetmill.plans import gold
from sheetmill.sources.layouts import (
    LINE_HISTORY,
    LINE_KEY,
    SILVER_ERRORS,
    SILVER_LINES,
    SILVER_RULE_METRICS,
)
from sheetmill.sources.scratch import materialized
from sheetmill.sources.tables import TableLayout, Table
from sheetmill.sources.triage import triaged
from sheetmill.sources.warehouse import Update, Warehouse

log = logging.getLogger(__name__)

# Maps each target table to the operator that selects its rows from the validated lines.
_ROW_SELECTORS = {SILVER_LINES: silver.clean_lines, SILVER_ERRORS: silver.error_lines}

# Per-table predicate: given a stored location of a line, whether to skip the incoming delivery.
_SkipConditions = dict[TableLayout, Callable[[Column], Column]]


def build_silver(bronze: DataFrame, warehouse: Warehouse) -> Table:
    """Rebuild the silver, error and rule metrics tables, and return the silver table."""
    validated = silver.to_silver_with_rule_results(silver.validate_latest_lines(bronze))
    with (
        triaged(validated, ~passes_rules(), warehouse, SILVER_LINES) as lines,
        warehouse.rebuilding(SILVER_LINES, SILVER_ERRORS),
    ):
        run_together(
            warehouse.spark,
            partial(
                warehouse.table(SILVER_ERRORS).replace,
                silver.error_lines(lines.rejected),
            ),
            partial(
                warehouse.table(SILVER_RULE_METRICS).replace,
                silver.compute_rule_metrics(lines.judged),
            ),
        )
        warehouse.table(SILVER_LINES).replace_with(lines.accepted)
    return warehouse.table(SILVER_LINES)


def build_errors(bronze: DataFrame, warehouse: Warehouse) -> Table:
    """Rebuild only the error table."""
    return warehouse.replace(
        SILVER_ERRORS, silver.error_lines(silver.validate_latest_lines(bronze))
    )


def build_history(bronze: DataFrame, warehouse: Warehouse) -> Table:
    """Rebuild the line version history table."""
    return warehouse.replace(LINE_HISTORY, line_history(bronze))


def merge_corrections(bronze: DataFrame, warehouse: Warehouse) -> list[str]:
    """Upsert valid lines that are newer than the stored rows, and return the affected months.

    No line is deleted from silver: an invalid delivery goes to the error table and the existing
    silver row is retained.
    """
    skip_conditions = {
        SILVER_LINES: lambda location: _is_stored_in(SILVER_LINES, location)
        & (_is_outdated(location) | ~passes_rules()),
        SILVER_ERRORS: lambda location: _is_stored_in(SILVER_ERRORS, location)
        & _is_outdated(location),
    }
    return _merge_deliveries(bronze, warehouse, skip_conditions)


def apply_deliveries(
    bronze: DataFrame, warehouse: Warehouse, start_gold: bool = False
) -> list[str]:
    """Route each line's latest delivery to silver or the error table; return the affected months.

    The result matches a full rebuild from all deliveries, regardless of batching or arrival order.
    ``start_gold`` creates the monthly and yearly gold tables if they don't exist yet.
    """
    return _merge_deliveries(
        bronze, warehouse, dict.fromkeys(_ROW_SELECTORS, _is_outdated), start_gold
    )


def _is_stored_in(layout: TableLayout, place: Column) -> Column:
    return place["stored_in"] == layout.name


def _is_outdated(place: Column) -> Column:
    return col("loaded_at") <= place["stored_at"]


def _merge_deliveries(
    bronze: DataFrame,
    warehouse: Warehouse,
    skip_conditions: _SkipConditions,
    start_gold: bool = False,
) -> list[str]:
    with (
        warehouse.update(SILVER_LINES) as update,
        materialized(bronze.select(*LINE_KEY), warehouse.spark) as keys,
        materialized(
            _match_stored_lines(bronze, keys, warehouse), warehouse.spark
        ) as lines,
    ):
        refresh_scope = _stage_lines(update, lines, skip_conditions)
        gold.refresh_gold(update, refresh_scope, start_gold)
    log.info("merged deliveries into %d months of silver", len(refresh_scope.months))
    return refresh_scope.months


def _stage_lines(
    update: Update, lines: DataFrame, skip_conditions: _SkipConditions
) -> gold.RefreshScope:
    """Stage changes to the silver and error tables, and return the gold refresh scope.

    Unless a table's skip condition applies, a delivery deletes the existing row for its key and is
    inserted if the table's row selector accepts it.
    """
    warehouse = update.warehouse
    if not any(warehouse.table(layout).exists() for layout in _ROW_SELECTORS):
        insert_tasks = (
            partial(update.insert, layout, select_rows(lines))
            for layout, select_rows in _ROW_SELECTORS.items()
        )
        return gold.RefreshScope(
            _get_partition_months(run_together(warehouse.spark, *insert_tasks)[0]),
            lit(True),
        )

    change_flags = {
        f"changes_{layout.name}": ~exists("stored", should_skip).eqNullSafe(True)
        for layout, should_skip in skip_conditions.items()
    }
    lines = lines.withColumns(change_flags)
    locations = lines.select(*LINE_KEY, *change_flags, explode("stored").alias("place"))
    with materialized(locations) as matches:

        def stage_table(layout: TableLayout) -> list[str]:
            should_apply = col(f"changes_{layout.name}")
            location = col("place")
            existing_rows = matches.filter(
                should_apply & _is_stored_in(layout, location)
            )
            rows_to_delete = existing_rows.withColumn(
                layout.partitioning.column, location["month"]
            )
            return update.merge(
                layout,
                _ROW_SELECTORS[layout](lines.filter(should_apply)),
                rows_to_delete,
            )

        employee_ids = lines.select("employee_id").union(
            matches.select("place.former_employee")
        )
        (min_id, max_id), partitions, _ = run_together(
            warehouse.spark,
            employee_ids.agg(F.min("employee_id"), F.max("employee_id")).first,
            *(partial(stage_table, layout) for layout in _ROW_SELECTORS),
        )
    return gold.RefreshScope(
        _get_partition_months(partitions), col("employee_id").between(min_id, max_id)
    )


def _get_partition_months(partitions: list[str]) -> list[str]:
    return sorted({partition.partition("/")[0] for partition in partitions})


def _match_stored_lines(
    bronze: DataFrame, keys: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return each line's latest delivery, with the locations of its existing rows in ``stored``."""
    bucket_filter, can_broadcast, in_large_file, n_rows = run_together(
        warehouse.spark,
        # The silver and error tables use the same bucketing.
        partial(warehouse.table(SILVER_LINES).may_hold, keys),
        partial(fits_broadcast, keys, "source_file"),
        partial(is_frequent, keys, "source_file"),
        keys.count,
    )

    def read_locations(layout: TableLayout) -> DataFrame:
        employee_id = (
            col("employee_id") if layout == SILVER_LINES else lit(None).cast("bigint")
        )
        location = struct(
            employee_id.alias("former_employee"),
            lit(layout.name).alias("stored_in"),
            col("loaded_at").alias("stored_at"),
            col(layout.partitioning.column).alias("month"),
        )
        return (
            warehouse.table(layout)
            .read(bucket_filter)
            .select(*LINE_KEY, location.alias("stored"))
        )

    existing_rows = union_all(map(read_locations, _ROW_SELECTORS))
    if can_broadcast:
        existing_rows = existing_rows.join(broadcast(keys), list(LINE_KEY), "left_semi")
    else:
        n_rows += existing_rows.count()
        existing_rows = existing_rows.dropna(subset=list(LINE_KEY))
    return silver.match_latest_to_stored(bronze, existing_rows, in_large_file, n_rows)
