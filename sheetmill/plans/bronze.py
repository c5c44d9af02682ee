"""Bronze layer jobs: load flat files, recover malformed ones and enforce declared rules."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, isnotnull, lit, row_number, size

from sheetmill.concurrency import run_together
from sheetmill.functions.calendar import as_utc
from sheetmill.operators import bronze, expectations
from sheetmill.operators.frames import apply_join_hint, union_all
from sheetmill.sources import layouts
from sheetmill.sources.flat_output import OutputFolder, get_latest_versions
from sheetmill.sources.scratch import materialized
from sheetmill.sources.tables import Table, infer_layout
from sheetmill.sources.triage import triaged
from sheetmill.sources.warehouse import Warehouse

# A rewritten file has a different modification time or length, so it is loaded as a new version.
_FILE_VERSION_KEY = ["path", "modification_time", "length"]
_FILE_TABLES = (layouts.BRONZE_FILES, layouts.BRONZE_QUARANTINE)

log = logging.getLogger(__name__)


def load_flat_files(
    flat_files: DataFrame, warehouse: Warehouse, load_time: datetime
) -> None:
    """Append files that aren't loaded yet to bronze, or to quarantine if they are malformed.

    Each file version is one row in one of the two tables, so rerunning an interrupted load adds
    only what is missing. New versions are detected from the file listing alone; as long as there
    are few of them, no file content is shuffled.
    """
    if not any(warehouse.table(layout).exists() for layout in _FILE_TABLES):
        store_flat_files(flat_files, warehouse, load_time, Table.append)
        return
    with materialized(unloaded_files(flat_files, warehouse).select("path")) as paths:
        new_files = flat_files.join(apply_join_hint(paths, "path"), "path", "left_semi")
        store_flat_files(new_files, warehouse, load_time, Table.append)


def unloaded_files(listing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the listed flat files whose current version is in neither bronze nor quarantine."""
    listed_versions = bronze.filter_supported_files(listing).select(_FILE_VERSION_KEY)
    return listed_versions.join(
        _read_file_versions(warehouse), _FILE_VERSION_KEY, "left_anti"
    )


def read_current_files(warehouse: Warehouse) -> DataFrame:
    """Return each loaded file's latest version, omitting the file if that version is quarantined."""
    latest_first = Window.partitionBy("path").orderBy(
        desc("modification_time"), desc("loaded_at")
    )
    ranked = _read_file_versions(warehouse).withColumn(
        "recency", row_number().over(latest_first)
    )
    return (
        ranked.filter(col("recency") == 1).filter(isnotnull("record")).drop("recency")
    )


def _read_file_versions(warehouse: Warehouse) -> DataFrame:
    return union_all(
        warehouse.table(layout).read().drop("content") for layout in _FILE_TABLES
    )


def load_exports(
    output: OutputFolder, warehouse: Warehouse, load_time: datetime
) -> None:
    """Load the files of completed exports into bronze, skipping exports that are already loaded.

    The table mirrors one output folder, so a full export replaces all earlier exports.
    """
    table = warehouse.table(layouts.BRONZE_RECORDS)
    for batch in output.sealed_batches():
        export = output.export(batch)
        if not table.has_batch(batch_name := f"export-{export.stamp}"):
            if batch is None and table.exists():
                table.replace(table.no_rows())
            metadata = {
                "loaded_at": as_utc(load_time),
                "stamp": export.stamp,
                "by_name": export.by_name,
            }
            records = output.read(batch).withColumns(
                {k: lit(v) for k, v in metadata.items()}
            )
            table.append_once(records, batch_name)


def read_current_records(warehouse: Warehouse) -> DataFrame:
    """Return the records loaded by :func:`load_exports` that no later export supersedes."""
    return get_latest_versions(warehouse.table(layouts.BRONZE_RECORDS).read())


def store_flat_files(
    flat_files: DataFrame,
    warehouse: Warehouse,
    load_time: datetime,
    write: Callable[[Table, DataFrame], None],
) -> None:
    """Read each file once and ``write`` it to bronze or to quarantine."""
    parsed = bronze.parse_files(flat_files).withColumn(
        "loaded_at", lit(as_utc(load_time))
    )
    with materialized(parsed) as files:
        is_valid = isnotnull("record")
        write(warehouse.table(layouts.BRONZE_FILES), files.filter(is_valid))
        write(warehouse.table(layouts.BRONZE_QUARANTINE), files.filter(~is_valid))


def rescue_files(quarantined: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the tables of recovered fields and of unrecoverable quarantined files."""
    with materialized(bronze.with_recovered_pairs(quarantined)) as recovery_results:
        warehouse.table(layouts.BRONZE_RESCUED).replace(
            bronze.explode_recovered_pairs(recovery_results)
        )
        warehouse.table(layouts.BRONZE_UNRECOVERABLE).replace(
            recovery_results.filter(size("pairs") == 0)
        )


@dataclass(frozen=True)
class EnforcementResult:
    """Per-rule outcomes, dropped rows and published rows (None if a rule blocked publishing)."""

    outcomes: DataFrame
    errors: Table
    published: Table | None


def enforce_rules(
    rows: DataFrame, rules: DataFrame, warehouse: Warehouse
) -> EnforcementResult:
    """Validate rows against a rules table, quarantine the dropped rows and publish the rest.

    Rows are read and evaluated once. If a ``fail`` rule is violated, the previously published
    table is left unchanged.
    """
    columns = bronze.get_string_columns(rows)
    layout = infer_layout("published_lines", rows)
    rule_results = expectations.evaluate_rules(rows, rules, columns)
    outcomes = warehouse.table(layouts.RULE_OUTCOMES)
    published = warehouse.table(layout)
    errors = warehouse.table(infer_layout("rule_errors", rule_results.drop("warnings")))
    with triaged(
        rule_results, ~expectations.passes_rules(), warehouse, layout
    ) as staged:
        run_together(
            warehouse.spark,
            partial(
                outcomes.replace,
                expectations.rule_outcomes(rules, staged.judged, columns),
            ),
            partial(errors.replace, staged.rejected),
        )
        if (
            blocking_rules := outcomes.read()
            .filter(col("outcome") == expectations.FAIL)
            .collect()
        ):
            log.error(
                "publication stopped by %s", [rule.rule_name for rule in blocking_rules]
            )
            return EnforcementResult(outcomes.read(), errors, None)
        published.replace_with(staged.accepted)
    return EnforcementResult(outcomes.read(), errors, published)
