"""Stage validated rows in a single write, split into accepted and rejected rows."""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from sheetmill.sources.tables import TableLayout, Table
from sheetmill.sources.warehouse import Warehouse

_REJECTED_COLUMN = "is_rejected"
_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class ValidationSplit:
    """All checked rows (``judged``), the ``rejected`` rows, and the staged ``accepted`` table."""

    judged: DataFrame
    rejected: DataFrame
    accepted: Table


@contextmanager
def triaged(
    judged: DataFrame, is_rejected: Column, warehouse: Warehouse, layout: TableLayout
) -> Iterator[ValidationSplit]:
    """Stage accepted and rejected rows in a single pass, deleting the staging folder on exit.

    The accepted files can be published with :meth:`Table.replace_with`, which must be their last
    use in the block. Columns not in the layout remain in those files and are ignored on read.
    """
    partition_exprs = warehouse.table(layout).folder_values()
    df = judged.withColumns(
        {_REJECTED_COLUMN: is_rejected}
        | {name: when(~is_rejected, expr) for name, expr in partition_exprs.items()}
    )
    if partition_exprs:
        df = df.hint("rebalance", *partition_exprs)
        df = df.sortWithinPartitions(
            _REJECTED_COLUMN, *partition_exprs, *layout.sorted_by
        )
    folder = warehouse.staging_folder(layout, "triage")
    try:
        with (
            nullcontext()
            if partition_exprs
            else _enable_concurrent_writers(df.sparkSession)
        ):
            df.write.partitionBy(_REJECTED_COLUMN, *partition_exprs).parquet(
                folder.path
            )
        staged_df = warehouse.spark.read.schema(df.schema).parquet(folder.path)
        yield ValidationSplit(
            judged=staged_df.drop(_REJECTED_COLUMN, *partition_exprs),
            rejected=staged_df.filter(_REJECTED_COLUMN).drop(
                _REJECTED_COLUMN, *partition_exprs
            ),
            accepted=warehouse.table(
                replace(layout, name=f"{_REJECTED_COLUMN}=false"), folder.path
            ),
        )
    finally:
        folder.remove()


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task write accepted and rejected rows concurrently, avoiding a sort.

    Spark falls back to sorting as soon as the limit is reached, so two writers need a limit of 3.
    """
    previous_limit = spark.conf.get(_MAX_WRITERS_KEY)
    spark.conf.set(_MAX_WRITERS_KEY, max(int(previous_limit), 3))
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_KEY, previous_limit)
