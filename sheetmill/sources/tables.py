"""Tables stored as plain Parquet folders or registered in the session catalog."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    count_distinct,
    expr,
    inline,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from sheetmill.functions.arrays import string_array_literal
from sheetmill.sources import filesystem

BUCKET_COLUMN = "bucket"

_SMALL_FILE_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class Partitioning:
    """A non-null partition column and the SQL expression that derives it from a row."""

    column: str
    data_type: str
    expression: str


@dataclass(frozen=True)
class TableLayout:
    """A table's schema and storage layout.

    ``columns`` is the schema without the partition column, and ``key`` is the merge key. Files are
    sorted by ``sorted_by``, so that filters on it can skip row groups. ``bucketed_by`` splits each
    partition by a hash of that column, which lets merges prune buckets by key.
    """

    name: str
    columns: str
    key: Sequence[str] = ()
    partitioning: Partitioning | None = None
    sorted_by: Sequence[str] = ()
    bucketed_by: str | None = None

    @property
    def schema(self) -> str:
        """The read schema, with the partition column last."""
        spec = self.partitioning
        return (
            f"{self.columns}, {spec.column} {spec.data_type}" if spec else self.columns
        )

    @property
    def folder_columns(self) -> list[str]:
        """The physical partition columns, including the bucket column if there is one."""
        if not self.partitioning:
            return []
        return [
            self.partitioning.column,
            *([BUCKET_COLUMN] if self.bucketed_by else []),
        ]


class Table:
    """A Parquet table at ``<location>/<layout.name>``. The location may also contain other data.

    Partitions are identified by their path suffix: ``2025-07-01`` or ``2025-07-01/bucket=3``.
    """

    def __init__(
        self, spark: SparkSession, location: str, layout: TableLayout, buckets: int = 1
    ):
        self.spark = spark
        self.layout = layout
        self.buckets = buckets
        self.path = f"{location.rstrip('/')}/{layout.name}"

    def exists(self) -> bool:
        """Return whether the table's folder exists."""
        return filesystem.exists(self.spark, self.path)

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the table with an optional partition or file filter. A missing table is empty."""
        schema = self.layout.schema + (
            f", {BUCKET_COLUMN} int" if self.layout.bucketed_by else ""
        )
        reader = self.spark.read.schema(schema)
        reader = reader.option("recursiveFileLookup", not self.layout.partitioning)
        df = reader.parquet(self.path) if self.exists() else no_rows(self.spark, schema)
        df = df if predicate is None else df.filter(predicate)
        return df.drop(BUCKET_COLUMN) if self.layout.bucketed_by else df

    def is_in(self, partitions: Sequence[str]) -> Column:
        """Return a predicate that selects the given partitions."""
        return in_partitions(self._partition(), partitions)

    def may_hold(self, df: DataFrame) -> Column:
        """Return a predicate that selects the buckets the rows of ``df`` hash to."""
        buckets = df.select(self._bucket()).distinct().collect()
        return col(BUCKET_COLUMN).isin([bucket for (bucket,) in buckets])

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return no_rows(self.spark, self.layout.schema)

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform a DataFrame to the table's schema, deriving the partition column."""
        if spec := self.layout.partitioning:
            df = df.withColumn(spec.column, expr(spec.expression))
        return df.to(StructType.fromDDL(self.layout.schema))

    def folder_values(self) -> dict[str, Column]:
        """Map each physical partition column to the expression that computes it."""
        spec = self.layout.partitioning
        exprs = {spec.column: expr(spec.expression)} if spec else {}
        return exprs | (
            {BUCKET_COLUMN: self._bucket()} if self.layout.bucketed_by else {}
        )

    def partitions(self) -> list[str]:
        """List the partitions that exist in storage."""
        pattern = "/".join(f"{column}=*" for column in self.layout.folder_columns)
        folders = filesystem.glob_paths(self.spark, f"{self.path}/{pattern}")
        return [
            folder.rpartition(f"/{self.layout.partitioning.column}=")[2]
            for folder in folders
        ]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """List the distinct table partitions in ``df``, which must have the partition column.

        The collected result is bounded by the number of months and buckets.
        """
        partitions_df = self._bucketed(df).select(self._partition()).distinct()
        return sorted(partition for (partition,) in partitions_df.collect())

    def fragmented_partitions(self, min_files: int) -> list[str]:
        """List partitions with at least ``min_files`` small files, without opening larger files."""
        small_files_df = self.read(col("_metadata.file_size") < _SMALL_FILE_BYTES)
        file_count = count_distinct("_metadata.file_path").alias("files")
        counts_df = (
            self._bucketed(small_files_df).groupBy(self._partition()).agg(file_count)
        )
        return sorted(
            partition
            for partition, _ in counts_df.filter(col("files") >= min_files).collect()
        )

    def append(self, df: DataFrame) -> None:
        """Append rows in a single commit, creating the table if it does not exist."""
        self._writer(self.conform(df)).mode("append").parquet(self.path)

    def append_once(self, df: DataFrame, batch: str) -> None:
        """Idempotently append a named batch to an unpartitioned table.

        A replay overwrites an incomplete attempt and skips a committed one, so that downstream
        streams do not reprocess the same rows under new file names.
        """
        if not self.has_batch(batch):
            self._writer(self.conform(df)).mode("overwrite").parquet(
                f"{self.path}/{batch}"
            )

    def has_batch(self, batch: str) -> bool:
        """Return whether a named batch has been committed."""
        return filesystem.exists(self.spark, f"{self.path}/{batch}/_SUCCESS")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._overwrite(self._writer(self.conform(df)), "static")

    def replace_with(self, staged: "Table") -> None:
        """Overwrite the table with a staged table. If the target is new, just move the files."""
        if staged.exists() and not self.exists():
            filesystem.move_files(self.spark, staged.path, self.path)
        else:
            self._overwrite(self._in_order(self._bucketed(staged.read())), "static")

    def take_over(self, staged: "Table", replaced_partitions: Sequence[str]) -> None:
        """Publish a staged table's rows, overwriting ``replaced_partitions``.

        Other partitions are appended to by moving the staged files. Safe to retry if interrupted.
        """
        staged_partitions = set(staged.partitions())
        for partition in staged_partitions.difference(replaced_partitions):
            filesystem.move_files(
                self.spark, staged._folder_of(partition), self._folder_of(partition)
            )
        if to_overwrite := sorted(staged_partitions.intersection(replaced_partitions)):
            df = self._bucketed(staged.read(staged.is_in(to_overwrite)))
            self._overwrite(self._in_order(df), "dynamic")
        # Dynamic partition overwrite skips partitions with no new rows, so truncate them here.
        for partition in set(replaced_partitions) - staged_partitions:
            empty_df = self.no_rows().drop(self.layout.partitioning.column)
            empty_df.write.mode("overwrite").parquet(self._folder_of(partition))

    def _folder_of(self, partition: str) -> str:
        return f"{self.path}/{self.layout.partitioning.column}={partition}"

    def _partition(self) -> Column:
        value = col(self.layout.partitioning.column).cast("string")
        return (
            concat_ws(f"/{BUCKET_COLUMN}=", value, BUCKET_COLUMN)
            if self.layout.bucketed_by
            else value
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.layout.bucketed_by), lit(self.buckets)).cast("int")

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(BUCKET_COLUMN, self._bucket())
            if self.layout.bucketed_by
            else df
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a writer, rebalancing to coalesce small partitions and split large ones."""
        if self.layout.partitioning:
            df = self._bucketed(df).hint("rebalance", *self.layout.folder_columns)
        return self._in_order(df)

    def _in_order(self, df: DataFrame) -> DataFrameWriter:
        if not (partition_columns := self.layout.folder_columns):
            return df.write
        sorted_df = df.sortWithinPartitions(*partition_columns, *self.layout.sorted_by)
        return sorted_df.write.partitionBy(partition_columns)

    def _overwrite(self, writer: DataFrameWriter, overwrite_mode: str) -> None:
        writer.option("partitionOverwriteMode", overwrite_mode).mode(
            "overwrite"
        ).parquet(self.path)


class CatalogTable:
    """An unpartitioned table registered by name in the session catalog."""

    def __init__(self, spark: SparkSession, name: str, layout: TableLayout):
        self.spark = spark
        self.layout = layout
        self.name = name

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return self.spark.read.table(self.name) if self.exists() else self.no_rows()

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return no_rows(self.spark, self.layout.schema)

    def append(self, df: DataFrame) -> None:
        """Append rows in a single commit, creating the table if it does not exist."""
        df.to(self.no_rows().schema).write.mode("append").saveAsTable(self.name)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``, preserving the table definition."""
        if self.exists():
            df.to(self.read().schema).write.insertInto(self.name, overwrite=True)
        else:
            self.append(df)


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so that it can eliminate joins with it."""
    return (
        spark.range(1)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def in_partitions(value: Column, partitions: Sequence[str]) -> Column:
    """Return a partition-pruning predicate matching ``value``, as a string, to ``partitions``."""
    if not partitions:
        return lit(False)
    return array_contains(string_array_literal(partitions), value.cast("string"))


def infer_layout(name: str, df: DataFrame) -> TableLayout:
    """Infer the layout of an unpartitioned table whose schema is known only at runtime."""
    return TableLayout(name, df.schema.toNullable().toDDL())
