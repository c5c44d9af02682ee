"""Small DataFrame helpers that keep query plans efficient and safe at scale."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    octet_length,
    struct,
    xxhash64,
)

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_TASK = 400_000

_BYTES_PER_ROW = 64
_SAMPLED_ROWS_PER_TASK = 100


def select_with_pushdown_barrier(
    rows: DataFrame, keep: Sequence[Column | str], /, **columns: Column
) -> DataFrame:
    """Select ``keep`` and the given expensive columns, evaluating them only once per row.

    Predicate pushdown copies a projected expression into the filter, once per reference. The
    optimizer can't push a filter below the generator that produces the column.
    """
    columns_struct = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*keep, inline(array(columns_struct)))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup with one row per key.

    Adaptive query execution (AQE) broadcasts the lookup if its runtime size is small, and otherwise
    splits hot keys across tasks. It only splits a join that doesn't share its partitioning with an
    upstream or downstream aggregation. Adding a hash to the join keys gives it its own partitioning.
    """
    hashed_rows, hashed_lookup = (
        df.withColumn("key_hash", xxhash64(*keys)) for df in (rows, lookup)
    )
    return hashed_rows.join(hashed_lookup, ["key_hash", *keys], how).drop("key_hash")


def fits_broadcast(
    keys: DataFrame, text: str, max_bytes: int = MAX_BROADCAST_BYTES
) -> bool:
    """Check whether a narrow DataFrame, whose only string column is ``text``, can be broadcast.

    The planner's estimate relies on file sizes, which is too low for highly compressible paths.
    """
    size_bytes = keys.agg(F.sum(octet_length(text) + _BYTES_PER_ROW)).first()[0]
    return (size_bytes or 0) <= max_bytes


def apply_join_hint(
    keys: DataFrame, text: str, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Hint a broadcast join if the rows pass :func:`fits_broadcast`, else a sort-merge join."""
    return (
        broadcast(keys) if fits_broadcast(keys, text, max_bytes) else keys.hint("merge")
    )


def repartition_by_key(rows: DataFrame, key: Column | str, n_rows: int) -> DataFrame:
    """Repartition by key, scaling the partition count with the approximate row count ``n_rows``.

    AQE sizes partitions by compressed bytes, which are a poor proxy for memory usage.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, math.ceil(n_rows / ROWS_PER_TASK)), key)


def is_frequent(rows: DataFrame, key: str) -> Column:
    """Flag hot keys: those estimated from a sample to have more than ``ROWS_PER_TASK`` rows.

    Use this only to choose between partitioning strategies that give the same result.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / ROWS_PER_TASK)
    key_hash = xxhash64(key)
    counts = rows.select(key).sample(fraction, seed=0).groupBy(key_hash).count()
    hot_keys = counts.filter(col("count") > ROWS_PER_TASK * fraction).collect()
    return key_hash.isin([value for value, _ in hot_keys]) if hot_keys else lit(False)


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a single-row, single-partition DataFrame for selecting literals."""
    return spark.range(1, numPartitions=1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows needed to build a plan, such as column names.

    Raises ``ValueError`` rather than truncating if there are more than ``limit`` rows.
    """
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected


def cast_to_double(rows: DataFrame, *column_names: str) -> DataFrame:
    """Cast exact decimal sums to double for output, once all aggregation is done."""
    return rows.withColumns({name: col(name).cast("double") for name in column_names})
