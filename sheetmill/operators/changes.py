"""Change detection: compare rows with a table's stored rows by key, before and after a merge."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from sheetmill.operators.frames import repartition_by_key


def join_stored_rows(
    rows: DataFrame,
    table: DataFrame,
    key_columns: Sequence[str],
    columns: Sequence[str],
    struct_name: str,
    bucket_fn: Callable[..., Column] | None = None,
) -> DataFrame:
    """Add the stored row's ``columns`` as the struct ``struct_name``, which is null for a new key.

    Both sides have one row per key, so the join has no hot keys. ``bucket_fn`` maps the key columns
    to a value shared by a few similar rows, co-locating them in the shuffle for better compression.
    """
    stored = table.select(*key_columns, struct(*columns).alias(struct_name))
    if bucket_fn is None:
        return rows.join(stored, list(key_columns), "left")
    key_aliases = {column: f"{struct_name}_{column}" for column in key_columns}
    left_keys = list(map(col, key_columns))
    right_keys = list(map(col, key_aliases.values()))
    # Use between() because an equality condition would make Spark shuffle by these columns too.
    key_conditions = [lhs.between(rhs, rhs) for lhs, rhs in zip(left_keys, right_keys)]
    n_rows = rows.count() + table.count()
    left = repartition_by_key(rows, bucket_fn(*left_keys), n_rows)
    right = repartition_by_key(
        stored.withColumnsRenamed(key_aliases), bucket_fn(*right_keys), n_rows
    ).hint("merge")
    return left.join(
        right,
        [bucket_fn(*left_keys) == bucket_fn(*right_keys), *key_conditions],
        "left",
    ).drop(*right_keys)


def describe_changes(
    before: DataFrame,
    after: DataFrame,
    key_columns: Sequence[str],
    compare_columns: Sequence[str],
    bucket_fn: Callable[..., Column] | None = None,
) -> DataFrame:
    """Add a ``change`` column to ``after``: inserted, updated (in ``compare_columns``) or kept."""
    change_type = (
        when(isnull("former"), "inserted")
        .when(col("former") == struct(*compare_columns), "kept")
        .otherwise("updated")
    )
    return join_stored_rows(
        after, before, key_columns, compare_columns, "former", bucket_fn
    ).select(*after.columns, change_type.alias("change"))
