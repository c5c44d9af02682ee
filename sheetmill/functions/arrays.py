"""Helper expressions for array columns."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_prepend,
    array_remove,
    array_repeat,
    coalesce,
    expr,
    flatten,
    get,
    greatest,
    lit,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas, so an expensive value would
    otherwise be recomputed for every reference and every array element. Aggregating an empty array
    passes the initial value to the finish function without copying it.
    """
    return aggregate(F.array(), value, lambda acc, _: acc, func)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal, sent to the JVM in one call (``lit`` makes one per element).

    The values are passed as a single delimited string that the optimizer splits, so the expression
    stays small even for very large arrays.
    """
    if not (values := list(values)):
        return F.array().cast("array<string>")
    joined = "".join(values)
    separator = next(
        candidate for i in count() if (candidate := f"<{i}>") not in joined
    )
    return split(lit(separator.join(values)), separator)


def binary_search(sorted_values: Sequence[str], target: Column) -> Column:
    """Return the zero-based index of ``target`` in ``sorted_values``, or null if not found."""
    array = string_array_literal(sorted_values)
    steps = ", ".join(
        str(1 << bit) for bit in range(len(sorted_values).bit_length(), -1, -1)
    )
    return aggregate(
        expr(f"array({steps})"),
        lit(-1),
        lambda idx, step: when(get(array, idx + step) <= target, idx + step).otherwise(
            idx
        ),
        lambda idx: when(get(array, idx) == target, idx),
    )


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted names of the conditions that evaluate to true.

    Avoids lambdas, which would disable whole-stage codegen for the entire projection.
    """
    sentinel = max(conditions, default="") + "_"
    names = (
        when(conditions[name], name).otherwise(sentinel) for name in sorted(conditions)
    )
    return array_remove(F.array(*names).cast("array<string>"), sentinel)


def flat_map(items: Column, func: Callable[..., Column]) -> Column:
    """Concatenate the arrays returned by ``func(item)`` or ``func(item, index)``."""
    return flatten(transform(items, func))


def find_indices(
    items: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the zero-based indices where ``predicate(item, index)`` is true."""
    return array_compact(
        transform(items, lambda item, idx: when(predicate(item, idx), idx))
    )


def running_last_index(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """For each item, return the index of the last match at or before it, or -1 if there is none."""

    def forward_fill(indices: Column) -> Column:
        def fill_segment(start: Column, end: Column) -> Column:
            length = coalesce(end, size(items)) - greatest(start, lit(0))
            return array_repeat(start, length)

        return flatten(zip_with(array_prepend(indices, -1), indices, fill_segment))

    return bind(find_indices(items, lambda item, _: predicate(item)), forward_fill)


def split_runs(
    items: Column,
    is_boundary: Callable[[Column, Column], Column],
    convert: Callable[[Column], Column] | None = None,
) -> Column:
    """Split an array into consecutive runs in linear time.

    A run starts at the first item and wherever ``is_boundary(item, previous_item)`` is true.
    If given, ``convert`` is applied to each run as it is sliced, which avoids copying its items.
    """

    def split_array(array: Column) -> Column:
        def is_run_start(item: Column, idx: Column) -> Column:
            return (idx == 0) | is_boundary(item, get(array, idx - 1))

        def build_runs(starts: Column) -> Column:
            def slice_run(start: Column, run_idx: Column) -> Column:
                end = coalesce(get(starts, run_idx + 1), size(array))
                run = F.slice(array, start + 1, end - start)
                return bind(run, convert) if convert else run

            return transform(starts, slice_run)

        return bind(find_indices(array, is_run_start), build_runs)

    return bind(items, split_array)


def group_by_first_field(structs: Column, key: str) -> Column:
    """Sort an array of structs and group them by ``key``, which must be their first field."""
    return split_runs(sort_array(structs), lambda item, prev: item[key] != prev[key])
