"""Helpers for running vectorized code in Spark tasks on size-bounded batches of text."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from sheetmill.llm.ragged import bounded_slices

SLICE_SIZE = 1 << 20

# Fixed cost added to each row so that slices of empty texts are also bounded.
_ROW_OVERHEAD = 256


def iter_slices(values: pa.Array, limit: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of about ``limit`` text bytes or list elements, without splitting any row."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64)
    return bounded_slices(sizes + _ROW_OVERHEAD, limit)


def slice_batches(
    batches: Iterator[pa.RecordBatch], limit: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split each record batch by applying :func:`iter_slices` to its ``text`` column."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], limit):
            yield batch[row_slice]


def apply_arrow_udf(
    func: Callable[..., pa.Array], result_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF, batched by :func:`iter_slices` on the first column."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in iter_slices(arrays[0]):
                yield func(*(array[row_slice] for array in arrays))

    # Marked nondeterministic only to stop the optimizer from duplicating the expensive call in
    # filters and projections.
    return arrow_udf(evaluate, result_type).asNondeterministic()(struct(*columns))


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size together with its class definition.

    Each Python worker deserializes it once and reuses it across tasks.
    """
    return spark.sparkContext.broadcast(_PickleProxy(cloudpickle.dumps(model)))


class _PickleProxy:
    """Wrapper around pickled bytes that unpickles as the original object."""

    def __init__(self, pickled: bytes):
        self._pickled = pickled

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
