"""Persistence for a fitted model's arrays, so it can be fitted once and reused by later jobs.

The arrays are stored in a Parquet table on any file system that Spark can access. Nothing is
pickled, so loading a model executes no code. Array sizes are bounded by the model's
hyperparameters.
"""

import io

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

_SCHEMA = "kind string, name string, content binary"


def write_arrays(
    spark: SparkSession, path: str, kind: str, /, **arrays: ArrayLike
) -> None:
    """Write a model's named arrays, tagged with ``kind``. Fails if ``path`` already exists."""
    rows = []
    for name, array in arrays.items():
        np.save(buffer := io.BytesIO(), array, allow_pickle=False)
        rows.append({"kind": kind, "name": name, "content": buffer.getvalue()})
    spark.createDataFrame(pa.Table.from_pylist(rows), _SCHEMA).write.parquet(path)


def read_arrays(spark: SparkSession, path: str, kind: str) -> dict[str, np.ndarray]:
    """Read arrays saved by :func:`write_arrays`. Raises ``ValueError`` if none match ``kind``."""
    stored = spark.read.schema(_SCHEMA).parquet(path)
    rows = stored.filter(stored["kind"] == kind).toArrow().to_pylist()
    if not rows:
        raise ValueError(f"{path} holds no {kind} model")
    return {
        row["name"]: np.load(io.BytesIO(row["content"]), allow_pickle=False)
        for row in rows
    }
