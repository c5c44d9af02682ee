"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

What is written there outlives the loss of any executor.
"""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from sheetmill.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_open_scopes: list[list["OwnFolder"]] = []


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="sheetmill-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


class OwnFolder:
    """A uniquely named folder owned by this run. The library deletes nothing else."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        fs, hadoop_path = filesystem.resolve_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Allocate a new folder in the shared scratch space."""
    folder = OwnFolder(spark, get_checkpoint_dir(spark), prefix)
    if _open_scopes:
        _open_scopes[-1].append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the folders allocated by :func:`create_scratch_folder` within the block.

    Results are read lazily from these folders, so outside a scope they are kept, like checkpoints.
    """
    _open_scopes.append([])
    try:
        yield
    finally:
        for folder in _open_scopes.pop():
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to Parquet and read it back, so that it is computed only once.

    Unlike ``checkpoint()``, Parquet is compressed, supports column pruning, and gives the planner
    accurate size statistics.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, "rows").path)


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the data on exit.

    Streaming batch handlers pass their own ``spark`` to read the rows back, since a micro-batch's
    session may have adaptive query execution disabled.
    """
    folder = OwnFolder(rows.sparkSession, get_checkpoint_dir(rows.sparkSession), "rows")
    try:
        yield _write_and_read(rows, folder.path, spark)
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame across writes and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read(
    rows: DataFrame, path: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write rows to a new Parquet folder and read them back, truncating their lineage."""
    rows.write.parquet(path)
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(path)
