"""Read folders of files using the same four columns as the file listing tables.

Spark's file source skips empty files and names starting with a dot or an underscore, but the ledger
must report failed uploads. Tasks therefore list folders through Arrow's filesystem API. Files are
opened only when a query uses their content, so listing alone reads no file data.
"""

import logging
import math
import re
import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, lit, timestamp_millis

from sheetmill.sources import filesystem
from sheetmill.sources.scratch import materialize

# By default, a file stream skips files more than a week older than the newest one (maxFileAge).
UNLIMITED_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ENTRY_SCHEMA = "relative string, is_folder boolean, millis bigint, length bigint"
_HADOOP_CHECKSUM = re.compile(r"\..*\.crc", re.DOTALL)
_LISTING_FANOUT_DEPTH = 2
_ENTRIES_PER_BATCH = 1000
_BYTES_PER_TASK = 128 * 1024 * 1024
_BYTES_PER_BATCH = 16 * 1024 * 1024
_FILE_OPEN_COST_BYTES = 16 * 1024

# Takes a file listing without contents and returns the rows of the files to read.
FileFilter = Callable[[DataFrame], DataFrame]

log = logging.getLogger(__name__)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_files(
    spark: SparkSession, folder: str, only: FileFilter | None = None
) -> DataFrame:
    """Read files recursively as ``path``, ``modification_time``, ``length`` and ``content``.

    ``only`` filters the listing to avoid opening unneeded files. Glob patterns and storage that
    only Spark can access fall back to Spark's file source, where ``only`` is ignored.
    """
    uri = filesystem.as_uri(spark, folder)
    if not _is_arrow_directory(uri):
        log.warning("Spark lists %s, so empty and hidden files aren't seen", folder)
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(folder)
        )
        return _normalize_column_names(files)

    parallelism = spark.sparkContext.defaultParallelism
    entries = spark.range(1, numPartitions=1).selectExpr(
        "'' AS relative", "true AS is_folder"
    )
    for _ in range(_LISTING_FANOUT_DEPTH):
        entries = entries.mapInArrow(
            partial(_expand_folders, uri=uri, deep=False), _ENTRY_SCHEMA
        )
        entries = entries.repartition(parallelism, "relative")
    listing = materialize(
        entries.mapInArrow(partial(_expand_folders, uri=uri, deep=True), _ENTRY_SCHEMA)
    )
    listing = listing.select(
        concat(
            lit(filesystem.qualify_path(spark, folder).rstrip("/")), "relative"
        ).alias("path"),
        timestamp_millis("millis").alias("modification_time"),
        "length",
        "relative",
    )
    if only:
        listing = materialize(
            listing.join(only(listing).select("path"), "path", "left_semi")
        )

    def load_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _read_contents(batches, uri)

    cost_bytes = (
        listing.agg(F.sum(col("length") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    repartitioned_df = listing.repartition(
        max(parallelism, math.ceil(cost_bytes / _BYTES_PER_TASK)), "relative"
    )
    return repartitioned_df.withColumn(
        "content", arrow_udf(load_contents, "binary")("relative")
    ).drop("relative")


def stream_files(
    spark: SparkSession, folder: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream the files visible to Spark under a folder as they arrive, regardless of file age."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=UNLIMITED_FILE_AGE,
        )
        .load(folder)
    )
    return _normalize_column_names(files)


def decode_content(files: DataFrame) -> DataFrame:
    """Decode each file's content as UTF-8 text."""
    return files.withColumn("content", col("content").cast("string"))


def _normalize_column_names(files: DataFrame) -> DataFrame:
    return files.withColumnRenamed("modificationTime", "modification_time")


def _is_arrow_directory(uri: str) -> bool:
    try:
        fs, root = FileSystem.from_uri(uri)
        return fs.get_file_info(root).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _expand_folders(
    batches: Iterator[pa.RecordBatch], uri: str, deep: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder with its entries, recursively if ``deep``. Files pass through as is."""
    fs, root = FileSystem.from_uri(uri)
    for batch in batches:
        if len(files := batch.filter(pc.invert(batch["is_folder"]))):
            yield files
        folders = batch["relative"].filter(batch["is_folder"]).to_pylist()
        # Batch entries across folders, as sending a batch costs more than listing a small folder.
        for entries in batched(
            _list_entries(fs, root, folders, deep), _ENTRIES_PER_BATCH
        ):
            columns = map(pa.array, zip(*entries))
            yield pa.record_batch(
                list(columns), ["relative", "is_folder", "millis", "length"]
            )


def _list_entries(
    fs: FileSystem, root: str, folders: list[str], deep: bool
) -> Iterator[tuple]:
    while folders:
        parent = folders.pop()
        for info in fs.get_file_info(FileSelector(root + parent)):
            relative_path = f"{parent}/{info.base_name}"
            is_folder = info.type == FileType.Directory
            if is_folder and deep:
                folders.append(relative_path)
            elif (
                is_folder
                or info.is_file
                and not _HADOOP_CHECKSUM.fullmatch(info.base_name)
            ):
                yield relative_path, is_folder, (
                    info.mtime_ns or 0
                ) // 10**6, info.size or 0


def _read_contents(batches: Iterator[pa.Array], uri: str) -> Iterator[pa.Array]:
    fs, root = FileSystem.from_uri(uri)
    for paths in batches:
        contents, buffered_bytes = [], 0
        for file_count, relative_path in enumerate(paths.to_pylist(), start=1):
            with fs.open_input_stream(root + relative_path, compression=None) as stream:
                contents.append(stream.readall())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or file_count == len(paths):
                yield pa.array(contents, pa.binary())
                contents, buffered_bytes = [], 0
