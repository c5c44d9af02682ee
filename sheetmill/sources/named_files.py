"""Write one file per record under its output name, for consumers that cannot read packed files.

Spark's writers generate their own file names, so tasks write through Arrow's filesystem API. The
target folder must be on a filesystem that Arrow also supports, such as a shared mount or HDFS.
"""

import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, sha2

from sheetmill.sources import filesystem

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def relative_path() -> Column:
    """Return a record's relative output path: ``<hash of path>/<output_file_name>``.

    Each PDF has its own subfolder, so duplicate output names do not collide.
    """
    digest = sha2("path", 256)
    return concat_ws("/", digest.substr(1, 2), digest.substr(3, 30), "output_file_name")


def write_named_files(payloads: DataFrame, folder: str) -> None:
    """Write each ``payload`` to its :func:`relative_path`. Task retries are idempotent."""
    uri = filesystem.as_uri(payloads.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for row in batch.to_pylist():
                parent, _, name = f"{root}/{row['relative']}".rpartition("/")
                fs.create_dir(parent)
                # Write to a hidden temp file first so that readers never see a partial file.
                temp_path = f"{parent}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(row["payload"].encode())
                fs.move(temp_path, f"{parent}/{name}")
            yield pa.record_batch({"n_files": [batch.num_rows]})

    files = payloads.select(relative_path().alias("relative"), "payload")
    files.mapInArrow(write_partition, "n_files bigint").write.format("noop").mode(
        "append"
    ).save()
