"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Collection, Iterator

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as Spark lists it: absolute and with a scheme, but not URL-encoded."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a URI, resolved against Spark's default scheme and working directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def iter_file_sizes(spark: SparkSession, path: str) -> Iterator[int]:
    """Lazily yield the size in bytes of a file, or of each file under a folder recursively."""
    fs, hadoop_path = resolve_path(spark, path)
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        yield files.next().getLen()


def get_total_size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of paths matching a glob, including folder contents."""
    fs, glob = resolve_path(spark, pattern)
    statuses = fs.globStatus(glob) or ()
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def iter_files_excluding(
    spark: SparkSession, folder: str, subfolders: Collection[str]
) -> Iterator[str]:
    """Lazily yield all file paths under a folder, skipping the given top-level subfolders."""
    fs, hadoop_path = resolve_path(spark, folder)
    entries = fs.listStatusIterator(hadoop_path) if fs.exists(hadoop_path) else None
    while entries and entries.hasNext():
        if (path := entries.next().getPath()).getName() not in subfolders:
            files = fs.listFiles(path, True)
            while files.hasNext():
                yield files.next().getPath().toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, glob = resolve_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(glob) or ())


def list_folders_containing(
    spark: SparkSession, parent: str, file_name: str
) -> list[str]:
    """Return the sorted names of the folders in ``parent`` that contain ``file_name``."""
    return [
        path.split("/")[-2] for path in glob_paths(spark, f"{parent}/*/{file_name}")
    ]


def move_files(spark: SparkSession, source: str, folder: str) -> None:
    """Move files from ``source`` to a folder without overwriting. Safe to retry if interrupted."""
    fs, target_dir = resolve_path(spark, folder)
    _, source_dir = resolve_path(spark, source)
    if not fs.exists(target_dir):
        fs.mkdirs(target_dir.getParent())
        _rename(fs, source_dir, target_dir)
        return
    for status in fs.listStatus(source_dir):
        target_path = target_dir.suffix(f"/{status.getPath().getName()}")
        if not fs.exists(target_path):
            _rename(fs, status.getPath(), target_path)


def change_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Rename files in a folder, replacing the suffix ``old`` with ``new``."""
    fs, hadoop_path = resolve_path(spark, folder)
    for status in fs.listStatus(hadoop_path):
        if (name := status.getPath().getName()).endswith(old):
            _rename(
                fs,
                status.getPath(),
                hadoop_path.suffix(f"/{name.removesuffix(old)}{new}"),
            )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file via a temp file and rename, so readers never see partial writes."""
    fs, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    _rename(fs, temp_path, hadoop_path)


def _rename(system, old, new) -> None:
    if not system.rename(old, new):
        raise OSError(f"could not move {old.toString()} to {new.toString()}")
