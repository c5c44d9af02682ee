"""Read and write the output folder: JSON, XML and CSV records plus a manifest.

Many PDFs share an output name, and one file per sheet would produce billions of small files, so
each task packs its records into a single file per format::

    json/      JSON Lines, with each sheet's fields under "timesheet"
    xml/       <sheet> elements, each wrapping one <timesheet>
    csv/       a header, then one fully quoted row per sheet
    lines/     JSON Lines with one day line per row, written instead of the three above
    manifest/  one Parquet row per record, and the commit file _export.json, written last

A full export overwrites everything in its folders. A named batch writes to a subfolder of each and
leaves other data untouched; its records supersede earlier records for the same PDFs.
"""

import json
import time
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, row_number
from pyspark.sql.types import StructType

from sheetmill.functions.filenames import FLAT_FORMATS, file_name
from sheetmill.functions.records import RECORD_TYPE
from sheetmill.operators.frames import join_lookup, union_all
from sheetmill.sources import filesystem, folders
from sheetmill.sources.datasets import SCHEMAS
from sheetmill.sources.packed_files import build_packed_writer, read_packed
from sheetmill.sources.tables import no_rows

# Export start time in microseconds, and whether a record supersedes by file name as well as path.
VERSION_COLUMNS = "stamp bigint, by_name boolean"
MANIFEST_SCHEMA = (
    "path string, filename string, output_format string, output_file_name string, "
    f"n_values bigint, error_message string, digest binary, {VERSION_COLUMNS}"
)
DAY_LINES_FOLDER = "lines"

_READ_SCHEMA = (
    f"path string, source_file string, file_format string, record {RECORD_TYPE}"
)
_MANIFEST_FOLDER = "manifest"
_COMMIT_FILE = "_export.json"
_MARKER_FILE = "_sheetmill"
_LINE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class ExportMetadata:
    """Summary of an export: its fields, their XML names, and record counts per format."""

    fields: list[str]
    xml_names: list[str]
    saved: dict[str, int]
    failed: int
    stamp: int = 0
    by_name: bool = False

    def names_in(self, file_format: str) -> dict[str, str]:
        """Map each field to its output name in the given file format."""
        return dict(
            zip(self.fields, self.xml_names if file_format == "xml" else self.fields)
        )


class OutputFolder:
    """Reader and writer for an output folder. ``batch=None`` refers to the full export."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def folder(self, kind: str, batch: str | None = None) -> str:
        """Return the path of an export's format or manifest folder."""
        return "/".join(filter(None, [self.path, kind, batch]))

    def is_marked(self) -> bool:
        """Return whether the marker file exists, meaning an export was started here."""
        return filesystem.exists(self.spark, f"{self.path}/{_MARKER_FILE}")

    def check(
        self, batch: str | None = None, kinds: Sequence[str] = FLAT_FORMATS
    ) -> None:
        """Raise ``FileExistsError`` unless it is safe to export to the ``kinds`` subfolders.

        Exports overwrite their subfolders, so folders not created by an export are rejected. A full
        export also rejects flat files it would not overwrite, as they would look like its output.
        """
        managed_folders = (_MANIFEST_FOLDER, *kinds)
        if not self.is_marked() and (
            conflicts := [kind for kind in managed_folders if self.has(kind)]
        ):
            raise FileExistsError(
                f"{self.path} has folders that no export made: {conflicts}"
            )
        for path in (
            ()
            if batch
            else filesystem.iter_files_excluding(self.spark, self.path, managed_folders)
        ):
            if path.rpartition(".")[2] in FLAT_FORMATS:
                raise FileExistsError(
                    f"{path} would outlive this export; move it away first"
                )

    def begin(
        self, batch: str | None = None, kinds: Sequence[str] = FLAT_FORMATS
    ) -> int:
        """Start an export and return its timestamp. Its manifest is empty until it is committed."""
        self.check(batch, kinds)
        if not self.is_marked():
            filesystem.create_text(self.spark, f"{self.path}/{_MARKER_FILE}", "")
        if self.has(_MANIFEST_FOLDER, batch):
            self.write_manifest(no_rows(self.spark, MANIFEST_SCHEMA), batch)
        return time.time_ns() // 1000

    def has(self, kind: str, batch: str | None = None) -> bool:
        """Return whether an export's format or manifest folder exists."""
        return filesystem.exists(self.spark, self.folder(kind, batch))

    def write(
        self,
        records: DataFrame,
        file_format: str,
        output_names: Mapping[str, str],
        batch: str | None,
    ) -> None:
        """Write records in one format. ``output_names`` maps every field to its output name."""
        folder = self.folder(file_format, batch)
        build_packed_writer(records, file_format, output_names).mode("overwrite").save(
            folder
        )
        # The text writer produces .txt files, so rename them to the format's extension.
        filesystem.change_suffix(self.spark, folder, ".txt", f".{file_format}")

    def write_lines(self, lines: DataFrame) -> None:
        """Write raw day lines, overwriting any existing ones."""
        lines.write.options(**_LINE_OPTIONS).mode("overwrite").json(
            self.folder(DAY_LINES_FOLDER)
        )

    def read_lines(self) -> DataFrame:
        """Read the exported raw day lines."""
        reader = self.spark.read.schema(SCHEMAS["bronze_lines"]).option(
            "mode", "FAILFAST"
        )
        return reader.options(**_LINE_OPTIONS).json(self.folder(DAY_LINES_FOLDER))

    def write_manifest(self, manifest: DataFrame, batch: str | None) -> None:
        """Write an export's manifest. Its records count as written only after the commit."""
        df = manifest.to(StructType.fromDDL(MANIFEST_SCHEMA))
        df.write.mode("overwrite").parquet(self.folder(_MANIFEST_FOLDER, batch))

    def seal(self, metadata: ExportMetadata, batch: str | None) -> None:
        """Write the commit file, marking all of an export's files as complete."""
        filesystem.create_text(
            self.spark, self._seal_path(batch), json.dumps(asdict(metadata))
        )

    def is_sealed(self, batch: str | None) -> bool:
        """Return whether an export has been committed."""
        return filesystem.exists(self.spark, self._seal_path(batch))

    def sealed_batches(self) -> list[str | None]:
        """List the committed exports, with the full export first."""
        full_export = [None] if self.is_sealed(None) else []
        return full_export + filesystem.list_folders_containing(
            self.spark, self.folder(_MANIFEST_FOLDER), _COMMIT_FILE
        )

    def export(self, batch: str | None = None) -> ExportMetadata:
        """Read the metadata of a committed export."""
        return ExportMetadata(
            **json.loads(filesystem.read_text(self.spark, self._seal_path(batch)))
        )

    def manifest(self, batches: Sequence[str | None] | None = None) -> DataFrame:
        """Read one manifest row per record for the given exports (default: all committed ones)."""
        selected_batches = self.sealed_batches() if batches is None else batches
        if not selected_batches:
            return no_rows(self.spark, MANIFEST_SCHEMA)
        paths = (self.folder(_MANIFEST_FOLDER, batch) for batch in selected_batches)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(*paths)

    def current(self) -> DataFrame:
        """Return the manifest rows of successfully written records that are not superseded."""
        return get_latest_versions(self.manifest().filter(isnull("error_message")))

    def read(self, batch: str | None = None) -> DataFrame:
        """Read an export's records, each with its PDF's ``path`` and its ``source_file``."""
        metadata = self.export(batch)
        dfs = [no_rows(self.spark, _READ_SCHEMA)]
        for fmt in (fmt for fmt in FLAT_FORMATS if metadata.saved.get(fmt)):
            df = read_packed(
                self.spark, self.folder(fmt, batch), fmt, metadata.names_in(fmt)
            )
            dfs.append(df.withColumn("file_format", lit(fmt)))
        return union_all(dfs)

    def loose_files(self, only: folders.FileFilter | None = None) -> DataFrame:
        """Read the files that are not part of any export, using :func:`folders.read_files`."""
        files = folders.read_files(self.spark, self.path, only)
        if self.is_marked():
            root = filesystem.qualify_path(self.spark, self.path)
            for kind in (_MANIFEST_FOLDER, DAY_LINES_FOLDER, *FLAT_FORMATS):
                files = files.filter(~col("path").startswith(f"{root}/{kind}/"))
        return files

    def listing(self) -> DataFrame:
        """Return the ``path`` of every output, listing packed records by output file name."""
        return (
            self.loose_files()
            .select("path")
            .union(self.current().select("output_file_name"))
        )

    def _seal_path(self, batch: str | None) -> str:
        return f"{self.folder(_MANIFEST_FOLDER, batch)}/{_COMMIT_FILE}"


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Drop records superseded by a later export. Requires ``path`` and the version columns."""
    recency_rank = row_number().over(Window.partitionBy("path").orderBy(desc("stamp")))
    named_df = records.withColumn("name", file_name("path"))
    latest_df = named_df.withColumn("recency", recency_rank).filter(col("recency") == 1)
    resent_df = (
        named_df.filter("by_name").groupBy("name").agg(F.max("stamp").alias("resent"))
    )
    is_current = isnull("resent") | (col("stamp") >= col("resent"))
    return (
        join_lookup(latest_df, resent_df, ["name"], "left")
        .filter(is_current)
        .select(*records.columns)
    )
