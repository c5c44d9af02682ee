"""Warehouse tables under a single location, with crash-safe updates.

Parquet has no MERGE, and Spark can't overwrite a path it is reading. An update therefore writes its
rows to a staging directory, writes a completion marker, and only then publishes them. A crash
before the marker leaves the tables untouched. After a crash past the marker, the next job finishes
publishing. A full rebuild can't be recovered this way, so it writes an in-progress marker, and
updates to its tables are rejected until a rebuild completes.

Only one job at a time may write to a table or its update group, such as silver and the gold tables
derived from it. Jobs that write to different update groups can share a warehouse.
"""

import json
import math
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from sheetmill.concurrency import run_together
from sheetmill.sources import filesystem
from sheetmill.sources.layouts import get_update_group
from sheetmill.sources.scratch import OwnFolder
from sheetmill.sources.tables import TableLayout, Table

MIN_BUCKETS = 4
# For input spanning a few years, this gives about 2 GB per bucket per month.
INPUT_BYTES_PER_BUCKET = 64 << 30

_COMPLETION_MARKER = "complete.json"
_PUBLISHED = "published"


class IncompleteRebuildError(RuntimeError):
    """Raised when a table may be partial or stale because its rebuild was interrupted."""


class Warehouse:
    """A collection of tables stored under one root location.

    ``buckets`` is the number of buckets per month in merged tables. It is persisted on first use
    and fixed from then on. If omitted, it is derived from the total size of the files under the
    ``inputs`` paths, with ``min_buckets`` as a lower bound to leave room for growth.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        buckets: int | None = None,
        inputs: Sequence[str] = (),
        min_buckets: int = MIN_BUCKETS,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._wanted_buckets = buckets
        self._inputs = inputs
        self._min_buckets = min_buckets
        self._buckets: int | None = None
        self._choosing = threading.Lock()
        self._recovering = threading.Lock()

    def table(self, layout: TableLayout, location: str | None = None) -> Table:
        """Return the table for a layout, optionally at another location. It need not exist yet."""
        buckets = self._stored_buckets() if layout.bucketed_by else 1
        return Table(self.spark, location or self.location, layout, buckets)

    def replace(self, layout: TableLayout, df: DataFrame) -> Table:
        """Overwrite the entire table. Rerun this if it is interrupted."""
        table = self.table(layout)
        with self.rebuilding(layout):
            table.replace(df)
        return table

    @contextmanager
    def rebuilding(self, *layouts: TableLayout) -> Iterator[None]:
        """Mark tables in one update group as incomplete until a rebuild of each has finished."""
        # Only partitioned tables are updated incrementally; the rest are always fully overwritten.
        if not (partitioned := [layout for layout in layouts if layout.partitioning]):
            yield
            return
        self.finish_interrupted_update(partitioned[0])
        marker_dir = self.staging_folder(partitioned[0], "rebuild")
        for layout in partitioned:
            filesystem.create_text(
                self.spark, f"{marker_dir.path}/{layout.name}.begun", ""
            )
        yield
        marker_dir.remove()
        for layout in partitioned:
            for marker_prefix in self._open_rebuilds(layout):
                filesystem.create_text(self.spark, f"{marker_prefix}.ended", "")

    def require_whole(self, *layouts: TableLayout) -> None:
        """Raise :class:`IncompleteRebuildError` if any table's last rebuild did not finish."""
        if incomplete := [
            layout.name for layout in layouts if self._open_rebuilds(layout)
        ]:
            raise IncompleteRebuildError(
                f"the rebuild of {incomplete} was stopped; run it again first"
            )

    def staging_folder(self, layout: TableLayout, purpose: str) -> OwnFolder:
        """Return a new staging directory on the tables' file system, so files can be moved in."""
        return OwnFolder(self.spark, self._staging(layout), purpose)

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint path, next to its tables because each needs the other."""
        return f"{self.location}/checkpoints/{stream_name}"

    @contextmanager
    def update(self, layout: TableLayout) -> Iterator["Update"]:
        """Stage changes to a table's update group and publish them when the block exits.

        Read the tables inside the block, after any interrupted update has been recovered.
        """
        self.require_whole(*get_update_group(layout))
        self.finish_interrupted_update(layout)
        data_dir, marker_dir = (
            self.staging_folder(layout, purpose) for purpose in ("update", "notes")
        )
        update = Update(self, data_dir.path)
        try:
            yield update
        except Exception:
            data_dir.remove()
            raise
        if update.replaced:
            marker = {
                "rows": data_dir.path.rpartition("/")[2],
                "replaced": update.replaced,
            }
            filesystem.create_text(
                self.spark,
                f"{marker_dir.path}/{_COMPLETION_MARKER}",
                json.dumps(marker),
            )
            self._publish(layout, data_dir.path, update.replaced)
        # Delete the marker first so that it never points to partially deleted data.
        marker_dir.remove()
        data_dir.remove()

    def compact(self, layout: TableLayout, min_files: int = 8) -> list[str]:
        """Compact and return the partitions in which inserts have left many small files."""
        table = self.table(layout)
        if not table.exists():
            return []
        with self.update(layout) as update:
            if fragmented := table.fragmented_partitions(min_files):
                update.replace(layout, table.read(table.is_in(fragmented)), fragmented)
        return fragmented

    def finish_interrupted_update(self, layout: TableLayout) -> None:
        """Publish an interrupted job's fully staged updates, leaving its directories in place."""
        staging = self._staging(layout)
        with self._recovering:
            for name in filesystem.list_folders_containing(
                self.spark, staging, _COMPLETION_MARKER
            ):
                marker_dir = f"{staging}/{name}"
                if not filesystem.exists(self.spark, f"{marker_dir}/{_PUBLISHED}"):
                    marker = json.loads(
                        filesystem.read_text(
                            self.spark, f"{marker_dir}/{_COMPLETION_MARKER}"
                        )
                    )
                    self._publish(
                        layout, f"{staging}/{marker['rows']}", marker["replaced"]
                    )
                    filesystem.create_text(self.spark, f"{marker_dir}/{_PUBLISHED}", "")

    def _stored_buckets(self) -> int:
        path = f"{self.location}/_buckets"
        with self._choosing:
            if self._buckets is None:
                if not filesystem.exists(self.spark, path):
                    num_buckets = self._wanted_buckets or self._buckets_for_inputs()
                    filesystem.create_text(self.spark, path, str(num_buckets))
                self._buckets = int(filesystem.read_text(self.spark, path))
        if self._wanted_buckets not in (None, self._buckets):
            raise ValueError(
                f"{self.location} was created with {self._buckets} buckets"
            )
        return self._buckets

    def _buckets_for_inputs(self) -> int:
        total_bytes = sum(
            filesystem.get_total_size(self.spark, path) for path in self._inputs
        )
        return max(self._min_buckets, math.ceil(total_bytes / INPUT_BYTES_PER_BUCKET))

    def _open_rebuilds(self, layout: TableLayout) -> list[str]:
        start_markers = filesystem.glob_paths(
            self.spark, f"{self._staging(layout)}/*/{layout.name}.begun"
        )
        prefixes = (path.removesuffix(".begun") for path in start_markers)
        return [
            prefix
            for prefix in prefixes
            if not filesystem.exists(self.spark, f"{prefix}.ended")
        ]

    def _staging(self, layout: TableLayout) -> str:
        return f"{self.location}/staging/{get_update_group(layout)[0].name}"

    def _publish(
        self,
        layout: TableLayout,
        staging_dir: str,
        replaced: Mapping[str, Sequence[str]],
    ) -> None:
        def publish_table(member: TableLayout) -> None:
            self.table(member).take_over(
                self.table(member, staging_dir), replaced[member.name]
            )

        layouts_by_name = {member.name: member for member in get_update_group(layout)}
        run_together(
            self.spark,
            *(partial(publish_table, layouts_by_name[name]) for name in replaced),
        )


class Update:
    """Changes to several partitioned tables that are committed together, at most one per table.

    Each write returns the affected partitions. Only partitions with removed rows are rewritten.
    """

    def __init__(self, warehouse: Warehouse, staging_dir: str):
        self.warehouse = warehouse
        self.replaced: dict[str, list[str]] = {}
        self._folder = staging_dir

    def insert(self, layout: TableLayout, df: DataFrame) -> list[str]:
        """Append rows, creating the table if it does not exist."""
        return self.replace(layout, df, ())

    def replace(
        self, layout: TableLayout, df: DataFrame, partitions: Sequence[str]
    ) -> list[str]:
        """Delete all rows in the given partitions and insert ``df``."""
        staging_table = self._staged(layout)
        staging_table.append(df)
        replaced = set(partitions) & set(self.warehouse.table(layout).partitions())
        self.replaced[layout.name] = sorted(replaced)
        return sorted(replaced.union(staging_table.partitions()))

    def replace_where(
        self,
        layout: TableLayout,
        df: DataFrame,
        partitions: Sequence[str],
        condition: Column,
    ) -> list[str]:
        """Delete rows matching ``condition`` in the given partitions and insert ``df``."""
        table = self.warehouse.table(layout)
        retained_df = table.read(table.is_in(partitions)).filter(~condition)
        return self.replace(
            layout, retained_df.unionByName(table.conform(df)), partitions
        )

    def merge(
        self, layout: TableLayout, inserts: DataFrame, deletes: DataFrame
    ) -> list[str]:
        """Replace the rows in ``deletes``, matched by key and partition, with ``inserts``."""
        return self._exchange(layout, inserts, deletes, deletes)

    def upsert(self, layout: TableLayout, df: DataFrame) -> list[str]:
        """Upsert rows into a bucketed table. ``df`` must have one row per key."""
        table = self.warehouse.table(layout)
        existing_df = table.read(table.may_hold(df))
        return self._exchange(
            layout, df, existing_df.join(df, list(layout.key), "left_semi"), df
        )

    def read(self, layout: TableLayout) -> DataFrame:
        """Read a table modified by this update, with the staged changes applied."""
        table = self.warehouse.table(layout)
        unchanged_df = table.read(~table.is_in(self.replaced[layout.name]))
        return unchanged_df.union(self._staged(layout).read())

    def _exchange(
        self,
        layout: TableLayout,
        inserts: DataFrame,
        deletes: DataFrame,
        delete_keys: DataFrame,
    ) -> list[str]:
        table = self.warehouse.table(layout)
        partitions = table.partitions_of(deletes) if table.exists() else []
        retained_df = table.read(table.is_in(partitions)).join(
            delete_keys, list(layout.key), "left_anti"
        )
        return self.replace(
            layout, retained_df.unionByName(table.conform(inserts)), partitions
        )

    def _staged(self, layout: TableLayout) -> Table:
        return self.warehouse.table(layout, self._folder)
