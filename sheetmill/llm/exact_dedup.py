"""Incremental exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. Each batch is hashed during the scan and
aggregated map-side to one candidate per digest, so text is never shuffled and large duplicate
groups are never collected in one task. A sort-merge anti-join finds new digests without shuffling
the index, and they are appended to its buckets.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from sheetmill.llm.groups import select_documents_by_id
from sheetmill.operators.frames import join_lookup
from sheetmill.sources import filesystem
from sheetmill.sources.scratch import materialize


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 of the text, ignoring ASCII whitespace. Null counts as empty."""
    return unhex(
        sha2(regexp_replace(coalesce(text, lit("")), r"[ \x09-\x0D]+", ""), 256)
    )


class DigestIndex:
    """Persistent mapping from each text's ``digest`` to its canonical document ID, ``keep_id``.

    ``buckets`` applies only when creating an index and defaults to the session's shuffle partition
    count. It fixes the parallelism of all later lookups until the index is :meth:`compacted`.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._spark = spark
        self._location = filesystem.qualify_path(spark, path)
        metadata_path = f"{path}/_buckets"
        if not filesystem.exists(spark, metadata_path):
            num_buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
            filesystem.create_text(spark, metadata_path, str(num_buckets))
        self.buckets = int(filesystem.read_text(spark, metadata_path))

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Flag duplicates in a batch of documents and add new digests to the index.

        Texts are duplicates if they have the same :func:`text_digest`. An indexed text keeps its
        existing canonical document. For new texts, the document with the most code points is kept,
        with ties broken by smallest ID. Returns each document's ``doc_id``, ``keep_id``,
        ``group_size`` (documents in this batch with the same digest), ``kept`` and ``digest``.

        Duplicate rows count once, and rows with a null ID are dropped. The operation is idempotent:
        rerunning a batch, even after a failure, adds no duplicate entries and returns the same rows.
        """
        length = coalesce(F.length("text"), lit(0))
        digests = materialize(
            documents.filter(col("doc_id").isNotNull())
            .select(
                "doc_id", text_digest("text").alias("digest"), length.alias("length")
            )
            .groupBy("doc_id", "digest")
            .agg(F.max("length").alias("length"))
        )
        best_id = F.min(struct((-col("length")).alias("rank"), "doc_id"))["doc_id"]
        groups = materialize(
            digests.groupBy("digest").agg(
                best_id.alias("best_id"), count("*").alias("group_size")
            )
        )
        with self.as_table() as table_name:
            self._append(groups.select("digest", "best_id"), table_name)
            canonical_ids = materialize(
                groups.join(self._spark.table(table_name).hint("merge"), "digest")
            )
        is_canonical = col("doc_id") == col("keep_id")
        return join_lookup(digests, canonical_ids, ["digest"], "inner").select(
            "doc_id", "keep_id", "group_size", is_canonical.alias("kept"), "digest"
        )

    def drop_duplicates(self, documents: DataFrame) -> DataFrame:
        """Run :meth:`deduplicate` and return the retained documents with all their columns."""
        return select_documents_by_id(
            documents, self.deduplicate(documents).filter("kept")
        )

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Return a copy at ``path`` with one sorted file per bucket, leaving this index unchanged.

        Each batch adds a file to every bucket it writes to, so compact after many batches or to
        increase ``buckets`` as the index grows. Safe to retry after a failure.
        """
        target_index = DigestIndex(self._spark, path, buckets or self.buckets)
        with self.as_table() as source_table, target_index.as_table() as target_table:
            target_index._append(self._spark.table(source_table), target_table)
        return target_index

    def unseen(self, df: DataFrame, table_name: str) -> DataFrame:
        """Return rows whose ``digest`` is not in the index table registered by :meth:`as_table`."""
        return df.join(
            self._spark.table(table_name).hint("merge"), "digest", "left_anti"
        )

    @contextmanager
    def as_table(self) -> Iterator[str]:
        """Temporarily register the index as a catalog table and yield its name.

        Spark only reads bucketing metadata from the catalog. The table is external, so dropping it
        leaves the files intact.
        """
        table_name = f"digest_index_{uuid.uuid4().hex}"
        location = self._location.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def _append(self, entries: DataFrame, table_name: str) -> None:
        """Insert the (digest, document ID) entries whose digest is not already indexed."""
        self.unseen(entries, table_name).repartition(
            self.buckets, "digest"
        ).write.insertInto(table_name)
