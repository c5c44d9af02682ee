"""Cross-document line deduplication that never shuffles line text.

Each line is reduced to a 128-bit hash, then range-partitioned and sorted by hash, document and
position. Partitioning on all three avoids skew by spreading a very common line over many tasks.
Each task streams over its runs of equal hashes and resolves them locally. Only a run at a batch
boundary can continue in another batch; a small aggregation resolves those few remaining rows.
The result is a compressed bitmap per document, which can be stored and applied later.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count_distinct,
    size,
    struct,
    when,
    xxhash64,
)

from sheetmill.llm.ragged import row_indices, spans
from sheetmill.llm.tasks import apply_arrow_udf, slice_batches
from sheetmill.operators.frames import join_lookup
from sheetmill.sources.scratch import materialize

_OCCURRENCE_SCHEMA = (
    "line_hash binary, doc_id bigint, text_hash bigint, position bigint"
)
_OCCURRENCE_KEY = ("doc_id", "text_hash", "position")


def build_keep_bitmaps(
    documents: DataFrame, min_documents: int = 2, keep_first: bool = True
) -> DataFrame:
    """Build a bitmap of the lines to keep in each document.

    Returns ``doc_id``, ``text_hash``, ``n_dropped`` and ``keep_bitmap``.

    Texts are split on line feeds, and lines are compared after trimming ASCII whitespace and
    lowercasing A to Z. For a line found in at least ``min_documents`` documents, every occurrence
    is dropped or, with ``keep_first``, all but the first one in the document with the smallest id.
    Blank lines are always kept.

    A bitmap is zlib-compressed, with one bit per line (least significant first), set if the line
    is kept. Lines past its end are kept, and a document with no dropped lines has no output row.
    Rows with the same id count as one document; ``text_hash`` ties a bitmap to the exact text it
    was built from. Rows with a null id or text are ignored.
    """
    texts = documents.filter(
        col("doc_id").isNotNull() & col("text").isNotNull()
    ).select(col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash"), "text")
    # Materialize so that the sampling pass of range partitioning doesn't hash the texts again.
    occurrences = materialize(texts.mapInArrow(_hash_lines, _OCCURRENCE_SCHEMA))
    scanned = materialize(
        occurrences.repartitionByRange("line_hash", *_OCCURRENCE_KEY)
        .sortWithinPartitions("line_hash", *_OCCURRENCE_KEY)
        .mapInArrow(
            partial(_scan_runs, min_documents=min_documents),
            f"{_OCCURRENCE_SCHEMA}, frequent boolean, first boolean, open boolean",
        )
    )
    frequent = scanned.filter(~col("open")).select(*_OCCURRENCE_KEY, "first")
    frequent = frequent.unionByName(
        _resolve_boundary_rows(scanned.filter("open"), min_documents)
    )
    # Duplicate input rows repeat an occurrence key, and only one copy is flagged as first.
    deduplicated = frequent.groupBy(*_OCCURRENCE_KEY).agg(
        bool_or("first").alias("first")
    )
    dropped = deduplicated.filter(~col("first")) if keep_first else frequent
    return materialize(
        dropped.groupBy("doc_id", "text_hash")
        .agg(collect_set("position").alias("positions"))
        .select(
            "doc_id",
            "text_hash",
            size("positions").cast("bigint").alias("n_dropped"),
            apply_arrow_udf(_build_compressed_bitmaps, "binary", "positions").alias(
                "keep_bitmap"
            ),
        )
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove the dropped lines from ``text``, preserving all rows and other columns.

    A text with every line dropped becomes an empty string, and a null text stays null.
    """
    keyed = documents.select(
        struct("*").alias("document"), "doc_id", xxhash64("text").alias("text_hash")
    )
    joined = keyed.join(bitmaps, ["doc_id", "text_hash"], "left")
    text = col("document.text")
    # Pass null for texts without a bitmap to avoid serializing them to Python and back.
    text_to_filter = when(col("keep_bitmap").isNotNull(), text)
    filtered = joined.select(
        "document",
        apply_arrow_udf(_filter_lines, "string", text_to_filter, "keep_bitmap").alias(
            "kept"
        ),
    )
    cleaned = col("document").withField("text", coalesce("kept", text))
    return filtered.select(cleaned.alias("document")).select("document.*")


def drop_repeated_lines(
    documents: DataFrame, min_documents: int = 2, keep_first: bool = True
) -> DataFrame:
    """Deduplicate lines by running :func:`build_keep_bitmaps` and applying the result."""
    return apply_bitmaps(
        documents, build_keep_bitmaps(documents, min_documents, keep_first)
    )


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        line_counts = pc.list_value_length(lines).to_numpy()
        normalized = pc.ascii_trim_whitespace(lines.flatten()).cast(pa.binary())
        hashes = map(xxhash.xxh3_128_digest, normalized.to_numpy(zero_copy_only=False))
        doc_indices = row_indices(line_counts)
        occurrences = {
            "line_hash": pa.array(hashes, pa.binary()),
            "doc_id": batch["doc_id"].take(doc_indices),
            "text_hash": batch["text_hash"].take(doc_indices),
            "position": spans(0, line_counts),
        }
        yield pa.record_batch(occurrences).filter(
            pc.greater(pc.binary_length(normalized), 0)
        )


def _scan_runs(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Yield occurrences of lines that are frequent or whose run may continue in another batch.

    In a run at a batch boundary, the first row is flagged ``open`` (unresolved). So are the other
    rows, unless the line already reaches ``min_documents`` within this batch.
    """
    for batch in filter(len, batches):
        hashes = batch["line_hash"]
        doc_ids = batch["doc_id"].to_numpy()
        is_first = np.r_[
            True, pc.not_equal(hashes[1:], hashes[:-1]).to_numpy(zero_copy_only=False)
        ]
        run_ids = np.cumsum(is_first) - 1
        is_new_document = is_first | np.r_[True, doc_ids[1:] != doc_ids[:-1]]
        is_frequent = np.bincount(run_ids, is_new_document)[run_ids] >= min_documents
        is_open = ((run_ids == 0) | (run_ids == run_ids[-1])) & (
            is_first | ~is_frequent
        )
        for name, flags in (
            ("frequent", is_frequent),
            ("first", is_first),
            ("open", is_open),
        ):
            batch = batch.append_column(name, pa.array(flags))
        yield batch.filter(is_frequent | is_open)


def _resolve_boundary_rows(boundary_rows: DataFrame, min_documents: int) -> DataFrame:
    """Return the boundary rows of frequent lines, flagging each line's global first occurrence."""
    occurrence_key = struct(*_OCCURRENCE_KEY)
    is_frequent = bool_or("frequent") | (count_distinct("doc_id") >= min_documents)
    lines = boundary_rows.groupBy("line_hash").agg(
        is_frequent.alias("is_frequent"), F.min(occurrence_key).alias("earliest")
    )
    return join_lookup(
        boundary_rows, lines.filter("is_frequent"), ["line_hash"], "inner"
    ).select(*_OCCURRENCE_KEY, (occurrence_key == col("earliest")).alias("first"))


def _build_compressed_bitmaps(dropped: pa.ListArray) -> pa.Array:
    def build_bitmap(positions: np.ndarray) -> bytes:
        keep_mask = np.ones((positions.max() // 8 + 1) * 8, bool)
        keep_mask[positions] = False
        return zlib.compress(np.packbits(keep_mask, bitorder="little"))

    return pa.array(
        map(build_bitmap, dropped.to_numpy(zero_copy_only=False)), pa.binary()
    )


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def apply_bitmap(text: bytes | None, bitmap: bytes | None) -> bytes | None:
        if text is None:
            return None
        mask = np.unpackbits(
            np.frombuffer(zlib.decompress(bitmap), np.uint8), bitorder="little"
        )
        return b"\n".join(compress(text.split(b"\n"), chain(mask.tolist(), repeat(1))))

    encoded = texts.cast(pa.binary()).to_pylist()
    return pa.array(map(apply_bitmap, encoded, bitmaps.to_pylist()), pa.binary()).cast(
        pa.string()
    )
