"""Bin packing of documents into fixed-size training sequences with little padding.

Only documents longer than the context window are split. The packing plan is built from a histogram
of piece lengths, whose size is bounded by the window. Each piece is then assigned a slot by its
rank among pieces of the same length, so documents are never collected to the driver.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from sheetmill.llm.bin_slack import PackingPattern, plan_windows
from sheetmill.llm.ragged import row_indices, spans
from sheetmill.llm.tasks import SLICE_SIZE, share, slice_batches
from sheetmill.llm.tokenizing import ID_TYPE, IdEncoder
from sheetmill.operators.frames import collect_bounded
from sheetmill.sources.scratch import materialize

# Pieces of each length are ranked in this many salt buckets, as a common length would cause skew.
_RANKING_PARTITIONS = 1024
_SLOT_COLUMNS = (
    "size",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "base",
    "padded",
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4096,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Chains :func:`tokenize_into_pieces`, :func:`place_pieces` and :func:`assemble_sequences`.
    """
    pieces = tokenize_into_pieces(documents, tokenizer_path, end_id, window)
    return assemble_sequences(place_pieces(pieces, window), pad_id)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, window: int = 4096
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``window`` ids.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned
    32-bit integers). A null or empty text produces only the end id. Every row is encoded,
    including duplicates and rows with a null id.
    """
    encoder = share(documents.sparkSession, IdEncoder(tokenizer_path))
    return documents.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        partial(_tokenize_batches, encoder=encoder, end_id=end_id, window=window),
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def place_pieces(pieces: DataFrame, window: int = 4096) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``padded_length`` to pieces, keeping their other columns.

    Sequences are numbered from 0 and filled without gaps. They are padded to the window unless
    their length is a power of two. Pieces of equal ``length`` are assigned in a deterministic order
    that depends only on ``doc_id`` and ``start``.
    """
    pieces = materialize(pieces)
    histogram = collect_bounded(
        pieces.groupBy("length").count(), window, "lengths of pieces"
    )
    patterns = plan_windows(dict(histogram), window)
    slots = pieces.sparkSession.createDataFrame(_build_slot_table(patterns, window))

    rank, length = col("rank"), col("length")
    in_slot = (
        (length == col("size")) & (rank >= col("first_rank")) & (rank < col("end_rank"))
    )
    placed_pieces = _rank_within_length(pieces).join(broadcast(slots), in_slot)
    piece = (
        col("piece")
        .withField(
            "sequence_id", expr("first_sequence + (rank - first_rank) div copies")
        )
        .withField("offset", expr("base + (rank - first_rank) % copies * length"))
        .withField("padded_length", col("padded"))
    )
    return placed_pieces.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(placed_pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, padded ``ids`` and ``spans``.

    The spans (``offset``, ``doc_id``, ``start``, ``length``) can be used to mask cross-document
    attention during training.
    """
    span_columns = ("offset", "doc_id", "start", "length")
    sequences = placed_pieces.groupBy("sequence_id", "padded_length").agg(
        F.sum("length").alias("n_tokens"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        sort_array(collect_list(struct(*span_columns))).alias("spans"),
    )
    byte_length = (col("padded_length") * ID_TYPE.itemsize).cast("int")
    padded_ids = rpad("ids", byte_length, lit(np.array(pad_id, ID_TYPE).tobytes()))
    return sequences.select("sequence_id", "n_tokens", padded_ids.alias("ids"), "spans")


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, end_id: int, window: int
) -> Iterator[pa.RecordBatch]:
    end_bytes = np.array(end_id, ID_TYPE).tobytes()
    stride = window * ID_TYPE.itemsize
    # Use larger slices, which have proportionally fewer distinct words to encode.
    for batch in slice_batches(batches, 4 * SLICE_SIZE):
        encoded = [ids + end_bytes for ids in encoder.value.encode(batch["text"])]
        token_counts = np.array([len(ids) // ID_TYPE.itemsize for ids in encoded])
        piece_counts = -(-token_counts // window)
        doc_indices = row_indices(piece_counts)
        starts = spans(0, piece_counts) * window
        pieces = (
            ids[i : i + stride] for ids in encoded for i in range(0, len(ids), stride)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": np.minimum(token_counts[doc_indices] - starts, window),
                "doc_tokens": token_counts[doc_indices],
                "ids": pa.array(pieces, pa.binary()),
            }
        )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Return each ``piece``, its ``length`` and its 0-based ``rank`` within that length."""
    salt = pmod(xxhash64("doc_id", "start"), lit(_RANKING_PARTITIONS))
    salted = pieces.select(struct("*").alias("piece"), "length", salt.alias("part"))
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - col(
        "count"
    )
    offsets = (
        salted.groupBy("length", "part")
        .count()
        .select("length", "part", offset.alias("before"))
    )
    bucket_window = Window.partitionBy("length", "part").orderBy(
        "piece.doc_id", "piece.start"
    )
    rank = col("before") + row_number().over(bucket_window) - 1
    return salted.join(offsets, ["length", "part"]).select(
        "piece", "length", rank.alias("rank")
    )


def _build_slot_table(patterns: Iterable[PackingPattern], window: int) -> pa.Table:
    """Map rank ranges to sequences and offsets, with one row per pattern and piece length."""
    rows, next_rank, sequence_id = [], {}, 0
    for copies_by_length, num_sequences in patterns:
        num_tokens = sum(length * copies for length, copies in copies_by_length.items())
        padded_length = num_tokens if num_tokens.bit_count() == 1 else window
        offset = 0
        for length, copies in copies_by_length.items():
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + copies * num_sequences
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    copies,
                    sequence_id,
                    offset,
                    padded_length,
                )
            )
            offset += length * copies
        sequence_id += num_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))
