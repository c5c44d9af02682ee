"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

The 64 bits are split into ``max_distance + key_blocks`` blocks. Two fingerprints within Hamming
distance ``max_distance`` match on at least ``key_blocks`` blocks, so every combination of that many
blocks is used as a join key (Manku, Jain and Das Sarma, "Detecting near-duplicates for web
crawling", WWW 2007). The defaults give 20 keys of about 32 bits, which unrelated texts rarely share.

Fingerprints are deduplicated first. Those sharing a key are hash-partitioned into tiles of bounded
size, and every tile pair for that key is verified. This spreads a skewed key across many tasks
without missing any matches.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from sheetmill.llm.forest import UnionFind
from sheetmill.llm.groups import select_documents_by_id, with_component_id
from sheetmill.llm.ragged import (
    to_list_array,
    bounded_slices,
    row_offsets,
    row_indices,
    spans,
)
from sheetmill.llm.tasks import apply_arrow_udf
from sheetmill.llm.words import hash_strings, split_words
from sheetmill.operators.frames import join_lookup
from sheetmill.sources.scratch import materialize

_COMPARISON_BATCH_SIZE = 1 << 20


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text column as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words`` words
    (or the whole text, if shorter) is joined with spaces and hashed with XXH64. A bit is set if it
    is set in more than half of the shingle hashes. Null and blank texts hash to zero.
    """
    return apply_arrow_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint", text
    )


def cluster_by_simhash(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Blank texts are clustered like
    any other. Duplicate rows are preserved, and rows with a null id are dropped.
    """
    fingerprints = documents.filter(col("doc_id").isNotNull()).select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprints), max_distance)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per :func:`cluster_by_simhash` cluster: the document with the smallest id."""
    clusters = cluster_by_simhash(documents, shingle_words, max_distance)
    return select_documents_by_id(
        documents, clusters.filter(col("doc_id") == col("component_id"))
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    key_blocks: int = 3,
    tile_size: int = 512,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``.

    ``key_blocks`` and ``tile_size`` affect performance but not the result.
    """
    first_id = F.min("doc_id").cast("bigint").alias("first_id")
    unique_fingerprints = materialize(fingerprints.groupBy("fingerprint").agg(first_id))
    candidates = _build_tile_pairs(
        unique_fingerprints, block_masks(max_distance, key_blocks), tile_size
    )
    edges = candidates.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "a long, b long"
    )
    components = with_component_id(unique_fingerprints, "first_id", materialize(edges))
    return join_lookup(fingerprints, components, ["fingerprint"], "inner").select(
        "doc_id", "fingerprint", "component_id"
    )


def block_masks(max_distance: int, key_blocks: int) -> list[int]:
    """Build signed bit masks so that fingerprints within ``max_distance`` match on at least one."""
    n_blocks = max_distance + key_blocks
    if max_distance < 0 or key_blocks < 1 or n_blocks > 64:
        raise ValueError("64 bits can't be split into max_distance + key_blocks blocks")
    blocks = [
        sum(1 << bit for bit in range(start, 64, n_blocks)) for start in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, key_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    widths = np.minimum(words.sizes, shingle_words)
    shingle_counts = np.where(words.sizes > 0, words.sizes - widths + 1, 0)
    starts = spans(row_offsets(words.sizes)[:-1], shingle_counts)
    widths = np.repeat(widths, shingle_counts)
    shingles = to_list_array(words.values.take(spans(starts, widths)), widths)
    hashes = hash_strings(pc.binary_join(shingles, pa.scalar(" ", texts.type)))

    # Derive bit counts from per-text byte histograms to avoid allocating 64 values per shingle.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    bin_offsets = row_indices(shingle_counts) * 256
    result = np.zeros(len(texts), np.uint64)
    for shift in range(0, 64, 8):
        byte_counts = np.bincount(
            bin_offsets + (hashes >> shift).astype(np.uint8), minlength=len(texts) * 256
        )
        majority = (
            2 * (byte_counts.reshape(-1, 256) @ byte_to_bits) > shingle_counts[:, None]
        )
        result |= (
            np.packbits(majority, axis=1, bitorder="little")[:, 0].astype(np.uint64)
            << shift
        )
    return pa.array(result.view(np.int64))


def _build_tile_pairs(
    unique_fingerprints: DataFrame, masks: list[int], tile_size: int
) -> DataFrame:
    """Build candidate pairs of ``left`` and ``right`` tiles that share a blocking key."""
    # Hash collisions only add false candidates, which verification removes.
    keys = (xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks)
    keyed = unique_fingerprints.withColumn("block", explode(array(*keys)))
    candidate_blocks = keyed.groupBy("block").count().filter(col("count") > 1)
    tile_counts = candidate_blocks.select(
        "block", ceil(col("count") / tile_size).alias("tiles")
    )
    tiles = materialize(
        join_lookup(keyed, tile_counts, ["block"], "inner")
        .groupBy("block", "tiles", pmod(xxhash64("fingerprint"), "tiles").alias("tile"))
        .agg(collect_list(struct("first_id", "fingerprint")).alias("members"))
    )
    left = tiles.select(
        "block",
        col("tile").alias("low"),
        explode(sequence("tile", col("tiles") - 1)).alias("high"),
        col("members").alias("left"),
    )
    right = tiles.select(
        "block",
        explode(sequence(lit(0), "tile")).alias("low"),
        col("tile").alias("high"),
        col("members").alias("right"),
    )
    return left.join(right, ["block", "low", "high"]).select("left", "right")


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges that preserve the connectivity of matching pairs, at most one per tile member."""
    for batch in batches:
        sizes = [
            pc.list_value_length(side).to_numpy().astype(np.int64)
            for side in batch.columns
        ]
        for row_slice in bounded_slices(sizes[0] * sizes[1], _COMPARISON_BATCH_SIZE):
            endpoints = _find_close_pairs(
                batch["left"][row_slice], batch["right"][row_slice], max_distance
            )
            ids, positions = np.unique(endpoints, return_inverse=True)
            union_find = UnionFind(len(ids))
            union_find.connect(*positions.reshape(2, -1))
            root_ids = ids[union_find.roots]
            yield pa.record_batch(
                {"a": root_ids[root_ids != ids], "b": ids[root_ids != ids]}
            )


def _find_close_pairs(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> np.ndarray:
    left_ids, left_bits = (field.to_numpy() for field in left.flatten().flatten())
    right_ids, right_bits = (field.to_numpy() for field in right.flatten().flatten())
    rows = row_indices(pc.list_value_length(left).to_numpy())
    right_sizes = pc.list_value_length(right).to_numpy()
    left_indices = row_indices(right_sizes[rows])
    right_indices = spans(row_offsets(right_sizes)[rows], right_sizes[rows])
    differing_bits = (left_bits[left_indices] ^ right_bits[right_indices]).view(
        np.uint64
    )
    is_match = np.bitwise_count(differing_bits) <= max_distance
    return np.concatenate(
        (left_ids[left_indices[is_match]], right_ids[right_indices[is_match]])
    )
