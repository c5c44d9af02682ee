"""Cluster exact and near duplicates in a classifier's examples so each cluster can count once.

Near duplicates share roughly half or more of their word bigrams. Similarity is estimated from one
bit of each of many MinHashes (Li and König, "b-Bit minwise hashing", WWW 2010). The threshold is
much looser than for deduplication, since a text with every tenth word changed still repeats most of
the original's words.
"""

import numpy as np
import pyarrow as pa

from sheetmill.llm.forest import UnionFind
from sheetmill.llm.ragged import to_list_array, row_offsets, spans
from sheetmill.llm.words import Words, factorize, hash_strings, mix64

_SKETCH_BITS = 256
# If half of the MinHashes differ, a quarter of the sketch bits are expected to differ.
_MAX_DISTANCE = _SKETCH_BITS // 4


def sketch(words: Words) -> pa.ListArray:
    """Compute 1-bit MinHash sketches as integer lists. Texts with no words get the same sketch."""
    codes, vocabulary = factorize(words.values)
    word_hashes = hash_strings(vocabulary)[codes]
    bigram_hashes = mix64(
        word_hashes
        + mix64(np.where(spans(0, words.sizes) > 0, np.roll(word_hashes, 1), 0))
    )
    has_words = words.sizes > 0
    starts = row_offsets(words.sizes)[:-1][has_words]
    bits = np.zeros((len(has_words), _SKETCH_BITS), bool)
    for bit, multiplier in enumerate(
        mix64(np.arange(1, _SKETCH_BITS + 1, dtype=np.uint64)) | 1
    ):
        bits[has_words, bit] = (
            mix64(np.minimum.reduceat(bigram_hashes * multiplier, starts)) & 1
        )
    return to_list_array(
        np.packbits(bits).view(np.int64), np.full(len(bits), _SKETCH_BITS // 64)
    )


def cluster_near_duplicates(sketches: pa.ListArray) -> np.ndarray:
    """Return each text's zero-based cluster id, comparing all pairs and merging transitively."""
    packed_bits = (
        sketches.flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(-1, _SKETCH_BITS // 64)
        .T.copy()
    )
    union_find = UnionFind(len(sketches))
    for row in range(1, len(sketches)):
        distances = np.bitwise_count(packed_bits[:, :row] ^ packed_bits[:, [row]]).sum(
            axis=0, dtype=np.uint16
        )
        matches = np.flatnonzero(distances <= _MAX_DISTANCE)
        union_find.connect(matches, np.full(len(matches), row))
    return np.unique_inverse(union_find.roots).inverse_indices
