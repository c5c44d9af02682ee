"""Vectorized word splitting and hashing."""

from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sheetmill.llm.ragged import to_list_array, row_offsets

# Matches the seed of Spark's xxhash64, so both produce the same hash for a string.
HASH_SEED = 42


class Words(NamedTuple):
    """A flat array of words from a batch of texts, with the word count of each text."""

    values: pa.Array
    sizes: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split on spaces, tabs, line breaks, vertical tabs and form feeds. Nulls yield no words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    values = parts.flatten()
    sizes = pc.list_value_length(parts).to_numpy()
    is_nonempty = pc.binary_length(values).to_numpy() > 0
    if is_nonempty.all():
        return Words(values, sizes.astype(np.int64))
    return Words(
        values.filter(is_nonempty),
        np.diff(row_offsets(is_nonempty)[row_offsets(sizes)]),
    )


def utf8_bytes(strings: pa.Array) -> np.ndarray:
    """Concatenate the UTF-8 bytes of all strings. The input must not contain nulls."""
    joined = pc.binary_join(
        to_list_array(strings.cast(pa.binary()), [len(strings)]), pa.scalar(b"")
    )
    return np.frombuffer(joined[0].as_buffer(), np.uint8)


def factorize(strings: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode strings as ``(codes, uniques)`` so each value is processed only once."""
    encoded = pc.dictionary_encode(strings)
    return encoded.indices.to_numpy(), encoded.dictionary


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = map(xxhash.xxh64_intdigest, encoded, repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
