"""Exact corpus token counts and a bounded vocabulary to broadcast to tasks.

Tokens are ASCII-lowercased words, plus one end token per text. Each token maps to a *slot*. The
most frequent tokens have dedicated slots. All others, including unseen tokens, are hashed by prefix
into shared slots.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, lit, log2, pmod, substring, xxhash64

from sheetmill.llm.ragged import row_offsets
from sheetmill.llm.tasks import SLICE_SIZE, slice_batches
from sheetmill.llm.words import factorize, hash_strings, split_words

# End-of-text token. Words are never empty, so it cannot collide with one.
END = ""
# Additive smoothing pseudocount, also used as the count of an unseen token.
SMOOTHING = 0.5

_PREFIX_LENGTH = 2
_BANDS_PER_DOUBLING = 8


class Tokens(NamedTuple):
    """Dictionary-encoded tokens: ``codes`` indexes ``distinct``; ``sizes`` is tokens per text."""

    codes: np.ndarray
    distinct: pa.Array
    sizes: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize the texts. Null or empty text produces only the end token."""
    words = split_words(pc.ascii_lower(texts))
    codes, distinct = factorize(words.values)
    codes = np.insert(codes, row_offsets(words.sizes)[1:], len(distinct))
    return Tokens(
        codes,
        pa.concat_arrays([distinct, pa.array([END], distinct.type)]),
        words.sizes + 1,
    )


def count_tokens(documents: DataFrame) -> DataFrame:
    """Return each distinct ``token`` in the documents with its ``count``."""
    partial_counts = documents.select("text").mapInArrow(
        _compute_partial_counts, "token string, count bigint"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


class Lexicon:
    """Vocabulary of the most frequent tokens, with corpus-wide and per-slot count totals."""

    def __init__(self, counts: DataFrame, num_slots: int, max_tokens: int):
        self.max_tokens = max_tokens
        self._own_slots = num_slots // 2
        self._shared_slots = num_slots - self._own_slots
        band = floor(log2("count") * _BANDS_PER_DOUBLING)
        shared_slot = pmod(
            xxhash64(substring("token", 1, _PREFIX_LENGTH)), lit(self._shared_slots)
        )
        summary = counts.groupBy(band.alias("band"), shared_slot.alias("slot")).agg(
            count("*").alias("distinct"), F.sum("count").alias("total")
        )
        bands, shared_slots, num_distinct, totals = (
            c.to_numpy() for c in summary.toArrow().columns
        )
        self.total = int(totals.sum())
        self.distinct = int(num_distinct.sum())

        # Select whole frequency bands, highest first, to avoid sorting the full vocabulary.
        exceeds_limit = np.cumsum(np.bincount(bands, num_distinct)[::-1]) > max_tokens
        top_tokens = counts.filter(band >= int(exceeds_limit.sum())).toArrow()
        top_tokens = top_tokens.sort_by(
            [("count", "descending"), ("token", "ascending")]
        )
        self._tokens = top_tokens["token"].combine_chunks()
        self._counts = top_tokens["count"].to_numpy()
        hashes = hash_strings(self._tokens)
        self._by_hash = np.argsort(hashes)
        self._hashes = hashes[self._by_hash]

        # Reserve mass for one unseen token in every slot not dedicated to a frequent token.
        self.slot_masses = np.full(num_slots, SMOOTHING)
        np.add.at(
            self.slot_masses,
            self._own_slots + shared_slots,
            totals + SMOOTHING * num_distinct,
        )
        dedicated_masses = self._counts[: self._own_slots] + SMOOTHING
        np.subtract.at(
            self.slot_masses,
            self._shared_slot(self._tokens[: self._own_slots]),
            dedicated_masses,
        )
        self.slot_masses[: len(dedicated_masses)] = dedicated_masses

    def describe(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's hash, slot and count. The count is 0 unless the token is frequent."""
        hashes = hash_strings(tokens)
        slots = self._shared_slot(tokens)
        if not len(self._tokens):
            return hashes, slots, np.zeros(len(tokens), np.int64)
        ranks = self._by_hash.take(np.searchsorted(self._hashes, hashes), mode="clip")
        found = pc.equal(self._tokens.take(ranks), tokens).to_numpy(
            zero_copy_only=False
        )
        slots = np.where(found & (ranks < self._own_slots), ranks, slots)
        return hashes, slots, self._counts[ranks] * found

    def _shared_slot(self, tokens: pa.Array) -> np.ndarray:
        codes, prefixes = factorize(pc.utf8_slice_codeunits(tokens, 0, _PREFIX_LENGTH))
        return (
            self._own_slots
            + (hash_strings(prefixes).view(np.int64) % self._shared_slots)[codes]
        )


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 8 * SLICE_SIZE):
        tokens = tokenize(batch["text"])
        yield pa.record_batch(
            {"token": tokens.distinct, "count": np.bincount(tokens.codes)}
        )
