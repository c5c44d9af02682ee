"""SentencePiece encoding with seeded merge dropout, and lossless decoding.

The encoder keeps a priority queue of candidate merges between adjacent symbols, ordered by rank. A
merge is skipped if a hash of the seed, the row's key, its position and the merged piece falls below
the dropout rate (Provilkov, Emelianenko and Voita, "BPE-dropout", ACL 2020). Each occurrence of a
word may therefore be segmented differently, while reruns and task retries produce the same ids. No
shuffle is needed.
"""

import heapq
from collections.abc import Callable
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, xxhash64
from sentencepiece import SentencePieceProcessor

from sheetmill.llm.ragged import to_list_array, row_offsets, spans
from sheetmill.llm.tasks import apply_arrow_udf, share
from sheetmill.llm.words import mix64

SPACE_MARK = "\u2581"

# Sentinel ids for an out-of-vocabulary character and for a position consumed by a merge.
_UNKNOWN, _ABSORBED = -1, -2
_NO_MERGE_RANK = np.iinfo(np.int32).max
# Length buckets: runs shorter than one of these widths are merged together as rows of a matrix.
_WIDTHS = (5, 9, 17, 65)
_PROBE_TEXT = (
    "  Mixed  ﬁle,\tnumber 12.5 and \U0001f9ea naïveté\nwithout normalisation "
)


class PieceCodec:
    """Encodes and decodes columns using a SentencePiece model file.

    The model must be BPE with byte fallback and no normalisation, as other models are lossy.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        self._model = share(spark, PieceModel(model_path))

    def encode(
        self, text: Column | str, key: Column | str, dropout: float = 0.1, seed: int = 0
    ) -> Column:
        """Encode text as token ids, deterministically for a given text, key and seed.

        A dropout of 0 matches SentencePiece's output, and 1 yields single characters. The only
        exception is a literal U+2581, which is encoded as bytes so it doesn't decode to a space.
        Null text returns null, and empty text an empty array. A null key acts like any other key.
        """
        return self._apply(PieceModel.encode, "array<int>", text, key, dropout, seed)

    def round_trip(
        self, text: Column | str, key: Column | str, dropout: float = 0.1, seed: int = 0
    ) -> Column:
        """Return a struct of the ``ids`` from :meth:`encode` and the text ``decoded`` from them.

        Equivalent to encoding then decoding, but the ids cross the JVM-Python boundary only once.
        """
        result_type = "struct<ids:array<int>,decoded:string>"
        return self._apply(PieceModel.round_trip, result_type, text, key, dropout, seed)

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to text. Control ids are skipped, and invalid ids or UTF-8 become U+FFFD."""
        model = self._model
        return apply_arrow_udf(
            lambda id_lists: model.value.decode(id_lists), "string", ids
        )

    def _apply(
        self,
        method: Callable,
        result_type: str,
        text: Column | str,
        key: Column | str,
        dropout: float,
        seed: int,
    ) -> Column:
        if not 0 <= dropout <= 1:
            raise ValueError("dropout must lie between 0 and 1")
        model = self._model

        def compute(texts: pa.Array, keys: pa.Array) -> pa.Array:
            return method(model.value, texts, keys.to_numpy().view(np.uint64), dropout)

        return apply_arrow_udf(
            compute, result_type, text, xxhash64(lit(seed).cast("bigint"), key)
        )


def merge_draws(seeds: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
    """Hash each merge's seed (row key plus position) and merged piece id to a value in [0, 1)."""
    return (
        mix64(seeds * np.uint64(0x9E3779B97F4A7C15) + piece_ids.astype(np.uint64)) >> 11
    ) / 2.0**53


class PieceModel:
    """A BPE vocabulary with its merge rules and ranks stored as arrays."""

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_file=path)
        all_ids = list(range(processor.get_piece_size()))
        self._byte_ids = np.array(
            [i for i in all_ids if processor.is_byte(i)], np.int32
        )
        if len(self._byte_ids) != 256:
            raise ValueError("the model has no byte fallback")
        vocab = {
            processor.id_to_piece(i): i
            for i in all_ids
            if _is_regular_piece(processor, i)
        }

        # The last entry of the rank and surface tables is a sentinel for id -1.
        ranks = np.unique(-np.array(processor.get_score(all_ids)), return_inverse=True)[
            1
        ]
        self._ranks = np.append(ranks, _NO_MERGE_RANK).astype(np.int32)
        self._surfaces = _surfaces(processor, self._byte_ids.tolist())
        self._characters = {
            ord(piece): i for piece, i in vocab.items() if len(piece) == 1
        }
        self._characters[ord(" ")] = self._characters.pop(ord(SPACE_MARK))
        merges = {
            vocab[piece[:split]] << 32 | vocab[piece[split:]]: i
            for piece, i in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self._pairs = pd.Index(list(merges))
        self._products = np.int32([*merges.values(), -1])
        self._neighbours = pd.Index(
            list(
                {
                    vocab[a] << 32 | vocab[b]
                    for piece in vocab
                    for a, b in pairwise(piece)
                }
            )
        )
        probe_ids = self.encode(pa.array([_PROBE_TEXT]), np.uint64([0]), dropout=0)
        if probe_ids.to_pylist() != [processor.encode(_PROBE_TEXT)]:
            raise ValueError("the model isn't BPE, or it normalises text")

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode a batch of texts with unsigned hashes as keys; see :meth:`PieceCodec.encode`."""
        prefixed = [f" {text}" if text else "" for text in texts.to_pylist()]
        text_lengths = np.array([len(text) for text in prefixed], np.int64)
        code_points = np.frombuffer("".join(prefixed).encode("utf-32-le"), "<u4")
        symbols = self._symbol_of[code_points]
        positions = spans(0, text_lengths)

        # Split into independent runs: no merge can span a character pair that occurs in no piece.
        is_boundary = (
            self._neighbours.get_indexer(_pair_keys(np.roll(symbols, 1), symbols)) < 0
        )
        starts = np.flatnonzero(is_boundary | (positions == 0))
        lengths = np.diff(starts, append=len(symbols))
        run_seeds = np.repeat(keys, text_lengths)[starts] + positions[starts].astype(
            np.uint64
        )
        for min_length, width in pairwise((2, *_WIDTHS)):
            runs = np.flatnonzero((lengths >= min_length) & (lengths < width))
            symbol_indices = spans(starts[runs], lengths[runs])
            matrix_indices = spans(np.arange(len(runs)) * width, lengths[runs])
            matrix = np.full(len(runs) * width, _UNKNOWN, np.int32)
            matrix[matrix_indices] = symbols[symbol_indices]
            self._merge_rows(matrix, width, run_seeds[runs], dropout)
            symbols[symbol_indices] = matrix[matrix_indices]
        for run in np.flatnonzero(lengths >= _WIDTHS[-1]):
            run_slice = slice(starts[run], starts[run] + lengths[run])
            self._merge_run(symbols[run_slice], run_seeds[[run]], dropout)

        unknown = code_points[symbols == _UNKNOWN]
        counts = (symbols != _ABSORBED).astype(np.int64)
        counts[symbols == _UNKNOWN] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown, "right"
        )
        ids = np.repeat(symbols, counts)
        fallback_bytes = unknown.tobytes().decode("utf-32-le").encode()
        ids[ids == _UNKNOWN] = self._byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        offsets = pa.array(row_offsets(counts)[row_offsets(text_lengths)], pa.int32())
        return pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode a batch of token id lists; see :meth:`PieceCodec.decode`."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._surfaces) - 1
        surfaces = self._surfaces.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        token_counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        joined = pc.binary_join(
            to_list_array(surfaces, token_counts), pa.scalar(b"")
        ).to_pylist()
        texts = [data.removeprefix(b" ").decode(errors="replace") for data in joined]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def round_trip(
        self, texts: pa.Array, keys: np.ndarray, dropout: float
    ) -> pa.StructArray:
        """Encode and then decode a batch of texts; see :meth:`PieceCodec.round_trip`."""
        ids = self.encode(texts, keys, dropout)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    @cached_property
    def _symbol_of(self) -> np.ndarray:
        table = np.full(0x110000, _UNKNOWN, np.int32)
        table[list(self._characters)] = list(self._characters.values())
        return table

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._products[self._pairs.get_indexer(_pair_keys(left, right))]

    def _merge_rows(
        self, symbols: np.ndarray, width: int, run_seeds: np.ndarray, dropout: float
    ):
        """Apply vectorized merges to many short runs in place. Every row must end in padding."""
        next_pos = np.arange(len(symbols)) + 1
        prev_pos = np.arange(len(symbols)) - 1
        merged_ids = self._merged(symbols, np.roll(symbols, -1))
        ranks = self._ranks[merged_ids]
        rows = np.arange(len(run_seeds))
        while len(rows):
            columns = ranks.reshape(-1, width).take(rows, axis=0).argmin(axis=1)
            active = np.flatnonzero(ranks[rows * width + columns] != _NO_MERGE_RANK)
            rows, columns = rows[active], columns[active]
            left = rows * width + columns
            ranks[left] = _NO_MERGE_RANK
            draws = merge_draws(
                run_seeds[rows] + columns.view(np.uint64), merged_ids[left]
            )
            left = left[draws >= dropout]
            right = next_pos[left]
            symbols[left], symbols[right], ranks[right] = (
                merged_ids[left],
                _ABSORBED,
                _NO_MERGE_RANK,
            )
            following = next_pos[right]
            next_pos[left], prev_pos[following] = following, left
            for first, second in ((prev_pos[left], left), (left, following)):
                merged_ids[first] = candidate_ids = self._merged(
                    symbols[first], symbols[second]
                )
                ranks[first] = self._ranks[candidate_ids]

    def _merge_run(
        self, symbols: np.ndarray, run_seed: np.ndarray, dropout: float
    ) -> None:
        """Apply merges to one long run in place, using a heap to avoid quadratic rescanning."""
        size, heap = len(symbols), []
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))

        def push_candidate(left: int, right: int) -> None:
            if left >= 0 and right < size:
                pair = int(symbols[left]), int(symbols[right])
                if (key := pair[0] << 32 | pair[1]) in self._pairs:
                    merged_id = self._products[self._pairs.get_loc(key)]
                    heapq.heappush(
                        heap,
                        (int(self._ranks[merged_id]), left, right, pair, merged_id),
                    )

        for left in range(size - 1):
            push_candidate(left, left + 1)
        while heap:
            _, left, right, pair, merged_id = heapq.heappop(heap)
            is_still_valid = (symbols[left], symbols[right]) == pair
            if is_still_valid and merge_draws(run_seed + left, merged_id) >= dropout:
                symbols[left], symbols[right] = merged_id, _ABSORBED
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])


def _is_regular_piece(processor: SentencePieceProcessor, piece_id: int) -> bool:
    checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    return not any(is_special(piece_id) for is_special in checks)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _surfaces(processor: SentencePieceProcessor, byte_ids: list[int]) -> pa.Array:
    """Return each id's surface form as bytes, plus a final entry for unknown ids."""
    replacement = "\ufffd".encode()
    id_to_byte = {i: bytes([b]) for b, i in enumerate(byte_ids)}

    def to_bytes(i: int) -> bytes:
        if processor.is_unknown(i):
            return replacement
        if processor.is_control(i):
            return b""
        return (
            id_to_byte.get(i)
            or processor.id_to_piece(i).replace(SPACE_MARK, " ").encode()
        )

    return pa.array(
        [*map(to_bytes, range(processor.get_piece_size())), replacement], pa.binary()
    )
