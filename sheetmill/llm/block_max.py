"""Exact nearest neighbour search over sparse vectors using a block-max inverted index.

Each term's posting list is split into row blocks, and each block stores its maximum weight. These
maxima give an upper bound on the score of any row in a block. A query visits blocks in descending
order of bound and stops once none can change its result (Ding and Suel, "Faster top-k document
retrieval using block-max indexes", SIGIR 2011). Each step is vectorized over a batch of queries.
"""

from typing import NamedTuple

import numpy as np

from sheetmill.llm.ragged import row_offsets, row_indices, spans

# Score and row index are packed into one integer, so one sort ranks by score and breaks ties by row.
_SCORE_SCALE = 1 << 36
_MAX_ROWS = 1 << 24


class SparseRows(NamedTuple):
    """A sparse matrix stored as per-row entry counts and flat arrays of term ids and values."""

    sizes: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by boolean mask or indices."""
        entries = spans(row_offsets(self.sizes)[:-1][rows], self.sizes[rows])
        return SparseRows(self.sizes[rows], self.terms[entries], self.values[entries])

    def only(self, column_mask: np.ndarray) -> "SparseRows":
        """Select columns by boolean mask and reindex them from 0."""
        entry_mask = column_mask[self.terms]
        sizes = np.diff(row_offsets(entry_mask)[row_offsets(self.sizes)])
        return SparseRows(
            sizes,
            row_offsets(column_mask)[self.terms[entry_mask]],
            self.values[entry_mask],
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Group identical rows, returning each group's first row index and each row's group id."""
        entries = np.column_stack((self.terms, self.values))
        offsets, groups = row_offsets(self.sizes), {}
        row_keys = (
            entries[start:stop].tobytes() for start, stop in zip(offsets, offsets[1:])
        )
        group_ids = np.array(
            [groups.setdefault(key, len(groups)) for key in row_keys], np.int64
        )
        return np.unique(group_ids, return_index=True)[1], group_ids


class BlockMaxIndex:
    """An inverted index of unit vectors with non-negative weights."""

    def __init__(self, vectors: SparseRows, n_terms: int, block_size: int = 64):
        if len(vectors.sizes) > _MAX_ROWS:
            raise ValueError(f"an index holds at most {_MAX_ROWS} rows")
        self._block_size = block_size
        self._blocks = -(-len(vectors.sizes) // block_size)
        term_order = np.argsort(vectors.terms, kind="stable")
        self._rows = row_indices(vectors.sizes)[term_order]
        self._weights = vectors.values[term_order]

        # A segment is the part of one term's posting list that falls within one block.
        segment_keys = (
            vectors.terms[term_order] * self._blocks + self._rows // block_size
        )
        _, self._starts, self._sizes = np.unique(
            segment_keys, return_index=True, return_counts=True
        )
        self._block_of = self._rows[self._starts] // block_size
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._segments_per_term = np.bincount(
            vectors.terms[term_order][self._starts], minlength=n_terms
        )

    def search(self, queries: SparseRows, k: int) -> "Neighbours":
        """Return the top ``k`` rows by positive cosine similarity, breaking ties by lowest index."""
        n_queries = len(queries.sizes)
        segment_counts = self._segments_per_term[queries.terms]
        segments = spans(
            row_offsets(self._segments_per_term)[queries.terms], segment_counts
        )
        query_ids = np.repeat(row_indices(queries.sizes), segment_counts)
        weights = np.repeat(queries.values, segment_counts)
        flat_indices = query_ids * self._blocks + self._block_of[segments]
        bounds = np.bincount(
            flat_indices, weights * self._maxima[segments], n_queries * self._blocks
        )
        bounds = bounds.reshape(n_queries, self._blocks)

        top_keys = np.zeros((n_queries, k), np.int64)
        blocks_visited = 0
        for blocks in np.argsort(-bounds, axis=1, kind="stable").T:
            bound_keys = _ranking_key(bounds[np.arange(n_queries), blocks], 0)
            active = bound_keys > top_keys[:, -1]
            if not active.any():
                break
            mask = active[query_ids] & (self._block_of[segments] == blocks[query_ids])
            scores = self._block_scores(
                row_offsets(active)[query_ids[mask]], segments[mask], weights[mask]
            )
            rows = blocks[active, None] * self._block_size + np.arange(self._block_size)
            sorted_keys = np.sort(
                np.hstack((top_keys[active], _ranking_key(scores, rows))), axis=1
            )
            top_keys[active] = sorted_keys[:, : -k - 1 : -1]
            blocks_visited += int(active.sum())
        top_rows = np.where(top_keys > 0, _MAX_ROWS - 1 - top_keys % _MAX_ROWS, -1)
        return Neighbours(
            top_rows,
            np.minimum(top_keys // _MAX_ROWS / _SCORE_SCALE, 1),
            blocks_visited,
        )

    def _block_scores(
        self, query_ids: np.ndarray, segments: np.ndarray, weights: np.ndarray
    ):
        """Compute each query's cosine scores for its current block. Query ids must be contiguous."""
        sizes = self._sizes[segments]
        postings = spans(self._starts[segments], sizes)
        flat_indices = (
            np.repeat(query_ids, sizes) * self._block_size
            + self._rows[postings] % self._block_size
        )
        products = np.repeat(weights, sizes) * self._weights[postings]
        n_scores = (query_ids[-1] + 1) * self._block_size
        return np.bincount(flat_indices, products, n_scores).reshape(
            -1, self._block_size
        )


class Neighbours(NamedTuple):
    """The nearest ``rows`` for each query (padded with -1) and their ``cosines``."""

    rows: np.ndarray
    cosines: np.ndarray
    blocks_visited: int


def _ranking_key(scores: np.ndarray, rows: np.ndarray | int) -> np.ndarray:
    scaled = np.rint(scores * _SCORE_SCALE).astype(np.int64)
    return np.where(scaled > 0, scaled * _MAX_ROWS + (_MAX_ROWS - 1 - rows), 0)
