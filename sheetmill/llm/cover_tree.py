"""In-memory cover tree over unit vectors, with dual-tree traversal for similarity search.

Each level covers a node's points with balls of half its radius, whose centres are separated by more
than that half radius. A node shares its centre with its first child (Beygelzimer, Kakade and
Langford, "Cover trees for nearest neighbor", ICML 2006). The tree uses Euclidean distance, which
for unit vectors is a function of cosine similarity and satisfies the triangle inequality.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from sheetmill.llm.ragged import spans

# A node covers points[start:stop] and is centred on points[start]. A leaf is its own only child.
NODE_DTYPE = np.dtype(
    [
        ("start", "<i4"),
        ("stop", "<i4"),
        ("radius", "<f8"),
        ("child", "<i4"),
        ("children", "<i4"),
    ]
)
# Safety margin for distance bounds, well above the floating-point error of a distance.
MARGIN = 1e-6

_BLOCK_ROWS = 128


class CoverTree(NamedTuple):
    """Array-backed cover tree with points in depth-first and nodes in breadth-first order."""

    points: np.ndarray
    nodes: np.ndarray

    def children(self, node_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated child indices of the given nodes."""
        return spans(self.nodes["child"][node_ids], self.nodes["children"][node_ids])

    def members(self, node_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and point count of each given node."""
        starts = self.nodes["start"][node_ids]
        return starts, self.nodes["stop"][node_ids] - starts


def distance(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def build_tree(points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Return a cover tree rooted at the first point and the permutation applied to the points."""
    order = np.arange(len(points))
    ranges = [(0, len(points))]
    nodes = []
    for start, stop in ranges:
        if stop - start == 1:
            nodes.append((start, stop, 0, len(nodes), 1))
            continue
        members = points[order[start:stop]]
        radius = float(distance((members @ members[0]).min()))
        # Points within the margin are numerically indistinguishable, so make them leaves directly.
        level = math.ceil(math.log2(radius)) if radius > MARGIN else None
        centres = (
            np.arange(stop - start)
            if level is None
            else _greedy_cover(members, 2.0 ** (level - 1))
        )
        order[start:stop] = order[start:stop][np.argsort(centres, kind="stable")]
        stops = start + np.cumsum(np.unique(centres, return_counts=True)[1])
        nodes.append((start, stop, radius, len(ranges), len(stops)))
        ranges.extend(zip([start, *stops[:-1]], stops))
    return CoverTree(points[order], np.array(nodes, NODE_DTYPE)), order


def find_linked_nodes(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs in which every pair of points meets the cosine similarity threshold.

    Each matching pair of points belongs to exactly one yielded node pair. A node pair is pruned if
    its lower distance bound is out of range, accepted if its upper bound is in range, and expanded
    otherwise. Pairs are expanded one block of nodes at a time, with a mask marking the child pairs
    to visit.
    """
    max_distance = distance(threshold)
    root = np.zeros(1, np.int64)
    stack = [(root, root, np.ones((1, 1), bool))]
    while stack:
        queries, candidates, pair_mask = stack.pop()
        right_nodes = right.nodes[candidates]
        centres = right.points[right_nodes["start"]]
        balls = np.column_stack(
            (centres, right_nodes["radius"], right_nodes["radius"] ** 2 / 2)
        )
        for offset in range(0, len(queries), _BLOCK_ROWS):
            block = queries[offset : offset + _BLOCK_ROWS]
            left_nodes = left.nodes[block]
            padded_radii = left_nodes["radius"] + MARGIN
            overlaps = _find_overlaps(
                left.points[left_nodes["start"]], padded_radii + max_distance, balls
            )
            is_candidate = pair_mask[offset:][overlaps[:2]]
            rows, columns, distances = (values[is_candidate] for values in overlaps)
            is_linked = (
                distances + padded_radii[rows] + right_nodes["radius"][columns]
                <= max_distance
            )
            is_leaf_pair = (left_nodes["children"][rows] == 1) & (
                right_nodes["children"][columns] == 1
            )

            borderline = np.flatnonzero(is_leaf_pair & ~is_linked)
            products = (
                left.points[left_nodes["start"][rows[borderline]]]
                * centres[columns[borderline]]
            )
            is_linked[borderline] = products.sum(axis=1) >= threshold
            if is_linked.any():
                yield block[rows[is_linked]], candidates[columns[is_linked]]

            if (undecided := ~(is_linked | is_leaf_pair)).any():
                pairs = block[rows[undecided]], candidates[columns[undecided]]
                stack.append(_expand_node_pairs(left, right, *pairs))


def _expand_node_pairs(
    left: CoverTree, right: CoverTree, left_ids: np.ndarray, right_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right children, and a mask of child pairs whose parents are paired."""
    (left_ids, rows), (right_ids, columns) = np.unique_inverse(
        left_ids
    ), np.unique_inverse(right_ids)
    parent_mask = np.zeros((len(left_ids), len(right_ids)), bool)
    parent_mask[rows, columns] = True
    child_mask = parent_mask.repeat(right.nodes["children"][right_ids], axis=1)
    child_mask = child_mask.repeat(left.nodes["children"][left_ids], axis=0)
    return left.children(left_ids), right.children(right_ids), child_mask


def _find_overlaps(
    centres: np.ndarray, radii: np.ndarray, balls: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, candidate indices and centre distances of overlapping balls.

    Balls with radii r and s overlap if cosine + r * s + s^2 / 2 >= 1 - r^2 / 2. Each candidate in
    ``balls`` is a row of (centre, s, s^2 / 2), so one matrix product and comparison test all pairs.
    """
    products = np.column_stack((centres, radii, np.ones(len(radii)))) @ balls.T
    hits = np.flatnonzero(products >= (1 - radii**2 / 2)[:, None])
    rows, columns = np.divmod(hits, len(balls))
    cosines = (
        products[rows, columns] - radii[rows] * balls[columns, -2] - balls[columns, -1]
    )
    return rows, columns, distance(cosines)


def _greedy_cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to the first centre within ``radius``, or make it a new centre."""
    centres = np.full(len(points), -1)
    min_cosine = 1 - radius * radius / 2
    while len(uncovered := np.flatnonzero(centres < 0)):
        candidates = uncovered[:_BLOCK_ROWS]
        for centre, in_radius in zip(
            candidates, points[candidates] @ points[uncovered].T >= min_cosine
        ):
            if centres[centre] < 0:
                covered = uncovered[in_radius]
                centres[covered[centres[covered] < 0]] = centres[centre] = centre
    return centres
