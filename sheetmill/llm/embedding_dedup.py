"""Exact near-duplicate detection for embeddings using dual-tree traversal of a cover tree.

Each label has its own tree. Spark builds the upper levels: a node too large for one task is split
among centres chosen from a sample's cover tree, and each child's covering radius is computed over
all its points. At each level, node pairs are expanded into child pairs and pruned using the radii.
A node that fits in one task is a *cell*, and its lower levels are built locally. The traversal then
continues within a task for each remaining pair of cells.

A label's cells are hash-partitioned into *bundles*, and all candidate pairs between two bundles form
one *tile* of work. Each cell is thus shuffled as a single row once per tile, not once per pair.

Sampling only affects the shape of the tree, never which pairs are found. Vectors with the same
direction are deduplicated into one equivalence *class*, and fully linked nodes are counted without
enumerating their pairs. As with any exact method, pruning is ineffective on vectors spread uniformly
over many dimensions; the work per label is then quadratic in its cell count, balanced across tasks.
"""

from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from sheetmill.llm.cover_tree import (
    MARGIN,
    NODE_DTYPE,
    CoverTree,
    build_tree,
    distance,
    find_linked_nodes,
)
from sheetmill.llm.forest import UnionFind
from sheetmill.llm.groups import with_component_id
from sheetmill.llm.ragged import (
    to_list_array,
    bounded_slices,
    row_offsets,
    row_indices,
    spans,
)
from sheetmill.llm.tasks import apply_arrow_udf
from sheetmill.llm.words import mix64
from sheetmill.operators.frames import join_lookup, union_all
from sheetmill.sources.scratch import materialize

_MAX_CHILDREN = 64
_SAMPLE_SIZE = 1024
_ASSIGNMENT_BATCH_SIZE = 16_384
# 32 MiB of vector components per bundle. Each task holds two bundles.
_VALUES_PER_BUNDLE = 1 << 22
_TIE_TOLERANCE = 1e-12
_POINT_SCHEMA = "node bigint, vec_id bigint, copies bigint, unit array<double>"
_SERIALIZED_CELL_SCHEMA = (
    "node bigint, ids binary, copies binary, points binary, nodes binary, "
    "visits array<struct<root:bigint,low:bigint,high:bigint,partners:array<bigint>>>"
)


class _Cell(NamedTuple):
    """A cell's cover tree, with the class ID (``ids``) and class size (``copies``) of each point."""

    ids: np.ndarray
    copies: np.ndarray
    tree: CoverTree


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float,
    group_col: str = "label",
    cell_size: int = 2048,
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Vectors are linked if they have the same non-null ``group_col`` value, the same dimension and a
    double-precision cosine similarity of at least ``threshold``. Returns each vector's ``vec_id``,
    ``n_links`` (the number of other vectors linked directly), ``component_id`` (the smallest ID in
    its component) and ``kept`` (whether it has that smallest ID).

    Null, empty and zero vectors, and vectors with null or non-finite elements, are never linked.
    Duplicate rows count as additional copies of their vector. Rows with a null ID are dropped.
    """
    members, classes = _group_identical_vectors(embeddings, group_col)
    tiles = _build_tiles(*_partition_into_cells(classes, threshold, cell_size))
    partial_counts = materialize(
        _search_cell_pairs(
            tiles, _count_links, threshold, "class_id bigint, links bigint, hub bigint"
        )
    )
    link_counts = partial_counts.groupBy("class_id").agg(F.sum("links").alias("links"))
    edges = partial_counts.filter("hub != class_id").selectExpr(
        "hub AS a", "class_id AS b"
    )
    components = with_component_id(link_counts, "class_id", edges)
    joined = join_lookup(members, components, ["class_id"], "left")
    component_id = coalesce("component_id", "class_id")
    return joined.select(
        "vec_id",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def find_similar_pairs(
    embeddings: DataFrame,
    threshold: float,
    group_col: str = "label",
    cell_size: int = 2048,
) -> tuple[DataFrame, DataFrame]:
    """Find all pairs that :func:`cluster_embeddings` links, without expanding duplicate vectors.

    Returns the class pairs ``a`` < ``b`` with their ``cosine``, and a mapping from ``vec_id`` to
    ``class_id``, the smallest ID among vectors with the same direction.
    """
    members, classes = _group_identical_vectors(embeddings, group_col)
    tiles = _build_tiles(*_partition_into_cells(classes, threshold, cell_size))
    pairs = _search_cell_pairs(
        tiles, _list_pairs, threshold, "a bigint, b bigint, cosine double"
    )
    return pairs, members.select("vec_id", "class_id")


def _group_identical_vectors(
    embeddings: DataFrame, group_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return each vector's class ID and class size, and one row per class of valid vectors."""
    tree_key = struct(
        col(group_col).alias("label"), F.size("embedding").alias("dimension")
    )
    labelled_embedding = when(
        col(group_col).isNotNull(), col("embedding").cast("array<double>")
    )
    vectors = embeddings.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("bigint"),
        tree_key.alias("tree"),
        apply_arrow_udf(_normalize_vectors, "array<double>", labelled_embedding).alias(
            "unit"
        ),
    )
    classes = materialize(
        vectors.filter("unit IS NOT NULL")
        .groupBy("tree", "unit")
        .agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
    )
    members = join_lookup(
        vectors, classes.filter("copies > 1"), ["tree", "unit"], "left"
    ).select(
        "vec_id",
        coalesce("class_id", "vec_id").alias("class_id"),
        coalesce("copies", lit(1)).alias("copies"),
    )
    return members, classes.withColumnRenamed("class_id", "vec_id")


def _normalize_vectors(vectors: pa.ListArray) -> pa.ListArray:
    """L2-normalize the vectors, returning null for any that cannot be normalized."""
    sizes = pc.list_value_length(vectors).fill_null(0).to_numpy()
    values = vectors.flatten().fill_null(np.nan).to_numpy()
    row_ids = row_indices(sizes)
    max_abs = np.zeros(len(sizes))
    with np.errstate(invalid="ignore"):
        # Scale by the largest magnitude first to avoid overflow or underflow when squaring.
        np.maximum.at(max_abs, row_ids, np.abs(values))
        values = values / max_abs[row_ids]
        values /= np.sqrt(np.bincount(row_ids, values**2))[row_ids]
    null_mask = pa.array(~(np.isfinite(max_abs) & (max_abs > 0)))
    return pa.ListArray.from_arrays(
        pa.array(row_offsets(sizes), pa.int32()), values, mask=null_mask
    )


def _partition_into_cells(
    classes: DataFrame, threshold: float, cell_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points with their cell ID in ``node``, and candidate cell pairs ``a`` <= ``b``.

    A node is identified by its centre's ID, which it shares with its first child. Each pair also
    carries its tree's ``root`` and number of ``bundles``. Using the square root of the cell count
    gives about as many tiles as cells; more bundles are used if needed to fit in task memory.
    """
    size = F.count("*")
    dimension = col("tree.dimension")
    num_bundles = ceil(
        greatest(sqrt(size / cell_size), size * dimension / _VALUES_PER_BUNDLE)
    )
    roots = materialize(
        classes.groupBy("tree").agg(
            F.min("vec_id").alias("node"), num_bundles.alias("bundles")
        )
    )
    points = materialize(
        join_lookup(classes, roots, ["tree"], "inner").selectExpr(
            "node", "vec_id", "copies", "unit", "node AS parent", "2.0D AS distance"
        )
    )
    pairs = roots.selectExpr("node AS root", "bundles", "node AS a", "node AS b")
    nodes = materialize(_summarize_nodes(points))
    cells = []
    for level in count():
        pairs = materialize(_find_child_pairs(pairs, nodes, threshold))
        is_large = col("size") > cell_size
        large_nodes = nodes.filter(is_large).select("node", "size")
        if large_nodes.isEmpty():
            break
        cells.append(join_lookup(points, large_nodes, ["node"], "left_anti"))
        points_to_split = join_lookup(points, large_nodes, ["node"], "inner")
        points = materialize(_split_large_nodes(points_to_split, level, cell_size))
        unsplit_nodes = nodes.filter(~is_large).withColumn("parent", col("node"))
        nodes = materialize(unsplit_nodes.unionByName(_summarize_nodes(points)))
    return union_all([*cells, points]).drop("parent", "distance"), pairs


def _summarize_nodes(points: DataFrame) -> DataFrame:
    node_stats = points.groupBy("parent", "node").agg(
        F.count("*").alias("size"), F.max("distance").alias("radius")
    )
    return node_stats.join(
        points.filter("vec_id = node").selectExpr("node", "unit AS centre"), "node"
    )


def _find_child_pairs(
    pairs: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Expand node pairs into child pairs, pruning those ruled out by their covering radii."""
    child = struct("node", "centre", "radius")
    for parent, side in (("a", "x"), ("b", "y")):
        pairs = pairs.join(
            nodes.select(col("parent").alias(parent), child.alias(side)), parent
        )
    squared_diffs = zip_with("x.centre", "y.centre", lambda x, y: (x - y) * (x - y))
    centre_distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    in_range = (
        centre_distance - col("x.radius") - col("y.radius")
        <= float(distance(threshold)) + MARGIN
    )
    return pairs.filter(expr("a != b OR x.node <= y.node") & in_range).select(
        "root",
        "bundles",
        least("x.node", "y.node").alias("a"),
        greatest("x.node", "y.node").alias("b"),
    )


def _split_large_nodes(points: DataFrame, level: int, cell_size: int) -> DataFrame:
    """Assign the points of oversized nodes to child nodes, working in shards of bounded size."""

    def hash_bucket(rows_per_bucket: int) -> Column:
        return pmod(xxhash64("vec_id", lit(level)), ceil(col("size") / rows_per_bucket))

    sample = points.filter(
        (hash_bucket(_SAMPLE_SIZE) == 0) | (col("vec_id") == col("node"))
    )
    centres = sample.groupBy("node").applyInArrow(
        lambda rows: _select_child_centres(rows, cell_size),
        "node bigint, size bigint, vec_id bigint, unit array<double>",
    )
    shard_ids = sequence(lit(0), ceil(col("size") / _ASSIGNMENT_BATCH_SIZE) - 1)
    replicated_centres = materialize(centres).withColumn("shard", explode(shard_ids))
    return (
        points.select(
            "node",
            "vec_id",
            "copies",
            "unit",
            hash_bucket(_ASSIGNMENT_BATCH_SIZE).alias("shard"),
        )
        .groupBy("node", "shard")
        .cogroup(replicated_centres.groupBy("node", "shard"))
        .applyInArrow(
            _assign_to_centres, f"{_POINT_SCHEMA}, parent bigint, distance double"
        )
    )


def _select_child_centres(sample: pa.Table, cell_size: int) -> pa.Table:
    """Select child centres from the top of the sample's cover tree, starting with the parent's."""
    ids = sample["vec_id"].to_numpy()
    sample = sample.take(
        np.lexsort((mix64(ids.view(np.uint64)), ids != sample["node"].to_numpy()))
    )
    tree, order = build_tree(_to_matrix(sample))
    num_children = min(_MAX_CHILDREN, -(-2 * sample["size"][0].as_py() // cell_size))
    starts = list(dict.fromkeys(tree.nodes["start"].tolist()))[:num_children]
    return sample.take(order[starts]).select(["node", "size", "vec_id", "unit"])


def _assign_to_centres(points: pa.Table, centres: pa.Table) -> pa.Table:
    """Assign each point to its nearest centre, breaking ties by hash to split even equal points."""
    centres = centres.sort_by("vec_id")
    ids = points["vec_id"].to_numpy()
    centre_ids = centres["vec_id"].to_numpy()
    cosines = _to_matrix(points) @ _to_matrix(centres).T
    tiebreakers = mix64(
        ids.view(np.uint64) ^ mix64(centre_ids.view(np.uint64)).sum()
    ) % len(centres)
    is_preferred = tiebreakers[:, None] == np.arange(len(centres))
    is_self = ids[:, None] == centre_ids
    nearest = (cosines + _TIE_TOLERANCE * is_preferred + is_self).argmax(axis=1)
    return pa.table(
        {
            "node": centre_ids[nearest],
            **{name: points[name] for name in ("vec_id", "copies", "unit")},
            "parent": points["node"],
            "distance": distance(cosines[np.arange(len(ids)), nearest]),
        }
    )


def _build_tiles(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Replicate each serialized cell to the tiles that need it, with the ``partners`` to search."""
    bundle_ids = [pmod(xxhash64(side), "bundles") for side in ("a", "b")]
    tiled_pairs = pairs.withColumns(
        {"low": least(*bundle_ids), "high": greatest(*bundle_ids)}
    )
    visits = (
        tiled_pairs.withColumn("cell", explode(array_distinct(F.array("a", "b"))))
        .groupBy("cell", "root", "low", "high")
        .agg(collect_list(when(col("cell") == col("a"), col("b"))).alias("partners"))
        .select("cell", struct("root", "low", "high", "partners").alias("visit"))
    )
    cells = points.groupBy("node").cogroup(visits.groupBy("cell"))
    return (
        cells.applyInArrow(_serialize_cell, _SERIALIZED_CELL_SCHEMA)
        .select("*", inline("visits"))
        .drop("visits")
    )


def _serialize_cell(cell: pa.Table, visits: pa.Table) -> pa.Table:
    """Build a cell's tree and serialize it into one row with its points and tile assignments."""
    cell = cell.sort_by("vec_id")
    tree, order = build_tree(_to_matrix(cell))
    ids, copies = (cell[name].to_numpy()[order] for name in ("vec_id", "copies"))
    arrays = {"ids": ids, "copies": copies, "points": tree.points, "nodes": tree.nodes}
    serialized = {name: [array.tobytes()] for name, array in arrays.items()}
    visit_type = pa.struct(
        dict.fromkeys(("root", "low", "high"), pa.int64())
        | {"partners": pa.list_(pa.int64())}
    )
    visit_list = to_list_array(
        visits["visit"].combine_chunks().cast(visit_type), [len(visits)]
    )
    return pa.table({"node": cell["node"][:1], **serialized, "visits": visit_list})


def _deserialize_cell(row: dict) -> _Cell:
    ids, copies = (np.frombuffer(row[name], np.int64) for name in ("ids", "copies"))
    points = np.frombuffer(row["points"]).reshape(len(ids), -1)
    return _Cell(
        ids, copies, CoverTree(points, np.frombuffer(row["nodes"], NODE_DTYPE))
    )


def _search_cell_pairs(
    tiles: DataFrame,
    search_fn: Callable[[_Cell, _Cell, float], Iterator[pa.RecordBatch]],
    threshold: float,
    schema: str,
) -> DataFrame:
    """Apply ``search_fn`` to each candidate cell pair. Self-pairs pass the same object twice."""

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        cells = {row["node"]: _deserialize_cell(row) for row in rows}
        for row in rows:
            for partner_id in row["partners"]:
                yield from search_fn(cells[row["node"]], cells[partner_id], threshold)

    return tiles.groupBy("root", "low", "high").applyInArrow(search_tile, schema)


def _count_links(
    one: _Cell, other: _Cell, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Count each class's links to vectors of other classes within this cell pair.

    Yields only linked classes, each with the representative (``hub``) of its local component.
    """
    left, right = one.tree, other.tree
    cells, right_offset = ([one], 0) if one is other else ([one, other], len(one.ids))
    ids, copies = np.hstack([(cell.ids, cell.copies) for cell in cells])
    prefix_sums = row_offsets(copies)
    union_find = UnionFind(len(ids))
    # Use difference arrays so that updating a node's range only touches its two endpoints.
    link_deltas = np.zeros(len(ids) + 1, np.int64)
    chain_deltas = np.zeros(len(ids) + 1, np.int64)

    def add_links(starts: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> None:
        np.add.at(link_deltas, starts, counts)
        np.subtract.at(link_deltas, starts + sizes, counts)
        np.add.at(chain_deltas, starts + 1, 1)
        np.subtract.at(chain_deltas, starts + sizes, 1)

    for left_ids, right_ids in find_linked_nodes(left, right, threshold):
        (starts, sizes), (right_starts, right_sizes) = left.members(
            left_ids
        ), right.members(right_ids)
        right_starts = right_starts + right_offset
        add_links(
            starts,
            sizes,
            prefix_sums[right_starts + right_sizes] - prefix_sums[right_starts],
        )
        if right_offset:
            add_links(
                right_starts,
                right_sizes,
                prefix_sums[starts + sizes] - prefix_sums[starts],
            )
        else:
            # Within one cell, pairs already appear in both orders. Subtract the self-matches.
            self_matches = spans(
                starts[left_ids == right_ids], sizes[left_ids == right_ids]
            )
            add_links(self_matches, np.ones_like(self_matches), -copies[self_matches])
        union_find.connect(starts, right_starts)

    linked_to_previous = np.flatnonzero(np.cumsum(chain_deltas))
    union_find.connect(linked_to_previous - 1, linked_to_previous)
    link_counts = np.cumsum(link_deltas)[:-1]
    batch = pa.record_batch(
        {"class_id": ids, "links": link_counts, "hub": ids[union_find.roots]}
    )
    yield batch.filter(link_counts > 0)


def _list_pairs(one: _Cell, other: _Cell, threshold: float) -> Iterator[pa.RecordBatch]:
    left, right = one.tree, other.tree
    for left_ids, right_ids in find_linked_nodes(left, right, threshold):
        starts, sizes = left.members(left_ids)
        points, (right_starts, counts) = spans(starts, sizes), right.members(
            np.repeat(right_ids, sizes)
        )
        for chunk in bounded_slices(counts, _ASSIGNMENT_BATCH_SIZE):
            x = np.repeat(points[chunk], counts[chunk])
            y = spans(right_starts[chunk], counts[chunk])
            if one is other:
                x, y = x[x < y], y[x < y]
            a, b = np.sort((one.ids[x], other.ids[y]), axis=0)
            cosines = (left.points[x] * right.points[y]).sum(axis=1)
            yield pa.record_batch({"a": a, "b": b, "cosine": cosines})


def _to_matrix(points: pa.Table) -> np.ndarray:
    return pc.list_flatten(points["unit"]).to_numpy().reshape(len(points), -1)
