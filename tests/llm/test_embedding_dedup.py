import math

import numpy as np
import pytest

from sheetmill.llm import queries, queries_sql
from sheetmill.llm.cover_tree import MARGIN, build_tree, find_linked_nodes
from sheetmill.llm.embedding_dedup import (
    _partition_into_cells,
    _group_identical_vectors,
    _build_tiles,
    cluster_embeddings,
    find_similar_pairs,
)
from tests.llm.building import (
    assert_equals_sql,
    reference_connected_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(seed, size, dimension):
    """Generate clusters of varying spread, with exact duplicates, scaled copies and outliers."""
    rng = np.random.default_rng(seed)
    centres = unit(rng.normal(size=(5, dimension)))[rng.integers(5, size=size)]
    spreads = rng.choice([0, 1e-9, 0.01, 0.1, 0.25, 0.4, 5], size=(size, 1))
    scales = rng.choice([1, 2, 3.7], size=(size, 1))
    return (centres + spreads * unit(rng.normal(size=(size, dimension)))) * scales


def test_query_matches_reference_sql(spark, data_dir):
    clusters_df = queries.embedding_duplicates(spark, data_dir)
    assert_equals_sql(clusters_df, queries_sql.EMBEDDING_DUPLICATES, data_dir)


def test_cover_tree_satisfies_nesting_separation_and_covering_invariants():
    tree, _ = build_tree(unit(generate_clustered_vectors(0, 400, 8)))
    for node in tree.nodes[tree.nodes["radius"] > MARGIN]:
        children = tree.nodes[node["child"] : node["child"] + node["children"]]
        child_radius = 2.0 ** (math.ceil(math.log2(node["radius"])) - 1)
        centres = tree.points[children["start"]]
        distances = np.linalg.norm(centres[:, None] - centres, axis=2) + 2 * np.eye(
            len(centres)
        )
        assert (
            children["start"][0] == node["start"]
            and children["stop"][-1] == node["stop"]
        )
        assert (
            children["radius"].max() <= child_radius + MARGIN
            and distances.min() >= child_radius - MARGIN
        )


@pytest.mark.parametrize(
    "dimension, threshold", [(2, 0.999), (8, 0.93), (64, 0.93), (16, -0.2)]
)
def test_traversal_covers_each_similar_pair_once(dimension, threshold):
    points = unit(generate_clustered_vectors(dimension, 500, dimension))
    (left, _), (right, _) = build_tree(points[:300]), build_tree(points[300:])
    coverage = np.zeros((300, 200), int)
    num_blocks = 0
    for left_ids, right_ids in find_linked_nodes(left, right, threshold):
        for a, b in zip(left.nodes[left_ids], right.nodes[right_ids]):
            coverage[a["start"] : a["stop"], b["start"] : b["stop"]] += 1
            num_blocks += 1
    assert (coverage == (left.points @ right.points.T >= threshold)).all()
    assert num_blocks < coverage.sum() / 2


def test_clusters_and_pairs_match_brute_force_across_cells(spark):
    vectors = generate_clustered_vectors(3, 700, 6)
    labels = np.arange(700) % 5 // 4
    ids = np.random.default_rng(0).permutation(700) - 100
    df = spark.createDataFrame(
        list(zip(ids.tolist(), vectors.tolist(), labels.tolist())), SCHEMA
    )
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    edges = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))]
    components = reference_connected_components(ids, edges)
    expected = [
        (i, count, components[i], components[i] == i)
        for i, count in zip(ids, adjacency.sum(axis=1))
    ]
    clusters_df = cluster_embeddings(df, 0.93, cell_size=60)
    assert sorted(map(tuple, clusters_df.collect())) == sorted(expected)

    pairs_df, members_df = find_similar_pairs(df, 0.93, cell_size=150)
    group_ids = dict(members_df.collect())
    expected_pairs = {
        (group_ids[a], group_ids[b]) for a, b in edges if group_ids[a] < group_ids[b]
    }
    actual_pairs = pairs_df.collect()
    assert sorted((a, b) for a, b, _ in actual_pairs) == sorted(expected_pairs)
    assert min(cosine for _, _, cosine in actual_pairs) >= 0.93


def test_tiling_limits_cell_replication_and_searches_each_pair_once(spark):
    vectors = np.random.default_rng(1).normal(size=(900, 48))
    df = spark.createDataFrame(
        [(n, row, 0) for n, row in enumerate(vectors.tolist())], SCHEMA
    )
    points_df, pairs_df = _partition_into_cells(
        _group_identical_vectors(df, "label")[1], 0.93, cell_size=100
    )
    tile_rows = _build_tiles(points_df, pairs_df).select("node", "partners").collect()
    searched_pairs = sorted(
        (node, partner) for node, partners in tile_rows for partner in partners
    )
    num_cells = len({node for node, _ in tile_rows})
    assert searched_pairs == sorted(pairs_df.select("a", "b").collect())
    assert len(tile_rows) <= 3 * num_cells and len(searched_pairs) > 8 * num_cells


def test_invalid_vectors_form_singleton_clusters(spark):
    def make_unit_vector(cosine):
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        (1, [1e-200, 0.0], 0),
        (2, [1e200, 0.0], 0),
        (3, make_unit_vector(0.9300001), 0),
        (3, make_unit_vector(0.9300001), 0),
        (4, [1.0, 0.0], 1),
        (5, make_unit_vector(0.9299999), 1),
        (6, [1.0, 0.0, 0.0], 1),
        (7, [1.0, 0.0], None),
        (8, [1.0, 0.0], None),
        (None, [1.0, 0.0], 0),
        *((10 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)),
    ]
    clusters_df = cluster_embeddings(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), 0.93
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (4, 5, 6, 7, 8, *range(10, 22))
    ]
    clustered = [(1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False), (3, 3, 1, False)]
    assert sorted(map(tuple, clusters_df.collect())) == clustered + singletons


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(spark.createDataFrame([], SCHEMA), 0.93).isEmpty()
