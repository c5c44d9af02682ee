"""Connected components by iterative graph contraction.

Follows Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node into the lowest-ranked of itself and its neighbours. A pseudo-random
ranking eliminates a constant fraction of the nodes, so even a long chain takes a logarithmic number
of iterations, and the edge count never grows. An iteration is one aggregation with map-side
combining and two joins, so the edges of a high-degree node are never collected in one task.

Before each iteration, tasks run union-find within each of their Arrow batches. This avoids a long
tail of iterations over the last few edges.
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from sheetmill.operators.frames import join_lookup
from sheetmill.sources.scratch import materialize

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def link_by_shared_key(node_keys: DataFrame) -> DataFrame:
    """Build edges ``a``, ``b`` that connect all ``node`` values with the same ``key``.

    Each node is linked to the smallest node for its key, giving n - 1 edges instead of all pairs.
    """
    ranges = node_keys.groupBy("key").agg(
        F.min("node").alias("a"), F.max("node").alias("last")
    )
    min_nodes = ranges.filter(col("a") != col("last")).drop("last")
    edges = join_lookup(node_keys, min_nodes, ["key"], "inner")
    return _normalize_edges(edges.withColumnRenamed("node", "b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``a``, ``b`` to its ``component``, a representative node."""
    edges = materialize(_compress_paths(edges))
    merges = [_choose_merge_targets(edges, seed=None)]
    while not (
        edges := materialize(_compress_paths(_contract_edges(edges, merges[-1])))
    ).isEmpty():
        # Use natural ordering on alternate iterations, so a star centred on its smallest node
        # contracts in one step.
        merges.append(
            _choose_merge_targets(edges, seed=len(merges) if len(merges) % 2 else None)
        )

    components = merges.pop()
    for previous_merge in reversed(merges):
        final_labels = components.toDF("component", "final")
        components = join_lookup(
            previous_merge, final_labels, ["component"], "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return components


def with_component(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    labelled = join_lookup(rows, connected_components(edges), ["node"], "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _compress_paths(edges: DataFrame) -> DataFrame:
    return edges.mapInArrow(_to_star_edges, edges.schema.toNullable())


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node directly to the smallest node of its component within the batch."""

    def find_root(parents: dict, node: object) -> object:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    for batch in batches:
        parents = {}
        for edge in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            smaller, larger = sorted(find_root(parents, endpoint) for endpoint in edge)
            if smaller != larger:
                parents[larger] = smaller
        roots = [find_root(parents, node) for node in parents]
        yield pa.record_batch({"a": roots, "b": list(parents)}, schema=batch.schema)


def _choose_merge_targets(edges: DataFrame, seed: int | None) -> DataFrame:
    def rank_node(endpoint: str) -> Column:
        rank = lit(0) if seed is None else xxhash64(lit(seed), endpoint)
        return struct(rank.alias("rank"), col(endpoint).alias("target"))

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(rank_node("a"), rank_node("b")).alias("first"),
    )
    return candidates.groupBy("node").agg(F.min("first")["target"].alias("component"))


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = join_lookup(
            edges, targets.withColumnRenamed("node", endpoint), [endpoint], "inner"
        )
        edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
    return _normalize_edges(edges)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()
