"""Helpers for grouping duplicates into connected components and selecting documents to retain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number, struct

from sheetmill.operators.components import connected_components
from sheetmill.operators.frames import join_lookup
from sheetmill.sources.scratch import materialize


def with_component_id(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ID connected to ``node_col`` by edges (``a``, ``b``)."""
    components = materialize(connected_components(edges))
    min_ids = components.groupBy("component").agg(F.min("node").alias("component_id"))
    labels = join_lookup(components, min_ids, ["component"], "inner").select(
        col("node").alias(node_col), "component_id"
    )
    labelled = join_lookup(df, labels, [node_col], "left")
    return labelled.withColumn("component_id", coalesce("component_id", node_col))


def select_documents_by_id(documents: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return one document row, with all its columns, for each ``doc_id`` in ``doc_ids``.

    If several rows share an ID, one with the lexicographically smallest text is kept.
    """
    matched = documents.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
    rank = row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    ranked = matched.select(
        struct(documents["*"]).alias("document"), rank.alias("rank")
    )
    return ranked.filter(col("rank") == 1).select("document.*")
