"""Bounded sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64


def sample_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` rows of ``doc_id``, ``label`` and ``text`` by lowest ID hash.

    Labels other than 0 and 1 are ignored, as are labels whose document is missing or has null text.
    Duplicate IDs resolve to the maximum label and the lexicographically smallest text.
    """
    texts = documents.select(col("doc_id").cast("bigint"), "text").filter(
        "text IS NOT NULL"
    )
    valid_labels = labels.select("doc_id", col(label_col).alias("label")).filter(
        "label IN (0, 1)"
    )
    sampled_labels = (
        valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    labelled_texts = texts.join(broadcast(sampled_labels), "doc_id")
    return labelled_texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
