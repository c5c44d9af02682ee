"""Pipeline that filters, cleans, deduplicates and packs raw documents into training sequences.

Every stage is a function of ``(spark, docs, sf_dir)``. ``sf_dir`` is the data directory, whose
labelled documents are used to train the two classifiers. All stages except the last preserve
their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sheetmill.llm import queries
from sheetmill.llm.corpus import load
from sheetmill.llm.line_dedup import drop_repeated_lines
from sheetmill.llm.packing import place_pieces
from sheetmill.llm.quality import filter_by_quality
from sheetmill.llm.simhash import drop_near_duplicates
from sheetmill.llm.toxicity import drop_toxic
from sheetmill.session import build_session
from sheetmill.sources.scratch import materialize, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents. Rows are scored independently; empty text scores as average."""
    return filter_by_quality(
        docs, queries.quality_model(spark, sf_dir), queries.MIN_QUALITY_SCORE
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Rows are scored independently; empty text has no predictive terms."""
    return drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and recompute ``n_chars``. Empty rows are kept."""
    cleaned = drop_repeated_lines(
        docs, queries.BOILERPLATE_MIN_DOCUMENTS, keep_first=False
    )
    return cleaned.withColumn("n_chars", length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, with its token ids, to a position in a training sequence."""
    packed = place_pieces(queries.checksummed_pieces(docs), queries.WINDOW)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the packed chunks to Parquet."""
    parser = argparse.ArgumentParser(
        description="Filter, clean, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    options = parser.parse_args()
    with scratch_scope():
        run(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
