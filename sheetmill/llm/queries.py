"""Queries that run the corpus operators over a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    replace,
    sha2,
)

from sheetmill.llm.corpus import Holdout, load
from sheetmill.llm.embedding_dedup import cluster_embeddings
from sheetmill.llm.exact_dedup import DigestIndex
from sheetmill.llm.language_model import LanguageModel
from sheetmill.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from sheetmill.llm.merge_dropout import PieceCodec
from sheetmill.llm.packing import place_pieces, tokenize_into_pieces
from sheetmill.llm.quality import QualityModel, fit_quality
from sheetmill.llm.simhash import cluster_by_simhash
from sheetmill.llm.tokenizing import get_tokenizer_path
from sheetmill.llm.toxicity import ToxicityModel, fit_toxicity
from sheetmill.sources.scratch import create_scratch_folder

MIN_COSINE = 0.93
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
BOILERPLATE_MIN_DOCUMENTS = 10
MIN_QUALITY_SCORE = 0.3
TOXICITY_THRESHOLD = 0.7
MERGE_DROPOUT = 0.1
WINDOW = 4096
END_ID = 2

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"

QUALITY_HOLDOUT = Holdout(folds=5, remainder=0)
TOXICITY_HOLDOUT = Holdout(folds=3, remainder=1)
LANGUAGE_HOLDOUT = Holdout(folds=5, remainder=1)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each embedding's near duplicates within its label and identify the one to keep."""
    return cluster_embeddings(load(spark, data_dir, "embeddings"), MIN_COSINE)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    groups = cluster_by_simhash(
        load(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, up to whitespace."""
    index = DigestIndex(spark, create_scratch_folder(spark, "digests").path)
    dedup_results = index.deduplicate(load(spark, data_dir, "documents"))
    return dedup_results.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by a weighted vote of its nearest labelled neighbours."""
    score = quality_model(spark, data_dir).score(spark).alias("score")
    scored = load(spark, data_dir, "documents").select(
        "doc_id", QUALITY_HOLDOUT.held_out, score
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, with the terms and examples that explain it."""
    prediction = toxicity_model(spark, data_dir).verdict(spark).alias("verdict")
    scored = load(spark, data_dir, "documents").select("doc_id", prediction)
    return scored.select(
        "doc_id",
        TOXICITY_HOLDOUT.held_out,
        "verdict.score",
        (col("verdict.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "verdict.terms",
        "verdict.neighbours",
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents; return line counts and the kept text's hash."""
    documents = (
        load(spark, data_dir, "documents").select("doc_id", "text").fillna({"text": ""})
    )
    bitmaps = build_keep_bitmaps(documents, BOILERPLATE_MIN_DOCUMENTS, keep_first=False)
    num_newlines = octet_length("text") - octet_length(replace("text", lit("\n")))
    cleaned = apply_bitmaps(
        documents.withColumn("n_lines", (num_newlines + 1).cast("bigint")), bitmaps
    )
    digests = cleaned.select(
        "doc_id", "n_lines", sha2("text", 256).alias("kept_sha256")
    )
    return digests.join(bitmaps.select("doc_id", "n_dropped"), "doc_id", "left").select(
        "doc_id",
        "n_lines",
        coalesce("n_dropped", lit(0)).alias("n_dropped"),
        "kept_sha256",
    )


def dropout_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids with merge dropout and check the round trip."""
    codec = PieceCodec(spark, get_tokenizer_path(PIECE_MODEL))
    round_trip = codec.round_trip("text", "doc_id", MERGE_DROPOUT).alias("both")
    encoded = load(spark, data_dir, "documents").select("doc_id", "text", round_trip)
    return encoded.select("*", "both.*").select(
        "doc_id",
        array_size("ids").cast("bigint").alias("n_tokens"),
        col("decoded").eqNullSafe(col("text")).alias("round_trip"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a corpus model and its count-only baseline."""
    documents = load(spark, data_dir, "documents")
    model = LanguageModel.fit(LANGUAGE_HOLDOUT.training(documents))
    return model.score(documents).select(
        "doc_id",
        LANGUAGE_HOLDOUT.held_out,
        "n_tokens",
        "n_known",
        lit(model.lexicon.total).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences, with a checksum of its ids."""
    pieces = checksummed_pieces(load(spark, data_dir, "documents"))
    return place_pieces(pieces.drop("ids"), WINDOW)


def checksummed_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces with the production tokenizer and add ``ids_crc32``."""
    pieces = tokenize_into_pieces(
        documents, get_tokenizer_path(PACKING_TOKENIZER), END_ID, WINDOW
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on the training split of the labels in ``data_dir``."""
    labels = QUALITY_HOLDOUT.training(load(spark, data_dir, "labels"))
    return fit_quality(load(spark, data_dir, "documents"), labels)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the training split of the labels in ``data_dir``."""
    labels = TOXICITY_HOLDOUT.training(load(spark, data_dir, "labels"))
    return fit_toxicity(load(spark, data_dir, "documents"), labels)
