"""Text quality scoring by k-nearest-neighbour voting in a latent semantic space.

Each text is a bag of terms from three feature groups: words, word shapes and repetition distances.
The TF-IDF matrix of the labelled examples is reduced by truncated singular value decomposition.
The basis and the example vectors are broadcast, and exact cosine similarities between every
document and every example are computed in blocks. Scoring therefore needs no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from sheetmill.llm.examples import sample_examples
from sheetmill.llm.model_files import read_arrays, write_arrays
from sheetmill.llm.ragged import row_offsets, row_indices
from sheetmill.llm.tasks import apply_arrow_udf, share
from sheetmill.llm.words import factorize, hash_strings, split_words, utf8_bytes

# Character classes for word shape features. All other ASCII characters are symbols, and non-ASCII
# characters count as lowercase letters.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
)
_NUM_CHARACTER_CLASSES = len(_CHARACTER_CLASSES) + 1
_SHORT_WORD_BYTES = 3
_NUM_GAP_BUCKETS = 12

# Number of features in the word, word shape and repetition groups.
_FEATURE_GROUP_SIZES = (512, 2 * _NUM_CHARACTER_CLASSES**3, 2 * _NUM_GAP_BUCKETS)

_BLOCK_ROWS = 128
_TIE_TOLERANCE = 1e-9
_PRIOR_WEIGHT = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """Labelled examples as unit ``vectors`` in a latent space defined by ``idf`` and ``basis``."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the similarity-weighted fraction of a text's nearest neighbours with label 1.

        Examples tied with the k-th neighbour also vote. A null or empty text matches no example
        and gets the mean label, and a model without examples returns 0.5. Scores range from 0 to 1
        and do not depend on other rows.
        """
        model = share(spark, self)
        return apply_arrow_udf(
            lambda texts: pa.array(model.value.vote(texts)), "double", text
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        write_arrays(spark, path, "quality", **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by :meth:`save`."""
        arrays = read_arrays(spark, path, "quality")
        neighbours = int(arrays.pop("neighbours"))
        return cls(**arrays, neighbours=neighbours)

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed texts as unit vectors in the latent space; texts without words map to zero."""
        return _l2_normalize(_tf_idf(_count_terms(texts), self.idf) @ self.basis)

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Score a batch of texts; see :meth:`score`."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        vectors = self.embed(texts)
        k = min(self.neighbours, len(self.labels))
        scores = []
        prior = self.labels.mean() * _PRIOR_WEIGHT
        for start in range(0, len(vectors), _BLOCK_ROWS):
            cosines = vectors[start : start + _BLOCK_ROWS] @ self.vectors.T
            kth_cosine = np.partition(cosines, -k, axis=1)[:, [-k]]
            weights = np.where(
                cosines >= np.maximum(kth_cosine - _TIE_TOLERANCE, 0), cosines, 0
            )
            scores.append(
                (weights @ self.labels + prior) / (weights.sum(axis=1) + _PRIOR_WEIGHT)
            )
        return np.clip(np.concatenate(scores), 0, 1)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 4096,
    dimensions: int = 48,
    neighbours: int = 9,
) -> QualityModel:
    """Fit a model on at most ``max_examples`` labelled documents, which bounds its size."""
    examples = sample_examples(documents, labels, label_column, max_examples)
    terms = apply_arrow_udf(_packed_term_counts, "binary", "text").alias("terms")
    table = examples.select("doc_id", "label", terms).toArrow().sort_by("doc_id")
    counts = np.frombuffer(b"".join(table["terms"].to_pylist()), np.int32)
    counts = counts.reshape(len(table), sum(_FEATURE_GROUP_SIZES))

    idf = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))) + 1
    tf_idf = _tf_idf(counts, idf)
    # Get the right singular vectors from the Gram matrix, whose size is independent of the sample.
    eigenvalues, eigenvectors = np.linalg.eigh(tf_idf.T @ tf_idf)
    basis = eigenvectors[:, -dimensions:][:, eigenvalues[-dimensions:] > _TIE_TOLERANCE]
    return QualityModel(
        idf,
        basis,
        _l2_normalize(tf_idf @ basis),
        table["label"].to_numpy() * 1.0,
        neighbours,
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows whose text scores at least ``threshold``, with their columns unchanged."""
    return documents.filter(model.score(documents.sparkSession) >= lit(threshold))


def _count_terms(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    codes, vocab = factorize(words.values)
    doc_indices = row_indices(words.sizes)
    buckets = (hash_strings(pc.ascii_lower(vocab)) % _FEATURE_GROUP_SIZES[0]).astype(
        np.int64
    )
    groups = (
        buckets[codes],
        _word_shape_features(vocab)[codes],
        _repetition_features(codes, doc_indices),
    )
    return np.hstack(
        [
            np.bincount(
                doc_indices * size + terms, minlength=len(texts) * size
            ).reshape(-1, size)
            for terms, size in zip(groups, _FEATURE_GROUP_SIZES)
        ]
    )


def _packed_term_counts(texts: pa.Array) -> pa.Array:
    return pa.array(
        [row.tobytes() for row in _count_terms(texts).astype(np.int32)], pa.binary()
    )


def _word_shape_features(words: pa.Array) -> np.ndarray:
    """Encode the character classes of each word's first and last two bytes, plus a short flag."""
    byte_to_class = np.where(np.arange(256) < 128, _NUM_CHARACTER_CLASSES - 1, 0)
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    lengths = pc.binary_length(words).to_numpy()
    data = utf8_bytes(words)
    starts = row_offsets(lengths)[:-1]
    shapes = (lengths <= _SHORT_WORD_BYTES).astype(np.int64)
    for position in (0, np.maximum(lengths - 2, 0), lengths - 1):
        shapes = (
            shapes * _NUM_CHARACTER_CLASSES + byte_to_class[data[starts + position]]
        )
    return shapes


def _repetition_features(codes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Encode each word's distance to its previous occurrence in the same text.

    Distances are bucketed by powers of two and combined with a repeated-phrase flag.
    """
    order = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes))) & 0xFFFFFFFF
    current, prev = order[1:], order[:-1]
    is_repeat = (codes[current] == codes[prev]) & (
        doc_indices[current] == doc_indices[prev]
    )
    gaps = np.zeros(len(codes), np.int64)
    gaps[current[is_repeat]] = (current - prev)[is_repeat]
    in_repeated_phrase = (gaps > 0) & (gaps == np.roll(gaps, 1))
    return np.minimum(np.frexp(gaps)[1], _NUM_GAP_BUCKETS - 1) * 2 + in_repeated_phrase


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF from square-root term counts, L2-normalizing each feature group separately."""
    groups = np.split(
        np.sqrt(counts) * idf, np.cumsum(_FEATURE_GROUP_SIZES)[:-1], axis=1
    )
    return np.hstack([_l2_normalize(group) for group in groups])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
