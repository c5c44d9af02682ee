"""Explainable toxicity scoring with a k-nearest-neighbour classifier.

A few abusive words make a long text toxic but barely affect cosine similarity over all its words.
TF-IDF vectors are therefore restricted to terms that are predictive of the label, plus a constant
component for the rest of the text. Exact neighbour search uses a broadcast block-max index, so
scoring needs no shuffle. Votes are weighted by inverse distance and calibrated on out-of-fold
predictions.

A text's terms are its words and its recurring stems, such as ``insult*``. Stems pool examples
across the forms of a word and also match forms not seen in training.

A *witness* is a group of exact or near duplicates with the same label. Each witness counts once per
term found in any of its examples, so duplicating a text cannot make its words look predictive.
"""

import json
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from sheetmill.llm.block_max import BlockMaxIndex, Neighbours, SparseRows
from sheetmill.llm.copies import cluster_near_duplicates, sketch
from sheetmill.llm.examples import sample_examples
from sheetmill.llm.model_files import read_arrays, write_arrays
from sheetmill.llm.ragged import to_list_array, row_offsets, row_indices
from sheetmill.llm.tasks import apply_arrow_udf, share, slice_batches
from sheetmill.llm.words import Words, factorize, split_words
from sheetmill.sources.scratch import materialized

PREDICTION_TYPE = (
    "struct<score:double,terms:array<string>,"
    "neighbours:array<struct<doc_id:bigint,cosine:double,toxic_share:double>>>"
)

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_STEM_LENGTHS = (4, 5, 6, 7)
# Ignore infrequent stems, since a word or two may share a prefix with an abusive word by chance.
_MIN_STEM_OCCURRENCES = 3
# Select a term only if a toxic example containing it has fewer than this many selected terms.
_TERMS_PER_EXAMPLE = 2
_CONFIDENCE_Z = 2.0
# Added to the cosine distance so that an exact match doesn't dominate the vote.
_DISTANCE_FLOOR = 0.02
_CALIBRATION_FOLDS = 5
_MAX_REPORTED_NEIGHBOURS = 3


class KnnClassifier:
    """A k-nearest-neighbour classifier over an index of labelled term bags.

    Identical bags cast a single vote: the fraction of their witnesses with label 1, weighted by the
    log-scaled witness count. This lets the many examples with no predictive terms contribute
    without dominating.
    """

    def __init__(
        self,
        bags: SparseRows,
        labels: np.ndarray,
        witnesses: np.ndarray,
        n_terms: int,
        neighbours: int,
    ):
        frequencies = _count_term_support(bags, witnesses, n_terms)
        self._idf = np.log((1 + len(np.unique(witnesses))) / (1 + frequencies)) + 1
        self.bags = bags
        self.labels = labels
        self.witnesses = witnesses
        self.neighbours = neighbours
        self.examples, bag_ids = bags.distinct()
        unique_rows = np.unique(bag_ids << 32 | witnesses, return_index=True)[1]
        self.shares = np.bincount(
            bag_ids[unique_rows], labels[unique_rows]
        ) / np.bincount(bag_ids[unique_rows])
        self._support = 1 + np.log(np.bincount(bag_ids[unique_rows]))
        self._index = BlockMaxIndex(self.vectors(bags.take(self.examples)), n_terms + 1)

    def vectors(self, bags: SparseRows) -> SparseRows:
        """Build L2-normalized TF-IDF vectors with a final bias term weighted by the mean IDF."""
        ends = row_offsets(bags.sizes)[1:]
        bias = self._idf.mean() if len(self._idf) else 1.0
        weights = np.insert(
            (1 + np.log(bags.values)) * self._idf[bags.terms], ends, bias
        )
        rows = row_indices(bags.sizes + 1)
        weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
        return SparseRows(
            bags.sizes + 1, np.insert(bags.terms, ends, len(self._idf)), weights
        )

    def vote(self, bags: SparseRows) -> tuple[np.ndarray, Neighbours]:
        """Return each bag's weighted fraction of neighbours with label 1, and its neighbours."""
        unique_rows, bag_ids = bags.distinct()
        nearest = self._index.search(
            self.vectors(bags.take(unique_rows)), self.neighbours
        )
        nearest = nearest._replace(
            rows=nearest.rows[bag_ids], cosines=nearest.cosines[bag_ids]
        )
        if not len(self.shares):
            return np.full(len(bag_ids), 0.5), nearest
        weights = (nearest.rows >= 0) / (1 - nearest.cosines + _DISTANCE_FLOOR) ** 2
        weights *= self._support[nearest.rows]
        return (weights * self.shares[nearest.rows]).sum(axis=1) / weights.sum(
            axis=1
        ), nearest


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: vocabulary, k-NN classifier, example ids and Platt scaling parameters."""

    vocabulary: pa.Array
    electorate: KnnClassifier
    example_ids: np.ndarray
    calibration: np.ndarray

    def verdict(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a struct column of ``score`` (0 to 1), matched ``terms`` and top ``neighbours``.

        Null and empty texts are scored like any text with no vocabulary terms. Distance ties are
        broken by smallest id. A model with no examples scores 0.5. Each prediction depends only on
        its own text.
        """
        broadcast_model = share(spark, self)
        return apply_arrow_udf(
            lambda texts: broadcast_model.value.judge(texts), PREDICTION_TYPE, text
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. Example texts are stored only as vocabulary terms."""
        write_arrays(
            spark,
            path,
            "toxicity",
            vocabulary=json.dumps(self.vocabulary.to_pylist()),
            labels=self.electorate.labels,
            witnesses=self.electorate.witnesses,
            neighbours=self.electorate.neighbours,
            example_ids=self.example_ids,
            calibration=self.calibration,
            **self.electorate.bags._asdict(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save` and rebuild its index."""
        arrays = read_arrays(spark, path, "toxicity")
        vocabulary = pa.array(json.loads(arrays["vocabulary"].item()), pa.string())
        bags = SparseRows(*(arrays[name] for name in SparseRows._fields))
        labels = arrays["labels"]
        neighbours = int(arrays["neighbours"])
        witnesses = arrays.get("witnesses", np.arange(len(labels)))
        classifier = KnnClassifier(bags, labels, witnesses, len(vocabulary), neighbours)
        return cls(vocabulary, classifier, arrays["example_ids"], arrays["calibration"])

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Score an Arrow array of texts. See :meth:`verdict` for the output schema."""
        bags = build_term_bags(texts, self.vocabulary)
        raw_scores, nearest = self.electorate.vote(bags)
        is_reported = (nearest.rows >= 0) & (
            np.arange(nearest.rows.shape[1]) < _MAX_REPORTED_NEIGHBOURS
        )
        rows = nearest.rows[is_reported]
        neighbours = pa.StructArray.from_arrays(
            [
                self.example_ids[rows],
                nearest.cosines[is_reported],
                self.electorate.shares[rows],
            ],
            ["doc_id", "cosine", "toxic_share"],
        )
        fields = [
            _logistic(self.calibration[0] * raw_scores + self.calibration[1]),
            to_list_array(self.vocabulary.take(bags.terms), bags.sizes),
            to_list_array(neighbours, is_reported.sum(axis=1)),
        ]
        return pa.StructArray.from_arrays(fields, ["score", "terms", "neighbours"])


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 16_384,
    min_precision: float = 0.4,
    neighbours: int = 25,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled documents, considering all their terms.

    A term qualifies if the Wilson lower bound on the toxic fraction of its witnesses is at least
    ``min_precision``.
    """
    with materialized(
        sample_examples(documents, labels, label, max_examples)
    ) as examples:
        sketches = apply_arrow_udf(
            lambda texts: sketch(_tokenize(texts)), "array<bigint>", "text"
        )
        table = examples.select("doc_id", "label", sketches.alias("sketch")).toArrow()
        table = table.sort_by("doc_id")
        ids = table["doc_id"].to_numpy()
        is_toxic = table["label"].to_numpy()
        cluster_ids = cluster_near_duplicates(table["sketch"].combine_chunks())
        witnesses = 2 * cluster_ids + is_toxic
        candidates = _find_candidate_terms(examples, ids, witnesses, min_precision)
        bag = apply_arrow_udf(
            partial(_encode_term_bags, vocabulary=candidates), "array<bigint>", "text"
        )
        table = examples.select("doc_id", bag.alias("bag")).toArrow().sort_by("doc_id")
    bags = _decode_term_bags(table["bag"].combine_chunks())

    def fit_classifier(rows: np.ndarray) -> tuple[np.ndarray, KnnClassifier]:
        train_bags = bags.take(rows)
        labels_and_witnesses = (is_toxic[rows], witnesses[rows])
        term_mask = _select_covering_terms(
            train_bags, *labels_and_witnesses, len(candidates), min_precision
        )
        return term_mask, KnnClassifier(
            train_bags.only(term_mask),
            *labels_and_witnesses,
            term_mask.sum(),
            neighbours,
        )

    # Keep duplicates in the same fold to prevent leakage into the out-of-fold scores.
    folds = cluster_ids % _CALIBRATION_FOLDS
    raw_scores = np.zeros(len(is_toxic))
    for fold in np.unique(folds):
        term_mask, fold_classifier = fit_classifier(folds != fold)
        raw_scores[folds == fold] = fold_classifier.vote(
            bags.take(folds == fold).only(term_mask)
        )[0]
    calibration = _fit_platt_scaling(
        raw_scores, is_toxic, 1 / np.bincount(witnesses)[witnesses]
    )
    term_mask, classifier = fit_classifier(np.arange(len(is_toxic)))
    vocabulary = candidates.filter(term_mask)
    return ToxicityModel(vocabulary, classifier, ids[classifier.examples], calibration)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, unchanged."""
    return documents.filter(
        model.verdict(documents.sparkSession)["score"] < lit(threshold)
    )


def build_term_bags(texts: pa.Array, vocabulary: pa.Array) -> SparseRows:
    """Count the occurrences of each vocabulary term in each text."""
    words = _tokenize(texts)
    codes, unique_words = factorize(words.values)
    rows, chunks = row_indices(words.sizes), []
    for terms, min_occurrences in _extract_terms(unique_words):
        term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
        matches = np.flatnonzero((term_ids >= 0)[codes])
        packed_keys, counts = np.unique_counts(
            rows[matches] << 32 | term_ids[codes[matches]]
        )
        chunks.append(np.stack((packed_keys, counts))[:, counts >= min_occurrences])
    packed_keys, counts = np.hstack(chunks)
    order = np.argsort(packed_keys)
    sizes = np.bincount(packed_keys >> 32, minlength=len(texts))
    return SparseRows(sizes, packed_keys[order] & 0xFFFFFFFF, counts[order])


def _tokenize(texts: pa.Array) -> Words:
    """Lowercase texts and split them on ASCII punctuation and whitespace."""
    lowered = pc.utf8_lower(texts.fill_null("")).cast(pa.binary()).to_pylist()
    normalized = pa.array(
        [text.translate(_PUNCTUATION_TO_SPACE) for text in lowered], pa.binary()
    )
    return split_words(normalized.view(pa.string()))


def _extract_terms(words: pa.Array) -> Iterator[tuple[pa.Array, int]]:
    """Yield the words, then their stems of each length, with the minimum occurrences per text.

    The stem is null if the word is too short. Stems end in an asterisk, which words never contain.
    """
    yield words, 1
    lengths = pc.utf8_length(words)
    for length in _STEM_LENGTHS:
        suffix = pc.if_else(pc.greater_equal(lengths, length), "*", None)
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), suffix, ""
        )
        yield stems, _MIN_STEM_OCCURRENCES


def _encode_term_bags(texts: pa.Array, vocabulary: pa.Array) -> pa.ListArray:
    bags = build_term_bags(texts, vocabulary)
    return to_list_array(
        np.column_stack((bags.terms, bags.values)).ravel(), 2 * bags.sizes
    )


def _decode_term_bags(encoded: pa.ListArray) -> SparseRows:
    terms, counts = encoded.flatten().to_numpy().reshape(-1, 2).T
    return SparseRows(pc.list_value_length(encoded).to_numpy() // 2, terms, counts)


def _find_candidate_terms(
    examples: DataFrame, ids: np.ndarray, witnesses: np.ndarray, min_precision: float
) -> pa.Array:
    """Return qualifying terms by descending precision. ``witnesses`` aligns with sorted ``ids``."""
    emit_support = partial(_emit_term_support, ids=ids, witnesses=witnesses)
    term_support = examples.mapInArrow(
        emit_support, "term string, witness bigint, label int"
    ).distinct()
    precision = _wilson_lower_bound(F.sum("label"), count("*")).alias("precision")
    terms = (
        term_support.groupBy("term")
        .agg(precision)
        .filter(col("precision") >= min_precision)
    )
    ranked = terms.toArrow().sort_by(
        [("precision", "descending"), ("term", "ascending")]
    )
    return ranked["term"].combine_chunks()


def _emit_term_support(
    batches: Iterator[pa.RecordBatch], ids: np.ndarray, witnesses: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        term_groups = _extract_terms(_tokenize(batch["text"]).values.unique())
        terms = (
            pa.concat_arrays([terms for terms, _ in term_groups]).drop_null().unique()
        )
        bags = build_term_bags(batch["text"], terms)
        rows = row_indices(bags.sizes)
        yield pa.record_batch(
            {
                "term": terms.take(bags.terms),
                "witness": witnesses[np.searchsorted(ids, batch["doc_id"].to_numpy())][
                    rows
                ],
                "label": batch["label"].take(rows),
            }
        )


def _count_term_support(
    bags: SparseRows, witnesses: np.ndarray, n_terms: int
) -> np.ndarray:
    """Count the distinct witnesses containing each term."""
    packed_keys = np.sort(bags.terms << 32 | np.repeat(witnesses, bags.sizes))
    return np.bincount(
        packed_keys[np.diff(packed_keys, prepend=-1) > 0] >> 32, minlength=n_terms
    )


def _wilson_lower_bound(n_toxic, n_total):
    """Compute the Wilson lower bound on the toxic fraction. Accepts Spark columns or arrays."""
    z = _CONFIDENCE_Z
    margin = z * (n_toxic * (n_total - n_toxic) / n_total + z * z / 4) ** 0.5
    return (n_toxic + z * z / 2 - margin) / (n_total + z * z)


def _select_covering_terms(
    bags: SparseRows,
    labels: np.ndarray,
    witnesses: np.ndarray,
    n_terms: int,
    min_precision: float,
) -> np.ndarray:
    """Return a mask of terms selected greedily, by descending precision, to cover toxic examples.

    A rare word can have high precision because a few toxic texts share it by chance. Such words are
    excluded because the abusive words in those texts already cover them.
    """
    toxic_bags = bags.take(labels == 1)
    toxic_support = _count_term_support(toxic_bags, witnesses[labels == 1], n_terms)
    precision = _wilson_lower_bound(
        toxic_support, np.maximum(_count_term_support(bags, witnesses, n_terms), 1)
    )
    postings = row_indices(toxic_bags.sizes)[np.argsort(toxic_bags.terms)]
    offsets = row_offsets(np.bincount(toxic_bags.terms, minlength=n_terms))
    term_mask = np.zeros(n_terms, bool)
    coverage = np.zeros(len(toxic_bags.sizes), np.int64)
    for term in np.argsort(-precision, kind="stable")[
        : (precision >= min_precision).sum()
    ]:
        examples = postings[offsets[term] : offsets[term + 1]]
        if (coverage[examples] < _TERMS_PER_EXAMPLE).any():
            term_mask[term] = True
            coverage[examples] += 1
    return term_mask


def _fit_platt_scaling(
    raw_scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept of a weighted logistic calibration using Newton's method.

    Weak L2 regularization towards a near-identity curve keeps the fit defined without examples.
    """
    toxic_weight = weights[labels == 1].sum()
    clean_weight = weights[labels == 0].sum()
    targets = np.where(
        labels == 1, (toxic_weight + 1) / (toxic_weight + 2), 1 / (clean_weight + 2)
    )
    inputs = np.column_stack((raw_scores, np.ones(len(raw_scores))))
    prior = np.array([4, -2.0])
    l2_penalty = 0.01
    params = prior.copy()
    for _ in range(100):
        scores = _logistic(inputs @ params)
        gradient = inputs.T @ (weights * (scores - targets)) + l2_penalty * (
            params - prior
        )
        hessian = (
            inputs.T * (weights * scores * (1 - scores))
        ) @ inputs + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params -= step / max(1, np.abs(step).max())
    return params


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
