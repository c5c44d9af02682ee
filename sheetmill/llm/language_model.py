"""Distributed training and scoring for a hashed maximum-entropy language model.

A token's probability is P(class | context) * P(slot | class, context) (see :mod:`maxent`),
multiplied by the token's share of its slot's counts (see :mod:`lexicon`).

Training runs for one epoch, split into a few phases. In each phase, the shards of one corpus subset
take gradient steps from the same broadcast weights, and their updates are averaged by tree
aggregation (McDonald, Hall and Mann, "Distributed training strategies for the structured
perceptron", NAACL 2010). Rows are sharded by hash, so the model is independent of input partitioning.

Only the weights and frequent-token counts are broadcast, and both are bounded in size. Counts for
all other tokens remain in a table and are looked up with a join.
"""

import copy
import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from sheetmill.llm.lexicon import SMOOTHING, Lexicon, count_tokens, tokenize
from sheetmill.llm.maxent import FEATURE_TEMPLATES, MaxEnt
from sheetmill.llm.model_files import read_arrays, write_arrays
from sheetmill.llm.ragged import to_list_array, row_offsets
from sheetmill.llm.tasks import share, slice_batches
from sheetmill.operators.frames import join_lookup
from sheetmill.sources.scratch import materialize

_PARTIAL_SCORE_SCHEMA = "doc_id bigint, n_tokens bigint, log_counts double, log_slots double, rare array<string>"
_UPDATE_SCHEMA = "first_row bigint, shard bigint, change binary, evidence binary"
_ROWS_PER_UPDATE = 4096
_AVERAGING_FAN_IN = 64


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, consisting of the full token count table, lexicon and MaxEnt weights."""

    counts: DataFrame
    lexicon: Lexicon
    maxent: MaxEnt

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        classes: int = 16,
        hash_bits: int = 17,
        templates: Sequence[Sequence[int]] = FEATURE_TEMPLATES,
        phases: int = 3,
        shard_tokens: int = 2_000_000,
        broadcast_tokens: int = 400_000,
    ) -> "LanguageModel":
        """Train on the text of every row, including duplicates and rows with a null ID.

        ``broadcast_tokens`` only affects performance: counts beyond this limit are joined instead.
        """
        counts = materialize(count_tokens(documents))
        lexicon = Lexicon(counts, classes * classes, broadcast_tokens)
        maxent = MaxEnt(
            lexicon.slot_masses.reshape(classes, classes), hash_bits, templates
        )
        num_shards = max(1, math.ceil(lexicon.total / (phases * shard_tokens)))
        texts = documents.select(xxhash64("doc_id", "text").alias("order"), "text")
        for phase in range(phases):
            phase_texts = texts.filter(pmod("order", lit(phases)) == phase)
            _train_phase(maxent, lexicon, phase_texts, num_shards)
        return cls(counts, lexicon, maxent)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, writing the ``counts`` table and then ``weights``."""
        self.counts.write.parquet(f"{path}/counts")
        write_arrays(
            spark,
            f"{path}/weights",
            "language",
            weights=self.maxent.weights,
            evidence=self.maxent.evidence,
            templates=json.dumps(self.maxent.templates),
            broadcast_tokens=self.lexicon.max_tokens,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by :meth:`save`. Scoring still reads the counts from ``path``."""
        arrays = read_arrays(spark, f"{path}/weights", "language")
        num_rows, classes = arrays["weights"].shape
        counts = spark.read.parquet(f"{path}/counts")
        lexicon = Lexicon(counts, classes * classes, int(arrays["broadcast_tokens"]))
        templates = json.loads(arrays["templates"].item())
        maxent = MaxEnt(
            lexicon.slot_masses.reshape(classes, -1),
            num_rows.bit_length() - 1,
            templates,
        )
        maxent.weights, maxent.evidence = arrays["weights"], arrays["evidence"]
        return cls(counts, lexicon, maxent)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the text's log10 probability, and ``base_score`` is its log10 probability under
        a smoothed unigram model. ``n_known`` counts tokens seen in training. Null or empty text
        contains only the end token. Duplicate rows and rows with a null ID are also scored.
        """
        broadcast_model = share(documents.sparkSession, (self.lexicon, self.maxent))
        texts = documents.select(col("doc_id").cast("bigint"), "text")
        partial_scores = texts.mapInArrow(
            lambda batches: _compute_partial_scores(batches, broadcast_model),
            _PARTIAL_SCORE_SCHEMA,
        )
        # Materialize the generated row IDs before use so that recomputation cannot change them.
        indexed_scores = materialize(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        rare_tokens = indexed_scores.select("row", explode("rare").alias("token"))
        # Rare tokens were initially scored as unseen, so correct those that occurred in training.
        correction = log10((col("count") + SMOOTHING) / SMOOTHING)
        row_corrections = (
            join_lookup(rare_tokens, self.counts.hint("merge"), ["token"], "inner")
            .groupBy("row")
            .agg(count("*").alias("n_seen"), F.sum(correction).alias("gain"))
        )
        log_counts = col("log_counts") + coalesce("gain", lit(0.0))
        log_mass = math.log10(
            self.lexicon.total + SMOOTHING * (self.lexicon.distinct + 1)
        )
        scores = indexed_scores.withColumn(
            "n_frequent", col("n_tokens") - size("rare")
        ).drop("rare")
        return scores.join(row_corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_frequent") + coalesce("n_seen", lit(0))).alias("n_known"),
            (log_counts - col("n_tokens") * log_mass).alias("base_score"),
            (log_counts + col("log_slots")).alias("score"),
        )


def _train_phase(
    maxent: MaxEnt, lexicon: Lexicon, texts: DataFrame, num_shards: int
) -> None:
    broadcast_model = share(texts.sparkSession, (lexicon, maxent))
    updates = (
        texts.withColumn("shard", pmod(xxhash64("order"), lit(num_shards)))
        .repartitionById(num_shards, col("shard").cast("int"))
        .sortWithinPartitions("order")
        .mapInArrow(
            lambda batches: _compute_shard_updates(batches, broadcast_model),
            _UPDATE_SCHEMA,
        )
    )
    num_groups = num_shards
    while num_groups > 1:
        num_groups = math.ceil(num_groups / _AVERAGING_FAN_IN)
        updates = (
            updates.withColumn("group", col("shard") % num_groups)
            .groupBy("first_row", "group")
            .applyInArrow(_average_updates, _UPDATE_SCHEMA)
        )
    for update in updates.toArrow().to_pylist():
        rows = slice(update["first_row"], update["first_row"] + _ROWS_PER_UPDATE)
        delta = np.frombuffer(update["change"], np.float16)
        maxent.weights[rows] += delta.reshape(-1, maxent.width)
        maxent.evidence[rows] += (
            np.frombuffer(update["evidence"], np.float32) / num_shards
        )
    broadcast_model.destroy()


def _compute_shard_updates(
    batches: Iterator[pa.RecordBatch], broadcast_model: Broadcast
) -> Iterator[pa.RecordBatch]:
    lexicon, initial = broadcast_model.value
    trained, shard = copy.deepcopy(initial), None
    for batch in slice_batches(batches):
        shard = batch["shard"][0].as_py()
        tokens = tokenize(batch["text"])
        hashes, slots, _ = lexicon.describe(tokens.distinct)
        trained.learn(
            trained.features(hashes[tokens.codes], tokens.sizes), slots[tokens.codes]
        )
    if shard is not None:
        delta = trained.weights - initial.weights
        evidence = trained.evidence - initial.evidence
        for first_row in range(0, len(delta), _ROWS_PER_UPDATE):
            rows = slice(first_row, first_row + _ROWS_PER_UPDATE)
            yield _make_update_batch(first_row, shard, delta[rows], evidence[rows])


def _average_updates(updates: pa.Table) -> pa.Table:
    """Average updates weighted by evidence, so shards that never saw a feature don't dilute it."""
    rows = updates.sort_by("shard").to_pylist()
    evidence = np.stack([np.frombuffer(row["evidence"], np.float32) for row in rows])
    deltas = np.stack([np.frombuffer(row["change"], np.float16) for row in rows])
    total_evidence = evidence.sum(axis=0)
    shard_weights = evidence / np.where(total_evidence > 0, total_evidence, 1)
    mean_delta = (deltas.reshape(*evidence.shape, -1) * shard_weights[:, :, None]).sum(
        axis=0
    )
    return pa.table(
        _make_update_batch(
            rows[0]["first_row"], rows[0]["group"], mean_delta, total_evidence
        )
    )


def _make_update_batch(
    first_row: int, shard: int, delta: np.ndarray, evidence: np.ndarray
) -> pa.RecordBatch:
    serialized = {
        "change": delta.astype(np.float16).tobytes(),
        "evidence": evidence.tobytes(),
    }
    return pa.RecordBatch.from_pylist(
        [{"first_row": first_row, "shard": shard, **serialized}]
    )


def _compute_partial_scores(
    batches: Iterator[pa.RecordBatch], broadcast_model: Broadcast
) -> Iterator[pa.RecordBatch]:
    lexicon, maxent = broadcast_model.value
    log_masses = np.log10(lexicon.slot_masses)
    for batch in slice_batches(batches):
        codes, distinct, sizes = tokenize(batch["text"])
        hashes, slots, counts = lexicon.describe(distinct)
        log_slots = maxent.log10_probabilities(
            maxent.features(hashes[codes], sizes), slots[codes]
        )
        starts = row_offsets(sizes)[:-1]
        is_rare = (counts == 0)[codes]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": sizes,
                "log_counts": np.add.reduceat(
                    np.log10(counts + SMOOTHING)[codes], starts
                ),
                "log_slots": np.add.reduceat(
                    log_slots - log_masses[slots][codes], starts
                ),
                "rare": to_list_array(
                    distinct.take(codes[is_rare]), np.add.reduceat(is_rare * 1, starts)
                ),
            }
        )
