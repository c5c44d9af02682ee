"""A hashed maximum-entropy model that predicts a token's vocabulary slot from preceding tokens.

Slots form a square matrix for a two-level hierarchical softmax: the first level predicts the class
(a row) and the second the slot within that class, so a token costs ``2 * width`` rather than
``width ** 2``. The logits are sums of weights indexed by hashed n-gram and skip-gram features
(Mikolov et al., "Strategies for training large scale neural network language models", ASRU 2011).
With all weights zero, the model predicts each slot's relative frequency in the corpus.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from sheetmill.llm.ragged import spans
from sheetmill.llm.words import mix64

# Context offsets for each feature: a bigram, a trigram, and a bigram that skips one token.
FEATURE_TEMPLATES = ((1,), (1, 2), (2,))

_BATCH_SIZE = 1024
_LEARNING_RATE = 0.25
# Initial AdaGrad squared-gradient accumulator, which limits the update from a single observation.
_INITIAL_EVIDENCE = 4.0


class MaxEnt:
    """A weight table of ``2 ** hash_bits`` rows, with AdaGrad accumulators in ``evidence``."""

    def __init__(
        self,
        slot_masses: np.ndarray,
        hash_bits: int,
        templates: Sequence[Sequence[int]] = FEATURE_TEMPLATES,
    ):
        self.width = len(slot_masses)
        self.weights = np.zeros((1 << hash_bits, self.width), np.float32)
        self.evidence = np.full(1 << hash_bits, _INITIAL_EVIDENCE, np.float32)
        self.templates = templates
        # One row of slot biases per class, plus a final row of class biases.
        masses = np.vstack((slot_masses, slot_masses.sum(axis=1)))
        self._biases = np.log(masses / masses.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        self._salts = mix64(np.arange(1, self.width + 2, dtype=np.uint64)).view(
            np.int64
        )

    def features(
        self, token_hashes: np.ndarray, token_counts: np.ndarray
    ) -> np.ndarray:
        """Return one row of feature hashes per template, given token hashes and per-text counts."""
        positions = spans(0, token_counts)
        features = np.empty((len(self.templates), len(token_hashes)), np.uint64)
        for template_index, offsets in enumerate(self.templates):
            features[template_index] = template_index + 1
            for offset in offsets:
                context_hashes = np.where(
                    positions >= offset, np.roll(token_hashes, offset), 0
                )
                features[template_index] = mix64(
                    features[template_index] + context_hashes
                )
        return features.view(np.int64)

    def log10_probabilities(
        self, features: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        """Return the base-10 log probability of each slot, given its features."""
        log_probs = np.zeros(len(slots))
        for batch, _, targets, probabilities in self._predictions(features, slots):
            log_probs[batch] += np.log10(
                probabilities[np.arange(len(targets)), targets]
            )
        return log_probs

    def learn(self, features: np.ndarray, slots: np.ndarray) -> None:
        """Take AdaGrad steps on the log loss, updating only the rows that the features hash to."""
        weights = self.weights.reshape(-1)
        columns = np.arange(self.width)
        for _, rows_by_template, targets, gradients in self._predictions(
            features, slots
        ):
            gradients[np.arange(len(targets)), targets] -= 1
            squared_norms = np.einsum("ij,ij->i", gradients, gradients)
            for rows in rows_by_template:
                np.add.at(self.evidence, rows, squared_norms)
                updates = (
                    gradients
                    * (-_LEARNING_RATE / np.sqrt(self.evidence[rows]))[:, None]
                )
                np.add.at(
                    weights,
                    (rows[:, None] * self.width + columns).ravel(),
                    updates.ravel(),
                )

    def _predictions(self, features: np.ndarray, slots: np.ndarray) -> Iterator[tuple]:
        """Yield the slice, weight rows, targets and probabilities per batch and softmax level."""
        ones = np.ones(self.width, np.float32)
        for start in range(0, len(slots), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            classes, slots_in_class = np.divmod(slots[batch], self.width)
            for softmax_index, targets in (
                (self.width, classes),
                (classes, slots_in_class),
            ):
                rows = (features[:, batch] + self._salts[softmax_index]) & (
                    len(self.weights) - 1
                )
                logits = self.weights.take(rows, axis=0).sum(axis=0)
                # Clip the logits to avoid float32 overflow and underflow.
                np.clip(logits, -20, 20, out=logits)
                logits += self._biases.take(softmax_index, axis=0)
                probabilities = np.exp(logits, out=logits)
                probabilities *= (1 / (probabilities @ ones))[:, None]
                yield batch, rows, targets, probabilities
