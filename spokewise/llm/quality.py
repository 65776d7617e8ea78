"""Document quality scoring by ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed text features gives each document a score. Ordered thresholds
map the score to grades: P(grade >= k) = sigmoid(score - threshold_k). This keeps the tail
probabilities monotonic and lets every rating contribute to all grades.
"""

import re
from collections import Counter
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from xxhash import xxh32_intdigest

from spokewise.llm.batches import map_text, expand_struct
from spokewise.llm.sparse_learning import (
    NUM_FEATURES,
    FTRLProximal,
    ElasticNetPenalty,
    Vector,
    sample_examples,
    iter_shuffled_epochs,
)

# Assumes that keeping a bad document costs three times as much as dropping a good one.
MIN_PROBABILITY = 0.75

_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]")
_FORMAT_FEATURE_VALUE = 0.3
_THRESHOLD_LEARNING_RATE = 0.3
_MIN_THRESHOLD_GAP = 1e-3
_SNAPSHOTS = 20


class QualityModel(NamedTuple):
    """Ordinal model with ascending grades, the thresholds between them, and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, text: str) -> np.ndarray:
        """Return the predicted probability of each grade."""
        features, values = _vectorise(text)
        tail_probs = _sigmoid(
            float(values @ self.weights.take(features)) - self.thresholds
        )
        return np.append(1, tail_probs) - np.append(tail_probs, 0)


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Map labels to grades: 0 (toxic, low quality), 1 (toxic), 2 (low quality) or 3 (neither).

    Toxic texts rank below all others, so that a few abusive words can outweigh any amount of good
    prose. ``grade`` is null if either ``quality`` or ``toxic`` is null.
    """
    return labels.select(
        "doc_id", (2 * (1 - col("toxic")) + col("quality")).alias("grade")
    )


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 16_000,
    epochs: int = 8,
    penalty: ElasticNetPenalty = ElasticNetPenalty(l1=0.8, l2=0.001),
) -> QualityModel:
    """Train a model to predict the numeric ``grade`` from ``text``, joining on ``doc_id``.

    Training uses at most ``max_examples`` ratings, sampled by a hash of the id. Ratings are
    deduplicated, and those with a null or no matching document are skipped. Parameters are averaged
    over the second half of training to reduce sensitivity to the last few examples.
    """
    labels = (
        ratings.select(
            "doc_id", col("grade").alias("label"), xxhash64("doc_id").alias("draw")
        )
        .filter(col("label").isNotNull())
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    examples = sample_examples(docs, labels, _vectorise, max_examples)
    grades, counts = np.unique(
        [example.label for example in examples], return_counts=True
    )
    thresholds = _OrdinalThresholds(counts)
    optimiser = FTRLProximal(1, penalty, rate=10.0, smoothing=0.2)
    steps = epochs * len(examples)
    example_iter = iter_shuffled_epochs(examples, epochs)
    snapshots = []
    for interval in np.diff(
        np.linspace(steps // 2, steps, _SNAPSHOTS, dtype=int), prepend=0
    ):
        for example in islice(example_iter, interval):
            optimiser.step(
                example,
                partial(thresholds.step, np.searchsorted(grades, example.label)),
            )
        snapshots.append(
            (thresholds.values, optimiser.weights()[:, 0].astype(np.float32))
        )
    return QualityModel(
        grades, *(np.mean(values, axis=0) for values in zip(*snapshots))
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Add the ``expected_grade``, ``tail_probability`` and ``keep`` columns.

    ``tail_probability`` is P(grade >= ``min_grade``), and ``keep`` is true when it is at least
    ``min_probability``. The full ``text`` is scored, with null treated as an empty string. A model
    trained on no ratings returns null scores and keeps every row.
    """

    def score_text(text: str) -> tuple:
        if not len(model.grades):
            return None, None, True
        probs = model.probabilities(text)
        tail_prob = min(1.0, float(probs[model.grades >= min_grade].sum()))
        return float(probs @ model.grades), tail_prob, tail_prob >= min_probability

    result_schema = "expected_grade DOUBLE, tail_probability DOUBLE, keep BOOLEAN"
    return expand_struct(docs, map_text(score_text, "text", result_schema))


class _OrdinalThresholds:
    """Thresholds initialised from grade frequencies and updated by order-preserving AdaGrad."""

    def __init__(self, counts: np.ndarray):
        cumulative_counts = np.cumsum(counts)[:-1]
        self.values = np.log(cumulative_counts / (counts.sum() - cumulative_counts))
        self._squares = np.ones(len(cumulative_counts))
        self._gaps = _MIN_THRESHOLD_GAP * np.arange(len(cumulative_counts))

    def step(self, rank: int, score: np.ndarray) -> np.ndarray:
        """Update the thresholds from one example and return the loss gradient for its score."""
        lower, upper = np.concatenate([[-np.inf], self.values, [np.inf]])[
            rank : rank + 2
        ]
        prob_below, prob_above = _sigmoid(
            np.array([lower - score[0], score[0] - upper])
        )
        gap_term = 1 / np.expm1(upper - lower)
        gradient = np.zeros(len(self.values) + 2)
        gradient[rank : rank + 2] = prob_below + gap_term, -prob_above - gap_term
        self._squares += gradient[1:-1] ** 2
        updated = self.values - _THRESHOLD_LEARNING_RATE * gradient[1:-1] / np.sqrt(
            self._squares
        )
        self.values = np.maximum.accumulate(updated - self._gaps) + self._gaps
        return np.array([prob_above - prob_below])


def _vectorise(text: str) -> Vector:
    """Hash tokens (weighted by sqrt of relative frequency) and format features into a vector."""
    tokens = Counter(_TOKEN_PATTERN.findall(text.lower()))
    counts = np.fromiter(tokens.values(), float, len(tokens))
    total = max(1, int(counts.sum()))
    lines = text.split("\n")
    format_features = [
        "any text",
        f"length {total.bit_length()}",
        f"variety {int(2 * np.log2(total / max(1, len(tokens))))}",
        f"distinct lines {5 * len(set(lines)) // len(lines)}",
        f"token length {min(12, len(text) // total)}",
        f"capitals {text.isupper()}",
    ]
    hashes = np.fromiter(
        map(xxh32_intdigest, map(str.encode, [*tokens, *format_features])), np.int64
    )
    values = np.append(
        np.sqrt(counts / total), [_FORMAT_FEATURE_VALUE] * len(format_features)
    )
    features, inverse = np.unique(hashes % NUM_FEATURES, return_inverse=True)
    return features.astype(np.int32), np.bincount(inverse, values).astype(np.float32)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
