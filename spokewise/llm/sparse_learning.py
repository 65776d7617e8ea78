"""Shared utilities for the text classifiers: hashed features, bounded sampling and an optimiser."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from spokewise.llm.batches import map_text

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS

Vector = tuple[np.ndarray, np.ndarray]


class Example(NamedTuple):
    """A labelled training example, stored as unique feature indices and their values."""

    label: Any
    features: np.ndarray
    values: np.ndarray


class ElasticNetPenalty(NamedTuple):
    """Elastic net regularisation: ``l1`` zeroes out small weights and ``l2`` shrinks the rest."""

    l1: float
    l2: float


class FTRLProximal:
    """FTRL-Proximal online optimiser with per-coordinate learning rates (McMahan et al., 2013)."""

    def __init__(
        self,
        num_outputs: int,
        penalty: ElasticNetPenalty,
        rate: float,
        smoothing: float,
    ):
        self._penalty = penalty
        self._rate = rate
        self._smoothing = smoothing
        self._pull = np.zeros((NUM_FEATURES, num_outputs))
        self._scale = np.zeros((NUM_FEATURES, num_outputs))

    def weights(self) -> np.ndarray:
        """Return the current weights, with shape ``(NUM_FEATURES, num_outputs)``."""
        return self._solve(self._pull, self._scale)

    def step(
        self, example: Example, loss_gradient: Callable[[np.ndarray], np.ndarray]
    ) -> None:
        """Train on one example. ``loss_gradient`` maps the output scores to d(loss)/d(scores)."""
        z, sqrt_n = (
            state.take(example.features, axis=0) for state in (self._pull, self._scale)
        )
        weights = self._solve(z, sqrt_n)
        gradient = np.outer(example.values, loss_gradient(example.values @ weights))
        new_sqrt_n = np.sqrt(sqrt_n**2 + gradient**2)
        self._pull[example.features] = (
            z + gradient - (new_sqrt_n - sqrt_n) / self._rate * weights
        )
        self._scale[example.features] = new_sqrt_n

    def _solve(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        l1, l2 = self._penalty
        return (z.clip(-l1, l1) - z) / ((self._smoothing + sqrt_n) / self._rate + l2)


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    vectorise: Callable[[str], Vector],
    sample_size: int,
) -> list[Example]:
    """Collect examples for the ``sample_size`` rows of ``labels`` with the lowest ``draw``.

    ``labels`` has the columns ``doc_id``, ``label`` and ``draw``. Full texts are vectorised on the
    executors, so only the vectors are collected. If several texts share an id, the first in sort
    order is used. The result does not depend on the partitioning.
    """
    sampled_labels = labels.orderBy("draw", "doc_id", "label").limit(sample_size)
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    vector = map_text(vectorise, "text", "features ARRAY<INT>, values ARRAY<FLOAT>")
    table = texts.select(
        "doc_id", "label", vector["features"], vector["values"]
    ).toArrow()
    examples = {
        (doc_id.as_py(), label.as_py()): (
            features.values.to_numpy(),
            values.values.to_numpy(),
        )
        for doc_id, label, features, values in zip(*table.columns)
    }
    return [
        Example(label, *examples[doc_id, label]) for doc_id, label in sorted(examples)
    ]


def iter_shuffled_epochs(examples: Sequence[Example], epochs: int) -> Iterator[Example]:
    """Yield every example once per epoch, reshuffling deterministically for each epoch."""
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        yield from (examples[index] for index in rng.permutation(len(examples)))
