"""Language identification by multinomial logistic regression on TF-IDF character n-grams."""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from spokewise.llm.batches import chunks, map_text, to_utf8_bytes, expand_struct
from spokewise.llm.sparse_learning import (
    FEATURE_BITS,
    NUM_FEATURES,
    Example,
    FTRLProximal,
    ElasticNetPenalty,
    Vector,
    sample_examples,
    iter_shuffled_epochs,
)
from spokewise.workspace import materialise, release_checkpoints

UNDETERMINED = "und"
MIN_SCORE = 0.5
# Each language adds 1 MB to the model that is sent to the executors.
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 3
_CALIBRATION_HOLDOUT_MODULUS = 5
_TEMPERATURES = np.geomspace(0.05, 20, 241)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """A language classifier: feature-by-language weights, IDF values and a softmax temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language of a text and its probability."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        features, values = _tf_idf(self.idf, text)
        probabilities = _softmax(
            values @ self.weights.take(features, axis=0) / self.temperature
        )
        return self.languages[probabilities.argmax()], float(probabilities.max())


def train_language_model(
    docs: DataFrame,
    max_examples: int = 6_000,
    epochs: int = 2,
    penalty: ElasticNetPenalty = ElasticNetPenalty(l1=0.01, l2=0.01),
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``.

    Rows with a null ``doc_id``, a null ``lang`` or no letters are skipped, and document frequencies
    are computed over all remaining rows. The weights are fitted on at most ``max_examples`` rows,
    sampled evenly across languages so that rare ones are represented. A fifth of each language's
    examples is held out to calibrate the temperature.
    """
    is_valid = col("doc_id").isNotNull() & col("lang").isNotNull() & _has_letter()
    docs = docs.select("doc_id", "text", "lang").filter(is_valid)
    labels = materialise(docs.select("doc_id", col("lang").alias("label")))
    idf = _inverse_document_frequencies(docs, labels.count())
    label_counts = materialise(labels.groupBy("label").count())
    sampling_key = F.abs(xxhash64("doc_id").cast("double")) * col("count")
    candidates = labels.join(label_counts, "label").withColumn("draw", sampling_key)
    examples = sample_examples(docs, candidates, partial(_tf_idf, idf), max_examples)
    release_checkpoints(labels, label_counts)

    languages = sorted({example.label for example in examples})
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"a model can tell at most {MAX_LANGUAGES} languages apart")
    training, calibration = [], []
    for class_index, language in enumerate(languages):
        class_examples = (
            example._replace(label=class_index)
            for example in examples
            if example.label == language
        )
        for count, example in enumerate(class_examples, start=1):
            (training if count % _CALIBRATION_HOLDOUT_MODULUS else calibration).append(
                example
            )
    weights = _fit(training, len(languages), epochs, penalty)
    return LanguageModel(
        languages, idf, weights, _calibrate_temperature(calibration, weights)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, based only on the full ``text``.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model had no
    training data. Ties go to the language that sorts first.
    """
    return expand_struct(docs, _predict_language(model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``min_score`` for one of the model's languages.

    If the model has no languages, keep every row whose text contains a letter.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    score = _predict_language(model)["score"]
    return docs.filter((score > 0) & (score >= min_score))


def _predict_language(model: LanguageModel) -> Column:
    return map_text(model.predict, "text", "lang_pred STRING, score DOUBLE")


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _ngram_counts(text: str) -> Vector:
    code_points = np.frombuffer(
        f" {text.lower()} ".replace("\n", " ").encode("utf-32-le"), "<u4"
    )
    hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            ((prefix_hashes ^ prefix_hashes >> 15) + code_points[length:])
            * _HASH_MULTIPLIER
        )
    features = (np.concatenate(hashes) >> 32 - FEATURE_BITS).view(np.int32)
    return np.unique(features, return_counts=True)


def _tf_idf(idf: np.ndarray, text: str) -> Vector:
    features, counts = _ngram_counts(text)
    values = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
    return features, values / np.linalg.norm(values)


def _inverse_document_frequencies(docs: DataFrame, n_docs: int) -> np.ndarray:
    counts = (
        docs.select(to_utf8_bytes("text").alias("text"))
        .mapInArrow(_count_document_frequencies, "feature BIGINT, docs BIGINT")
        .groupBy("feature")
        .agg(F.sum("docs").alias("docs"))
        .toArrow()
    )
    doc_freq = np.zeros(NUM_FEATURES)
    doc_freq[counts["feature"].to_numpy()] = counts["docs"].to_numpy()
    return (1 + np.log((1 + n_docs) / (1 + doc_freq))).astype(np.float32)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freq = np.zeros(NUM_FEATURES, np.int64)
    for chunk in chain.from_iterable(map(chunks, batches)):
        for text in chunk["text"].to_pylist():
            np.add.at(doc_freq, _ngram_counts(text.decode(errors="replace"))[0], 1)
    seen_features = np.flatnonzero(doc_freq)
    yield pa.record_batch({"feature": seen_features, "docs": doc_freq[seen_features]})


def _fit(
    examples: list[Example], n_classes: int, epochs: int, penalty: ElasticNetPenalty
) -> np.ndarray:
    learner = FTRLProximal(n_classes, penalty, rate=0.5, smoothing=0.02)
    targets = np.eye(n_classes)
    for example in iter_shuffled_epochs(examples, epochs):
        learner.step(example, partial(_log_loss_gradient, targets[example.label]))
    return learner.weights().astype(np.float32)


def _log_loss_gradient(target: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return _softmax(scores) - target


def _calibrate_temperature(examples: list[Example], weights: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out examples, or 1 if there are none.

    Label smoothing assumes one extra error, to avoid overconfidence on a perfectly classified sample.
    """
    if not examples:
        return 1.0
    scores = np.array(
        [example.values @ weights[example.features] for example in examples], float
    )
    n_classes = weights.shape[1]
    smoothing = 1 / (len(examples) + 2)
    one_hot = np.eye(n_classes)[[example.label for example in examples]]
    targets = one_hot * (1 - smoothing) + smoothing / n_classes

    def log_loss(temperature: float) -> float:
        scaled = scores / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
        ).sum()

    return float(min(_TEMPERATURES, key=log_loss))


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(), dtype=float)
    return exp_scores / exp_scores.sum()
