"""Tests for the ordinal quality model, evaluated on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from spokewise.llm import jobs
from spokewise.llm.quality import grades_from_labels, score_quality, train_quality_model
from spokewise.llm.tables import LABELS_SCHEMA, read_documents, read_labels
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import make_df, rows

GRADES = [1, 2, 4, 5]
RATINGS_SCHEMA = "doc_id BIGINT, grade INT"


def graded_text(seed):
    """Generate synthetic text with more filler words for lower grades."""
    words = generate_text(seed, 60).split() + ["filler"] * [24, 10, 3, 0][seed % 4]
    return " ".join(random.Random(seed).sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    ratings = [(n, GRADES[n % 4]) for n in range(800)] + [
        (0, 1),
        (1, None),
        (None, 3),
        (9_999, 3),
    ]
    docs_df = make_documents_df(spark, map(graded_text, range(800)))
    return train_quality_model(docs_df, make_df(spark, RATINGS_SCHEMA, ratings))


def test_predicts_grades_of_unseen_texts_and_selects_by_tail_probability(spark, model):
    unseen_df = make_documents_df(spark, map(graded_text, range(1_000, 1_200)))
    scores_by_grade = score_quality(unseen_df, model, min_grade=4).groupBy(
        col("doc_id") % 4
    )
    means = rows(
        scores_by_grade.agg(avg("expected_grade"), avg(col("keep").cast("int")))
    )
    assert [row[1] for row in means] == pytest.approx(GRADES, abs=0.3)
    assert [row[2] for row in means] == pytest.approx([0, 0, 1, 1], abs=0.05)


@pytest.mark.parametrize(
    "text", [text or "" for text in EDGE_CASE_TEXTS], ids=lambda text: len(text)
)
def test_ordered_thresholds_yield_valid_probability_distribution(model, text):
    assert model.grades.tolist() == GRADES and (np.diff(model.thresholds) > 0).all()
    probabilities = model.probabilities(text)
    assert (probabilities >= 0).all() and probabilities.sum() == pytest.approx(1)


def test_selects_high_quality_held_out_sample_documents(spark, sample_dir):
    large_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    docs_df = read_documents(spark, large_sample_dir)
    ratings_df = grades_from_labels(read_labels(spark, large_sample_dir))
    is_held_out = col("doc_id") % 5 == 1
    model = train_quality_model(docs_df, ratings_df.filter(~is_held_out))
    scored_df = score_quality(
        docs_df.join(ratings_df.filter(is_held_out), "doc_id"), model, min_grade=3
    )
    keep_rates = dict(
        rows(scored_df.groupBy("grade").agg(avg(col("keep").cast("int"))))
    )
    assert (
        keep_rates[3] > 0.98
        and keep_rates[2] < 0.05
        and keep_rates[1] < 0.1
        and keep_rates[0] < 0.05
    )


def test_every_sample_document_is_scored(spark, sample_dir):
    actual = rows(jobs.document_quality(spark, sample_dir))
    assert len(actual) == read_documents(spark, sample_dir).count()
    assert all(
        0 <= grade <= 3 and keep == (tail_prob >= 0.75)
        for _, grade, tail_prob, keep in actual
    )


def test_maps_labels_to_grades(spark):
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(0, 0, 1), (1, 0, 0), (2, 1, 1), (3, 1, 0), (4, None, 0)]
    )
    assert rows(grades_from_labels(labels_df)) == [
        (0, 0),
        (1, 2),
        (2, 1),
        (3, 3),
        (4, None),
    ]


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [([], (None, None, True)), ([(0, 2), (1, 2)], (2.0, 0.0, False))],
)
def test_handles_empty_or_single_grade_training_data(spark, ratings, expected):
    docs_df = make_documents_df(spark, ["some text", None])
    model = train_quality_model(docs_df, make_df(spark, RATINGS_SCHEMA, ratings))
    assert rows(
        score_quality(docs_df, model, min_grade=3).drop("doc_id", "text")
    ) == 2 * [expected]
