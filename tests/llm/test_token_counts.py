"""Tests that length histogram statistics match those computed from per-document token counts."""

import numpy as np
import pytest

from spokewise.llm import jobs
from spokewise.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
    with_suffix_sums,
)
from tests.llm.brute_force import tiktoken_encoding
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_sorted_rows
from tests.support import rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(" the" * size for size in (7, 7, 7, 4_095, 4_096, 4_096, 9_000, 70_000)),
]


def reference_token_counts(texts):
    return np.array(
        [len(tiktoken_encoding().encode_ordinary(text or "")) for text in texts]
    )


def expected_length_stats(lengths):
    return [
        (
            limit,
            (lengths == limit).sum(),
            (lengths >= limit).sum(),
            lengths[lengths >= limit].sum(),
            len(lengths),
            lengths.sum(),
            (lengths <= limit).mean(),
            np.minimum(lengths, limit).sum(),
        )
        for limit in np.unique(lengths)
    ]


@pytest.fixture(scope="module")
def sums(spark, tokenizer):
    return with_suffix_sums(
        length_histogram(make_documents_df(spark, TEXTS), tokenizer)
    )


def test_suffix_sums_handle_nulls_ties_and_multiple_length_buckets(sums):
    assert rows(sums) == expected_length_stats(reference_token_counts(TEXTS))


def test_quantiles_are_exact(sums):
    probabilities = [0.0, 0.1, 0.5, 0.51, 0.95, 1.0]
    expected = np.quantile(
        reference_token_counts(TEXTS), probabilities, method="inverted_cdf"
    )
    assert rows(length_quantiles(sums, probabilities)) == list(
        zip(probabilities, expected)
    )


def test_truncated_totals_support_arbitrary_context_limits(sums):
    limits = [0, 7, 8, 2_048, 4_096, 1_000_000]
    lengths = reference_token_counts(TEXTS)
    assert rows(truncated_totals(sums, limits)) == [
        (limit, (lengths > limit).sum(), np.minimum(lengths, limit).sum())
        for limit in limits
    ]


def test_token_length_table_matches_reference_on_sample_documents(spark, sample_dir):
    lengths = reference_token_counts(
        doc["text"] for doc in read_sorted_rows(sample_dir, "documents")
    )
    assert rows(jobs.token_length_table(spark, sample_dir)) == expected_length_stats(
        lengths
    )
