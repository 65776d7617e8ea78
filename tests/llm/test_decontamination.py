"""Tests for benchmark decontamination against a brute-force edit-distance reference."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spokewise.llm import jobs
from spokewise.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_benchmark_items,
    min_substring_edit_distance,
)
from spokewise.llm.tables import BENCHMARK_SCHEMA
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sorted_rows,
)
from tests.support import make_df, rows

# The benchmark items in this file are synthetic.
QUESTION = "Which river flows through the old town of the seven bridges?"


@given(st.text("abc", min_size=1, max_size=150), st.text("abcd", max_size=150))
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    assert min_substring_edit_distance(
        pattern, text
    ) == brute_force.least_edit_distance(pattern, text)


@pytest.mark.parametrize(
    ("error_rate", "block_characters"), [(0, 999), (0.2, 100), (0.34, 999)]
)
def test_finds_all_matches_within_error_rate(spark, error_rate, block_characters):
    rng = random.Random(1)
    texts = [rng.choices("abc", k=rng.randrange(150)) for _ in range(60)]
    items = [rng.choices("abc", k=size) for size in range(1, 18)]
    matches_df = find_benchmark_items(
        make_documents_df(spark, map(" ".join, texts)),
        make_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items))),
        error_rate,
        block_characters=block_characters,
    )
    assert rows(matches_df.drop("text_hash")) == [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := brute_force.least_edit_distance(item, text))
        <= error_rate * len(item)
    ]


def test_flags_reworded_items_and_keeps_clean_documents(spark):
    contaminated_cases = [
        (0, f"{generate_text(1, 100_000)} {QUESTION}"),
        (0, "WHICH river,\nflows | through the old town -- of the seven BRIDGES"),
        (
            2,
            "Quiz: which river runs through the town of the seven bridges? Answer below.",
        ),
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Which road runs through the new town of the seven bridges?",
    ]
    docs_df = make_documents_df(
        spark, [text for _, text in contaminated_cases] + clean_texts
    )
    items = [(8, QUESTION), (8, QUESTION), (4, QUESTION), (5, None), (6, " ?! ")]
    matches_df = find_benchmark_items(docs_df, make_df(spark, BENCHMARK_SCHEMA, items))
    assert [row[1:] for row in rows(contamination_report(docs_df, matches_df))] == [
        *((True, 2, 4, distance) for distance, _ in contaminated_cases),
        *len(clean_texts) * [(False, 0, None, None)],
    ]
    assert [
        text for _, text in rows(drop_contaminated(docs_df, matches_df))
    ] == clean_texts


def test_item_without_spaces_is_matched_at_character_level(spark):
    items_df = make_df(spark, BENCHMARK_SCHEMA, [(None, "古い町を流れる川は何ですか")])
    matches_df = find_benchmark_items(
        make_documents_df(spark, ["問題です古い村を流れる川は何ですか答え"]), items_df
    )
    assert rows(matches_df.drop("text_hash")) == [(0, None, 1)]


def test_distinguishes_documents_with_null_or_duplicate_ids(spark):
    records = [
        (1, QUESTION),
        (1, "clean"),
        (1, "clean"),
        (None, QUESTION),
        (None, None),
    ]
    docs_df = make_df(spark, "doc_id BIGINT, text STRING", records)
    matches_df = find_benchmark_items(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, [(1, QUESTION)])
    )
    assert rows(drop_contaminated(docs_df, matches_df)) == [
        (None, None),
        (1, "clean"),
        (1, "clean"),
    ]


def test_empty_benchmark_matches_nothing(spark):
    assert find_benchmark_items(
        make_documents_df(spark, EDGE_CASE_TEXTS), make_df(spark, BENCHMARK_SCHEMA, [])
    ).isEmpty()


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        item["text"].casefold() for item in read_sorted_rows(sample_dir, "benchmark")
    ]
    expected = [
        (doc["doc_id"], any(item in doc["text"].casefold() for item in items))
        for doc in read_sorted_rows(sample_dir, "documents")
    ]
    assert [
        row[:2] for row in rows(jobs.benchmark_contamination(spark, sample_dir))
    ] == expected
    assert any(is_contaminated for _, is_contaminated in expected)
