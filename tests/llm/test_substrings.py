"""Tests for substring deduplication and its FM-index against brute-force window counting."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokewise.llm import jobs, substrings
from spokewise.llm.fm_index import END, FMIndex, WaveletTree
from spokewise.llm.sql_specs import REPEATED_PASSAGES
from spokewise.llm.substrings import remove_repeated_substrings, deduplicate_substrings
from spokewise.llm.words import hash_words
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    generate_text,
)
from tests.support import assert_same_table, final_plan, make_df, query_duckdb, rows

SEQUENCES = st.lists(st.lists(st.integers(1, 3), max_size=40), min_size=1, max_size=8)


def assert_dedup_matches_brute_force(spark, texts, window, **options):
    deduped_df = remove_repeated_substrings(
        make_documents_df(spark, texts), window, **options
    )
    actual = rows(deduped_df.select("doc_id", "text", "n_words", "n_removed"))
    word_counts = [len(brute_force.words(text)) for text in texts]
    assert [(brute_force.words(text), *counts) for _, text, *counts in actual] == [
        (remaining_words, word_count, word_count - len(remaining_words))
        for remaining_words, word_count in zip(
            brute_force.unrepeated_words(texts, window), word_counts
        )
    ]


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(1, 3))
def test_matching_statistics_returns_longest_match_lengths(indexed, queries, min_count):
    def concat_sequences(sequences):
        return np.array(
            [symbol for sequence in sequences for symbol in [*sequence, END]]
        )

    text = concat_sequences([*indexed, [1, 2, 3]])
    pattern = concat_sequences(queries)
    duplicate_mask = np.arange(len(text)) < len(indexed[0])
    haystack = bytes([*indexed[0], END, *text.tolist()])
    needle = bytes(pattern.tolist())

    def find_longest_match_length(start):
        positions, length = range(len(haystack)), 0
        while needle[start + length] != END:
            positions = [
                pos
                for pos in positions
                if haystack[pos + length] == needle[start + length]
            ]
            if len(positions) < min_count:
                break
            length += 1
        return length

    actual = FMIndex(text, duplicate_mask).matching_statistics(pattern, min_count)
    assert actual.tolist() == [
        find_longest_match_length(start) for start in range(len(pattern))
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 40), min_size=1, max_size=150))
def test_wavelet_tree_ranks_every_symbol_at_every_position(values):
    text = np.array(values)
    symbols, positions = np.indices([text.max() + 1, len(text) + 1]).reshape(2, -1)
    expected = [
        (text < s).sum() + (text[:pos] == s).sum() for s, pos in zip(symbols, positions)
    ]
    assert WaveletTree(text).sorted_rank(symbols, positions).tolist() == expected


def test_wavelet_tree_size_is_within_one_bit_per_word_of_entropy():
    words = np.random.default_rng(0).zipf(1.3, 100_000)
    _, symbols, counts = np.unique(words, return_inverse=True, return_counts=True)
    entropy = -(counts * np.log2(counts / len(words))).sum()
    assert entropy <= WaveletTree(symbols).bits < entropy + len(words)


def test_dedup_matches_reference_sql_on_sample_documents(spark, sample_dir):
    actual = jobs.repeated_passages(spark, sample_dir).toArrow()
    assert_same_table(actual, query_duckdb(sample_dir, REPEATED_PASSAGES))


def test_removes_repeats_of_at_least_35_words_within_and_across_documents(spark):
    below_threshold = generate_text(1, 34)
    at_threshold = generate_text(2, 35)
    intra_doc_repeat = generate_text(3, 40)
    texts = [
        f"a {below_threshold} b",
        f"c {below_threshold} d",
        f"e\n{at_threshold}\tf",
        at_threshold,
        f"{intra_doc_repeat} g {intra_doc_repeat}",
        None,
    ]
    deduped_df = remove_repeated_substrings(make_documents_df(spark, texts))
    assert [
        tuple(row) for row in deduped_df.orderBy("doc_id").drop("doc_id").collect()
    ] == [
        (texts[0], 36, 0, []),
        (texts[1], 36, 0, []),
        ("e\nf", 37, 35, [(1, 36)]),
        ("", 35, 35, [(0, 35)]),
        ("g ", 81, 80, [(0, 40), (41, 81)]),
        (None, 0, 0, []),
    ]


def test_dedup_handles_edge_case_periodic_and_long_texts(spark):
    long_text = generate_text(4, 200_000)
    periodic_texts = [
        "ho " * 35,
        "hi " * 36,
        "tick tock " * 18,
        "ding dong " * 18 + "ding",
    ]
    assert_dedup_matches_brute_force(
        spark, [*EDGE_CASE_TEXTS, *periodic_texts, long_text, long_text[-400:]], 35
    )


@pytest.mark.parametrize(("window", "shard_words"), [(1, 1_000), (7, 1), (14, 100_000)])
def test_dedup_matches_brute_force_on_random_texts_across_shard_sizes(
    spark, window, shard_words
):
    rng = random.Random(window)
    vocabulary = [str(word) for word in range(round(20_000 ** (1 / window)))]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(120))) for _ in range(80)]
    assert_dedup_matches_brute_force(spark, texts, window, shard_words=shard_words)


def test_shards_stay_within_size_limit_on_skewed_input(spark, monkeypatch):
    original_search = substrings._search
    max_anchor_sizes = []

    def measure_and_search(pieces_df, *options):
        sizes_df = pieces_df.selectExpr("anchor", "size(split(text, ' ')) AS words")
        max_anchor_sizes.append(
            max(
                word_count
                for _, word_count in rows(sizes_df.groupBy("anchor").sum("words"))
            )
        )
        return original_search(pieces_df, *options)

    monkeypatch.setattr(substrings, "_search", measure_and_search)
    boilerplate = [generate_text(-1, 25), generate_text(-2, 60), ""]
    texts = [
        f"{generate_text(n, 30)} {boilerplate[n % 3]} {generate_text(5_000 + n // 6, 30)}"
        for n in range(3, 3_000)
    ]
    assert_dedup_matches_brute_force(spark, texts, 35, shard_words=5_000)
    assert len(max_anchor_sizes) == 2 and max(max_anchor_sizes) <= 5_000


def test_distinguishes_documents_with_null_or_duplicate_ids(spark):
    repeated_text, unique_text, other_text = (
        generate_text(seed, 40) for seed in range(3)
    )
    docs = [
        (1, repeated_text),
        (1, repeated_text),
        (1, unique_text),
        (None, f"kept {repeated_text}"),
        (None, other_text),
    ]
    deduped_df = remove_repeated_substrings(
        make_df(spark, "doc_id BIGINT, text STRING", docs)
    )
    expected = [(None, 0), (None, 40), (1, 0), (1, 40), (1, 40)]
    assert rows(deduped_df.select("doc_id", "n_removed")) == expected


def test_distinguishes_null_id_documents_on_32_bit_hash_collision(spark):
    texts_df = spark.range(300_000).selectExpr(
        "concat('a', md5(string(id)), ' b', id) AS text"
    )
    hash_groups_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("a"), F.max("text").alias("b")
    )
    _, repeated_text, unique_text = hash_groups_df.filter("a != b").first()
    docs_df = make_df(
        spark,
        "doc_id BIGINT, text STRING",
        [(None, repeated_text), (None, repeated_text), (None, unique_text)],
    )
    assert rows(deduplicate_substrings(docs_df, window_words=2)) == [
        (None, unique_text)
    ]


def test_drops_only_documents_emptied_by_dedup(spark):
    passage = generate_text(1, 50)
    docs_df = documents(
        spark, [(1, passage, "ka"), (2, f"{passage} end", "ka"), (3, "", None)]
    )
    deduped_df = deduplicate_substrings(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row[:3] for row in rows(deduped_df)] == [(2, "end", "ka"), (3, "", None)]


@pytest.mark.parametrize("shard_words", [100, 100_000])
def test_shuffles_texts_twice_and_runs_removal_udf_once_even_with_skewed_anchors(
    spark, without_broadcasts, written_plans, shard_words
):
    docs = [
        (
            n,
            f"{generate_text(n, 30)} {generate_text(-1, 40)} {generate_text(100 + n, 30)}",
            "ka",
        )
        for n in range(40)
    ]
    plan = final_plan(
        deduplicate_substrings(documents(spark, docs), shard_words=shard_words)
    )
    doc_shuffle_pattern = r"Exchange hashpartitioning\(coalesce\(doc_id"
    assert len(re.findall(doc_shuffle_pattern, "".join([*written_plans, plan]))) == 2
    assert plan.count("ArrowEvalPython") == 1


def test_occurrences_are_packed_evenly_despite_heavy_duplication():
    texts = [generate_text(1, 40).encode()] * 5_000 + [generate_text(2, 40).encode()]
    doc_ids = range(len(texts))
    batch = pa.record_batch({"doc_id": doc_ids, "version": doc_ids, "text": texts})
    packed_table = pa.Table.from_batches(
        packed_batch
        for chunk in (batch[:1], batch[1:])
        for packed_batch in substrings._pack_occurrences(35, 16, [chunk])
    ).sort_by("bucket")
    sizes = [len(payload) for payload in packed_table["places"].to_pylist()]
    assert len(sizes) <= 32 and max(sizes) < sum(sizes) / 8
    shared_occurrences = pa.Table.from_batches(
        substrings._unpack_shared_occurrences(packed_table.to_batches(1))
    )
    assert set(shared_occurrences["doc_id"].to_pylist()) == set(range(5_000))


def test_word_hashes_match_only_for_identical_bytes():
    # Synthetic data: words of every length that differ in one byte, plus all byte values.
    similar_words = [
        b"a" * prefix_len + middle_byte + b"a" * suffix_len
        for prefix_len, suffix_len in np.ndindex(36, 36)
        for middle_byte in (b"a", b"\0", b"\xff")
    ]
    texts = [
        b" ".join(similar_words),
        b"",
        b" \r\n",
        bytes(range(256)),
        b"\t\n".join(similar_words[::-1]),
    ]
    hashes, word_counts = hash_words(texts)
    words = b" ".join(texts).split()
    assert word_counts.tolist() == [len(text.split()) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
    assert [part.tolist() for part in hash_words([b""])] == [[], [0]]
