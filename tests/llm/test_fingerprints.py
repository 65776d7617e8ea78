"""Tests for additive paragraph fingerprints: order invariance, incremental updates and similarity."""

import struct
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, avg, col, lit
from xxhash import xxh64_intdigest

from spokewise.llm.fingerprints import (
    LANES,
    aggregate_fingerprints,
    delete,
    fingerprint,
    add_paragraphs,
    estimate_similarity,
    to_hex,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import final_plan, make_df, rows


def plain_fingerprint(text):
    seeds = [xxh64_intdigest(struct.pack("<i", lane), 42) for lane in range(LANES)]
    total = np.zeros(LANES, np.int64)
    for paragraph, count in Counter((text or "").split("\n")).items():
        hashes = [
            xxh64_intdigest(sha256(paragraph.encode()).digest(), seed) for seed in seeds
        ]
        total += (
            bool(paragraph) * count * (np.array(hashes, np.uint64).view(np.int64) >> 48)
        )
    return total.astype(">u4").tobytes().hex()


def test_fingerprint_sums_paragraph_hashes_and_wraps_on_overflow(spark):
    texts = [*EDGE_CASE_TEXTS, "a\nb\n\nc\n", "again\n" * 100_000]
    fingerprints_df = make_documents_df(spark, texts).select(
        "doc_id", to_hex(fingerprint("text"))
    )
    assert rows(fingerprints_df) == list(enumerate(map(plain_fingerprint, texts)))


def test_fingerprint_depends_on_paragraph_counts_but_not_order(spark):
    texts = ["a\nb\nb", "b\na\n\nb", "a\nb", "a\na\nb", "a b\nb"]
    fingerprints = [
        row[1]
        for row in rows(
            make_documents_df(spark, texts).select("doc_id", fingerprint("text"))
        )
    ]
    assert [fingerprints.index(value) for value in fingerprints] == [0, 0, 2, 3, 4]


def test_incremental_update_matches_recomputed_fingerprint(spark):
    edits = [
        ("a\nb\nb", "c\nd", "b", "d\nb\nc\na"),
        (None, "a", None, "a"),
        ("a", None, "a", ""),
    ]
    edits_df = make_df(
        spark, "old STRING, added STRING, removed STRING, new STRING", edits
    )
    updated = delete(add_paragraphs(fingerprint("old"), "added"), "removed")
    assert rows(edits_df.select(updated == fingerprint("new"))) == 3 * [(True,)]


def test_aggregate_matches_fingerprint_of_concatenated_text(spark):
    fingerprints_df = make_documents_df(spark, ["a\nb", None, "c\na"]).select(
        fingerprint("text").alias("lanes")
    )
    for corpus_df, corpus_text in (
        (fingerprints_df, "a\na\nb\nc"),
        (fingerprints_df.limit(0), ""),
    ):
        assert rows(
            corpus_df.agg(
                aggregate_fingerprints("lanes") == fingerprint(lit(corpus_text))
            )
        ) == [(True,)]


def test_add_then_delete_round_trips_on_overflow(spark):
    max_fingerprint = array_repeat(lit(2**31 - 1), LANES)
    round_tripped = delete(add_paragraphs(max_fingerprint, lit("a")), lit("a"))
    assert rows(spark.range(1).select(round_tripped == max_fingerprint)) == [(True,)]


def test_similarity_approximates_paragraph_jaccard_index(spark):
    def make_text(start, count=60):
        return "\n".join(f"line {number}" for number in range(start, start + count))

    shifts = [0, 10, 30, 60]
    pairs = [
        (shift, make_text(n), make_text(n + shift))
        for shift in shifts
        for n in range(0, 2_000, 200)
    ]
    score = estimate_similarity(fingerprint("a"), fingerprint("b"))
    means_df = (
        make_df(spark, "shift INT, a STRING, b STRING", pairs)
        .groupBy("shift")
        .agg(avg(score))
    )
    expected = {shift: (60 - shift) / (60 + shift) for shift in shifts}
    assert dict(rows(means_df)) == pytest.approx(expected, abs=0.06)


def test_empty_texts_are_similar_only_to_each_other(spark):
    pairs_df = make_df(
        spark, "n INT, a STRING, b STRING", [(0, None, ""), (1, "", "a"), (2, "a", "a")]
    )
    scores_df = pairs_df.select(
        "n", estimate_similarity(fingerprint("a"), fingerprint("b"))
    )
    assert rows(scores_df) == [(0, 1.0), (1, 0.0), (2, 1.0)]


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark):
    plan = final_plan(spark.range(3).select(fingerprint(col("id").cast("string"))))
    assert "Python" not in plan and "Exchange" not in plan
