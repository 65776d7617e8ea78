"""Tests that SimHash grouping matches brute-force pairwise comparison, even for dense clusters."""

import random

import numpy as np
import pytest

from spokewise.llm import jobs
from spokewise.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    group_fingerprints,
    simhash,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sorted_rows,
)
from tests.support import make_df, rows


def to_signed_int64(value):
    return int(np.uint64(value).view(np.int64))


def flip_bits(value, bits):
    return value ^ sum(1 << bit for bit in bits)


def test_simhash_matches_brute_force_on_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A  B\nC\td",
        "É b c",
        "é b c",
        generate_text(1, 70_000),
    ]
    actual = rows(make_documents_df(spark, texts).select("doc_id", simhash("text")))
    assert actual == [
        (doc_id, to_signed_int64(brute_force.simhash(text)))
        for doc_id, text in enumerate(texts)
    ]


def test_grouping_matches_brute_force_on_sample_documents(spark, sample_dir):
    docs = read_sorted_rows(sample_dir, "documents")
    fingerprints = {doc["doc_id"]: brute_force.simhash(doc["text"]) for doc in docs}
    groups = brute_force.connected_components(fingerprints, 2)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert rows(jobs.near_duplicates(spark, sample_dir)) == expected


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_grouping_matches_brute_force_on_chains_duplicates_and_skewed_buckets(
    spark, distance
):
    rng = random.Random(distance)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        chain.append(flip_bits(chain[-1], rng.sample(range(64), rng.randint(1, 4))))
    dense_cluster = [flip_bits(centre, rng.sample(range(20), 6)) for _ in range(150)]
    values = [
        *chain,
        *dense_cluster,
        *100 * [dense_cluster[0]],
        0,
        3,
        1 << 63,
        2**64 - 1,
    ]
    fingerprints = dict(zip(rng.sample(range(-500, 500), len(values)), values))
    records = [
        (doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()
    ]
    groups_df = group_fingerprints(
        make_df(spark, "doc_id BIGINT, fingerprint BIGINT", records), distance
    )
    assert dict(
        rows(groups_df.drop("fingerprint"))
    ) == brute_force.connected_components(fingerprints, distance)


def test_edge_count_in_dense_bucket_is_subquadratic(spark):
    num_bits = 12
    fingerprints_df = spark.range(1 << num_bits).toDF("fingerprint")
    assert find_near_duplicate_edges(fingerprints_df, 2).count() <= num_bits << num_bits


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    docs = [
        (5, text),
        (3, text.upper()),
        (3, text.upper()),
        (3, other_text),
        (8, None),
        (7, " "),
    ]
    deduped_df = drop_near_duplicates(
        make_df(spark, "doc_id BIGINT, text STRING", [*docs, (None, "x")])
    )
    assert set(actual := rows(deduped_df)) == {
        (None, "x"),
        (3, text.upper()),
        (3, other_text),
        (7, " "),
    }
    assert len(actual) == 4
