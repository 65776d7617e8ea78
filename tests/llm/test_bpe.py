"""Tests that divide-and-conquer BPE encoding matches tiktoken and round-trips through decoding."""

import os
import random
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.llm import bpe, jobs
from spokewise.llm.bpe import SPLIT_PATTERN, Tokenizer, decode, encode
from spokewise.llm.bpe_tree import encode_pieces
from tests.llm.brute_force import tiktoken_encoding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sorted_rows,
)
from tests.support import make_df, rows

FRAGMENTS = [*"aeinst '\n\t\r\x1c\x85\xa0=-.09é日😀", "'ll", "'s", "the", "tion", "   "]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=80).map("".join)


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_encode_matches_tiktoken_on_arbitrary_text(tokenizer, text):
    ids = tokenizer.encode(text)
    assert ids.tolist() == tiktoken_encoding().encode_ordinary(text)
    assert tokenizer.decode(ids) == text.encode()


@settings(deadline=None)
@given(
    st.lists(st.text("aehinrst", min_size=1, max_size=200).map(str.encode), max_size=5)
)
def test_encode_pieces_is_independent_of_leaf_size(tokenizer, pieces):
    ids, offsets = encode_pieces(pieces, tokenizer.merges, leaf_bytes=200)
    for leaf_bytes in (1, 3, 20):
        actual = encode_pieces(pieces, tokenizer.merges, leaf_bytes)
        assert [part.tolist() for part in actual] == [ids.tolist(), offsets.tolist()]


@pytest.mark.parametrize(
    "text",
    [
        " " + "a" * 30_001,
        "=" * 20_000 + "-" * 333,
        " " * 20_000 + "end",
        "it's\n\n  we'll  1st " * 5_000,
        generate_text(1, 4_000).replace(" ", ""),
        "漢字、かな。" * 8_000,
    ],
    ids=["letter", "signs", "spaces", "contractions", "one word", "no spaces"],
)
def test_encodes_long_inputs_with_small_chunk_and_cache_limits(
    tokenizer, text, monkeypatch
):
    monkeypatch.setattr(bpe, "_CHARACTERS_AT_ONCE", 1_000)
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 100)
    ids = tokenizer.encode(text)
    assert ids.tolist() == tiktoken_encoding().encode_ordinary(text)
    assert tokenizer.decode(ids) == text.encode()


@pytest.mark.parametrize("seed", range(5))
def test_encode_matches_tiktoken_with_random_ranks_and_cascading_merges(seed):
    rng = random.Random(seed)
    merges = [
        bytes(token) for size in range(2, 6) for token in product(b"ab", repeat=size)
    ]
    tokens = [bytes([value]) for value in range(256)] + rng.sample(merges, 35)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "ab", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    text = " ".join("".join(rng.choices("ab", k=size)) for size in range(200))
    assert Tokenizer(ranks).encode(text).tolist() == reference.encode_ordinary(text)


def test_encode_matches_tiktoken_with_alternate_vocabulary():
    vocab_file = "byte_bpe_multi_50k.tiktoken"
    text = " ".join(filter(None, EDGE_CASE_TEXTS))
    ids = Tokenizer.load(os.path.join(os.environ["TOKENIZER_DIR"], vocab_file)).encode(
        text
    )
    assert ids.tolist() == tiktoken_encoding(vocab_file).encode_ordinary(text)


def test_rejects_unknown_ids_and_incomplete_vocabularies(tokenizer):
    for unknown_id in (-1, 50_256):
        with pytest.raises(ValueError, match="not in the vocabulary"):
            tokenizer.decode(np.array([5, unknown_id]))
    with pytest.raises(ValueError, match="every single byte"):
        Tokenizer({b"a": 0})


def test_encode_and_decode_round_trip_through_dataframe(spark, tokenizer):
    encoded_df = make_documents_df(spark, EDGE_CASE_TEXTS).select(
        "doc_id", encode("text", tokenizer).alias("ids")
    )
    ids_df = make_df(
        spark, "doc_id BIGINT, ids ARRAY<INT>", [(-1, None), *rows(encoded_df)]
    )
    decoded = [
        data for _, data in rows(ids_df.select("doc_id", decode("ids", tokenizer)))
    ]
    assert decoded == [None, *((text or "").encode() for text in EDGE_CASE_TEXTS)]


def test_round_trip_job_matches_tiktoken_on_sample_documents(spark, sample_dir):
    def build_expected_row(doc_id, text, **_):
        ids = np.array(tiktoken_encoding().encode_ordinary(text), "<u4")
        return (
            doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        build_expected_row(**doc) for doc in read_sorted_rows(sample_dir, "documents")
    ]
    assert rows(jobs.token_round_trip(spark, sample_dir)) == expected
