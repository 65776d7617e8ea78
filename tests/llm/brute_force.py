"""Brute-force reference implementations of the corpus operators."""

import os
import re
from base64 import b64decode
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
from xxhash import xxh64_intdigest

from spokewise.llm.bpe import SPLIT_PATTERN, VOCABULARY_FILE


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    offsets = range(max(1, len(tokens) - shingle_size + 1) if tokens else 0)
    hashes = [
        xxh64_intdigest(" ".join(tokens[i : i + shingle_size]).encode(), 42)
        for i in offsets
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        1 << bit
        for bit, count in enumerate(bits.sum(axis=0))
        if 2 * count > len(hashes)
    )


def connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each ID to its component's minimum ID, comparing all pairs of unsigned fingerprints."""
    ids = sorted(fingerprints)
    values = np.array([fingerprints[doc_id] for doc_id in ids], np.uint64)
    component_by_id = {}
    for root_row, root_id in enumerate(ids):
        frontier = [root_row]
        while frontier:
            if ids[row := frontier.pop()] not in component_by_id:
                component_by_id[ids[row]] = root_id
                distances = np.bitwise_count(values ^ values[row])
                frontier.extend(np.flatnonzero(distances <= max_distance))
    return component_by_id


def unrepeated_words(texts: list[str | None], ngram_size: int) -> list[list[str]]:
    """Return each text's words, excluding those in any n-gram that occurs more than once."""
    docs = [words(text) for text in texts]
    ngrams_by_doc = [
        [" ".join(doc[i : i + ngram_size]) for i in range(len(doc) - ngram_size + 1)]
        for doc in docs
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    deduplicated_docs = []
    for doc, ngrams in zip(docs, ngrams_by_doc):
        mask = [False] * len(doc)
        for i, ngram in enumerate(ngrams):
            if ngram_counts[ngram] > 1:
                mask[i : i + ngram_size] = [True] * ngram_size
        deduplicated_docs.append(
            [word for word, is_duplicate in zip(doc, mask) if not is_duplicate]
        )
    return deduplicated_docs


def least_edit_distance(pattern, text) -> int:
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for word in text:
        previous_column, column = column, [0]
        for i, pattern_word in enumerate(pattern):
            substitution_cost = previous_column[i] + (word != pattern_word)
            column.append(
                min(substitution_cost, previous_column[i + 1] + 1, column[i] + 1)
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


@cache
def tiktoken_encoding(name: str = VOCABULARY_FILE) -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
