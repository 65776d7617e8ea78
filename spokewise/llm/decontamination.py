"""Detect exact and approximate matches of benchmark items in documents.

An item with an edit budget of k is split into k + 1 segments, at least one of which must match
exactly (Wu and Manber, 1992). An Aho-Corasick automaton finds the segments of all items in a single
pass over a text. Only the window around each hit is verified, using bit-parallel edit distance.

An edit inserts, deletes or replaces a word. Case, punctuation and spacing are ignored.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, reduce
from itertools import pairwise

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline_outer, length, struct, zeroifnull

from spokewise.llm.batches import map_text
from spokewise.llm.keys import document_key, key_documents
from spokewise.workspace import materialise

ERROR_RATE = 0.2
MIN_ITEM_WORDS = 1
BLOCK_CHARACTERS = 2_000_000

# Kana and Han are written without spaces, so each of their characters counts as a word.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_WORD_PATTERN = re.compile(rf"[^\W{_CJK_RANGES}]+|[{_CJK_RANGES}]")
_MATCHES_SCHEMA = "ARRAY<STRUCT<item_id: BIGINT, distance: INT>>"


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_words: int = MIN_ITEM_WORDS,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return one row per text and matched item: ``doc_id``, ``text_hash``, ``item_id``, ``distance``.

    An item of n words matches if some passage is within ``error_rate`` * n edits of it, and
    ``distance`` is the minimum edit distance. Null items and items with fewer than ``min_item_words``
    words never match. ``text_hash`` distinguishes texts with duplicate or null ids.

    Items are sent to the executors in blocks of about ``block_characters``, and the documents are
    scanned once per block. This supports benchmarks of any size and avoids shuffling the text.
    """
    if not 0 <= error_rate < 1 or min_item_words < 1:
        raise ValueError(
            "error_rate must be from 0 to under 1, and min_item_words at least 1"
        )
    match_dfs = []
    for block in _iter_item_blocks(items, block_characters):
        matches = map_text(
            _BenchmarkMatcher(block, error_rate, min_item_words).matches,
            "text",
            _MATCHES_SCHEMA,
        )
        doc_matches = docs.select(document_key(), matches.alias("matches"))
        exploded = doc_matches.select("key.*", inline_outer("matches"))
        match_dfs.append(materialise(exploded.filter(col("distance").isNotNull())))
    return (
        reduce(DataFrame.union, match_dfs)
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(F.min("distance").alias("distance"))
    )


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Summarise the matches from ``find_benchmark_items`` for each row of ``docs``.

    Columns are ``doc_id``, ``contaminated``, ``n_items``, ``closest_item`` and ``distance``. The
    last two are null for uncontaminated documents. Ties are broken by the smallest item id.
    """
    match_stats = matches.groupBy(struct("doc_id", "text_hash").alias("key")).agg(
        count("*").alias("n_items"),
        F.min(struct("distance", "item_id")).alias("closest"),
    )
    return (
        key_documents(docs)
        .join(match_stats, "key", "left")
        .select(
            "key.doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            col("closest.item_id").alias("closest_item"),
            "closest.distance",
        )
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` matched by ``find_benchmark_items``. Rows with null text are kept."""
    contaminated_keys = matches.select(struct("doc_id", "text_hash").alias("key"))
    return (
        key_documents(docs).join(contaminated_keys, "key", "left_anti").select("row.*")
    )


def min_substring_edit_distance(pattern: Sequence[str], text: Iterable[str]) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text`` (Myers, 1999).

    Bit i of ``vert_pos`` and ``vert_neg`` encodes the change in distance from i pattern words to
    i + 1, so each column of the dynamic programming table takes only a few integer operations.
    """
    word_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        word_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for word in text:
        match_mask = word_masks.get(word, 0) | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
    return min_distance


class _BenchmarkMatcher:
    """Matches texts against one block of items. The automaton is built lazily on first use."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, min_words: int):
        tokenized = ((item_id, _words(text)) for item_id, text in items)
        self._items = [
            (item_id, words, int(error_rate * len(words) + 1e-9))
            for item_id, words in tokenized
            if len(words) >= min_words
        ]

    @cached_property
    def _pieces(self) -> ahocorasick.Automaton:
        segment_index = defaultdict(list)
        for item_index, (_, words, max_edits) in enumerate(self._items):
            boundaries = (
                len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
            )
            for start, end in pairwise(boundaries):
                segment_index[_join_and_pad(words[start:end])].append((item_index, end))
        automaton = ahocorasick.Automaton()
        for segment, occurrences in segment_index.items():
            automaton.add_word(segment, occurrences)
        automaton.make_automaton()
        return automaton

    def matches(self, text: str) -> list[tuple[int, int]]:
        if not self._items:
            return []
        words, matches = _words(text), []
        for item_index, starts in self._likely_starts(_join_and_pad(words)).items():
            item_id, pattern, max_edits = self._items[item_index]
            windows = _merge_windows(
                sorted(starts), before=max_edits, after=len(pattern) + max_edits
            )
            distance = min(
                min_substring_edit_distance(pattern, words[window])
                for window in windows
            )
            if distance <= max_edits:
                matches.append((item_id, distance))
        return matches

    def _likely_starts(self, padded_text: str) -> dict[int, set[int]]:
        """Map each item with a segment hit to its candidate start word offsets, assuming no edits."""
        starts = defaultdict(set)
        char_offset = 0
        word_offset = 0
        for last_space, occurrences in self._pieces.iter(padded_text):
            word_offset += padded_text.count(" ", char_offset, last_space)
            char_offset = last_space
            for item_index, end in occurrences:
                starts[item_index].add(word_offset - end)
        return starts


def _words(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.casefold())


def _join_and_pad(words: list[str]) -> str:
    return f" {' '.join(words)} "


def _merge_windows(starts: list[int], before: int, after: int) -> Iterator[slice]:
    """Yield windows around ascending ``starts``, merging overlaps so no word is scanned twice."""
    first_start = starts[0]
    for start, next_start in pairwise([*starts, None]):
        if next_start is None or next_start - before > start + after:
            yield slice(max(0, first_start - before), start + after)
            first_start = next_start


def _iter_item_blocks(
    items: DataFrame, block_characters: int
) -> Iterator[list[tuple[int, str]]]:
    block, n_chars = [], 0
    non_empty_items = items.select("item_id", "text").filter(length("text") > 0)
    for item_id, text in non_empty_items.toLocalIterator():
        if block and n_chars + len(text) > block_characters:
            yield block
            block, n_chars = [], 0
        block.append((item_id, text))
        n_chars += len(text)
    yield block
