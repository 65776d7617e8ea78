"""Byte pair encoding as a binary tree reduction: encode each half, then re-encode the boundary.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of
its own bytes (Berglund and van der Merwe, 2023). Two encodings can therefore be joined by
re-encoding a window around their boundary. If the window's first and last tokens are unchanged,
all adjacent pairs are valid and nothing outside it can change; otherwise the window is expanded.
Joining is associative, with the empty encoding as its identity, so tree shape does not matter.

The reduction is vectorised across pieces in NumPy, one tree level at a time.
"""

from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import repeat

import numpy as np
import pandas as pd

LEAF_BYTES = 8

_TOKEN_CONTINUATION = -1
_NO_RANK = 2**31 - 1
_NO_MERGE = _NO_RANK << 32
_MAX_VECTORISED_WIDTH = 128


class MergeTable:
    """BPE merge ranks, indexed for vectorised lookup of token pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.ranks = ranks
        self.of_byte = np.array([ranks[bytes([value])] for value in range(256)])
        self.lengths = np.array([len(token) for token in sorted(ranks, key=ranks.get)])
        self._pairs = pd.Index(list(pair_ranks), dtype=np.int64)
        self._merged = np.array([*pair_ranks.values(), _NO_RANK])

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``_NO_RANK`` if it cannot be merged."""
        return self._merged[self._pairs.get_indexer(left << 32 | right)]


def encode_pieces(
    pieces: Sequence[bytes], merges: MergeTable, leaf_bytes: int = LEAF_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token ids and its offsets: each piece's start, then the total length.

    Pieces must be non-empty. A piece that is already in the vocabulary is encoded as that token.
    """
    bounds = np.cumsum([0, *map(len, pieces)])
    piece_ids = np.fromiter(
        map(merges.ranks.get, pieces, repeat(_TOKEN_CONTINUATION)), np.int64
    )
    state = _EncodingState(b"".join(pieces), merges)
    state.token_at[bounds[:-1]] = piece_ids
    state.reduce(
        bounds[:-1][piece_ids == _TOKEN_CONTINUATION],
        bounds[1:][piece_ids == _TOKEN_CONTINUATION],
        leaf_bytes,
    )
    token_starts = np.flatnonzero(state.token_at[:-1] != _TOKEN_CONTINUATION)
    return state.token_at[token_starts], np.searchsorted(token_starts, bounds)


class _EncodingState:
    """A byte buffer and the token starting at each offset. Methods take sorted, disjoint ranges."""

    def __init__(self, data: bytes, merges: MergeTable):
        self._data, self._merges = data, merges
        self.token_at = np.append(np.full(len(data), _TOKEN_CONTINUATION), 0)
        # Merge candidates: the pair's rank in the high 32 bits, its start offset in the low 32.
        self._offers = np.full(len(data) + 1, _NO_MERGE)
        self._previous = np.zeros(len(data) + 1, np.int64)

    def reduce(self, start: np.ndarray, end: np.ndarray, leaf_bytes: int) -> None:
        is_leaf = end - start <= leaf_bytes
        self._merge(start[is_leaf], end[is_leaf])
        if not is_leaf.all():
            start, end = start[~is_leaf], end[~is_leaf]
            # Repeated bytes merge in powers of two, so such a split lands on a token boundary.
            split = start + (1 << np.log2(end - start - 1).astype(np.int64))
            self.reduce(_interleave(start, split), _interleave(split, end), leaf_bytes)
            self._join(start, split, end)

    def _join(self, start: np.ndarray, split: np.ndarray, end: np.ndarray) -> None:
        low, high = split - 1, split + 1
        while len(split):
            low = self._start_of(low)
            last_start = self._start_of(high - 1)
            first_token = self.token_at[low]
            last_token = self.token_at[last_start]
            high = last_start + self._merges.lengths[last_token]
            self._merge(low, high)
            expand_left = (low > start) & (self.token_at[low] != first_token)
            expand_right = (high < end) & (self.token_at[last_start] != last_token)
            low = np.maximum(start, low - expand_left * (split - low))
            high = np.minimum(end, high + expand_right * (high - split))
            is_pending = expand_left | expand_right
            start, low, split, high, end = np.stack([start, low, split, high, end])[
                :, is_pending
            ]

    def _start_of(self, positions: np.ndarray) -> np.ndarray:
        starts = positions.copy()
        pending = np.arange(len(positions))
        while len(
            pending := pending[self.token_at[starts[pending]] == _TOKEN_CONTINUATION]
        ):
            starts[pending] -= 1
        return starts

    def _merge(self, low: np.ndarray, high: np.ndarray) -> None:
        """Run standard BPE per window: repeatedly merge the lowest-rank pair, leftmost first."""
        is_wide = high - low > _MAX_VECTORISED_WIDTH
        self._merge_in_step(low[~is_wide], high[~is_wide])
        for start, end in zip(low[is_wide], high[is_wide]):
            self.token_at[start:end] = _merge_by_heap(
                self._data[start:end], self._merges.ranks
            )

    def _merge_in_step(self, low: np.ndarray, high: np.ndarray) -> None:
        """Run vectorised BPE. Each step merges one pair per window, in time linear in its width."""
        widths = high - low
        pos = np.arange(widths.sum()) + np.repeat(high - np.cumsum(widths), widths)
        self.token_at[pos] = self._merges.of_byte[
            np.frombuffer(self._data, np.uint8)[pos]
        ]
        self._offer(pos, pos + 1, pos + 1 < np.repeat(high, widths))
        while len(low):
            best = np.minimum.reduceat(
                self._offers[: high[-1] + 1], _interleave(low, high)
            )[::2]
            low, high, best = (values[best < _NO_MERGE] for values in (low, high, best))
            pos, token = best & 0xFFFFFFFF, best >> 32
            right_pos = pos + self._merges.lengths[self.token_at[pos]]
            next_pos = pos + self._merges.lengths[token]
            self.token_at[pos], self.token_at[right_pos] = token, _TOKEN_CONTINUATION
            self._offers[pos] = self._offers[right_pos] = _NO_MERGE
            self._offer(self._previous[pos], pos, pos > low)
            self._offer(pos, next_pos, next_pos < high)

    def _offer(
        self, left: np.ndarray, right: np.ndarray, in_window: np.ndarray
    ) -> None:
        left, right = left[in_window], right[in_window]
        ranks = self._merges.of_pairs(self.token_at[left], self.token_at[right])
        self._offers[left], self._previous[right] = ranks << 32 | left, left


def _merge_by_heap(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one wide window in O(n log n), returning the token starting at each byte offset."""
    get_rank, size = ranks.get, len(data)
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    pairs = (
        (get_rank(data[pos : pos + 2]), pos, pos + 1, pos + 2)
        for pos in range(size - 1)
    )
    heap = [pair for pair in pairs if pair[0] is not None]
    heapify(heap)
    while heap:
        _, start, split, end = heappop(heap)
        if next_pos[start] == split and next_pos[split] == end:
            next_pos[start], next_pos[split], prev_pos[end] = end, None, start
            if start and (rank := get_rank(data[prev_pos[start] : end])) is not None:
                heappush(heap, (rank, prev_pos[start], start, end))
            if (
                end < size
                and (rank := get_rank(data[start : next_pos[end]])) is not None
            ):
                heappush(heap, (rank, start, end, next_pos[end]))
    return [
        ranks[data[start:end]] if end else _TOKEN_CONTINUATION
        for start, end in enumerate(next_pos[:size])
    ]


def _interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.column_stack([first, second]).ravel()
