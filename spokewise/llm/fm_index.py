"""An FM-index over one shard of word sequences, with NumPy search vectorised across sequences.

The index (Ferragina and Manzini, 2000) stores neither the text nor its suffix array. It holds the
Burrows-Wheeler transform, compressed to within one bit per word of its entropy, and the longest
common prefix (LCP) array. Matching statistics follow Ohlebusch, Gog and Kügel (2010).
"""

import numpy as np

END = 0


class FMIndex:
    """An index over sequences of positive symbols, concatenated with ``END`` after each.

    ``doubled`` flags the symbols of sequences that represent two or more identical sequences.
    """

    def __init__(self, symbols: np.ndarray, doubled: np.ndarray):
        suffix_array, lcp = _build_suffix_and_lcp_arrays(symbols)
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._doubled = _BitVector(doubled[suffix_array])
        self._common = _MinSegmentTree(np.pad(lcp, 1))

    def matching_statistics(self, symbols: np.ndarray, min_count: int) -> np.ndarray:
        """Return the longest match length from each position with at least ``min_count`` hits.

        ``symbols`` must use the same layout and alphabet as the indexed sequences. Backward search
        extends each match by the preceding symbol when possible, and otherwise truncates it on the
        right until more suffixes share it.
        """
        lengths = np.zeros(len(symbols), np.int64)
        position = np.flatnonzero(symbols == END) - 1
        match_len = np.zeros_like(position)
        intervals = np.stack([match_len, match_len + self._size])
        while (active := symbols[position] != END).any():
            position = position[active]
            match_len = match_len[active]
            intervals = intervals.compress(active, axis=1)
            extended = self._preceding.sorted_rank(symbols[position], intervals)
            weighted_start, weighted_end = extended + self._doubled.rank(extended)
            can_extend = weighted_end - weighted_start >= min_count
            must_shorten = ~can_extend & (match_len > 0)
            intervals = np.where(can_extend, extended, intervals)
            match_len = match_len + can_extend
            intervals[:, must_shorten], match_len[must_shorten] = self._shorten(
                *intervals[:, must_shorten]
            )
            lengths[position] = match_len
            position -= ~must_shorten
        return lengths

    def _shorten(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval and length of each match's longest prefix shared by more suffixes."""
        length = np.maximum(self._common[start], self._common[end])
        bound = np.maximum(length, 1)
        start = np.where(length, self._common.nearest_below(start, bound, -1), 0)
        end = np.where(length, self._common.nearest_below(end, bound, +1), self._size)
        return np.stack([start, end]), length


class _BitVector:
    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_through = np.cumsum(np.bitwise_count(self._words), dtype=np.int32)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_index = positions >> 6
        upper_bits = self._words.take(word_index) >> (positions & 63).view(np.uint64)
        return self._ones_through.take(word_index) - np.bitwise_count(upper_bits)


class WaveletTree:
    """A pointerless Huffman-shaped wavelet tree (Claude, Navarro and Ordóñez, 2015).

    The nodes of each level are concatenated into one bit vector. Frequent symbols have shallow
    leaves and use no space in deeper levels.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols, minlength=2)
        self._depths = _huffman_depths(counts)
        self._paths = _assign_leaf_codes(self._depths)
        self._levels, self.bits = [], 0
        codes = self._paths[symbols]
        for level in range(self._depths.max()):
            codes = codes[: counts[self._depths > level].sum()]
            goes_right = codes & (1 << level) > 0
            left = codes.compress(~goes_right)
            right = codes.compress(goes_right)
            self._levels.append((_BitVector(goes_right), len(left)))
            self.bits += len(codes)
            codes = np.concatenate([left, right])
        leaf_starts = self._descend(np.arange(len(counts)), np.zeros_like(counts))
        self._offsets = (np.cumsum(counts) - counts - leaf_starts).astype(np.int32)

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (LF mapping)."""
        return self._offsets[symbols] + self._descend(symbols, positions)

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each position to its symbol's leaf. Sorting by depth keeps active queries contiguous."""
        depth_order = np.argsort(self._depths[symbols], kind="stable")
        symbols = symbols[depth_order]
        mapped = positions.take(depth_order, axis=-1)
        finished_counts = np.cumsum(np.bincount(self._depths[symbols]))[:-1]
        codes = self._paths[symbols].astype(np.int64)
        for level, (n_finished, (goes_right, left_size)) in enumerate(
            zip(finished_counts, self._levels)
        ):
            active = mapped[..., n_finished:]
            branch_bits = codes[n_finished:] >> level & 1
            right = goes_right.rank(active).astype(np.int64)
            # Use branchless arithmetic to avoid frequent branch mispredictions.
            active -= right
            right += left_size
            right -= active
            right *= branch_bits
            active += right
        inverse_order = np.empty_like(depth_order)
        inverse_order[depth_order] = np.arange(len(inverse_order))
        return mapped.take(inverse_order, axis=-1)


def _huffman_depths(counts: np.ndarray) -> np.ndarray:
    """Compute Huffman code lengths. Each pass pairs all trees no heavier than the lightest pair."""
    weights, tree_ids = counts, np.arange(len(counts))
    depths = np.zeros(len(counts), np.uint8)
    while len(weights) > 1:
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        tree_ranks = np.argsort(order)[tree_ids]
        n_pairs = np.searchsorted(weights, weights[0] + weights[1], "right") // 2
        is_paired = tree_ranks < 2 * n_pairs
        depths += is_paired
        tree_ids = np.where(is_paired, tree_ranks // 2, tree_ranks - n_pairs)
        weights = np.append(
            weights[: 2 * n_pairs].reshape(-1, 2).sum(axis=1), weights[2 * n_pairs :]
        )
    return depths


def _assign_leaf_codes(depths: np.ndarray) -> np.ndarray:
    """Assign LSB-first codes of the given lengths, placing the leaves last in each level."""
    codes = np.zeros(len(depths), np.int64)
    nodes = np.zeros(1, np.int64)
    for level in range(depths.max()):
        children = np.append(nodes, nodes + (1 << level))
        is_leaf = depths == level + 1
        nodes, codes[is_leaf] = np.split(children, [len(children) - is_leaf.sum()])
    return codes.astype(np.min_scalar_type(codes.max()))


class _MinSegmentTree:
    """A range-minimum segment tree over small integers. The first and last values must be zero."""

    def __init__(self, values: np.ndarray):
        self._leaves = 1 << len(values).bit_length()
        values = values.astype(np.min_scalar_type(values.max()))
        levels = [np.pad(values, (0, self._leaves - len(values)))]
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        self._nodes = np.pad(np.concatenate(levels[::-1]), (1, 0))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._nodes[positions + self._leaves]

    def nearest_below(
        self, positions: np.ndarray, bound: np.ndarray, step: int
    ) -> np.ndarray:
        """Find the first index with a value below ``bound``, from each position in direction ``step``."""
        node = positions + self._leaves
        pending = np.arange(len(node))
        while len(pending := pending[self._nodes[node[pending]] >= bound[pending]]):
            boundary = node[pending] + (step > 0)
            node[pending] = boundary // (boundary & -boundary) - (step < 0)
        pending = np.arange(len(node))
        while len(pending := pending[node[pending] < self._leaves]):
            near_child = 2 * node[pending] + (step < 0)
            node[pending] = near_child + step * (
                self._nodes[near_child] >= bound[pending]
            )
        return node - self._leaves


def _build_suffix_and_lcp_arrays(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with the LCP array of adjacent suffixes.

    Each ``END`` sorts as a distinct symbol, so matches never cross sequence boundaries.
    A suffix's rank is the first row of its tie group, and only tied rows are sorted again.
    """
    is_end = symbols == END
    keys = np.where(is_end, np.cumsum(is_end), symbols + is_end.sum())
    suffix_array = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    rank, passes = np.zeros(len(symbols), np.int32), []
    while len(tied):
        key_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array.take(tied.take(key_order))
        is_boundary = np.diff(keys.take(key_order), prepend=-1, append=-1) != 0
        rank[suffixes] = group_starts = np.maximum.accumulate(tied * is_boundary[:-1])
        passes.append((rank.copy(), tied.compress(~is_boundary[1:]).astype(np.int32)))
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        next_rank = rank.take(suffixes.take(still_tied) + (1 << len(passes) - 1))
        tied = tied.take(still_tied)
        keys = group_starts.take(still_tied) << 32 | next_rank
    lcp = np.zeros(len(suffix_array) - 1, np.int64)
    for power, (rank, rows) in reversed(list(enumerate(passes))):
        prefix_len = lcp.take(rows)
        left_rank, right_rank = (
            rank.take(suffix_array.take(rows + step) + prefix_len) for step in (0, 1)
        )
        lcp[rows] = prefix_len + (left_rank == right_rank) * (1 << power)
    return suffix_array, lcp
