"""Vectorised word tokenisation and hashing that avoids creating a Python object per word.

Words are delimited by ASCII whitespace.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

_BLOCK_BYTES = 8
_LONG_WORD_BYTES = 4 * _BLOCK_BYTES
_PREFIX_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_BLOCK_BYTES + 1)], np.uint64
)


def is_space(data: bytes) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes in ``data``."""
    values = np.frombuffer(data, np.uint8)
    return (values == ord(" ")) | ((values >= ord("\t")) & (values <= ord("\r")))


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every full word, in input order, and the word count per text."""
    data = b" ".join([b"", *texts, b" " * _BLOCK_BYTES])
    space_mask = is_space(data)
    boundaries = np.flatnonzero(space_mask[:-1] != space_mask[1:])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    blocks = np.ndarray(len(data) - _BLOCK_BYTES + 1, "<u8", data, strides=(1,))

    def read_block(word_indices: np.ndarray | slice, offset: int) -> np.ndarray:
        masks = _PREFIX_MASKS.take(lengths[word_indices] - offset, mode="clip")
        return blocks[starts[word_indices] + offset] & masks

    hashes = _mix(read_block(slice(None), 0)) + lengths.view(np.uint64)
    remaining = np.flatnonzero(lengths > _BLOCK_BYTES)
    for offset in range(_BLOCK_BYTES, _LONG_WORD_BYTES, _BLOCK_BYTES):
        hashes[remaining] = _mix(
            _mix(hashes[remaining]) ^ read_block(remaining, offset)
        )
        remaining = remaining.compress(lengths[remaining] > offset + _BLOCK_BYTES)
    spans = zip(starts[remaining].tolist(), lengths[remaining].tolist())
    long_words = (data[start : start + length] for start, length in spans)
    hashes[remaining] = np.fromiter(map(xxh3_64_intdigest, long_words), np.uint64)
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return _mix(hashes), np.diff(np.searchsorted(starts, text_ends), prepend=0)


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser (Steele, Lea and Flood, 2014) in place."""
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
