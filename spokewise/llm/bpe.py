"""Byte-level BPE encoding and decoding of full texts.

A regex pre-tokenises each text into pieces. Pieces missing from the task's cache are encoded by
the tree reduction in ``bpe_tree``. Merges never cross piece boundaries, so the encoded pieces are
simply concatenated, as are the token bytes when decoding.
"""

import os
from base64 import b64decode
from collections.abc import Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column

from spokewise.llm.batches import map_chunks, map_column, to_utf8_bytes
from spokewise.llm.bpe_tree import MergeTable, encode_pieces

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenisation pattern for this vocabulary. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PIECE_PATTERN = regex.compile(SPLIT_PATTERN)
_PIECE_BOUNDARY_PATTERN = regex.compile(r"\S(?=\s)|\p{L}(?=\P{L})")
_CHARACTERS_AT_ONCE = 1 << 20
_TOKEN_BATCH_SIZE = 1 << 12
_REMEMBERED_BYTES = 1 << 21
_TOKEN_ID_DTYPE = np.dtype("<i4")


class Tokenizer:
    """Rank-based BPE tokenizer that matches tiktoken on ordinary text.

    Ranks serve as token ids. They must be contiguous from 0, and every byte must be a token.
    """

    def __init__(self, ranks: dict[bytes, int]):
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("the ranks must number the tokens from 0, without gaps")
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("every single byte must have a rank")
        self.merges = MergeTable(ranks)
        self._tokens = pa.array(sorted(ranks, key=ranks.get))
        self._ids_of_piece: dict[str, bytes] = {}
        self._remembered_bytes = 0

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a ``.tiktoken`` file, defaulting to ``VOCABULARY_FILE`` in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb"
        ) as file:
            lines = filter(None, map(bytes.split, file))
            return cls({b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: str) -> np.ndarray:
        """Encode a single text as token ids."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Encode a batch of texts as token ids. Much faster than encoding them individually."""
        if sum(map(len, texts)) > _CHARACTERS_AT_ONCE:
            if mid := len(texts) // 2:
                return self.encode_all(texts[:mid]) + self.encode_all(texts[mid:])
            (text,) = texts
            if match := _PIECE_BOUNDARY_PATTERN.search(text, len(text) // 2):
                return [
                    np.concatenate(
                        self.encode_all([text[: match.end()], text[match.end() :]])
                    )
                ]
        split_texts = [_PIECE_PATTERN.findall(text, concurrent=False) for text in texts]
        self._remember(set(chain.from_iterable(split_texts)))
        get_ids = self._ids_of_piece.__getitem__
        return [
            np.frombuffer(b"".join(map(get_ids, pieces)), _TOKEN_ID_DTYPE)
            for pieces in split_texts
        ]

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes. Raise ``ValueError`` for out-of-vocabulary ids."""
        if len(ids) > _TOKEN_BATCH_SIZE:
            return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._tokens):
            raise ValueError("an id is not in the vocabulary")
        tokens = self._tokens.take(ids.astype(_TOKEN_ID_DTYPE, copy=False))
        return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()

    def _remember(self, pieces: set[str]) -> None:
        """Encode and cache any uncached pieces, clearing the cache first if it is full."""
        if self._remembered_bytes > _REMEMBERED_BYTES:
            self._ids_of_piece, self._remembered_bytes = {}, 0
        uncached = pieces.difference(self._ids_of_piece)
        piece_bytes = [piece.encode() for piece in uncached]
        ids, offsets = encode_pieces(piece_bytes, self.merges)
        packed = ids.astype(_TOKEN_ID_DTYPE).tobytes()
        spans = pairwise((offsets * _TOKEN_ID_DTYPE.itemsize).tolist())
        self._ids_of_piece.update(
            zip(uncached, [packed[start:end] for start, end in spans])
        )
        self._remembered_bytes += sum(map(len, piece_bytes))


def encode(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Encode text as token ids without special tokens. Null or empty text yields an empty array."""

    def encode_chunk(texts: list[bytes]) -> list[np.ndarray]:
        return tokenizer.encode_all([data.decode(errors="replace") for data in texts])

    return map_chunks(encode_chunk, to_utf8_bytes(text), "ARRAY<INT>")


def decode(ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode token id arrays to bytes, preserving nulls. The result may end mid-character."""
    return map_column(
        lambda row: None if row is None else tokenizer.decode(row), ids, "BINARY"
    )
