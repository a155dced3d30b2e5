"""Byte-level BPE within a task: splitting text into pieces, merging their bytes by rank, and decoding."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex

from starloom.llm.ragged import RaggedArray
from starloom.llm.words import as_byte_arrays

# The usual split pattern of byte-level vocabularies: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Pieces of up to this many bytes are merged all together, longer ones one by one with a heap.
SHORT_PIECE_LIMIT = 48
NO_MERGE = np.iinfo(np.int32).max


class BytePairTokenizer:
    """A vocabulary given as a rank file: per line, a token in Base64 and its rank, which is also its id."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        lines = (line.split() for line in rank_file.splitlines() if line)
        self._ranks = ranks = {
            base64.b64decode(token): int(rank) for token, rank in lines
        }
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array([*merges.values(), NO_MERGE])

    def split(self, text: str) -> list[str]:
        """The pieces of a text. The pattern must match every character, capture nothing and not look behind."""
        return self._pattern.findall(text)

    def encode(self, piece_lists: Sequence[Sequence[str]]) -> RaggedArray:
        """The ids of each list of pieces. Every distinct piece is merged once."""
        pieces = pa.array(
            list(chain.from_iterable(piece_lists)), pa.string()
        ).dictionary_encode()
        ids = self._merge(as_byte_arrays(pieces.dictionary)).take(
            pieces.indices.to_numpy()
        )
        return ids.joined(np.cumsum([0, *map(len, piece_lists)]))

    def decode(self, ids: RaggedArray) -> pa.Array:
        """The raw bytes of each row's tokens, one after the other. They needn't be whole characters."""
        tokens = self._tokens.take(ids.values)
        if tokens.null_count:
            raise IndexError("an id isn't in the vocabulary")
        decoded = as_byte_arrays(tokens).joined(ids.offsets)
        return pa.array([row.tobytes() for row in decoded.rows()], pa.binary())

    def _merge(self, pieces: RaggedArray) -> RaggedArray:
        """In each piece, join the leftmost neighbours of lowest rank until none have a rank.

        A token's id is kept at the place of its first byte; bytes that were merged away get -1.
        """
        ids = self._byte_ids[pieces.values]
        sizes = pieces.sizes()
        for number in np.flatnonzero(sizes > SHORT_PIECE_LIMIT):
            RaggedArray(ids, pieces.offsets).row(number)[:] = self._merge_long(
                pieces.row(number).tobytes()
            )

        unfinished = RaggedArray(np.arange(len(ids)), pieces.offsets).take(
            np.flatnonzero(sizes <= SHORT_PIECE_LIMIT)
        )
        while len(unfinished):
            places = unfinished.values
            tokens = ids[unfinished.values]
            ranks = self._merged[
                self._pairs.get_indexer(tokens << 32 | np.roll(tokens, -1))
            ]
            ranks[unfinished.offsets[1:] - 1] = NO_MERGE
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), unfinished.offsets[:-1]
            )
            merging = np.flatnonzero(best >> 32 != NO_MERGE)
            merged, left = np.divmod(best[merging], 1 << 32)
            ids[places[left]], ids[places[left + 1]] = merged, -1
            unfinished = unfinished.where(ids[places] >= 0).take(merging)
        return RaggedArray(ids.astype(np.int32), pieces.offsets).where(ids >= 0)

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same for one piece, in time n log n. Offers whose neighbours have since changed are skipped."""
        size = len(piece)
        end_of = list(range(1, size + 1))
        start_before = list(range(-1, size))
        offers = []

        def offer(start: int) -> None:
            if start >= 0 and (middle := end_of[start]) < size:
                if (rank := self._ranks.get(piece[start : end_of[middle]])) is not None:
                    heapq.heappush(offers, (rank, start, middle, end_of[middle]))

        for start in range(size):
            offer(start)
        while offers:
            _, start, middle, end = heapq.heappop(offers)
            if end_of[start] == middle and end_of[middle] == end:
                end_of[start], end_of[middle], start_before[end] = end, 0, start
                offer(start_before[start])
                offer(start)
        return [
            self._ranks[piece[start:end]] if end else -1
            for start, end in enumerate(end_of)
        ]
