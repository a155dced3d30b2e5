"""An adaptive context-mixing range coder for blocks of token ids.

The probability of the next id mixes three predictions: the frequencies of all ids so far (order 0), the likely
successor of the last id (order 1), and the likely successor of the last two ids (order 2). The mixing
weights are also learned, separately for each confidence level of the two predicted ids.

Each block starts from an empty model, so it can be decoded independently. Its ids are split into lanes that
advance in lockstep and share the model, each with its own range coder, so one step across all lanes takes a few
vectorized operations. The block layout is little-endian:

    magic (4 bytes), id count, lane count, alphabet size, CRC-32 of the ids   (32 bits each)
    the number of code words in each lane, then the lanes' code words         (32 bits each)
    CRC-32 of all preceding bytes
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TRC1"
HEADER = "<4sIIII"
HEADER_BYTES = 20
TRAILER_BYTES = 4
MAX_ALPHABET = 1 << 20
# Long lanes amortize the 12-byte overhead per lane and give the model more steps in which to adapt.
LANE_IDS, MAX_LANES = 512, 1 << 14
WORD_BITS, WORD = 32, 1 << 32
PAIR_BITS, PAIR_MULTIPLIER = 18, 0x9E3B5
CONFIDENCE_BITS, MOST_CONFIDENT = 3, 7
# Order-0 frequencies sum to about FREQUENCY_SCALE * alphabet size. Weights are capped at MAX_ODDS times that sum.
FREQUENCY_SCALE, MAX_ODDS = 16, 100
RESCALE_STEPS = 64


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class ContextPredictor:
    """Tracks the likely next id and a confidence for each context, using a streaming majority vote."""

    def __init__(self, num_contexts: int):
        self._entries = np.zeros(num_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts, self._found = contexts, self._entries.take(contexts)
        self.ids, self.confidence = (
            self._found >> CONFIDENCE_BITS,
            self._found & MOST_CONFIDENT,
        )

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        """Increment confidence on a hit and decrement it on a miss. A miss at zero confidence replaces the id.

        If several lanes update the same context, the last write wins.
        """
        entries = self._found + (hit & (self.confidence < MOST_CONFIDENT)) - ~hit
        entries += ((ids << CONFIDENCE_BITS) - entries) * (
            ~hit & (self.confidence == 0)
        )
        self._entries.put(self._contexts, entries)


class MixingModel:
    """The adaptive model built by both encoder and decoder. Integer-only arithmetic keeps them in sync."""

    def __init__(self, alphabet_size: int, num_lanes: int):
        self._orders = ContextPredictor(alphabet_size), ContextPredictor(1 << PAIR_BITS)
        self._last = self._second_last = np.zeros(num_lanes, np.int64)
        self._seen = np.zeros(alphabet_size, np.int64)
        self._unscaled = []
        self._steps = 0
        # Outcome counts per confidence state: neither order hit, only order 1 hit, order 2 hit.
        self._outcomes = np.tile(np.array([4, 1, 1]), (2 << 2 * CONFIDENCE_BITS, 1))
        self._rescale()

    def _rescale(self) -> None:
        """Recompute the order-0 frequencies and mixing weights from the current counts."""
        alphabet_size = len(self._seen)
        scaled = 1 + self._seen * (FREQUENCY_SCALE * alphabet_size) // max(
            self._seen.sum(), 1
        )
        self._sum, self._frequencies = int(scaled.sum()), scaled.astype(np.uint32)
        self._starts, self._id_at = (np.cumsum(scaled) - scaled).astype(np.uint32), None
        odds = np.minimum(
            self._outcomes[:, 1:] * self._sum // self._outcomes[:, :1],
            MAX_ODDS * self._sum,
        )
        self._weight_tables = np.ascontiguousarray(odds.T, np.uint32)

    def predict(self) -> np.ndarray:
        """Start a step and return the sum of each lane's mixed frequencies."""
        order1, order2 = self._orders
        order1.look_up(self._last)
        order2.look_up(
            (self._second_last * PAIR_MULTIPLIER + self._last) & (1 << PAIR_BITS) - 1
        )
        state = (order1.confidence << CONFIDENCE_BITS | order2.confidence) << 1 | (
            order1.ids == order2.ids
        )
        self._state = state.astype(np.int64)
        self._weights = [table.take(self._state) for table in self._weight_tables]
        return self._weights[0] + self._weights[1] + self._sum

    def find(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain `points`. Subtracting the mixing weights leaves an order-0 lookup."""
        if self._id_at is None:
            alphabet_size = len(self._seen)
            self._id_at = np.repeat(
                np.arange(alphabet_size, dtype=np.min_scalar_type(alphabet_size)),
                self._frequencies,
            )
        (order1, order2), (order1_weight, order2_weight) = self._orders, self._weights
        start = self._starts.take(order2.ids) + order1_weight * (
            order1.ids <= order2.ids
        )
        points = points - np.minimum(np.maximum(points, start) - start, order2_weight)
        start = self._starts.take(order1.ids)
        points -= np.minimum(np.maximum(points, start) - start, order1_weight)
        return self._id_at.take(points, mode="clip").astype(np.int32)

    def settle(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Finish a step by updating the model with the observed ids. Return their interval starts and sizes."""
        self._second_last, self._last = self._last, ids.astype(np.int64)
        starts = self._starts.take(self._last)
        sizes = self._frequencies.take(self._last)
        hits = [predictor.ids == ids for predictor in self._orders]
        for predictor, weight, hit in zip(self._orders, self._weights, hits):
            starts += weight * (predictor.ids < ids)
            sizes += weight * hit
            predictor.learn(ids, hit)

        outcomes = self._state * 3 + ((hits[0] | hits[1]).view(np.uint8) + hits[1])
        self._outcomes += np.bincount(outcomes, minlength=self._outcomes.size).reshape(
            -1, 3
        )
        self._unscaled.append(self._last)
        self._steps += 1
        if self._steps % RESCALE_STEPS == 0 or self._steps.bit_count() == 1:
            self._seen += np.bincount(
                np.concatenate(self._unscaled), minlength=len(self._seen)
            )
            self._unscaled.clear()
            self._rescale()
        return starts, sizes


def encode_block(ids: np.ndarray) -> bytes:
    """Compress any number of token ids in the range 0 to `MAX_ALPHABET - 1`."""
    alphabet_size = int(ids.max(initial=0)) + 1
    if alphabet_size > MAX_ALPHABET or ids.min(initial=0) < 0:
        raise ValueError(f"token ids must lie between 0 and {MAX_ALPHABET - 1}")
    num_lanes = min(max(len(ids) // LANE_IDS, 1), MAX_LANES)
    num_steps = -(-len(ids) // num_lanes)
    ids_by_step = np.ascontiguousarray(
        np.pad(ids, (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T,
        np.int32,
    )

    model = MixingModel(alphabet_size, num_lanes)
    words = np.zeros((num_steps + 2) * num_lanes, np.uint32)
    low = np.zeros(num_lanes, np.uint64)
    width = np.full(num_lanes, WORD * WORD - 1, np.uint64)
    cursor = np.arange(num_lanes)
    for step_ids in ids_by_step:
        unit = width // model.predict()
        starts, sizes = model.settle(step_ids)
        new_low, width = low + unit * starts, unit * sizes
        carries = cursor[np.flatnonzero(new_low < low)]
        low = new_low
        while len(carries):
            carries -= num_lanes
            words[carries] += 1
            carries = carries[words[carries] == 0]
        renorm_lanes = np.flatnonzero(width < WORD)
        positions = cursor[renorm_lanes]
        pending = low[renorm_lanes]
        words[positions], cursor[renorm_lanes] = (
            pending >> WORD_BITS,
            positions + num_lanes,
        )
        low[renorm_lanes], width[renorm_lanes] = (
            pending << WORD_BITS,
            width[renorm_lanes] << WORD_BITS,
        )
    words[cursor], words[cursor + num_lanes] = low >> WORD_BITS, low & WORD - 1

    word_counts = cursor // num_lanes + 2
    payload = words.reshape(-1, num_lanes).T[
        np.arange(num_steps + 2) < word_counts[:, None]
    ]
    header = struct.pack(
        HEADER, MAGIC, len(ids), num_lanes, alphabet_size, ids_checksum(ids)
    )
    body = b"".join(
        [header, word_counts.astype("<u4").tobytes(), payload.astype("<u4").tobytes()]
    )
    return body + _checksum_trailer(body)


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raise `CorruptBlockError` if either checksum does not match."""
    body = memoryview(block)[:-TRAILER_BYTES]
    if (
        len(body) < HEADER_BYTES
        or body[:4] != MAGIC
        or block[-TRAILER_BYTES:] != _checksum_trailer(body)
    ):
        raise CorruptBlockError("the block's bytes don't match their checksum")
    _, num_ids, num_lanes, alphabet_size, checksum = struct.unpack_from(HEADER, body)
    word_counts, words = np.split(
        np.frombuffer(body, "<u4", offset=HEADER_BYTES).astype(np.uint32), [num_lanes]
    )

    model = MixingModel(alphabet_size, num_lanes)
    ids_by_step = np.empty((-(-num_ids // num_lanes), num_lanes), np.int32)
    cursor = np.cumsum(word_counts, dtype=np.int64) - word_counts + 2
    code_offset = words[cursor - 2].astype(np.uint64) << WORD_BITS | words[cursor - 1]
    width = np.full(num_lanes, WORD * WORD - 1, np.uint64)
    for step_ids in ids_by_step:
        unit = width // model.predict()
        step_ids[:] = model.find((code_offset // unit).astype(np.uint32))
        starts, sizes = model.settle(step_ids)
        code_offset -= unit * starts
        width = unit * sizes
        renorm_lanes = np.flatnonzero(width < WORD)
        positions = cursor[renorm_lanes]
        code_offset[renorm_lanes], cursor[renorm_lanes] = (
            code_offset[renorm_lanes] << WORD_BITS | words.take(positions, mode="clip"),
            positions + 1,
        )
        width[renorm_lanes] <<= WORD_BITS

    ids = ids_by_step.T.reshape(-1)[:num_ids]
    if ids_checksum(ids) != checksum:
        raise CorruptBlockError("the decoded ids don't match their checksum")
    return ids


def ids_checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


def _checksum_trailer(body: bytes | memoryview) -> bytes:
    return zlib.crc32(body).to_bytes(TRAILER_BYTES, "little")
