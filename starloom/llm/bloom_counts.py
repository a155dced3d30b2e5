"""A sharded log-frequency Bloom filter (Talbot and Osborne, 2007), stored alongside exact unigram counts.

The filter does not store counts directly. Each count is quantised to a level on a logarithmic scale, and the pairs
(n-gram, 1) to (n-gram, level) are inserted. A lookup probes successive levels until one misses, so there are no
false negatives, and the probability of overestimating a count falls with each additional level.

The upper 32 bits of a 64-bit key determine its shard, and the lowest bit is 0 for a unigram and 1 for a higher-order
n-gram. Within a shard, collisions on the lower 32 bits are far rarer than the filter's false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np

from starloom.llm.words import mix64

# An entry's bits share one 64-bit block, so a probe costs one memory read. The false positive rate is about 1%.
BITS_PER_ENTRY, BITS_PER_PROBE = 12, 5
SHARD_SCHEMA = "shard int, words binary, word_counts binary, filter binary"
SHARD_DATA_COLUMNS = ("words", "word_counts", "filter")


@dataclass(frozen=True)
class Quantiser:
    """Log-scale count quantiser. Level 1 is a count of 1; lower bounds grow by a factor of about `growth`."""

    growth: float = 1.5

    def floors(self) -> np.ndarray:
        """Return the minimum count for each level, starting at level 1."""
        exponents = np.arange(math.log(2**60, self.growth))
        return np.unique(np.ceil(self.growth**exponents).astype(np.int64))

    def levels(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.floors(), counts, side="right")

    def level_type(self) -> np.dtype:
        """Return the smallest dtype that holds every level: one byte, unless `growth` is close to 1."""
        return np.min_scalar_type(len(self.floors()))

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Dequantise each level to the geometric mean of its bounds, or 0 for level 0."""
        lower_bounds = self.floors().astype(np.float64)
        return np.concatenate(
            [[0], np.sqrt(lower_bounds[:-1] * (lower_bounds[1:] - 1))]
        ).take(levels, mode="clip")


def get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return each key's shard id. Keys are range-partitioned, so sorting by key also sorts by shard."""
    return ((keys >> 32) * shards >> 32).view(np.int64)


def get_shard_min_keys(shard_ids: np.ndarray, shards: int) -> np.ndarray:
    """Return the minimum key of each given shard."""
    return ((shard_ids.astype(np.uint64) << 32) + shards - 1) // shards << 32


def probe_keys(keys: np.ndarray, shards: int) -> np.ndarray:
    """Re-key higher-order n-grams by their left-shifted lower 32 bits, preserving the shard and type bit.

    Unigram keys are unchanged.
    """
    base_keys = (get_shard_min_keys(np.arange(shards), shards) | 1)[
        get_shard_ids(keys, shards)
    ]
    return np.where(
        is_unigram_key(keys),
        keys,
        base_keys + ((keys & 0xFFFFFFFE) << spare_bits(shards)),
    )


def spare_bits(shards: int) -> int:
    """Return how far a key's lower 32 bits can be shifted left while staying within its shard's range."""
    return 32 - shards.bit_length()


def is_unigram_key(keys: np.ndarray) -> np.ndarray:
    return keys & 1 == 0


def interleave_counts(
    keys: np.ndarray, unigram_counts: np.ndarray, ngram_counts: np.ndarray
) -> np.ndarray:
    """Combine unigram and higher-order n-gram counts into one array aligned with `keys`."""
    counts = np.zeros(len(keys))
    is_unigram = is_unigram_key(keys)
    counts[is_unigram], counts[~is_unigram] = unigram_counts, ngram_counts
    return counts


def build_bloom_filter(
    ngrams: np.ndarray, counts: np.ndarray, quantiser: Quantiser
) -> np.ndarray:
    """Build the Bloom filter for one shard, sized for its distinct n-grams and their counts."""
    levels = quantiser.levels(counts)
    bits = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        ngrams = ngrams[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(bits, *_get_probe_positions(ngrams, level, len(bits)))
    return bits


def concat_shards(shards: Iterable[Mapping]) -> dict:
    """Concatenate `SHARD_SCHEMA` rows into the data for one `CountTable`. Rows must be sorted by shard."""
    shard_data = {
        "numbers": [],
        "filter_sizes": [],
        **{name: bytearray() for name in SHARD_DATA_COLUMNS},
    }
    for shard in shards:
        shard_data["numbers"].append(shard["shard"])
        shard_data["filter_sizes"].append(len(shard["filter"]) // 8)
        for name in SHARD_DATA_COLUMNS:
            shard_data[name] += shard[name]
    return shard_data


class CountTable:
    """Count lookup table over some or all shards. Missing shards are treated as empty."""

    def __init__(self, shard_data: Mapping, shards: int, quantiser: Quantiser):
        self._shards, self._quantiser = shards, quantiser
        self._words = np.frombuffer(shard_data["words"], np.uint64)
        self._bits = np.frombuffer(shard_data["filter"], np.uint64)
        self._word_counts = np.frombuffer(shard_data["word_counts"], np.int64)
        self._sizes = np.zeros(shards, np.uint64)
        self._starts = np.zeros(shards, np.int64)
        self._sizes[shard_data["numbers"]] = shard_data["filter_sizes"]
        self._starts[shard_data["numbers"]] = np.cumsum(
            [0, *shard_data["filter_sizes"]]
        )[:-1]

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Return exact counts for unigrams and quantised counts for higher-order n-grams."""
        unigrams = keys[is_unigram_key(keys)]
        ngrams = keys[~is_unigram_key(keys)]
        levels = self.levels(ngrams, get_shard_ids(ngrams, self._shards))
        return interleave_counts(
            keys, self.word_counts(unigrams), self._quantiser.counts(levels)
        )

    def word_counts(self, unigrams: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(unigrams), np.int64)
        order = np.argsort(unigrams)
        if len(self._words):
            indices = np.minimum(
                np.searchsorted(self._words, unigrams[order]), len(self._words) - 1
            )
            counts[order] = self._word_counts[indices] * (
                self._words[indices] == unigrams[order]
            )
        return counts

    def levels(self, ngrams: np.ndarray, shards: np.ndarray) -> np.ndarray:
        """Return each n-gram's last level before a probe of its shard misses. Only the lower 32 key bits are used."""
        levels = np.zeros(len(ngrams), self._quantiser.level_type())
        active = np.flatnonzero(self._sizes[shards])
        for level in range(1, len(self._quantiser.floors())):
            block_indices, masks = _get_probe_positions(
                ngrams[active], level, self._sizes[shards[active]]
            )
            active = active[
                self._bits[self._starts[shards[active]] + block_indices] & masks
                == masks
            ]
            if not len(active):
                break
            levels[active] = level
        return levels


def _get_probe_positions(
    ngrams: np.ndarray, level: int, num_blocks: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit block index and bit mask for each n-gram at the given level."""
    hashes = mix64(ngrams.astype(np.uint32).astype(np.uint64) | level << 32)
    masks = np.zeros(len(ngrams), np.uint64)
    for bit in range(BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> 6 * bit & 63)
    return ((hashes >> 32) * num_blocks >> 32).view(np.int64), masks
