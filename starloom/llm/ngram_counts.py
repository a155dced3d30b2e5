"""Corpus-wide word and n-gram counting into `bloom_counts` shards."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.llm.bloom_counts import (
    SHARD_DATA_COLUMNS,
    SHARD_SCHEMA,
    Quantiser,
    build_bloom_filter,
    is_unigram_key,
    get_shard_ids,
)
from starloom.llm.ragged import RaggedArray, concat_ranges
from starloom.llm.tasks import map_texts, text_slices
from starloom.llm.words import GOLDEN, as_byte_arrays, hash_words, mix64

# The hash of the end-of-text token, and the sentinel key for an n-gram that would extend past the start of a text.
END, NO_NGRAM = GOLDEN, 1
COUNT_BATCH_BYTES = 6 << 20
PARTIAL_COUNTS_SCHEMA = (
    "shard int, words binary, ngrams binary, word_counts binary, ngram_counts binary"
)


def tokenize_texts(texts: pa.Array) -> RaggedArray:
    """Lowercase ASCII letters, split on ASCII whitespace, hash the words and append an end token to each text."""
    words = hash_words(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    return RaggedArray.of_sizes(
        np.insert(words.values, words.offsets[1:], END), words.sizes() + 1
    )


def ngram_keys(tokens: RaggedArray, order: int) -> np.ndarray:
    """Return a matrix whose row n - 1 holds the key of the n-gram ending at each token.

    Each text is treated as if preceded by an end token.
    """
    positions = concat_ranges(np.zeros(len(tokens), np.int64), tokens.sizes())
    keys = np.empty((order, len(positions)), np.uint64)
    hashes = tokens.values
    keys[0] = hashes >> 1 << 1
    for context_length in range(1, order):
        hashes = mix64(np.roll(hashes, 1) * GOLDEN + tokens.values)
        keys[context_length] = hashes | 1
        keys[context_length, positions < context_length - 1] = NO_NGRAM
    return keys


def count_distinct_keys(
    texts: pa.Array, order: int, transform_keys: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Apply `transform_keys` to all word and n-gram keys, and return the sorted distinct results with their counts."""
    parts = (
        ngram_keys(tokenize_texts(texts[part]), order) for part in text_slices(texts)
    )
    return np.unique(
        np.concatenate([transform_keys(part[part != NO_NGRAM]) for part in parts]),
        return_counts=True,
    )


def split_keys_by_shard(
    keys: np.ndarray, shards: int
) -> tuple[np.ndarray, RaggedArray, RaggedArray]:
    """Partition sorted keys into shard ids, with one row of word keys and one of longer n-gram keys per shard."""
    shard_ids = get_shard_ids(keys, shards)
    distinct_shard_ids = shard_ids[np.diff(shard_ids, prepend=-1) > 0]
    keys_by_shard = RaggedArray(
        keys, np.append(np.searchsorted(shard_ids, distinct_shard_ids), len(keys))
    )
    return (
        distinct_shard_ids,
        keys_by_shard.where(is_unigram_key(keys)),
        keys_by_shard.where(~is_unigram_key(keys)),
    )


def build_count_shards(
    texts: DataFrame,
    order: int,
    shards: int,
    quantiser: Quantiser,
    shard_range: range,
    n_partitions: int,
) -> DataFrame:
    """Build the shards in `shard_range` as `SHARD_SCHEMA` rows, across `n_partitions` partitions.

    Counts are pre-aggregated map-side, so frequent words do not skew the shuffle. For higher-order n-grams, only
    the low 32 bits of the key are shuffled.
    """

    def filter_to_shard_range(keys: np.ndarray) -> np.ndarray:
        shard_ids = get_shard_ids(keys, shards)
        return keys.compress(
            (shard_range.start <= shard_ids) & (shard_ids < shard_range.stop)
        )

    def count_batch(batch: pa.RecordBatch) -> list:
        keys, counts = count_distinct_keys(batch["text"], order, filter_to_shard_range)
        shard_ids, words, ngrams = split_keys_by_shard(keys, shards)
        uint32_parts = (
            part.astype(np.uint32)
            for part in (
                ngrams.values,
                counts[is_unigram_key(keys)],
                counts[~is_unigram_key(keys)],
            )
        )
        return [
            shard_ids,
            *map(
                packed,
                (words.values, *uint32_parts),
                2 * (words.offsets[:-1], ngrams.offsets[:-1]),
            ),
        ]

    def merge_partial_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        words = CountAccumulator(np.uint64)
        ngrams = CountAccumulator(np.uint32)
        for batch in batches:
            words.add(batch["words"], batch["word_counts"])
            ngrams.add(batch["ngrams"], batch["ngram_counts"])
        parts = *words.totals(), build_bloom_filter(*ngrams.totals(), quantiser)
        yield pa.record_batch(
            [pa.array(key), *([part.tobytes()] for part in parts)],
            ["shard", *SHARD_DATA_COLUMNS],
        )

    partial_counts = map_texts(
        texts, count_batch, PARTIAL_COUNTS_SCHEMA, COUNT_BATCH_BYTES
    )
    return (
        partial_counts.repartition(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(merge_partial_counts, SHARD_SCHEMA)
    )


class CountAccumulator:
    """Sums partial counts by key, using memory proportional to the number of distinct keys."""

    def __init__(self, key_type: type):
        self._key_type = key_type
        self._keys = [np.zeros(0, key_type)]
        self._counts = [np.zeros(0, np.int64)]

    def add(self, keys: pa.Array, counts: pa.Array) -> None:
        if sum(map(len, self._keys)) > 2 * len(self._keys[0]):
            self.totals()
        self._keys.append(unpack_blobs(keys, self._key_type))
        self._counts.append(unpack_blobs(counts, np.uint32))

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge the buffered counts and return the sorted distinct keys with their totals."""
        keys, inverse = np.unique(np.concatenate(self._keys), return_inverse=True)
        counts = np.bincount(inverse, np.concatenate(self._counts)).astype(np.int64)
        self._keys, self._counts = [keys], [counts]
        return keys, counts


def packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split `values` at `starts` and pack each slice into a binary value, which Spark shuffles as an opaque blob."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def unpack_blobs(blobs: pa.Array, dtype: type) -> np.ndarray:
    """Return the contents of all binary values as one flat array of `dtype`."""
    return as_byte_arrays(blobs).values.view(dtype)
