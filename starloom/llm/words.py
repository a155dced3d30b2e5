"""Vectorized tokenization and shingling with platform-independent 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.ragged import RaggedArray, concat_ranges

SHINGLE_WORDS = 5
# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
SECOND_MULTIPLIER = 0x94D049BB133111EB
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def as_byte_arrays(strings: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes of each string or binary value."""
    binary = strings.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return RaggedArray(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string by summing the hashes of all its 8-byte chunks, each salted with its offset."""
    string_bytes = as_byte_arrays(strings)
    padded = np.concatenate([string_bytes.values, np.zeros(8, np.uint8)])
    chunk_view = np.ndarray(len(string_bytes.values) + 1, "<u8", padded, strides=1)
    starts = string_bytes.offsets[:-1]
    sizes = string_bytes.sizes()
    hashes = (
        mix64(chunk_view[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * GOLDEN
    )

    multi_chunk_rows = np.flatnonzero(sizes > 8)
    num_extra_chunks = (sizes[multi_chunk_rows] - 1) // 8
    row_indices = np.repeat(multi_chunk_rows, num_extra_chunks)
    offsets = 8 * concat_ranges(np.ones_like(num_extra_chunks), num_extra_chunks)
    chunks = (
        chunk_view[starts[row_indices] + offsets]
        & LOW_BYTE_MASKS[np.minimum(sizes[row_indices] - offsets, 8)]
    )
    np.add.at(
        hashes, row_indices, mix64(mix64(chunks) + offsets.astype(np.uint64) * GOLDEN)
    )
    return mix64(hashes)


def hash_words(word_lists: pa.ListArray) -> RaggedArray:
    """Hash the words in each list, dropping the empty strings that splitting leaves at either end."""
    words = word_lists.flatten()
    hashes = RaggedArray.of_sizes(
        hash_strings(words), word_lists.value_lengths().to_numpy()
    )
    return hashes.where(pc.binary_length(words).to_numpy() > 0)


def tokenize_on_whitespace(texts: pa.Array) -> RaggedArray:
    """Lowercase each text, split it on whitespace and return the word hashes."""
    return hash_words(pc.utf8_split_whitespace(pc.utf8_lower(texts)))


def extract_alphanumeric_words(texts: pa.Array) -> pa.ListArray:
    """Extract lowercased runs of Unicode letters, combining marks and digits."""
    return pc.utf8_split_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
    )


def hash_shingles(words: RaggedArray, shingle_size: int) -> RaggedArray:
    """Hash each window of `shingle_size` consecutive words, in order. Shorter texts produce no shingles."""
    padded = np.concatenate([words.values, np.zeros(shingle_size, np.uint64)])
    hashes = words.values.copy()
    for offset in range(1, shingle_size):
        hashes *= GOLDEN
        hashes += padded[offset : offset + len(hashes)]
    shingle_counts = np.maximum(words.sizes() - shingle_size + 1, 0)
    return RaggedArray.of_sizes(
        mix64(hashes[concat_ranges(words.offsets[:-1], shingle_counts)]), shingle_counts
    )
