"""Rice coding of integer rows into compact binary values. Unlike general-purpose compression, it suits tiny rows.

A row uses at most log2(mean) + 3 bits per value. Each encoded row has a header with the row size and a bit width,
then that many low bits of each value (the remainders), then the quotients in unary from the next byte boundary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from starloom.llm.ragged import RaggedArray, concat_ranges
from starloom.llm.tasks import slices
from starloom.llm.words import as_byte_arrays

HEADER_DTYPE = np.dtype([("size", "<u4"), ("width", "u1")])
# Number of values processed per batch, chosen to keep the working set in the CPU cache.
VALUES_PER_SLICE = 1 << 15


def encode_rows(rows: RaggedArray, ascending: bool = False) -> pa.Array:
    """Encode each row of integers (0 to 2**63 - 1) as a binary value. With `ascending`, rows are delta-encoded."""
    chunks = (
        _encode(_slice_rows(rows, batch), ascending)
        for batch in slices(rows.sizes() + 1, VALUES_PER_SLICE)
    )
    return pa.concat_arrays([pa.array([], pa.binary()), *chunks])


def decode_rows(blobs: pa.ChunkedArray, ascending: bool = False) -> RaggedArray:
    """Decode the output of `encode_rows` into rows of unsigned 64-bit integers."""
    encoded = as_byte_arrays(blobs.combine_chunks())
    headers = encoded.values[_header_positions(encoded)].view(HEADER_DTYPE)
    sizes = headers["size"].astype(np.int64)
    widths = headers["width"]
    batches = slices(sizes + 1, VALUES_PER_SLICE)
    chunks = (
        _decode(_slice_rows(encoded, batch), sizes[batch], widths[batch], ascending)
        for batch in batches
    )
    return RaggedArray.of_sizes(
        np.concatenate([np.zeros(0, np.uint64), *chunks]), sizes
    )


def _encode(rows: RaggedArray, ascending: bool) -> pa.Array:
    values = rows.values.astype(np.uint64)
    sizes = rows.sizes()
    row_starts = rows.offsets[:-1][sizes > 0]
    means = np.ones(len(rows))
    if ascending:
        values[1:] = np.diff(values)
        values[row_starts] = rows.values[row_starts]
    means[sizes > 0] = (
        np.add.reduceat(values.view(np.int64), row_starts, dtype=np.float64)
        / sizes[sizes > 0]
    )
    widths = np.log2(np.maximum(means, 1)).astype(np.uint8)
    value_widths = np.repeat(widths.astype(np.uint64), sizes)
    quotients = values >> value_widths
    unary_ends = np.append(0, np.cumsum(quotients.view(np.int64) + 1))
    fixed_bytes = _fixed_bytes(sizes, widths)
    offsets = np.append(
        0, np.cumsum(fixed_bytes + (np.diff(unary_ends[rows.offsets]) + 7) // 8)
    )

    bits = np.zeros(64 * (offsets[-1] // 8 + 2), bool)
    bits[
        unary_ends[1:]
        + np.repeat(
            8 * (offsets[:-1] + fixed_bytes) - unary_ends[rows.offsets[:-1]] - 1, sizes
        )
    ] = True
    encoded = RaggedArray(
        np.packbits(bits, bitorder="little"), offsets.astype(np.int32)
    )
    encoded.values[_header_positions(encoded)] = np.rec.fromarrays(
        [sizes, widths], HEADER_DTYPE
    ).view(np.uint8, np.ndarray)
    if widths.any():
        words = encoded.values.view("<u8")
        remainders = values - (quotients << value_widths)
        word_index, shift = _low_bit_positions(encoded, sizes, value_widths)
        np.add.at(words, word_index, remainders << shift)
        np.add.at(words[1:], word_index, remainders >> 1 >> 63 - shift)
    return pa.Array.from_buffers(
        pa.binary(),
        len(rows),
        [None, *map(pa.py_buffer, (encoded.offsets, encoded.values))],
    )


def _decode(
    encoded: RaggedArray, sizes: np.ndarray, widths: np.ndarray, ascending: bool
) -> np.ndarray:
    fixed_bytes = _fixed_bytes(sizes, widths)
    row_starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    unary_bytes = encoded.sizes() - fixed_bytes
    unary = RaggedArray.of_sizes(
        encoded.values[concat_ranges(encoded.offsets[:-1] + fixed_bytes, unary_bytes)],
        unary_bytes,
    )
    stop_positions = np.flatnonzero(
        np.unpackbits(unary.values, bitorder="little").view(bool)
    )
    quotients = np.diff(stop_positions, prepend=-1) - 1
    quotients[row_starts] = (
        stop_positions[row_starts] - 8 * unary.offsets[:-1][sizes > 0]
    )
    values = quotients.view(np.uint64)
    if widths.any():
        words = np.pad(encoded.values, (0, 16 - len(encoded.values) % 8)).view("<u8")
        value_widths = np.repeat(widths.astype(np.uint64), sizes)
        word_index, shift = _low_bit_positions(encoded, sizes, value_widths)
        low_bits = words[word_index] >> shift | words[1:][word_index] << 1 << 63 - shift
        values = values << value_widths | low_bits & (np.uint64(1) << value_widths) - 1
    if ascending:
        values[row_starts[1:]] -= np.add.reduceat(values, row_starts)[:-1]
        return np.cumsum(values)
    return values


def _slice_rows(rows: RaggedArray, row_slice: slice) -> RaggedArray:
    offsets = rows.offsets[row_slice.start : row_slice.stop + 1]
    return RaggedArray(rows.values[offsets[0] : offsets[-1]], offsets - offsets[0])


def _header_positions(encoded: RaggedArray) -> np.ndarray:
    return concat_ranges(
        encoded.offsets[:-1], np.full(len(encoded), HEADER_DTYPE.itemsize)
    )


def _fixed_bytes(sizes: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Return the number of bytes used by each row's header and remainders."""
    return HEADER_DTYPE.itemsize + (sizes * widths + 7) // 8


def _low_bit_positions(
    encoded: RaggedArray, sizes: np.ndarray, value_widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit word index and bit offset at which each value's remainder starts."""
    bit_offsets = concat_ranges(np.zeros_like(sizes), sizes) * value_widths.view(
        np.int64
    )
    bit_offsets += np.repeat(
        8 * (encoded.offsets[:-1].astype(np.int64) + HEADER_DTYPE.itemsize), sizes
    )
    return bit_offsets >> 6, bit_offsets.view(np.uint64) & 63
