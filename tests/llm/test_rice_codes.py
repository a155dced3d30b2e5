"""Test that Rice coding of integer rows is lossless and compact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.ragged import RaggedArray
from starloom.llm.rice_codes import decode_rows, encode_rows

ROWS_STRATEGY = st.lists(
    st.sampled_from([1, 9, 32, 63]).flatmap(
        lambda bits: st.lists(st.integers(0, 2**bits - 1))
    )
)


@settings(deadline=None, database=None, max_examples=300)
@given(ROWS_STRATEGY, st.booleans())
def test_arbitrary_rows_round_trip(rows, ascending):
    rows = list(map(sorted, rows)) if ascending else rows
    encoded = encode_rows(
        RaggedArray.from_arrow(pa.array(rows, pa.list_(pa.uint64()))), ascending
    )
    assert (
        decode_rows(pa.chunked_array([encoded[:1], encoded[1:]]), ascending)
        .to_arrow()
        .to_pylist()
        == rows
    )


def test_long_sorted_rows_compress_to_near_delta_size_and_decode_in_any_order():
    values = np.sort(
        np.random.default_rng(1).integers(2**31, size=(30, 2**12), dtype=np.uint64)
    )
    encoded = encode_rows(RaggedArray.of_matrix(values), ascending=True)
    assert 8 * encoded.nbytes / values.size < 31 - 12 + 2
    assert (
        decode_rows(pa.chunked_array([encoded[::-1]]), ascending=True).values
        == values[::-1].reshape(-1)
    ).all()
