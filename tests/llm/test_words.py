"""Test the array helpers against pure Python equivalents."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.ragged import RaggedArray
from starloom.llm.tasks import bounded_sample, slices
from starloom.llm.words import hash_strings, tokenize_on_whitespace, hash_shingles

fast_settings = settings(max_examples=60, deadline=None, database=None)


@fast_settings
@given(st.lists(st.text("ab\0é", max_size=30), max_size=20))
def test_hashes_are_position_independent_and_equal_only_for_equal_strings(strings):
    batch_hashes = hash_strings(
        pa.array(["padding", *strings], pa.string())[1:]
    ).tolist()
    assert batch_hashes == [hash_strings(pa.array([value]))[0] for value in strings]
    assert len(set(batch_hashes)) == len(set(strings))


@fast_settings
@given(st.lists(st.text("aAb \n", max_size=25), max_size=8))
def test_shingles_match_word_ngrams_within_each_text(texts):
    hashes = hash_shingles(tokenize_on_whitespace(pa.array(texts, pa.string())), 3)
    ngrams_by_text = [
        list(zip(words, words[1:], words[2:]))
        for words in (text.lower().split() for text in texts)
    ]
    all_ngrams = [ngram for ngrams in ngrams_by_text for ngram in ngrams]
    assert hashes.sizes().tolist() == list(map(len, ngrams_by_text))
    assert (
        len(set(zip(all_ngrams, hashes.values)))
        == len(set(all_ngrams))
        == len(set(hashes.values))
    )


@fast_settings
@given(st.lists(st.lists(st.integers(0, 3), max_size=6), max_size=6))
def test_tally_counts_values_per_row(rows):
    distinct, counts = RaggedArray.from_arrow(
        pa.array(rows, pa.list_(pa.int64()))
    ).tally()
    expected = [
        (row_index, *entry)
        for row_index, row in enumerate(rows)
        for entry in sorted(Counter(row).items())
    ]
    assert list(zip(distinct.owners(), distinct.values, counts)) == expected


def test_slices_cover_all_rows_without_splitting_any():
    assert list(slices(np.array([4, 4, 4, 50, 1, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(slices(np.zeros(0, int), 10)) == []


def test_bounded_sample_is_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 5000, 1, num_partitions), 40).to_pylist()
        for num_partitions in (1, 7)
    )
    assert first == second and len(first) == 40
    assert len(bounded_sample(spark.range(30), 40)) == 30
