"""A caching wrapper around the `tokenizers` library that encodes each distinct word only once."""

from __future__ import annotations

import os
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starloom.llm.ragged import RaggedArray
from starloom.llm.words import as_byte_arrays

REMEMBERED_WORDS = 2_000_000
LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
PROBE_TEXT = " It's a  probe,\tof\nWords: 12 34 , . (dogs') été!\x0b\x0c中 文\r\n"


class WordTokenizer:
    """Matches `tokenizers` output with `add_special_tokens=False`, but is several times faster for word-level vocabularies.

    The fast path requires a tokenizer that ignores whitespace and case and splits letters from punctuation, which
    is checked with a probe string. Other tokenizers, such as byte-level ones, fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._marks = "".join(
            char for char in string.punctuation if char not in added_tokens
        )
        self._spellings = dict(self._letter_spellings())
        self._forget()
        probe = " ".join(
            [
                PROBE_TEXT,
                added_tokens,
                added_tokens.upper(),
                "".join(self._spellings),
                *(f"a{char}" for char in self._marks),
            ]
        )
        self._by_word = self._encode_by_word(
            pa.array([probe])
        ).values.tolist() == self._encode_whole(probe)

    def encode(self, texts: pa.Array) -> RaggedArray:
        return (
            self._encode_by_word(texts)
            if self._by_word
            else _to_ragged_array(map(self._encode_whole, texts.to_pylist()))
        )

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_by_word(self, texts: pa.Array) -> RaggedArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        segments = self._stems_and_marks(words.dictionary).dictionary_encode()
        segment_tokens = self._ids_of(segments.dictionary).take(
            segments.indices.to_numpy()
        )
        word_tokens = segment_tokens.joined(np.arange(0, len(segments) + 1, 2))
        return word_tokens.take(words.indices.to_numpy()).joined(
            word_lists.offsets.to_numpy()
        )

    def _stems_and_marks(self, words: pa.Array) -> pa.Array:
        """Split each word into a stem and any trailing punctuation after an ASCII letter, to reduce cardinality."""
        word_bytes = as_byte_arrays(words)
        stem_lengths = pc.binary_length(pc.ascii_rtrim(words, self._marks)).to_numpy()
        stem_ends = word_bytes.offsets[:-1] + stem_lengths
        after_letter = np.isin(
            np.append(word_bytes.values, np.uint8(0))[stem_ends - 1],
            list(string.ascii_letters.encode()),
        )
        offsets = np.append(
            0,
            np.column_stack(
                [
                    np.where(after_letter, stem_ends, word_bytes.offsets[1:]),
                    word_bytes.offsets[1:],
                ]
            ),
        )
        segments = pa.LargeStringArray.from_buffers(
            2 * len(words), pa.py_buffer(offsets), pa.py_buffer(word_bytes.values)
        )
        return pc.if_else(
            pc.utf8_is_alpha(segments), pc.ascii_lower(segments), segments
        )

    def _ids_of(self, words: pa.Array) -> RaggedArray:
        """Return token ids for distinct words, encoding only the cache misses."""
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_ids = _to_ragged_array(
            self._ask(words.take(misses).to_numpy(zero_copy_only=False))
        )
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        offsets = np.concatenate(
            [self._ids.offsets, new_ids.offsets[1:] + self._ids.offsets[-1]]
        )
        self._ids = RaggedArray(
            np.concatenate([self._ids.values, new_ids.values]), offsets
        )
        return self._ids.take(cache_indices)

    def _ask(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Encode each word. Words of only Latin letters are normalized by lookup and passed directly to the model."""
        letters = set(self._spellings)
        translation_table = str.maketrans(self._spellings)
        model = self._tokenizer.model
        for word in words:
            if word and letters.issuperset(word):
                yield [
                    token.id
                    for token in model.tokenize(word.translate(translation_table))
                ]
            else:
                yield self._encode_whole(word)

    def _letter_spellings(self) -> Iterator[tuple[str, str]]:
        """Yield (letter, normalized form) for each Latin letter that normalizes and pre-tokenizes to a single piece."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        for letter in (
            LATIN_LETTERS
            if normalizer is not None and pre_tokenizer is not None
            else ""
        ):
            pieces = pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter))
            if len(pieces) == 1:
                yield letter, pieces[0][0]

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), _to_ragged_array([])


def _to_ragged_array(id_lists: Iterable[list[int]]) -> RaggedArray:
    ids, offsets = [], [0]
    for row_ids in id_lists:
        ids += row_ids
        offsets.append(len(ids))
    return RaggedArray(np.array(ids, np.int32), np.array(offsets))
