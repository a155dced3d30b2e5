"""Compression-based language identification.

Each language gets a Zstandard raw-content dictionary of its common words. A text is compressed with every
dictionary and assigned the language with the smallest output, unless the margin over the runner-up is too small.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tasks import (
    WorkerCache,
    hash_to_uniform,
    set_default_arrow_batch_size,
    map_texts,
    apply_text_udf,
    sampling_fraction,
)
from starloom.llm.words import extract_alphanumeric_words
from starloom.operators.ranking import top_n_per_group

UNDETERMINED_LANGUAGE = "und"
EXAMPLES_PER_LANGUAGE = 900
DICTIONARY_WORDS = 8000
LONGEST_WORD_BYTES = 32
MAX_LANGUAGES = 250
MIN_MARGIN, SECTION_BYTES = 0.01, 4096
# Words are short, so allow four-byte matches and search several candidates for each match.
ZSTD_MATCH_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 4,
    "search_log": 2,
    "hash_log": 17,
    "chain_log": 16,
}
DETECTION_RESULT_TYPE = (
    "struct<language: string, closest: string, margin: double, confidence: double>"
)


def fit_dictionaries(
    examples: DataFrame,
    per_language: int = EXAMPLES_PER_LANGUAGE,
    words: int = DICTIONARY_WORDS,
) -> dict[str, bytes]:
    """Build a compression dictionary for each `lang` from its words with the highest document frequency.

    The most frequent words come last, where match offsets are shortest. Up to `per_language` distinct, untruncated
    texts per language are sampled by hash. Rows with a null language or no letters are ignored. Long words, as in
    scripts without spaces, are split into bounded chunks. Languages are ordered by descending text count.
    """

    def extract_distinct_words(batch: pa.RecordBatch) -> list:
        pairs = [
            (language, chunk)
            for language, text in zip(
                batch["lang"].to_pylist(), _normalise_texts(batch["text"])
            )
            for word in set(text.split())
            for chunk in (
                word[start : start + LONGEST_WORD_BYTES]
                for start in range(0, len(word), LONGEST_WORD_BYTES)
            )
        ]
        return [[language for language, _ in pairs], [chunk for _, chunk in pairs]]

    labelled = examples.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    ).withColumn("draw", hash_to_uniform("text"))
    valid = labelled.where("lang IS NOT NULL").where(F.col("text").rlike(r"\p{L}"))
    text_counts = (
        valid.select("lang", "draw")
        .distinct()
        .groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
    )
    languages = dict(text_counts.limit(MAX_LANGUAGES + 1).collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the examples name more than {MAX_LANGUAGES} languages")
    if not languages:
        return {}

    fractions = (sampling_fraction(per_language, count) for count in languages.values())
    candidates = valid.where(
        F.col("draw")
        < F.map_from_arrays(F.lit(list(languages)), F.lit(list(fractions)))[
            F.col("lang")
        ]
    )
    sampled = top_n_per_group(
        candidates.distinct(), ["lang"], ["draw"], per_language, "place"
    ).repartition("draw")
    word_counts = (
        map_texts(sampled, extract_distinct_words, "lang string, word binary")
        .groupBy("lang", "word")
        .count()
    )
    top_words = top_n_per_group(
        word_counts, ["lang"], ["count DESC", "word"], words, "place"
    ).groupBy("lang")
    word_lists = dict(
        top_words.agg(
            F.expr("sort_array(collect_list((place, word)), false).word")
        ).collect()
    )
    return {
        language: b" ".join(word_lists[language])
        for language in languages
        if language in word_lists
    }


def with_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    column: str = "language",
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Add or replace a struct column with the detected language of each untruncated `text`. No rows are dropped.

    `closest` is the language with the smallest compressed size; ties go to the first one listed. `margin` is its
    relative size reduction over the runner-up. `language` equals `closest`, or `und` if the margin is below
    `min_margin`. `confidence` is its normalised weight, from 0 to 1, where each extra byte halves a language's weight.
    The result is `und` with zero scores if the text is null or has no letters, or if there are no dictionaries.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    detector = WorkerCache(
        docs.sparkSession, CompressionLanguageDetector, dict(dictionaries)
    )
    return docs.withColumn(
        column,
        apply_text_udf(
            lambda texts: detector.get().verdicts(texts, min_margin),
            DETECTION_RESULT_TYPE,
        ),
    )


class CompressionLanguageDetector:
    """Detects languages by comparing compressed sizes, using one compressor per language."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._names = np.array([*dictionaries, UNDETERMINED_LANGUAGE])
        self._compressors = [
            _build_compressor(content) for content in dictionaries.values()
        ]

    def verdicts(self, texts: pa.Array, min_margin: float) -> pa.StructArray:
        closest = np.full(len(texts), -1)
        margins = np.zeros(len(texts))
        confidences = np.zeros(len(texts))
        valid_indices = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        )
        if self._compressors and len(valid_indices):
            normalised = _normalise_texts(texts.take(valid_indices))
            sizes = np.array(
                [
                    [_compressed_size(text, compressor) for text in normalised]
                    for compressor in self._compressors
                ]
            )
            sorted_sizes = np.sort(sizes, axis=0)
            closest[valid_indices] = sizes.argmin(axis=0)
            margins[valid_indices] = (
                1 - sorted_sizes[0] / sorted_sizes[1] if len(sorted_sizes) > 1 else 1
            )
            confidences[valid_indices] = 1 / np.exp2(
                sorted_sizes[0] - sorted_sizes
            ).sum(axis=0)
        accepted = np.where(margins >= min_margin, closest, -1)
        fields = [self._names[accepted], self._names[closest], margins, confidences]
        return pa.StructArray.from_arrays(
            fields, ["language", "closest", "margin", "confidence"]
        )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(window_log=23, **ZSTD_MATCH_PARAMS)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    """Sum the sizes of separately compressed sections, so that a long text cannot act as its own dictionary."""
    return sum(
        len(compressor.compress(text[start : start + SECTION_BYTES]))
        for start in range(0, len(text), SECTION_BYTES)
    )


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase, collapse whitespace and strip punctuation, since formatting does not identify a language."""
    return (
        pc.binary_join(extract_alphanumeric_words(texts.cast(pa.string())), " ")
        .cast(pa.binary())
        .to_pylist()
    )
