"""Language-independent features for text quality classification."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from starloom.llm.ragged import RaggedArray
from starloom.llm.words import tokenize_on_whitespace, hash_shingles, as_byte_arrays

# Character classes whose relative frequencies are used as features.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " ",
    "line_ends": "\n",
    "stops": ".,;:'\"-()",
    "exclamations": "!?",
    "separators": "|/\\\t_=+~",
    "markup": "<>[]{}`",
    "symbols": "#$%&*@^",
    "controls": "".join(map(chr, [*range(9), *range(14, 32)])),
}
WORD_FEATURES = ("repeated_words", "doubled_words", "repeated_phrases", "wordless")
FEATURE_NAMES = (*CHARACTER_CLASSES, *WORD_FEATURES)
PHRASE_WORDS = 3
# Smoothing terms added to the denominators to avoid extreme ratios for very short texts.
EXTRA_BYTES, EXTRA_WORDS = 40, 8


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURE_NAMES` values in [0, 1] per text, computed over the full text.

    Ratios are square-root transformed because the first few percent of anomalous content carry the most signal.
    """
    text_bytes = as_byte_arrays(texts)
    num_classes = len(CHARACTER_CLASSES)
    byte_to_class = np.full(256, num_classes)
    for class_id, characters in enumerate(CHARACTER_CLASSES.values()):
        byte_to_class[list(characters.encode())] = class_id
    bins = text_bytes.owners() * (num_classes + 1) + byte_to_class[text_bytes.values]
    class_counts = np.bincount(
        bins, minlength=len(text_bytes) * (num_classes + 1)
    ).reshape(-1, num_classes + 1)[:, :num_classes]

    words = tokenize_on_whitespace(texts)
    repeat_counts = [
        _count_duplicates(words),
        words.sums(~words.changes()),
        _count_duplicates(hash_shingles(words, PHRASE_WORDS)),
    ]
    ratios = [
        class_counts / (text_bytes.sizes() + EXTRA_BYTES)[:, None],
        np.column_stack(repeat_counts) / (words.sizes() + EXTRA_WORDS)[:, None],
        words.sizes() == 0,
    ]
    return np.sqrt(np.column_stack(ratios)).astype(np.float32)


def _count_duplicates(rows: RaggedArray) -> np.ndarray:
    distinct, _ = rows.tally()
    return rows.sizes() - distinct.sizes()
