"""Test language identification: accuracy on held-out documents and the undetermined (`und`) fallback."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.language import fit_dictionaries, with_language
from starloom.sources.tables import create_small_df
from tests.llm.corpus import make_documents_df, with_conflicting_columns, random_words
from tests.support import assert_same_rows, data_folder, to_tuples

# Two synthetic languages.
LEXICONS = {
    "aa": random_words(random.Random(1), 200),
    "bb": random_words(random.Random(2), 200, "αβγδεζηθ"),
}


def make_language_text(language: str, num_words: int, seed: int = 0) -> str:
    return " ".join(random.Random(seed).choices(LEXICONS[language], k=num_words))


@pytest.fixture(scope="module")
def examples(spark):
    languages = ["aa", "bb", "bb"] * 20
    rows = [
        (language, make_language_text(language, 80, seed))
        for seed, language in enumerate(languages, start=1)
    ] * 2
    rows += [(None, "unlabelled"), ("cc", None), ("dd", "123")]
    return with_conflicting_columns(
        create_small_df(spark, rows, "lang string, text string")
    )


def test_predicts_language_of_held_out_documents(spark):
    folder = data_folder("sf0.01")
    predictions = queries.languages(spark, folder).collect()
    true_labels = dict(
        to_tuples(
            queries.read_corpus_table(spark, folder, "documents").select(
                "doc_id", "lang"
            )
        )
    )
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )


def test_dictionaries_are_bounded_and_independent_of_partitioning(examples):
    baseline, repartitioned = (
        fit_dictionaries(df, per_language=5, words=30)
        for df in (examples, examples.repartition(5))
    )
    assert baseline == repartitioned and list(baseline) == ["bb", "aa"]
    assert [len(dictionary.split()) for dictionary in baseline.values()] == [30, 30]


def test_classifies_on_full_text_and_rejects_low_margin_predictions(spark, examples):
    mixed_language_text = (
        f"{make_language_text('aa', 10)} {make_language_text('bb', 300)}"
    )
    rows = [
        (1, make_language_text("aa", 30).upper()),
        (None, mixed_language_text),
        (2, "zzz"),
        (2, "zzz"),
        (3, None),
        (4, ""),
        (5, "12 ?!"),
    ]
    predictions = with_language(
        make_documents_df(spark, [*rows, (6, make_language_text("aa", 300_000))]),
        fit_dictionaries(examples),
    )
    expected = [(1, "aa", "aa"), (None, "bb", "bb"), (2, "und", "bb"), (2, "und", "bb")]
    expected += [
        (3, "und", "und"),
        (4, "und", "und"),
        (5, "und", "und"),
        (6, "aa", "aa"),
    ]
    assert_same_rows(
        predictions.select("doc_id", "language.language", "language.closest"), expected
    )


def test_empty_input_yields_no_dictionaries_and_undetermined_language(spark, examples):
    assert fit_dictionaries(examples.limit(0)) == {}
    predictions = with_language(make_documents_df(spark, [(1, "text")]), {})
    assert_same_rows(predictions.select("language.*"), [("und", "und", 0.0, 0.0)])
    assert with_language(make_documents_df(spark, []), {"aa": b"word"}).isEmpty()
