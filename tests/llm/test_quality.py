"""Test the quality classifier's accuracy on held-out documents."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.positive_unlabelled import (
    estimate_prior,
    fit_logistic_scorer,
    fit_non_negative_risk,
)
from starloom.llm.quality import drop_low_quality, fit_quality_model
from starloom.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    random_words,
)
from tests.support import assert_same_rows, data_folder, explain_plan, to_tuples


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_recovers_prior_and_classes_without_negative_labels(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(6000) < prior
    positives = rng.normal(size=(3000, 3))
    unlabelled = rng.normal(size=(6000, 3)) + 3 * ~is_positive[:, None]
    scorer = fit_logistic_scorer(positives, unlabelled)
    estimated_prior = estimate_prior(
        *(
            np.histogram(scorer.scores(features), 1000, (0, 1))[0]
            for features in (positives, unlabelled)
        )
    )
    scores = fit_non_negative_risk(positives, unlabelled, estimated_prior).scores(
        unlabelled
    )
    assert (
        estimated_prior == pytest.approx(prior, abs=0.03)
        and ((scores >= 0.7) == is_positive).mean() > 0.97
    )


def test_held_out_predictions_match_labels(spark):
    folder = data_folder("sf0.01")
    scored_rows = queries.quality_scores(spark, folder).collect()
    labels = dict(
        to_tuples(
            queries.read_corpus_table(spark, folder, "labels").select(
                "doc_id", "quality"
            )
        )
    )
    assert (
        len(scored_rows)
        == queries.read_corpus_table(spark, folder, "documents").count()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a subsample of synthetic prose and two kinds of synthetic low-quality text."""
    rng = random.Random(1)
    texts = [random_text(rng, rng.randint(20, 200)) for _ in range(400)]
    texts += [" $$$ ".join(random_words(rng, 50)) for _ in range(60)] + [
        f"{random_text(rng, 1)} " * 80 for _ in range(60)
    ]
    trusted_df = create_small_df(
        spark,
        [(None,), (0,), *((doc_id,) for doc_id in range(0, 400, 2))],
        "doc_id bigint",
    )
    return fit_quality_model(
        make_documents_df(spark, [*enumerate(texts), (None, None)]),
        trusted_df,
        max_examples=300,
    )


def test_filter_scores_full_text_and_preserves_columns(spark, model):
    rng = random.Random(2)
    good_text = random_text(rng, 150)
    docs_df = make_documents_df(
        spark,
        [
            (1, good_text),
            (1, good_text),
            (None, good_text),
            (2, good_text + " $$$" * 100_000),
            (3, None),
            (4, ""),
        ],
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert model.prior == pytest.approx(400 / 521, abs=0.05)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id"), [(1,), (1,), (None,)])
    assert "hashpartitioning" not in explain_plan(filtered_df)


def test_edge_case_scores_are_in_range_and_texts_without_words_score_zero(spark, model):
    scores = dict(
        to_tuples(
            make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)).select(
                "text", model.score()
            )
        )
    )
    assert all(0 <= score <= 1 for score in scores.values()) and [
        scores[text] for text in EDGE_CASE_TEXTS[:3]
    ] == [0, 0, 0]


@pytest.mark.parametrize("rows", [[], [(1, "$$$ $$$")]])
def test_keeps_all_texts_with_words_when_trusted_set_is_empty(spark, rows):
    docs_df = make_documents_df(spark, rows)
    assert drop_low_quality(
        docs_df, fit_quality_model(docs_df, make_documents_df(spark, []))
    ).count() == len(rows)
