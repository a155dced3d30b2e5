"""A positive-unlabelled quality classifier, trained only on trusted documents and the unlabelled corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.positive_unlabelled import (
    LinearScorer,
    estimate_prior,
    fit_logistic_scorer,
    fit_non_negative_risk,
)
from starloom.llm.ragged import RaggedArray
from starloom.llm.tasks import (
    bounded_sample,
    select_document_texts,
    map_batches,
    map_texts,
    apply_text_udf,
)
from starloom.llm.text_features import FEATURE_NAMES, extract_text_features
from starloom.storage.workspace import materialize

MAX_EXAMPLES = 20_000
SCORE_BINS = 1000
THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityModel:
    """A text scorer and its class `prior`, the estimated fraction of good documents in the training corpus."""

    scorer: LinearScorer
    prior: float

    def score(self) -> Column:
        """Return a quality score from 0 to 1 for the `text` column; higher is better.

        Texts are never truncated. Null, empty and blank texts score 0.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            features = extract_text_features(texts)
            return pa.array(
                self.scorer.scores(features)
                * (1 - features[:, FEATURE_NAMES.index("wordless")])
            )

        return apply_text_udf(score_batch, "double")


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit a model that separates documents whose `doc_id` is in `trusted` from the low-quality ones in `docs`.

    The prior is estimated over all documents. The scorers are trained on hash-based samples of at most
    `max_examples` trusted documents and `max_examples` corpus documents. Scores depend only on `text`.
    Null and duplicate trusted ids are ignored; duplicate documents are counted each time. If no document is
    trusted (e.g. the table is empty), there is no basis for rejection, so every text containing a word scores 1.
    """

    def featurize(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            RaggedArray.of_matrix(extract_text_features(batch["text"])).to_arrow(),
        ]

    features = map_texts(
        select_document_texts(docs), featurize, "doc_id bigint, features array<float>"
    )
    trusted_ids = trusted.selectExpr(
        "bigint(doc_id) AS doc_id", "true AS trusted"
    ).distinct()
    examples = materialize(
        features.join(trusted_ids, "doc_id", "left").fillna({"trusted": False})
    )
    training_sets = examples.where("trusted"), examples
    positives, unlabelled = (
        _to_feature_matrix(bounded_sample(df, max_examples)) for df in training_sets
    )
    if not len(positives):
        return QualityModel(
            LinearScorer(np.zeros(len(FEATURE_NAMES)), np.inf), prior=1.0
        )
    prior = estimate_prior(
        *_compute_score_histograms(examples, fit_logistic_scorer(positives, unlabelled))
    )
    return QualityModel(fit_non_negative_risk(positives, unlabelled, prior), prior)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score at least `threshold`, preserving all columns. Requires no shuffle."""
    return docs.where(model.score() >= threshold)


def _compute_score_histograms(
    examples: DataFrame, scorer: LinearScorer
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score histograms of the trusted documents and of all documents."""

    def bin_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [
                (scorer.scores(_to_feature_matrix(batch)) * SCORE_BINS).astype(
                    np.int32
                ),
                batch["trusted"],
            ]

    bins = map_batches(examples, bin_scores, "bin int, trusted boolean").groupBy("bin")
    counts = np.zeros((2, SCORE_BINS + 1))
    for bin_index, *bin_counts in bins.agg(
        F.count_if("trusted"), F.count("*")
    ).collect():
        counts[:, bin_index] = bin_counts
    return counts[0], counts[1]


def _to_feature_matrix(examples: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, len(FEATURE_NAMES))
    )
