"""Predict whether a review gets any helpfulness votes, using logistic regression on its length and metadata."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns
from starloom.storage.folders import Logbook, child_path
from starloom.storage.workspace import materialize

log = logging.getLogger(__name__)

# String features are categorical and numeric ones are continuous. Length is binned in steps of 0.5 on a
# log2 scale and centred on a few sentences, which bounds the number of distinct feature combinations.
FEATURES = {
    "length": "round(2 * log2(1 + length(concat_ws('', review_headline, review_body)))) / 2 - 7",
    "decade": "(year(review_date) - 2015) / 10D",
    "stars": "string(star_rating)",
    "verified": "double(verified_purchase)",
    "free_product": "double(vine)",
    "category": "product_category",
    "market": "marketplace",
}
HASHED_FEATURES = 4096
# L2 regularization strength as an equivalent number of reviews. Shrinks rare categories toward the rest.
PRIOR_REVIEWS = 10
# Number of bins used to rank scores in parallel. Does not affect the AUC.
SCORE_BINS = 10_000


def score_vote_likelihood(
    curated: DataFrame,
    cutoff: date,
    model_path: str,
    num_features: int = HASHED_FEATURES,
) -> DataFrame:
    """Train on reviews before the cutoff and return a `vote_probability` for those on or after it.

    The model is fitted on counts per feature combination, so training scans the curated zone once
    regardless of the number of iterations. It is saved under `model_path`, and the ROC AUC on the scored
    reviews is appended to the `quality` log there. Categories and marketplaces are hashed into
    `num_features` buckets, so keep that well above their cardinality.
    """
    id_columns = ("review_id", "etl_processed_at")
    reviews = curated.select(
        *id_columns,
        "review_date",
        *alias_columns(was_voted="total_votes > 0", **FEATURES),
    )
    is_before_cutoff = F.col("review_date") < F.lit(cutoff)
    feature_counts = (
        reviews.where(is_before_cutoff)
        .groupBy(*FEATURES, *alias_columns(label="double(was_voted)"))
        .count()
    )
    # Sort so that the fit doesn't depend on the input partitioning.
    train_df = materialize(feature_counts.orderBy(*FEATURES, "label"))
    totals = train_df.selectExpr(
        "coalesce(sum(count), 0) AS rows", "coalesce(sum(count * label), 0) AS voted"
    ).first()

    holdout_df = reviews.where(~is_before_cutoff)
    if 0 < totals.voted < totals.rows:
        hasher = FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=num_features
        )
        estimator = LogisticRegression(
            weightCol="count",
            regParam=PRIOR_REVIEWS / totals.rows,
            standardization=False,
            maxIter=50,
            tol=1e-4,
        )
        saved_model_path = child_path(model_path, "model")
        estimator.fit(hasher.transform(train_df)).write().overwrite().save(
            saved_model_path
        )
        # Reload the model to drop its training summary, which can't be serialized to the executors.
        holdout_df = LogisticRegressionModel.load(saved_model_path).transform(
            hasher.transform(holdout_df)
        )
        probability = vector_to_array("probability")[1]
    else:
        # The training data has fewer than two classes, so fall back to a smoothed base rate.
        probability = F.lit((totals.voted + 1) / (totals.rows + 2))

    scored_df = materialize(
        holdout_df.select(
            *id_columns, "was_voted", *alias_columns(vote_probability=probability)
        )
    )
    auc = area_under_roc(scored_df)
    Logbook(curated.sparkSession, child_path(model_path, "quality")).append(
        {"area_under_roc": auc}
    )
    log.info(
        "vote likelihood: area under the ROC curve is %s on the scored reviews", auc
    )
    return scored_df


def area_under_roc(scored_df: DataFrame) -> float | None:
    """Return the ROC AUC for voted versus unvoted reviews, or None if either class is missing.

    Ties count as half. Scores are ranked within each bin, then offset by the counts of the lower bins.
    """
    label_aggs = alias_columns(
        voted="double(count_if(was_voted))", unvoted="double(count_if(NOT was_voted))"
    )
    scores = scored_df.groupBy(
        "vote_probability",
        *alias_columns(step=f"floor(vote_probability * {SCORE_BINS})"),
    ).agg(*label_aggs)
    rank_in_bin = "sum(unvoted) OVER (PARTITION BY step ORDER BY vote_probability) - unvoted / 2 AS outscored"
    bin_aggs = alias_columns(
        wins="sum(voted * outscored)", voted="sum(voted)", unvoted="sum(unvoted)"
    )
    bin_totals = scores.selectExpr("*", rank_in_bin).groupBy("step").agg(*bin_aggs)
    cumulative_df = bin_totals.selectExpr(
        "*", "sum(unvoted) OVER (ORDER BY step) - unvoted AS below"
    )
    return cumulative_df.selectExpr(
        "try_divide(sum(wins + voted * below), sum(voted) * sum(unvoted))"
    ).first()[0]
