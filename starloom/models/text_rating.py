"""Predict a review's rating from its text, using naive Bayes over a hashed bag of words.

The model consists only of counts, so training reads the text once and predictions are exactly
reproducible regardless of partitioning.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns
from starloom.functions.measures import sum_columns
from starloom.sources.tables import write_parquet
from starloom.storage.folders import Logbook, child_path
from starloom.storage.workspace import materialize, materialize_summary

log = logging.getLogger(__name__)

# Maps each rating to the column that holds its count, weight or score.
RATING_COLUMNS = {rating: f"stars_{rating}" for rating in range(1, 6)}
REVIEW_TEXT_SQL = "concat_ws(' ', review_headline, review_body)"
# Kana and common Han characters. These scripts don't put spaces between words.
CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
# Matches a run of non-CJK letters and digits, or a single CJK character.
WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{CJK_RANGES}]]+|[{CJK_RANGES}]"
# Default number of hash buckets. Keeps the model under 10 MB regardless of vocabulary size.
WORD_HASH_BUCKETS = 1 << 17
# Pseudocount that smooths each word toward the prior, so rare words don't dominate.
PRIOR_WORD_COUNT = 10
# Words in a review are correlated. Beyond about this many, evidence grows with the square root of the word count.
INDEPENDENT_WORDS = 9
# Weights are fixed-point multiples of this unit, so their sums don't depend on the order of addition.
WEIGHT_UNIT = 1e-6


def score_rating_from_text(
    curated: DataFrame,
    cutoff: date,
    model_path: str,
    num_buckets: int = WORD_HASH_BUCKETS,
) -> DataFrame:
    """Train on reviews before the cutoff and return a `predicted_rating` for those on or after it.

    A large gap between the predicted and actual rating indicates a rating that contradicts the text.
    Word weights are saved under `model_path`, and the RMSE on the scored reviews is appended to its
    `quality` log along with that of a mean-rating baseline. `num_buckets` bounds the model size;
    increase it for a larger vocabulary to reduce hash collisions.
    """
    reviews = curated.where("star_rating BETWEEN 1 AND 5")
    is_before_cutoff = F.col("review_date") < F.lit(cutoff)
    train_df = reviews.where(is_before_cutoff)
    holdout_df = reviews.where(~is_before_cutoff)
    rating_counts = dict(
        train_df.groupBy("star_rating").count().collect()
    ) or dict.fromkeys(RATING_COLUMNS, 1)
    weights = write_parquet(
        fit_word_weights(train_df, num_buckets), child_path(model_path, "word_weights")
    )
    scored_df = materialize(
        predict_ratings(holdout_df, weights, rating_counts, num_buckets)
    )

    mean_rating = sum(rating * count for rating, count in rating_counts.items()) / sum(
        rating_counts.values()
    )
    metrics = prediction_errors(scored_df, mean_rating).asDict()
    Logbook(curated.sparkSession, child_path(model_path, "quality")).append(
        {**metrics, "rating_counts": rating_counts}
    )
    log.info("rating from text: %s on the scored reviews", metrics)
    return scored_df


def fit_word_weights(reviews: DataFrame, num_buckets: int) -> DataFrame:
    """Compute the smoothed weight ln(P(rating | word) / P(rating)) per hash bucket (`slot`) and rating."""
    # Split on spaces first: it is cheap, and the word regex then only runs on distinct tokens.
    tokens = reviews.selectExpr(
        "star_rating", f"explode(split({REVIEW_TEXT_SQL}, ' ')) AS piece"
    )
    count_aggs = alias_columns(
        **{
            column: f"count_if(star_rating = {rating})"
            for rating, column in RATING_COLUMNS.items()
        }
    )
    words = _explode_hashed_words(
        tokens.groupBy("piece").agg(*count_aggs), "piece", num_buckets
    ).where("slot IS NOT NULL")
    counts = materialize_summary(
        words.groupBy("slot").agg(*sum_columns(*RATING_COLUMNS.values()))
    )

    totals = counts.selectExpr(
        *(
            f"coalesce(sum({column}), 0) + 1 AS {column}"
            for column in RATING_COLUMNS.values()
        )
    ).first()

    def build_weight_sql(column: str) -> str:
        prior = totals[column] / sum(totals)
        posterior = f"({column} + {PRIOR_WORD_COUNT * prior!r}D) / ({' + '.join(RATING_COLUMNS.values())} + {PRIOR_WORD_COUNT})"
        return f"bigint(ln({posterior} / {prior!r}D) / {WEIGHT_UNIT}) AS {column}"

    return counts.selectExpr("slot", *map(build_weight_sql, RATING_COLUMNS.values()))


def predict_ratings(
    reviews: DataFrame,
    weights: DataFrame,
    rating_counts: Mapping[int, int],
    num_buckets: int,
) -> DataFrame:
    """Return each review's expected rating from its full headline and body, with `rating_counts` as the prior."""
    id_columns = ("review_id", "etl_processed_at", "star_rating")
    weighted_words = _explode_hashed_words(reviews, REVIEW_TEXT_SQL, num_buckets).join(
        F.broadcast(weights), "slot", "left"
    )
    scale = f"{WEIGHT_UNIT} * sqrt({INDEPENDENT_WORDS} / (count({RATING_COLUMNS[1]}) + {INDEPENDENT_WORDS - 1}))"
    score_columns = {rating: RATING_COLUMNS[rating] for rating in sorted(rating_counts)}
    score_aggs = alias_columns(
        **{
            column: f"coalesce(sum({column}), 0) * {scale}"
            for column in score_columns.values()
        }
    )

    max_score = f"array_max(array({', '.join(score_columns.values())}))"
    odds = {
        rating: f"{rating_counts[rating]}D * exp({column} - {max_score})"
        for rating, column in score_columns.items()
    }
    expected_rating = f"({' + '.join(f'{rating} * {expr}' for rating, expr in odds.items())}) / ({' + '.join(odds.values())})"
    prediction = f"least(greatest({expected_rating}, 1), 5) AS predicted_rating"
    return (
        weighted_words.groupBy(*id_columns)
        .agg(*score_aggs)
        .selectExpr(*id_columns, prediction)
    )


def _explode_hashed_words(df: DataFrame, text_sql: str, num_buckets: int) -> DataFrame:
    """Explode text into one row per word with its hash bucket (`slot`). Text without words yields one null `slot`."""
    words = df.selectExpr(
        "*",
        f"explode_outer(regexp_extract_all(lower({text_sql}), r'{WORD_PATTERN}', 0)) AS word",
    )
    return words.selectExpr(
        *df.columns, f"if(word IS NULL, NULL, pmod(hash(word), {num_buckets})) AS slot"
    )


def prediction_errors(scored_df: DataFrame, baseline_rating: float) -> Row:
    """Return the RMSE of the model (`model_rmse`) and of a constant baseline (`constant_rmse`)."""
    predictions = {
        "model_rmse": "predicted_rating",
        "constant_rmse": f"{baseline_rating!r}D",
    }
    rmse_exprs = (
        f"sqrt(avg(pow(star_rating - {prediction}, 2))) AS {name}"
        for name, prediction in predictions.items()
    )
    return scored_df.selectExpr(*rmse_exprs).first()
