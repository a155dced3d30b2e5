"""Query entry points that run the models on a folder of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.models import offsets, recommendations, regressions, text_rating, votes
from starloom.schemas import QUICK_RATINGS_SCHEMA
from starloom.sources.tables import Star, read_table, resolve_table_path
from starloom.storage.folders import Folder
from starloom.storage.workspace import new_workspace

RECENT_FROM = date(2023, 1, 1)


def reviewer_adjusted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return product ratings adjusted for review volume and customer bias."""
    return offsets.adjusted_ratings(read_table(spark, folder, "fact_reviews"))


def rating_effects_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the effects of verified purchase, free product (Vine) and year on ratings, per category."""
    return regressions.rating_effects(Star.in_folder(spark, folder))


def rating_trend_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a quadratic rating trend per category and find the year of its minimum."""
    return regressions.rating_trend_curve(Star.in_folder(spark, folder))


def vote_likelihood_model(
    spark: SparkSession, folder: str, cutoff: date = RECENT_FROM
) -> DataFrame:
    """Score recent reviews by their probability of receiving a helpfulness vote."""
    curated = read_table(spark, folder, "curated_reviews")
    return votes.score_vote_likelihood(
        curated, cutoff, new_workspace(spark, "vote_model")
    )


def rating_from_text_model(
    spark: SparkSession, folder: str, cutoff: date = RECENT_FROM
) -> DataFrame:
    """Predict the ratings of recent reviews from their text."""
    curated = read_table(spark, folder, "curated_reviews")
    return text_rating.score_rating_from_text(
        curated, cutoff, new_workspace(spark, "text_model")
    )


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the top five unrated products per customer, along with the model's holdout metrics.

    Ratings submitted without a review are included if the folder has a `quick_ratings` table.
    """
    star = Star.in_folder(spark, folder)
    ratings = star.facts.select(QUICK_RATINGS_SCHEMA.names)
    if Folder(spark, resolve_table_path(spark, folder, "quick_ratings")).exists():
        ratings = ratings.union(read_table(spark, folder, "quick_ratings"))
    model = recommendations.fit_taste_clusters(ratings)
    metric_columns = {
        name: F.lit(value).cast("double")
        for name, value in model.quality._asdict().items()
    }
    return recommendations.recommend(star, model, ratings=ratings).withColumns(
        metric_columns
    )
