"""Query entry points that run each report against a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.reports import customers, gaps, products, sketches, standard, trends
from starloom.sources.tables import Star, read_table, write_parquet
from starloom.storage.folders import child_path
from starloom.storage.workspace import new_workspace


def rating_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean rating and review count per category and year."""
    return standard.rating_trends(Star.in_folder(spark, folder))


def helpfulness_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean helpful ratio of reviews with votes, per category."""
    return standard.helpfulness_analysis(Star.in_folder(spark, folder))


def verified_vs_unverified(spark: SparkSession, folder: str) -> DataFrame:
    """Compare ratings of verified and unverified purchases per category."""
    return standard.verified_vs_unverified(Star.in_folder(spark, folder))


def vine_program_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare ratings of Vine (free-product program) and non-Vine reviews per category."""
    return standard.vine_program_impact(Star.in_folder(spark, folder))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most reviewed products."""
    return standard.product_performance(Star.in_folder(spark, folder))


def voted_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of reviews with at least one vote, overall and per category."""
    return gaps.voted_share(Star.in_folder(spark, folder))


def helpfulness_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Compare votes and helpfulness across star ratings, per category."""
    return gaps.helpfulness_by_rating(Star.in_folder(spark, folder))


def verified_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rating gap between verified and unverified purchases."""
    return gaps.verified_gap(Star.in_folder(spark, folder))


def vine_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rating gap between Vine and non-Vine reviews."""
    return gaps.vine_gap(Star.in_folder(spark, folder))


def vine_gap_within_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rating gap between Vine and non-Vine reviews of the same product."""
    return gaps.vine_gap_within_product(Star.in_folder(spark, folder))


def trend_trough(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's lowest-rated year and whether its rating recovered."""
    return trends.trend_trough(Star.in_folder(spark, folder))


def yearly_volume_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's year-over-year growth and its share of each year's reviews."""
    return trends.yearly_volume_growth(Star.in_folder(spark, folder))


def rating_change_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each year's rating change is due to the share of verified purchases."""
    return trends.rating_change_attribution(Star.in_folder(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most reviewed products in each category."""
    return products.top_products_per_category(Star.in_folder(spark, folder))


def product_launch_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each product's reviews in its first and its peak 90-day window."""
    return products.launch_spikes(read_table(spark, folder, "curated_reviews"))


def volume_rating_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the correlation between product review count and mean rating, per category."""
    return products.volume_rating_correlation(Star.in_folder(spark, folder))


def review_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how concentrated each category's reviews are in its top products."""
    return products.review_concentration(Star.in_folder(spark, folder))


def product_families(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product with its family of variants and that family's metrics."""
    return products.product_families(read_table(spark, folder, "curated_reviews"))


def reviewer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return review volume, ratings, votes and program participation per customer."""
    return customers.reviewer_activity(Star.in_folder(spark, folder))


def rating_cube(
    spark: SparkSession, folder: str, analytics_path: str | None = None
) -> DataFrame:
    """Write the cube over category, year and both flags to the analytics zone, and return it."""
    path = child_path(
        analytics_path or new_workspace(spark, "analytics"), "rating_cube"
    )
    return write_parquet(customers.rating_cube(Star.in_folder(spark, folder)), path)


def approx_distinct_reviewers(
    spark: SparkSession, folder: str, analytics_path: str | None = None
) -> DataFrame:
    """Write sketches to the analytics zone and estimate distinct customers and products from them."""
    path = child_path(
        analytics_path or new_workspace(spark, "analytics"), "audience_sketches"
    )
    stored_sketches = write_parquet(
        sketches.build_distinct_count_sketches(
            read_table(spark, folder, "curated_reviews")
        ),
        path,
    )
    return sketches.estimate_distinct_counts(stored_sketches)


def approx_vote_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of votes and helpfulness per category."""
    return sketches.estimate_vote_quantiles(
        read_table(spark, folder, "curated_reviews")
    )


def approx_heavy_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products that account for at least 0.5% of all reviews."""
    return sketches.heavy_products(read_table(spark, folder, "curated_reviews"))
