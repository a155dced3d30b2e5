"""Build the five pre-aggregated tables of the analytics zone.

Reviews are aggregated at two grains: by product, and by segment (category, year and both flags). Four
tables are rollups of the small segment aggregate, so the curated zone is scanned twice rather than five
times. The totals are additive, so they can be stored and updated incrementally with new reviews.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.functions.columns import alias_columns
from starloom.functions.measures import (
    RATING_TOTALS,
    mean_of_doubles,
    mean_rating,
    rating_total_aggs,
    sum_columns,
)

SEGMENT_GRAIN = ("product_category", "year", "verified_purchase", "vine")
PRODUCT_GRAIN = ("product_category", "product_id", "product_title")


def segment_totals(curated: DataFrame) -> DataFrame:
    """Compute sums and counts of ratings and helpful ratios per segment."""
    ratio_aggs = alias_columns(
        ratio_total="sum(helpful_ratio)", ratio_count="count(helpful_ratio)"
    )
    return (
        curated.selectExpr("*", "year(review_date) AS year")
        .groupBy(*SEGMENT_GRAIN)
        .agg(*rating_total_aggs(), *ratio_aggs)
    )


def product_totals(curated: DataFrame) -> DataFrame:
    """Compute sums and counts of ratings per category, product and title."""
    return curated.groupBy(*PRODUCT_GRAIN).agg(*rating_total_aggs())


def merge_totals(
    existing_totals: DataFrame, new_totals: DataFrame, grain: Sequence[str]
) -> DataFrame:
    """Combine the totals of two disjoint sets of reviews."""
    measure_columns = [column for column in new_totals.columns if column not in grain]
    return (
        existing_totals.unionByName(new_totals)
        .groupBy(*grain)
        .agg(*sum_columns(*measure_columns))
    )


def ratings_by(segments: DataFrame, column: str) -> DataFrame:
    """Return the mean rating and review count by category and the given segment column."""
    totals = segments.groupBy("product_category", column).agg(
        *sum_columns(*RATING_TOTALS)
    )
    return totals.select(
        "product_category",
        column,
        *alias_columns(avg_star_rating=mean_rating()),
        "review_count",
    )


def helpfulness_by_category(segments: DataFrame) -> DataFrame:
    """Return each category's mean helpful ratio (voted reviews only) and review count (all reviews)."""
    totals = segments.groupBy("product_category").agg(
        *sum_columns("review_count", "ratio_total", "ratio_count")
    )
    mean_ratio = mean_of_doubles("ratio_total", "ratio_count", places=2)
    return totals.select(
        "product_category", *alias_columns(avg_helpful_ratio=mean_ratio), "review_count"
    )


def product_ratings(products: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the review count and mean rating per product. A product whose title changed has one row per title."""
    return products.select(
        *PRODUCT_GRAIN,
        "review_count",
        *alias_columns(avg_star_rating=mean_rating()),
        *extra_columns,
    )


def build_segment_tables(segments: DataFrame) -> dict[str, DataFrame]:
    """Build the four analytics tables derived from segment totals, keyed by table name."""
    return {
        "agg_rating_by_category_year": ratings_by(segments, "year"),
        "agg_helpfulness_by_category": helpfulness_by_category(segments),
        "agg_verified_vs_unverified": ratings_by(segments, "verified_purchase"),
        "agg_vine_vs_non_vine": ratings_by(segments, "vine"),
    }


def build_analytics_tables(
    segments: DataFrame, products: DataFrame
) -> dict[str, DataFrame]:
    """Build all five analytics tables, keyed by table name."""
    return {
        **build_segment_tables(segments),
        "agg_top_products": product_ratings(products),
    }
