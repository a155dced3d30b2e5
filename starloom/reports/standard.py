"""The five standard warehouse reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns
from starloom.functions.measures import RATING_TOTALS, mean_rating, sum_columns
from starloom.operators.reshaping import union_with_source_label
from starloom.reports import totals
from starloom.sources.tables import Star


def _build_rating_report(rating_totals: DataFrame, group_col: str) -> DataFrame:
    report = rating_totals.select(
        "product_category",
        group_col,
        *alias_columns(avg_rating=mean_rating()),
        "review_count",
    )
    return report.orderBy("product_category", group_col)


def rating_trends(star: Star) -> DataFrame:
    """Return the mean rating and review count per category and year."""
    return _build_rating_report(totals.aggregate_by_category_year(star), "year")


def helpfulness_analysis(star: Star) -> DataFrame:
    """Return the mean helpful ratio of reviews with votes, per category, most helpful first.

    Each ratio is rounded to 4 decimal places so the sum is exact, and the mean is rounded likewise. Facts
    are pre-aggregated by ratio to avoid slow decimal arithmetic on every fact row.
    """
    ratio_counts = (
        star.facts.where("total_votes > 0")
        .groupBy("category_key", "helpful_ratio")
        .count()
    )
    scaled_ratio = "try_cast(helpful_ratio AS DECIMAL(24, 4)) * 10000"
    sum_expr = f"sum(CAST({scaled_ratio} AS DECIMAL(38, 0)) * count)"
    count_expr = f"sum(count) FILTER (WHERE {scaled_ratio} IS NOT NULL)"
    aggs = alias_columns(
        avg_helpful_ratio=f"round(double({sum_expr}) / {count_expr}) / 10000",
        review_count="sum(count)",
    )
    report = (
        ratio_counts.join(totals.category_lookup(star), "category_key")
        .groupBy("product_category")
        .agg(*aggs)
    )
    return report.orderBy(F.desc_nulls_first("avg_helpful_ratio"), "product_category")


def verified_vs_unverified(star: Star) -> DataFrame:
    """Return the mean rating and review count of verified and unverified purchases per category."""
    return _build_rating_report(
        totals.aggregate_by_category(star, "verified_purchase_flag"),
        "verified_purchase_flag",
    )


def vine_program_impact(star: Star) -> DataFrame:
    """Return the mean rating and count of Vine (free-product program) and non-Vine reviews per category."""
    return _build_rating_report(
        totals.aggregate_by_category(star, "vine_flag"), "vine_flag"
    )


def product_performance(star: Star, size: int = 10) -> DataFrame:
    """Return the most reviewed products and their mean ratings; a product in two categories is ranked twice."""
    sort_cols = [F.desc("review_count"), "product_category", "product_id"]
    grouped = totals.aggregate_by_known_product(star).groupBy(
        "product_category", "product_id"
    )
    top_products = (
        grouped.agg(
            *alias_columns(product_key="min(product_key)"), *sum_columns(*RATING_TOTALS)
        )
        .orderBy(sort_cols)
        .limit(size)
    )
    report = totals.with_product_titles(top_products, star).select(
        "product_category",
        "product_id",
        "product_title",
        "review_count",
        *alias_columns(avg_rating=mean_rating()),
    )
    return report.orderBy(sort_cols).limit(size)


STANDARD_REPORTS = {
    "rating_trends": rating_trends,
    "helpfulness_analysis": helpfulness_analysis,
    "verified_vs_unverified": verified_vs_unverified,
    "vine_program_impact": vine_program_impact,
    "product_performance": product_performance,
}


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the five reports into one table, with their flags in `flag` and their means in `avg_value`."""
    column_mapping = {
        "verified_purchase_flag": "flag",
        "vine_flag": "flag",
        "avg_rating": "avg_value",
        "avg_helpful_ratio": "avg_value",
    }
    aligned = {
        name: report.withColumnsRenamed(column_mapping)
        for name, report in reports.items()
    }
    columns = (
        "product_category",
        "year",
        "flag",
        "product_id",
        "product_title",
        "avg_value",
        "review_count",
    )
    return union_with_source_label(aligned, "report", columns)
