"""Additive aggregates of the fact table at the grains the reports build on."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.columns import alias_columns
from starloom.functions.measures import (
    RATING_TOTALS,
    mean_rating,
    rating_total_aggs,
    sum_columns,
)
from starloom.operators.lookup import Lookup, join_lookups
from starloom.sources.tables import Star


def category_lookup(star: Star) -> DataFrame:
    """Return the lookup from category_key to product_category."""
    return star.categories.select("category_key", "product_category")


def year_lookup(star: Star) -> DataFrame:
    """Return the lookup from date_key to year."""
    return star.dates.select("date_key", "year")


def facts_with_category(star: Star) -> DataFrame:
    """Add `product_category` to the facts, dropping rows with no matching category."""
    return join_lookups(
        star.facts, Lookup(category_lookup(star), "category_key"), how="inner"
    )


def aggregate_by_category(star: Star, *flag_cols: str) -> DataFrame:
    """Aggregate rating totals by category and the given flag columns."""
    aggregated = star.facts.groupBy("category_key", *flag_cols).agg(
        *rating_total_aggs()
    )
    enriched = aggregated.join(category_lookup(star), "category_key")
    return enriched.groupBy("product_category", *flag_cols).agg(
        *sum_columns(*RATING_TOTALS)
    )


def aggregate_by_category_year(star: Star, *flag_cols: str) -> DataFrame:
    """Aggregate rating totals by category, year and the given flag columns."""
    facts_with_year = join_lookups(
        facts_with_category(star), Lookup(year_lookup(star), "date_key"), how="inner"
    )
    return facts_with_year.groupBy("product_category", "year", *flag_cols).agg(
        *rating_total_aggs()
    )


def aggregate_by_category_product(star: Star) -> DataFrame:
    """Aggregate rating totals by category and non-null product_key."""
    facts_with_product_key = facts_with_category(star).where("product_key IS NOT NULL")
    return facts_with_product_key.groupBy("product_category", "product_key").agg(
        *rating_total_aggs()
    )


def aggregate_by_known_product(star: Star) -> DataFrame:
    """Aggregate rating totals by category and product_key for products in the dimension, adding `product_id`."""
    return aggregate_by_category_product(star).join(
        star.products.select("product_key", "product_id"), "product_key"
    )


def with_product_titles(top_products: DataFrame, star: Star) -> DataFrame:
    """Add `product_title` to ranked products. Joining last keeps all other titles out of the ranking's shuffles."""
    return top_products.join(
        star.products.select("product_key", "product_title"), "product_key"
    )


def product_totals(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return the review count, mean rating and votes per product_key, including null and unmatched keys."""
    aggregated = facts.groupBy("product_key").agg(
        *rating_total_aggs(), *sum_columns("helpful_votes", "total_votes")
    )
    return aggregated.join(products, "product_key", "left").select(
        "product_key",
        "product_id",
        "review_count",
        *alias_columns(avg_rating=mean_rating()),
        "helpful_votes",
        "total_votes",
    )


def daily_totals(star: Star) -> DataFrame:
    """Return rating totals per date_key and category_key, including null and unmatched keys."""
    aggregated = star.facts.groupBy("date_key", "category_key").agg(
        *rating_total_aggs()
    )
    enriched = aggregated.join(star.dates, "date_key", "left").join(
        star.categories, "category_key", "left"
    )
    attributes = ("review_date", "product_category", "marketplace")
    return enriched.select("date_key", "category_key", *attributes, *RATING_TOTALS)
