"""Reports on vote rates and on rating gaps by verified purchase and Vine flags. Results are not rounded."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.columns import alias_columns
from starloom.functions.measures import rating_total_aggs
from starloom.operators.reshaping import union_all
from starloom.reports import totals
from starloom.sources.tables import Star


def voted_share(star: Star) -> DataFrame:
    """Return the share of reviews with any votes, per category and overall (including null or unmatched keys)."""
    pre_aggregated = star.facts.groupBy("category_key").agg(
        *alias_columns(rows="count(*)", voted="count_if(total_votes > 0)")
    )
    with_category = pre_aggregated.join(
        totals.category_lookup(star), "category_key", "left"
    )
    scope_sql = "explode(if(product_category IS NULL, array('all'), array('all', 'category'))) AS scope"
    # Add a placeholder row so that an empty fact table is still reported.
    placeholder = star.facts.sparkSession.sql(
        "SELECT 'all' AS scope, 0L AS rows, 0L AS voted"
    )
    grouped = union_all(
        [with_category.selectExpr("*", scope_sql), placeholder]
    ).groupBy(
        "scope",
        *alias_columns(product_category="if(scope = 'all', NULL, product_category)"),
    )
    return grouped.agg(
        *alias_columns(
            review_count="sum(rows)",
            voted_count="sum(voted)",
            voted_share="try_divide(sum(voted), sum(rows))",
        )
    )


def helpfulness_by_rating(star: Star) -> DataFrame:
    """Return the share of reviews with votes and the share of votes that are helpful, per category and rating."""
    pre_aggregated = star.facts.groupBy("category_key", "star_rating").agg(
        *alias_columns(
            rows="count(*)",
            voted="count_if(total_votes > 0)",
            helpful="sum(double(helpful_votes)) FILTER (WHERE total_votes > 0)",
            votes="sum(double(total_votes)) FILTER (WHERE total_votes > 0)",
        )
    )
    aggs = alias_columns(
        review_count="sum(rows)",
        voted_share="sum(voted) / sum(rows)",
        helpful_share="sum(helpful) / sum(votes)",
    )
    with_category = pre_aggregated.join(totals.category_lookup(star), "category_key")
    return with_category.groupBy("product_category", "star_rating").agg(*aggs)


def _rating_gap(
    star: Star, flag_col: str, true_label: str, false_label: str
) -> DataFrame:
    filter_clauses = {
        true_label: f"FILTER (WHERE {flag_col})",
        false_label: f"FILTER (WHERE NOT {flag_col})",
    }
    counts = {
        f"{label}_count": f"coalesce(sum(review_count) {clause}, 0)"
        for label, clause in filter_clauses.items()
    }
    means = {
        f"{label}_rating": f"sum(star_total) {clause} / sum(review_count) {clause}"
        for label, clause in filter_clauses.items()
    }
    pre_aggregated = star.facts.groupBy("category_key", flag_col).agg(
        *rating_total_aggs()
    )
    grouped = pre_aggregated.join(totals.category_lookup(star), "category_key").groupBy(
        "product_category"
    )
    return grouped.agg(*alias_columns(**counts, **means)).selectExpr(
        "*", f"{true_label}_rating - {false_label}_rating AS gap"
    )


def verified_gap(star: Star) -> DataFrame:
    """Return the mean rating of verified purchases minus that of unverified ones, per category."""
    return _rating_gap(star, "verified_purchase_flag", "verified", "unverified")


def vine_gap(star: Star) -> DataFrame:
    """Return the mean rating of Vine (free product) reviews minus that of non-Vine reviews, per category."""
    return _rating_gap(star, "vine_flag", "vine", "non_vine")


def vine_gap_within_product(star: Star) -> DataFrame:
    """Return each category's mean rating gap over products with both Vine and non-Vine reviews, weighted equally.

    Unlike `vine_gap`, this controls for selection bias in which products enter the Vine program.
    """
    product_aggs = alias_columns(
        vine="count_if(vine_flag)",
        non_vine="count_if(NOT vine_flag)",
        gap="avg(star_rating) FILTER (WHERE vine_flag) - avg(star_rating) FILTER (WHERE NOT vine_flag)",
    )
    facts = totals.facts_with_category(star).where("product_key IS NOT NULL")
    product_gaps = (
        facts.groupBy("product_category", "product_key")
        .agg(*product_aggs)
        .where("gap IS NOT NULL")
    )
    category_aggs = alias_columns(
        product_count="count(*)",
        vine_count="sum(vine)",
        non_vine_count="sum(non_vine)",
        higher_products="count_if(gap > 0)",
        mean_gap="avg(gap)",
    )
    return product_gaps.groupBy("product_category").agg(*category_aggs)
