"""Yearly trends in rating and review volume per category."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.columns import alias_columns
from starloom.functions.measures import mean_rating
from starloom.reports import totals
from starloom.sources.tables import Star


def trend_trough(star: Star) -> DataFrame:
    """Return each category's first, lowest and latest yearly rating, and whether the trend is U-shaped.

    Ratings are compared after rounding, as in `rating_trends`. Ties resolve to the earliest year.
    """
    yearly = totals.aggregate_by_category_year(star).withColumn("rating", mean_rating())
    aggs = alias_columns(
        first_year="min(year)",
        first_rating="min_by(rating, year)",
        trough_year="min(struct(rating, year)).year",
        trough_rating="min(rating)",
        latest_year="max(year)",
        latest_rating="max_by(rating, year)",
        latest_count="max_by(review_count, year)",
    )
    u_shaped_expr = "trough_rating < least(first_rating, latest_rating) AS u_shaped"
    return yearly.groupBy("product_category").agg(*aggs).selectExpr("*", u_shaped_expr)


def yearly_volume_growth(star: Star) -> DataFrame:
    """Return each category's yearly review count, year-over-year growth, running total and share of the year."""
    category_window = "PARTITION BY product_category ORDER BY int(year)"
    windowed = totals.aggregate_by_category_year(star).selectExpr(
        "*",
        f"sum(review_count) OVER ({category_window} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS year_before",
        f"sum(review_count) OVER ({category_window}) AS running_count",
        "sum(review_count) OVER (PARTITION BY year) AS whole_year",
    )
    return windowed.selectExpr(
        "product_category",
        "year",
        "review_count",
        "coalesce(year_before, 0) AS previous_count",
        "review_count / year_before - 1 AS growth",
        "running_count",
        "review_count / whole_year AS share_of_year",
    )


def rating_change_attribution(star: Star) -> DataFrame:
    """Decompose each category's year-over-year rating change into two additive effects.

    Verified purchases rate higher, so a change in their share alone can produce a trend: the `mix_effect`.
    The `rating_effect` is the change within verified and unverified reviews. Each effect is weighted by the
    mean of the two years, and both are null if either year lacks verified or unverified reviews.
    """

    def mean_rating_where(condition: str) -> str:
        return f"sum(star_total) FILTER (WHERE {condition}) / sum(review_count) FILTER (WHERE {condition})"

    flag_col = "verified_purchase_flag"
    aggs = alias_columns(
        rating=mean_rating_where("true"),
        share=f"sum(if({flag_col}, review_count, 0)) / sum(review_count)",
        gap=f"{mean_rating_where(flag_col)} - {mean_rating_where(f'NOT {flag_col}')}",
    )
    yearly = (
        totals.aggregate_by_category_year(star, flag_col)
        .groupBy("product_category", "year")
        .agg(*aggs)
    )
    lag_expr = "lag(struct(year, rating, share, gap)) OVER (PARTITION BY product_category ORDER BY year) AS before"
    mix_effect_expr = "(share - before.share) * (gap + before.gap) / 2"
    consecutive_years = yearly.selectExpr("*", lag_expr).where("before.year = year - 1")
    return consecutive_years.selectExpr(
        "product_category",
        "year",
        "share AS verified_share",
        "rating - before.rating AS rating_change",
        f"{mix_effect_expr} AS mix_effect",
        f"rating - before.rating - {mix_effect_expr} AS rating_effect",
    )
