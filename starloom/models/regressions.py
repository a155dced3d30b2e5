"""Per-category least-squares rating models, fitted from yearly aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.measures import RATING_TOTALS
from starloom.operators.statistics import fit_least_squares
from starloom.reports import totals
from starloom.sources.tables import Star

BASE_YEAR = 2005
YEARS_SINCE_BASE = f"(bigint(year) - {BASE_YEAR})"
# Fits with less curvature than this are treated as linear and have no minimum.
MIN_CURVATURE = 1e-9


def rating_effects(star: Star) -> DataFrame:
    """Estimate the effects of verified purchase, free product (Vine) and year on ratings, each controlling for the others."""
    yearly_totals = totals.aggregate_by_category_year(
        star, "verified_purchase_flag", "vine_flag"
    )
    terms = {
        "verified_effect": "int(verified_purchase_flag)",
        "vine_effect": "int(vine_flag)",
        "year_effect": YEARS_SINCE_BASE,
    }
    return fit_least_squares(yearly_totals, "product_category", terms, *RATING_TOTALS)


def rating_trend_curve(star: Star) -> DataFrame:
    """Fit a quadratic rating trend per category and find the year of its minimum."""
    terms = {
        "slope": YEARS_SINCE_BASE,
        "curvature": f"{YEARS_SINCE_BASE} * {YEARS_SINCE_BASE}",
    }
    curves = fit_least_squares(
        totals.aggregate_by_category_year(star),
        "product_category",
        terms,
        *RATING_TOTALS,
    )
    low_year_sql = f"if(curvature > {MIN_CURVATURE}, {BASE_YEAR} - slope / (2 * curvature), NULL) AS low_year"
    return curves.selectExpr("*", low_year_sql)
