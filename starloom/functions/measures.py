"""Compute means from additive measures.

Aggregations keep sums and counts and defer division to the final step. This lets totals be merged across
pre-aggregation steps, refreshes and micro-batches, and ensures every mean is rounded exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns

RATING_TOTALS = ("review_count", "star_total")


def rating_total_aggs() -> list[Column]:
    """Return aggregate expressions for `review_count` and `star_total`, the sum of ratings."""
    return alias_columns(review_count="count(*)", star_total="sum(star_rating)")


def sum_columns(*columns: str) -> list[Column]:
    """Return aggregate expressions that sum partial totals, preserving the column names."""
    return alias_columns(**{column: f"sum({column})" for column in columns})


def mean_rating() -> Column:
    """Compute the mean rating from the `rating_total_aggs` columns, rounded half up to 2 decimal places."""
    return F.expr("round(star_total / review_count, 2)")


def mean_of_doubles(total: str, count: str, places: int) -> Column:
    """Compute the rounded mean of floating-point values, or null if there are none.

    The last digits of a floating-point sum depend on summation order. They are rounded off first
    so that exact ties always round up.
    """
    return F.expr(f"round(round(try_divide({total}, {count}), 12), {places})")
