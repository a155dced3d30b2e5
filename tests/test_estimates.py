"""Tests that compare approximate distinct counts, quantiles and heavy hitters with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from starloom.reports import queries as reports
from starloom.reports import sketches
from starloom.sources.tables import read_table
from tests.support import assert_same_rows, data_folder, to_tuples, run_sql


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request, odd_tables, empty_tables):
    return {"sample": data_folder("sf0.1"), "odd": odd_tables, "empty": empty_tables}[
        request.param
    ]


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    sql = """
        SELECT ['category_year', 'category', '', 'all'][1 + grouping(product_category, year)], product_category, year,
               count(*), count(DISTINCT customer_id), count(DISTINCT product_id)
        FROM (SELECT *, year(review_date) AS year FROM curated_reviews)
        GROUP BY ROLLUP (product_category, year)
    """
    exact_counts = {row[:3]: row[3:] for row in to_tuples(run_sql(folder, sql))}
    estimates = to_tuples(reports.approx_distinct_reviewers(spark, folder))
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        assert row[3] == exact_counts[row[:3]][0]
        assert row[4:] == pytest.approx(exact_counts[row[:3]][1:], rel=0.03)


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    sql = """
        SELECT product_category, measure, list(value ORDER BY value)
        FROM (SELECT product_category, total_votes::DOUBLE AS total_votes, helpful_ratio
              FROM curated_reviews WHERE total_votes > 0)
        UNPIVOT (value FOR measure IN (total_votes, helpful_ratio))
        GROUP BY ALL
    """
    values_by_group = {row[:2]: row[2] for row in to_tuples(run_sql(folder, sql))}
    estimates = to_tuples(reports.approx_vote_quantiles(spark, folder))
    assert len(estimates) == 5 * len(values_by_group)
    for category, measure, percentile, count, value in estimates:
        values = values_by_group[category, measure]
        target_rank = count * percentile / 100
        tolerance = count * 0.005 + 1
        assert count == len(values) and value in values
        assert (
            bisect_left(values, value) + 1 - tolerance
            <= target_rank
            <= bisect_right(values, value) + tolerance
        )


def test_heavy_hitters_are_found_when_spread_across_partitions(spark):
    product_id_expr = """
        CASE WHEN id % 200 = 0 THEN 'spread' WHEN id > 99400 THEN 'late' WHEN id < 390 THEN 'light' ELSE string(id) END
    """
    curated_df = spark.range(0, 100_000, numPartitions=7).selectExpr(
        f"{product_id_expr} AS product_id"
    )
    assert_same_rows(
        sketches.heavy_products(curated_df),
        [("spread", 500, 100_000), ("late", 597, 100_000)],
    )
