"""Approximate aggregations over the curated zone using fixed-size sketches; review rows are never shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns
from starloom.operators.reshaping import union_all
from starloom.session import get_task_slots

# 2^14 registers per HyperLogLog (HLL) sketch give a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def build_distinct_count_sketches(curated: DataFrame) -> DataFrame:
    """Return the review count and mergeable HLL sketches of customers and products per category and year."""
    aggs = alias_columns(
        review_count="count(*)",
        # Hash the IDs first because HLL sketches ignore empty strings.
        customers=f"hll_sketch_agg(xxhash64(customer_id), {SKETCH_BITS})",
        products=f"hll_sketch_agg(xxhash64(product_id), {SKETCH_BITS})",
    )
    return curated.groupBy(
        "product_category", *alias_columns(year="year(review_date)")
    ).agg(*aggs)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers and products per category and year, per category and overall."""
    scoped_sketches = sketches.selectExpr(
        "*", "explode(array('category_year', 'category', 'all')) AS scope"
    )
    # Emit the overall row even if the zone is empty.
    zero_count_row = sketches.sparkSession.sql(
        "SELECT 'all' AS scope, 0L AS review_count"
    )
    group_cols = alias_columns(
        product_category="if(scope = 'all', NULL, product_category)",
        year="if(scope = 'category_year', year, NULL)",
    )
    aggs = alias_columns(
        review_count="sum(review_count)",
        approx_customers="hll_sketch_estimate(hll_union_agg(customers, true))",
        approx_products="hll_sketch_estimate(hll_union_agg(products, true))",
    )
    return (
        union_all([scoped_sketches, zero_count_row])
        .groupBy("scope", *group_cols)
        .agg(*aggs)
    )


def estimate_vote_quantiles(
    curated: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate quantiles of vote count and helpful ratio for reviews with votes, per category."""
    unpivot_expr = "stack(2, 'total_votes', double(total_votes), 'helpful_ratio', helpful_ratio) AS (measure, value)"
    unpivoted = (
        curated.where("total_votes > 0")
        .selectExpr("product_category", unpivot_expr)
        .where("value IS NOT NULL")
    )
    percentiles_expr = f"array({', '.join(map(str, percentiles))})"
    quantiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    aggregated = unpivoted.groupBy("product_category", "measure").agg(
        *alias_columns(value_count="count(*)", quantiles=quantiles)
    )
    exploded = aggregated.selectExpr(
        "*",
        f"inline(arrays_zip({percentiles_expr}, quantiles)) AS (percent, approx_value)",
    )
    return exploded.selectExpr(
        "product_category", "measure", "percent", "value_count", "approx_value"
    )


def heavy_products(curated: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the products with at least `min_share` of all reviews. `min_share` must be 0.0002 or more.

    A frequent-items pass yields at most 2 / `min_share` candidates, including every heavy hitter.
    A second pass counts only those candidates, so the counts are exact.
    """
    # A single task merges the per-partition summaries, so coalesce to avoid one summary per input split.
    product_ids = curated.select("product_id").coalesce(
        get_task_slots(curated.sparkSession)
    )
    frequent_items = product_ids.freqItems(["product_id"], support=min_share / 2).toDF(
        "ids"
    )
    candidates = F.broadcast(frequent_items.selectExpr("explode(ids) AS product_id"))
    counts = (
        curated.join(candidates, "product_id")
        .groupBy("product_id")
        .agg(*alias_columns(approx_count="count(*)"))
    )
    counts_with_total = counts.withColumn(
        "total_rows", curated.selectExpr("count(*)").scalar()
    )
    return counts_with_total.where(f"approx_count >= total_rows * {min_share}")
