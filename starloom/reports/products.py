"""Product reports: rankings, launch spikes, concentration, families, and volume-rating correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns
from starloom.functions.measures import (
    RATING_TOTALS,
    mean_rating,
    rating_total_aggs,
    sum_columns,
)
from starloom.operators.components import EDGES_PER_TASK, connected_components
from starloom.operators.lookup import (
    Lookup,
    join_lookups,
    materialise_for_size_estimate,
)
from starloom.operators.ranking import top_n_per_group
from starloom.operators.statistics import weighted_correlation, with_centred_rank
from starloom.reports import totals
from starloom.sources.tables import Star
from starloom.storage.workspace import materialize


def top_products_per_category(star: Star, top_n: int = 10) -> DataFrame:
    """Return the most reviewed products in each category, with their share of its reviews."""
    category_col = "product_category"
    grouped = totals.aggregate_by_known_product(star).groupingSets(
        [[category_col, "product_id"], [category_col]], category_col, "product_id"
    )
    aggregated = grouped.agg(
        *alias_columns(product_key="min(product_key)"), *sum_columns(*RATING_TOTALS)
    )
    # The category subtotal (null product_id) sorts first, so keep one extra row per group.
    top_products = top_n_per_group(
        aggregated,
        [category_col],
        ["review_count DESC", "product_id NULLS FIRST"],
        top_n + 1,
        "place",
    )
    share_expr = f"review_count / max(review_count) OVER (PARTITION BY {category_col}) AS category_share"
    return totals.with_product_titles(
        materialise_for_size_estimate(
            top_products.selectExpr("*", share_expr).where("place > 1")
        ),
        star,
    ).select(
        category_col,
        *alias_columns(product_rank="place - 1"),
        "product_id",
        "product_title",
        "review_count",
        *alias_columns(avg_rating=mean_rating()),
        "category_share",
    )


def launch_spikes(curated: DataFrame, window_days: int = 90) -> DataFrame:
    """Count each product's reviews in the window starting at its first review, and in its peak window.

    Reviews are pre-aggregated by day, so even a best seller's window holds one row per day.
    """
    dated_reviews = curated.where("review_date IS NOT NULL")
    daily_counts = dated_reviews.groupBy("product_id", "review_date").agg(
        *alias_columns(rows="count(*)")
    )
    window_frame = f"ORDER BY unix_date(review_date) RANGE BETWEEN CURRENT ROW AND {window_days - 1} FOLLOWING"
    rolling_counts = daily_counts.selectExpr(
        "*", f"sum(rows) OVER (PARTITION BY product_id {window_frame}) AS in_span"
    )
    peak_expr = "min(struct(-in_span AS calm, review_date))"
    aggs = alias_columns(
        review_count="sum(rows)",
        first_date="min(review_date)",
        launch_count="min_by(in_span, review_date)",
        launch_share="min_by(in_span, review_date) / sum(rows)",
        peak_start=f"{peak_expr}.review_date",
        peak_count="max(in_span)",
    )
    return rolling_counts.groupBy("product_id").agg(*aggs)


def volume_rating_correlation(star: Star) -> DataFrame:
    """Compute the Pearson and Spearman correlations of product review count and mean rating per category.

    Products with identical totals collapse into one weighted point, which leaves few rows to rank.
    """
    category_col = "product_category"
    points = (
        totals.aggregate_by_category_product(star)
        .groupBy(category_col, *RATING_TOTALS)
        .agg(*alias_columns(products="count(*)"))
    )
    points = points.selectExpr(
        category_col,
        "products",
        "review_count AS volume",
        "star_total / review_count AS rating",
    )
    points = materialize(points)
    bucket_exprs = {"volume": "floor(16 * ln(volume))", "rating": "floor(100 * rating)"}
    ranked = with_centred_rank(points, category_col, "products", bucket_exprs)
    aggs = alias_columns(
        product_count="sum(products)",
        linear_correlation=weighted_correlation("volume", "rating", "products"),
        rank_correlation=weighted_correlation("volume_rank", "rating_rank", "products"),
    )
    return ranked.groupBy(category_col).agg(*aggs)


def review_concentration(star: Star) -> DataFrame:
    """Measure how unevenly each category's reviews are distributed across its products.

    `gini` is 0 if all products have the same review count, and `half_volume_products` is the minimum
    number of products that account for half of the reviews. Products are grouped by review count first,
    so n reviews leave at most sqrt(2n) distinct counts to sort.
    """
    category_col = "product_category"
    histogram = (
        totals.aggregate_by_category_product(star)
        .groupBy(category_col, "review_count")
        .agg(*alias_columns(products="count(*)"))
    )
    volume_desc_window = (
        f"OVER (PARTITION BY {category_col} ORDER BY review_count DESC)"
    )
    ranked = histogram.selectExpr("*", "products * review_count AS reviews").selectExpr(
        "*",
        f"sum(products) {volume_desc_window} - products / 2 AS mid_place",
        f"sum(reviews) OVER (PARTITION BY {category_col}) / 2 - sum(reviews) {volume_desc_window} + reviews AS short_of_half",
    )
    aggs = alias_columns(
        product_count="sum(products)",
        review_count="sum(reviews)",
        top_product_share="max(review_count) / sum(reviews)",
        half_volume_products="sum(least(greatest(ceil(short_of_half / review_count), 0), products))",
        gini="1 - 2 * sum(reviews * mid_place) / sum(products) / sum(reviews)",
    )
    return ranked.groupBy(category_col).agg(*aggs)


def product_families(
    curated: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each product with the totals of its family, the connected component formed by shared parents.

    A parent's products are linked to one representative rather than pairwise, so a parent of n products
    yields n edges. A family is identified by its minimum product_id.
    """
    listings = materialize(
        curated.groupBy("product_id", "product_parent").agg(*rating_total_aggs())
    )
    with_parent = listings.where("product_parent <> ''")
    parent_stats = with_parent.groupBy("product_parent").agg(
        *alias_columns(eldest="min(product_id)", products="count(*)")
    )
    shared_parent_lookup = Lookup(
        parent_stats.where("products > 1").drop("products"), "product_parent"
    )
    edges = join_lookups(with_parent, shared_parent_lookup, how="inner").selectExpr(
        "product_id AS one", "eldest AS other"
    )
    components = connected_components(edges, edges_per_task).toDF(
        "product_id", "component"
    )

    products = (
        listings.groupBy("product_id")
        .agg(*sum_columns(*RATING_TOTALS))
        .join(components, "product_id", "left")
    )
    members = materialize(
        products.withColumn("component", F.coalesce("component", "product_id"))
    )
    families = members.groupBy("component").agg(
        *alias_columns(family_id="min(product_id)", family_products="count(*)"),
        *sum_columns(*RATING_TOTALS),
    )
    metrics = alias_columns(family_reviews="review_count", family_rating=mean_rating())
    families = families.select("component", "family_id", "family_products", *metrics)
    return join_lookups(
        members.select("product_id", "component"), Lookup(families, "component")
    ).drop("component")
