"""Product recommendations using cluster-based collaborative filtering.

A predicted rating is the sum of the global mean, the customer and product offsets, and the affinity of
the customer's taste cluster for the product. Training alternates between updating cluster affinities
and assigning each customer to the best-fitting cluster, as in the cluster model of Breese,
Heckerman and Kadie (1998).

All customers in a cluster share one product ranking. A customer's exact top recommendations are
therefore the first unreviewed products in that ranking, which avoids a cross join between customers
and the full catalogue.
"""

from __future__ import annotations

import logging
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns
from starloom.models.offsets import (
    BLOCK,
    CUSTOMER,
    PRODUCT,
    RatingPairs,
    RefitAggregates,
    rating_pairs,
)
from starloom.operators.lookup import (
    Lookup,
    join_lookups,
    semi_join,
    materialise_for_size_estimate,
)
from starloom.operators.ranking import top_n_per_group, with_sequential_key
from starloom.sources.tables import Star
from starloom.storage.workspace import materialize

log = logging.getLogger(__name__)

FINAL_SWEEPS = 2
ERROR_RESOLUTION = 1e-10


class HoldoutMetrics(NamedTuple):
    """RMSEs on the holdout set, and the cluster affinity weight estimated from it."""

    taste_weight: float
    held_out_rmse: float | None
    offsets_only_rmse: float | None


class TasteClusterModel(NamedTuple):
    """Fitted model: `customer_offset`, cluster (`taste`) and `product_count` per customer, and `ratings` by cluster per product.

    Cluster 0 is neutral and is used for cold-start customers.
    """

    customers: DataFrame
    products: DataFrame
    quality: HoldoutMetrics

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted_rating` to (customer, product) pairs. It is null for products with no ratings."""
        joined = join_lookups(
            pairs, Lookup(self.customers, CUSTOMER), Lookup(self.products, PRODUCT)
        )
        return joined.selectExpr(
            *pairs.columns, _predicted_rating_sql("ratings[coalesce(taste, 0)]")
        )


def _predicted_rating_sql(rating: str) -> str:
    clipped = f"least(greatest({rating} + coalesce(customer_offset, 0), 1), 5)"
    return f"if({rating} IS NULL, NULL, {clipped}) AS predicted_rating"


def fit_taste_clusters(
    ratings: DataFrame,
    num_clusters: int = 8,
    sweeps: int = 8,
    damping: float = 5,
    holdout_fraction: float = 0.1,
) -> TasteClusterModel:
    """Fit offsets and taste clusters to all ratings, starting from pseudo-random cluster assignments.

    Clusters tend to overfit sparse ratings, so an initial fit holds out a fraction of the pairs and the
    affinities are weighted by how well they predict them. Training then continues on all pairs. If the
    clusters have no predictive value, only the neutral cluster is kept.
    """
    cluster_ids = range(1, num_clusters + 1)
    is_held_out = F.expr(
        f"pmod(xxhash64({CUSTOMER}, {PRODUCT}), 1000) < {1000 * holdout_fraction}"
    )
    initial_params = alias_columns(
        customer_offset="0D",
        taste=f"int(pmod(xxhash64({CUSTOMER}), {num_clusters})) + 1",
    )
    with rating_pairs(ratings, bytes_per_product=40 + 8 * num_clusters) as pairs:
        train_pairs = pairs.where(~is_held_out)
        customers, products = _fit(
            train_pairs,
            train_pairs.rows.select("*", *initial_params),
            cluster_ids,
            sweeps,
            damping,
        )
        holdout_pairs = (
            pairs.where(is_held_out)
            .with_products(products, "left")
            .with_customers(customers, "left")
        )
        metrics = _evaluate_holdout(holdout_pairs.rows, train_pairs)
        log.info("recommendations: %s", metrics)

        initial_pairs = pairs.with_customers(customers, "left").rows.fillna(
            {"customer_offset": 0.0}
        )
        customers, products = _fit(
            pairs,
            initial_pairs,
            cluster_ids if metrics.taste_weight else range(0),
            FINAL_SWEEPS,
            damping,
        )
        rating = (
            f"{pairs.mean!r}D + product_offset + {metrics.taste_weight!r}D * liking"
        )
    cluster_ratings = products.select(
        PRODUCT, *alias_columns(ratings=f"transform(likings, liking -> {rating})")
    )
    return TasteClusterModel(customers, cluster_ratings, metrics)


def _fit(
    pairs: RatingPairs,
    initial_pairs: DataFrame,
    cluster_ids: range,
    sweeps: int,
    damping: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the customer and product parameters fitted by alternating updates."""
    customer_aggs = [
        *_cluster_assignment_aggs(pairs, cluster_ids, damping),
        *alias_columns(product_count="count(*)"),
    ]
    refit_aggs = RefitAggregates(
        _product_affinity_aggs(pairs, cluster_ids, damping), customer_aggs
    )
    products = pairs.alternate(initial_pairs, refit_aggs, sweeps)
    return materialize(pairs.fit_customers(products, refit_aggs).drop(BLOCK)), products


def _evaluate_holdout(
    holdout_df: DataFrame, train_pairs: RatingPairs
) -> HoldoutMetrics:
    """Compute holdout metrics. The weight is the least-squares slope of baseline residuals on affinities, clipped to [0, 1]."""
    residual = train_pairs.excess(
        "coalesce(customer_offset, 0) + coalesce(product_offset, 0)"
    )
    affinity = "coalesce(likings[taste], 0)"
    num_ratings, baseline_sse, cross_term, affinity_sum_sq = holdout_df.selectExpr(
        "sum(review_count)",
        f"sum(pow({residual}, 2) / review_count)",
        f"sum({affinity} * {residual})",
        f"sum(pow({affinity}, 2) * review_count)",
    ).first()
    if not num_ratings:
        return HoldoutMetrics(0.0, None, None)
    weight = (
        min(max(cross_term / affinity_sum_sq, 0.0), 1.0) if affinity_sum_sq else 0.0
    )
    model_sse = max(
        baseline_sse - 2 * weight * cross_term + weight**2 * affinity_sum_sq, 0.0
    )
    return HoldoutMetrics(
        weight,
        math.sqrt(model_sse / num_ratings),
        math.sqrt(baseline_sse / num_ratings),
    )


def _product_affinity_aggs(
    pairs: RatingPairs, cluster_ids: range, damping: float
) -> list[Column]:
    """Build aggregates for a product's offset and per-cluster affinities (damped mean residuals)."""
    offset = pairs.damped_offset("customer_offset", damping)

    def build_affinity_sql(cluster_id: int) -> str:
        residual_sum, review_count = (
            f"sum(if(taste = {cluster_id}, {value}, 0))"
            for value in (pairs.excess("customer_offset"), "review_count")
        )
        return f"({residual_sum} - {offset} * {review_count}) / ({review_count} + {damping}D)"

    affinities = f"array({', '.join(['0D', *map(build_affinity_sql, cluster_ids)])})"
    return alias_columns(product_offset=offset, likings=affinities)


def _cluster_assignment_aggs(
    pairs: RatingPairs, cluster_ids: range, damping: float
) -> list[Column]:
    """Build aggregates for a customer's offset and the cluster that minimizes the squared error of their ratings."""
    offset = pairs.damped_offset("product_offset", damping)

    def build_error_sql(cluster_id: int) -> str:
        affinity = f"likings[{cluster_id}]"
        sse_delta = f"sum({affinity} * (review_count * {affinity} - 2 * {pairs.excess('product_offset')}))"
        error = f"{sse_delta} + 2 * {offset} * sum(review_count * {affinity})"
        # Round so that ties don't depend on floating-point summation order. Ties go to the lowest cluster id.
        return f"struct(rint(({error}) / {ERROR_RESOLUTION}D) AS error, {cluster_id} AS taste)"

    return alias_columns(
        customer_offset=offset,
        taste=f"array_min(array({', '.join(map(build_error_sql, cluster_ids or [0]))})).taste",
    )


def recommend(
    star: Star,
    model: TasteClusterModel,
    top_n: int = 5,
    ratings: DataFrame | None = None,
) -> DataFrame:
    """Return each customer's `top_n` unrated products by predicted rating.

    Already-rated products are taken from `ratings`, which defaults to the fact table.
    """
    rankings = _rank_products_by_taste(
        semi_join(model.products, star.products, PRODUCT)
    )
    rank_overrides = materialize(
        _find_top_unreviewed_ranks(
            star.facts if ratings is None else ratings, model.customers, rankings, top_n
        )
    )

    default_ranks = f"sequence(1L, {top_n}L)"
    used_ranks = (
        rank_overrides.selectExpr("explode(places) AS place")
        .union(star.facts.sparkSession.range(1, top_n + 1))
        .distinct()
    )
    candidates = materialise_for_size_estimate(
        rankings.join(used_ranks, "place").join(star.products, PRODUCT)
    )
    customers = star.customers.join(model.customers, CUSTOMER, "left").join(
        rank_overrides, CUSTOMER, "left"
    )
    customer_ranks = customers.fillna({"taste": 0}).selectExpr(
        "*", f"posexplode(coalesce(places, {default_ranks})) AS (turn, place)"
    )
    return join_lookups(
        customer_ranks, Lookup(candidates, "taste", "place"), how="inner"
    ).selectExpr(
        "customer_id",
        "turn + 1 AS recommendation_rank",
        "product_id",
        "product_title",
        _predicted_rating_sql("rating"),
    )


def _rank_products_by_taste(products: DataFrame) -> DataFrame:
    """Rank products (`place`) by descending `rating` per cluster, without moving a full ranking to a single task."""
    scores = products.selectExpr(PRODUCT, "posexplode(ratings) AS (taste, rating)")
    numbered = with_sequential_key(
        scores.withColumn("dislike", -F.col("rating")),
        ["taste", "dislike", PRODUCT],
        "serial",
    )
    num_products = numbered.where("taste = 0").count()
    return numbered.selectExpr(
        "taste", PRODUCT, "rating", f"serial - taste * {num_products}L AS place"
    )


def _find_top_unreviewed_ranks(
    facts: DataFrame, customers: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Return the first `top_n` unreviewed ranks (`places`) for customers who reviewed a highly ranked product.

    Each such rank is within `top_n` of the top or of a reviewed rank. Checking only those candidates keeps
    the work distributed across tasks, even for a customer who reviewed nearly every product.
    """
    reviews = join_lookups(
        facts.select(CUSTOMER, PRODUCT), Lookup(customers, CUSTOMER), how="inner"
    )
    top_ranked = rankings.where(
        F.col("place") < customers.selectExpr(f"max(product_count) + {top_n}").scalar()
    )
    ranked_reviews = join_lookups(
        reviews,
        Lookup(materialise_for_size_estimate(top_ranked), "taste", PRODUCT),
        how="inner",
    )
    candidates_sql = f"explode(concat(sequence(1L, {top_n}L), sequence(place, place + {top_n}))) AS tried"
    candidates = ranked_reviews.where(f"place < product_count + {top_n}").selectExpr(
        CUSTOMER, "place", candidates_sql
    )
    unreviewed = (
        candidates.groupBy(CUSTOMER, "tried")
        .agg(*alias_columns(reviewed="bool_or(tried = place)"))
        .where("NOT reviewed")
    )
    top_unreviewed = top_n_per_group(unreviewed, [CUSTOMER], ["tried"], top_n, "turn")
    return top_unreviewed.groupBy(CUSTOMER).agg(
        *alias_columns(places="sort_array(collect_list(tried))")
    )
