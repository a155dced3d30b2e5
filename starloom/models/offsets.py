"""Baseline rating model: global mean plus product and customer offsets (bias terms).

The offsets are fitted by alternating damped means. This avoids penalizing products rated mostly by
strict customers, and shrinks products with few reviews towards the global mean.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns
from starloom.functions.measures import rating_total_aggs
from starloom.operators.lookup import repeated_lookup
from starloom.session import cached
from starloom.storage.workspace import materialize

CUSTOMER = "customer_key"
PRODUCT = "product_key"
BLOCK = "block"
CHECKPOINT_INTERVAL = 2
# Each task holds one block's customer parameters in memory. Everything else is streamed or can spill to disk.
BLOCK_CUSTOMERS = 1_500_000


class RefitAggregates(NamedTuple):
    """Aggregate expressions that update product parameters given customer parameters, and vice versa."""

    products: Sequence[Column]
    customers: Sequence[Column]


@dataclass(frozen=True)
class RatingPairs:
    """Rating totals per (customer, product) pair, partitioned by customer into `blocks` partitions.

    Pairs and customer parameters are not shuffled during fitting. A product's parameters are sent once to each
    block that rated it, and the block returns one row of partial sums regardless of its rating count. Hot keys
    don't overload a block: a product's pairs span all blocks, and a customer has at most one pair per product.
    """

    rows: DataFrame
    blocks: int
    routed: Callable[[DataFrame], DataFrame]

    @cached_property
    def mean(self) -> float:
        return self.rows.selectExpr(
            "coalesce(sum(star_total) / sum(review_count), 0D)"
        ).first()[0]

    def where(self, condition: Column) -> RatingPairs:
        """Filter the pairs, preserving their partitioning. The mean is recomputed for the subset."""
        return replace(self, rows=self.rows.where(condition))

    def excess(self, offset: str) -> str:
        """Return SQL for a pair's total residual after subtracting the global mean and `offset`."""
        return f"(star_total - review_count * ({self.mean!r}D + {offset}))"

    def damped_offset(self, other_offset: str, damping: float) -> str:
        """Return the SQL aggregate that fits one side's damped offset with `other_offset` held fixed."""
        return f"(sum({self.excess(other_offset)}) / (sum(review_count) + {damping}D))"

    def with_products(self, products: DataFrame, how: str = "inner") -> RatingPairs:
        """Join the pairs to `products`, which must have one row per product."""
        product_blocks = self.routed(products).repartitionById(self.blocks, BLOCK)
        return replace(
            self,
            rows=self.rows.join(product_blocks.hint("merge"), [BLOCK, PRODUCT], how),
        )

    def with_customers(self, customers: DataFrame, how: str = "inner") -> RatingPairs:
        """Join the pairs to `customers`, which must have one row per customer."""
        return replace(
            self, rows=self._beside(_partition_by_block(customers, self.blocks), how)
        )

    def fit_customers(
        self, products: DataFrame, refit_aggs: RefitAggregates
    ) -> DataFrame:
        """Return each customer's block and fitted parameters, holding the product parameters fixed."""
        return (
            self.with_products(products)
            .rows.groupBy(BLOCK, CUSTOMER)
            .agg(*refit_aggs.customers)
        )

    def alternate(
        self, initial_pairs: DataFrame, refit_aggs: RefitAggregates, sweeps: int
    ) -> DataFrame:
        """Alternately refit products and customers, and return the final product parameters.

        `initial_pairs` must include the initial customer parameters. Lineage is truncated every few sweeps.
        """
        if sweeps < 1:
            raise ValueError("fitting takes at least one sweep")
        products = initial_pairs.groupBy(PRODUCT).agg(*refit_aggs.products)
        for sweep in range(1, sweeps):
            if sweep % CHECKPOINT_INTERVAL == 0:
                products = materialize(products)
            products = (
                self._beside(self.fit_customers(products, refit_aggs))
                .groupBy(PRODUCT)
                .agg(*refit_aggs.products)
            )
        return materialize(products)

    def _beside(self, customer_blocks: DataFrame, how: str = "inner") -> DataFrame:
        return self.rows.join(
            customer_blocks.hint("shuffle_hash"), [BLOCK, CUSTOMER], how
        )


@contextmanager
def rating_pairs(
    facts: DataFrame, bytes_per_product: int = 24
) -> Iterator[RatingPairs]:
    """Aggregate facts with non-null keys into rating pairs, cached until the context exits.

    Each additional block increases product replication, so one block per core is used unless more are needed
    to fit the customers in memory. `bytes_per_product` is the size of one product's fitted parameters.
    """
    valid_facts = facts.where(f"{CUSTOMER} IS NOT NULL AND {PRODUCT} IS NOT NULL")
    totals = materialize(
        valid_facts.groupBy(CUSTOMER, PRODUCT).agg(*rating_total_aggs())
    )
    num_customers, num_products = totals.agg(
        F.approx_count_distinct(CUSTOMER), F.approx_count_distinct(PRODUCT)
    ).first()
    num_blocks = max(
        facts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_customers / BLOCK_CUSTOMERS),
    )
    with cached(
        _partition_by_block(totals, num_blocks).sortWithinPartitions(BLOCK, PRODUCT)
    ) as pairs_df:
        # Materialize the cache so that the planner knows its partitioning.
        pairs_df.count()
        routing_table = materialize(pairs_df.select(BLOCK, PRODUCT).distinct())
        with repeated_lookup(
            routing_table, PRODUCT, num_products * bytes_per_product
        ) as route_products:
            yield RatingPairs(pairs_df, num_blocks, route_products)


def _partition_by_block(df: DataFrame, num_blocks: int) -> DataFrame:
    """Create one partition per block. Unlike hash partitioning, this avoids a shuffle in joins on block plus another key."""
    return df.withColumn(
        BLOCK, F.expr(f"pmod(hash({CUSTOMER}), {num_blocks})")
    ).repartitionById(num_blocks, BLOCK)


def adjusted_ratings(
    facts: DataFrame, sweeps: int = 10, damping: float = 5
) -> DataFrame:
    """Return each product's raw mean rating and its rating adjusted for review volume and customer bias."""
    with rating_pairs(facts) as pairs:
        product_aggs = alias_columns(
            product_offset=pairs.damped_offset("customer_offset", damping),
            reviews="sum(review_count)",
            stars="sum(star_total)",
        )
        customer_aggs = alias_columns(
            customer_offset=pairs.damped_offset("product_offset", damping)
        )
        initial_pairs = pairs.rows.selectExpr("*", "0D AS customer_offset")
        return pairs.alternate(
            initial_pairs, RefitAggregates(product_aggs, customer_aggs), sweeps
        ).selectExpr(
            PRODUCT,
            "reviews AS review_count",
            "stars / reviews AS avg_rating",
            f"{pairs.mean!r}D + product_offset AS adjusted_rating",
        )
