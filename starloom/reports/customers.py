"""Customer reports: per-customer activity and a rating cube with exact distinct customer counts."""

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
from starloom.operators.lookup import Lookup, join_lookups
from starloom.operators.reshaping import union_all
from starloom.reports import totals
from starloom.sources.tables import Star
from starloom.storage.workspace import materialize_summary

CUBE_COLUMNS = ("product_category", "year", "verified_purchase_flag", "vine_flag")


def reviewer_activity(star: Star) -> DataFrame:
    """Return review volume, ratings, votes, verified and Vine counts, and active period for each known customer.

    Facts are aggregated by surrogate key before ids are joined. Only ids with multiple keys are remapped to one key first.
    """
    key_counts = star.customers.groupBy("customer_id").agg(
        *alias_columns(first_key="min(customer_key)", keys="count(*)")
    )
    key_mapping = join_lookups(
        star.customers,
        Lookup(materialize_summary(key_counts.where("keys > 1")), "customer_id"),
        how="inner",
    )
    lookups = (
        Lookup(
            materialize_summary(key_mapping.select("customer_key", "first_key")),
            "customer_key",
        ),
        Lookup(star.dates.select("date_key", "review_date"), "date_key"),
    )
    facts = join_lookups(star.facts, *lookups).withColumn(
        "customer_key", F.coalesce("first_key", "customer_key")
    )
    aggs = alias_columns(
        review_count="count(*)",
        product_count="count(DISTINCT product_key)",
        verified_count="count_if(verified_purchase_flag)",
        vine_count="count_if(vine_flag)",
        avg_rating="round(avg(star_rating), 2)",
        helpful_votes="sum(helpful_votes)",
        total_votes="sum(total_votes)",
        first_date="min(review_date)",
        last_date="max(review_date)",
    )
    return star.customers.join(
        facts.groupBy("customer_key").agg(*aggs), "customer_key"
    ).drop("customer_key")


def rating_cube(star: Star) -> DataFrame:
    """Build a cube over category, year and both flags. Unmatched keys are grouped under null.

    `rolled_up` is the grouping id: a bitmask with 8, 4, 2 and 1 set when the respective column is rolled up.
    """
    lookups = Lookup(totals.category_lookup(star), "category_key"), Lookup(
        totals.year_lookup(star), "date_key"
    )
    facts = join_lookups(star.facts, *lookups)
    measures = (*RATING_TOTALS, "voted_count")
    cells = facts.groupBy(*CUBE_COLUMNS).agg(
        *rating_total_aggs(), *alias_columns(voted_count="count_if(total_votes > 0)")
    )
    subtotals = cells.cube(*CUBE_COLUMNS).agg(
        *sum_columns(*measures),
        *alias_columns(rolled_up="int(grouping_id())", customers="0L"),
    )
    unioned = union_all([subtotals, _count_customers_per_subtotal(facts)])
    cube = unioned.groupBy("rolled_up", *CUBE_COLUMNS).agg(
        *sum_columns(*measures), *alias_columns(reviewer_count="sum(customers)")
    )
    return cube.withColumn("avg_rating", mean_rating()).drop("star_total")


def _count_customers_per_subtotal(facts: DataFrame) -> DataFrame:
    """Return partial `customers` counts that sum to the exact distinct customer count for each subtotal.

    A distinct count in a plain cube would shuffle each fact 16 times. This reduces it to 4 by encoding each
    customer's flag combinations as a 4-bit mask and deriving the flag subtotals from the counts per mask.
    """
    customer_col, (category_col, year_col, verified_col, vine_col) = (
        "customer_key",
        CUBE_COLUMNS,
    )
    grouping_sets = [
        [customer_col, category_col, year_col],
        [customer_col, category_col],
        [customer_col, year_col],
        [customer_col],
    ]
    mask_aggs = alias_columns(
        used=f"bit_or(shiftleft(1, 2 * int({verified_col}) + int({vine_col})))",
        level=f"8 * grouping({category_col}) + 4 * grouping({year_col})",
    )
    customer_masks = (
        facts.where(f"{customer_col} IS NOT NULL")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(*mask_aggs)
    )
    mask_counts = customer_masks.groupBy(
        "level", category_col, year_col, "used"
    ).count()

    flag_pairs = mask_counts.selectExpr("*", "explode(sequence(0, 3)) AS pair").where(
        "bit_get(used, pair) = 1"
    )
    partial_counts = flag_pairs.selectExpr(
        "*", "explode(sequence(level, level + 3)) AS rolled_up"
    ).selectExpr(
        "rolled_up",
        category_col,
        year_col,
        f"if(rolled_up & 2 = 0, pair & 2 > 0, NULL) AS {verified_col}",
        f"if(rolled_up & 1 = 0, pair & 1 > 0, NULL) AS {vine_col}",
        "used",
        "count AS customers",
    )
    return partial_counts.distinct().drop("used")
