"""Jobs that write the star schema in read-optimized layouts: bucketed by product, sorted by date or denormalized."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import asc_nulls_last
from starloom.operators.lookup import Lookup, join_lookups
from starloom.operators.skew import find_hot_keys
from starloom.schemas import DIMENSION_SCHEMAS, SORT_KEYS
from starloom.session import get_shuffle_partitions
from starloom.sources.catalog import replace_table
from starloom.sources.tables import Star, publish_tables, read_parquet

PARTITIONS_PER_SLICE = 4
EXTRACT_COLUMNS = (
    "review_id",
    "customer_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "marketplace",
    "review_date",
    "year",
    "quarter",
    "month",
    "day_of_week",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "helpful_ratio",
    "verified_purchase_flag",
    "vine_flag",
)


def write_bucketed_by_product(
    facts: DataFrame, table_name: str, path: str, num_buckets: int | None = None
) -> DataFrame:
    """Overwrite a catalog table with the facts, bucketed by `product_key` so joins on it avoid a shuffle.

    `num_buckets` defaults to the number of shuffle partitions. A bucket with a hot key is written by
    multiple tasks as multiple files. Returns the written rows read as plain Parquet, so aggregations
    can also split a large bucket, whereas a bucketed table scan would assign it to a single task.
    """
    spark = facts.sparkSession
    num_buckets = num_buckets or get_shuffle_partitions(spark)
    [hot_keys] = find_hot_keys(facts, [["product_key"]])
    bucketed_df = hot_keys.scatter(facts).selectExpr(
        "*", f"pmod(hash(product_key), {num_buckets}) AS slice"
    )
    partition_cols = [
        column for column in bucketed_df.columns if column not in facts.columns
    ]
    # Over-partition to limit collisions between (salt, bucket) pairs; AQE then coalesces and splits to even sizes.
    rebalanced_df = bucketed_df.hint(
        "rebalance", PARTITIONS_PER_SLICE * num_buckets, *partition_cols
    ).drop(*partition_cols)
    writer = rebalanced_df.write.bucketBy(num_buckets, "product_key").sortBy(
        *SORT_KEYS["fact_reviews"]
    )
    replace_table(spark, writer, table_name, path)
    return read_parquet(spark, path, facts.schema)


def _range_partition_and_sort(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Sort rows globally, breaking ties by source partition ID so a hot key can span multiple files."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*asc_nulls_last(sort_cols), "_origin")
        .drop("_origin")
    )


def write_sorted_star(star: Star, path: str) -> Star:
    """Overwrite five Parquet directories with the star schema tables in sort key order, and return the written tables.

    Fact files cover separate date ranges, so date filters can skip most of them using min/max statistics.
    """
    tables = {
        name: star.table(name).orderBy(*SORT_KEYS[name]) for name in DIMENSION_SCHEMAS
    }
    tables["fact_reviews"] = _range_partition_and_sort(
        star.facts, SORT_KEYS["fact_reviews"]
    )
    return Star(publish_tables(star.facts.sparkSession, tables, path).get)


def flatten(star: Star) -> DataFrame:
    """Left join the facts to all four dimensions. Attributes are null for null or unmatched keys."""
    lookups = (
        Lookup(star.customers, "customer_key"),
        Lookup(star.products, "product_key"),
        Lookup(star.categories, "category_key"),
        Lookup(star.dates, "date_key"),
    )
    return join_lookups(star.facts, *lookups).selectExpr(*EXTRACT_COLUMNS)


def publish_flat_extract(star: Star, table_name: str, path: str) -> DataFrame:
    """Overwrite a catalog table with the denormalized star schema, for tools that can't join, and return it."""
    spark = star.facts.sparkSession
    replace_table(spark, flatten(star).write, table_name, path)
    return spark.table(table_name)
