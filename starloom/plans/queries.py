"""Batch jobs exposed as queries over a directory of tables.

Each query runs its job in a new workspace and returns the written output. Jobs that modify a table in
place use a working copy, so these also serve as dry runs: the input directory is never modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns
from starloom.operators import aggregates, curation
from starloom.operators.dimensions import (
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    Dimension,
)
from starloom.operators.reshaping import union_with_source_label
from starloom.plans import (
    analytics_zone,
    curated_upkeep,
    curated_zone,
    layouts,
    saved_sql,
    star_staging,
    warehouse,
)
from starloom.reports import totals
from starloom.schemas import STAR_TABLE_SCHEMAS
from starloom.sources.tables import (
    Star,
    read_table,
    resolve_table_path,
    create_working_copy,
)
from starloom.storage.folders import child_path
from starloom.storage.workspace import new_workspace, unique_name

ANALYTICS_COLUMNS = (
    "product_category",
    "year",
    "verified_purchase",
    "vine",
    "product_id",
    "product_title",
    "avg_star_rating",
    "avg_helpful_ratio",
    "review_count",
)


def typed_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return every raw record with curation's type casts and defaults applied, plus an `is_valid` flag."""
    return curation.parse_with_defaults(
        read_table(spark, folder, "raw_reviews")
    ).selectExpr("*", f"{curation.IS_VALID} AS is_valid")


def curate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid, deduplicated reviews from the raw table."""
    return curation.curate(read_table(spark, folder, "raw_reviews"))


def curation_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw records remaining after each curation stage."""
    return curation.count_records_by_stage(read_table(spark, folder, "raw_reviews"))


def rejected_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the raw records rejected by curation and return them with the first rule each one fails."""
    return curated_zone.quarantine_rejects(
        read_table(spark, folder, "raw_reviews"), new_workspace(spark, "quarantine")
    )


def curated_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the raw table into the curated zone and return the zone with each row's `merge_action`."""
    curated_path = child_path(
        create_working_copy(spark, folder, "curated_reviews"), "curated_reviews"
    )
    return curated_upkeep.upsert_delivery(
        read_table(spark, folder, "raw_reviews"), curated_path
    ).drop("etl_processed_at")


def curated_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the curated zone and return it with each review's `removed_rows` count."""
    working_dir = create_working_copy(spark, folder, "curated_reviews")
    removed_counts_df = curated_upkeep.compact(
        spark, child_path(working_dir, "curated_reviews")
    )
    return (
        read_table(spark, working_dir, "curated_reviews")
        .join(removed_counts_df, "review_id", "left")
        .fillna({"removed_rows": 0})
    )


def category_reload(
    spark: SparkSession,
    folder: str,
    categories: Sequence[str] = ("Cycling", "Home Audio"),
) -> DataFrame:
    """Reload the given categories from the raw table and return every category's row count before and after."""
    curated_path = child_path(
        create_working_copy(spark, folder, "curated_reviews"), "curated_reviews"
    )
    return curated_upkeep.reload_categories(
        read_table(spark, folder, "raw_reviews"), curated_path, categories
    )


def curated_to_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five analytics tables and return their union, labelled by `table_name`."""
    curated_path = resolve_table_path(spark, folder, "curated_reviews")
    tables = analytics_zone.curated_to_analytics(
        spark, curated_path, new_workspace(spark, "analytics")
    )
    return union_with_source_label(tables, "table_name", ANALYTICS_COLUMNS)


def _read_segment_totals(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.segment_totals(read_table(spark, folder, "curated_reviews"))


def agg_rating_by_category_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean rating and count of curated reviews by category and year, including undated reviews."""
    return aggregates.ratings_by(_read_segment_totals(spark, folder), "year")


def agg_helpfulness_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean helpful ratio and count of curated reviews by category."""
    return aggregates.helpfulness_by_category(_read_segment_totals(spark, folder))


def agg_verified_vs_unverified(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean rating and count of curated reviews by category and verified purchase status."""
    return aggregates.ratings_by(
        _read_segment_totals(spark, folder), "verified_purchase"
    )


def agg_vine_vs_non_vine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean rating and count of curated reviews by category and Vine (free product) status."""
    return aggregates.ratings_by(_read_segment_totals(spark, folder), "vine")


def agg_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and mean rating of curated reviews by category, product and title."""
    return aggregates.product_ratings(
        aggregates.product_totals(read_table(spark, folder, "curated_reviews"))
    )


def aggregate_refresh(
    spark: SparkSession,
    folder: str,
    first_load_before: datetime = datetime(2024, 12, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Return the product table after an initial load of older curated rows and an incremental refresh with the rest."""
    curated_path = resolve_table_path(spark, folder, "curated_reviews")
    workspace = new_workspace(spark, "refresh")
    paths = (
        curated_path,
        child_path(workspace, "tables"),
        child_path(workspace, "state"),
    )
    analytics_zone.refresh_analytics(spark, *paths, before=first_load_before)
    return analytics_zone.refresh_analytics(spark, *paths)


def curated_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """Stage a new star schema from the curated zone and return its fact table."""
    staging_path = new_workspace(spark, "staging")
    star_staging.curated_to_star(
        spark, resolve_table_path(spark, folder, "curated_reviews"), staging_path
    )
    return read_table(spark, staging_path, "fact_reviews")


def _build_staged_dimension(
    spark: SparkSession, folder: str, dimension: Dimension
) -> DataFrame:
    staging_path = new_workspace(spark, "staging")
    star_staging.stage_dimension(
        read_table(spark, folder, "curated_reviews"), staging_path, dimension
    )
    return read_table(spark, staging_path, dimension.name)


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension from the curated zone."""
    return _build_staged_dimension(spark, folder, DIM_DATE)


def build_dim_category(spark: SparkSession, folder: str) -> DataFrame:
    """Build the category dimension from the curated zone."""
    return _build_staged_dimension(spark, folder, DIM_CATEGORY)


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension from the curated zone."""
    return _build_staged_dimension(spark, folder, DIM_PRODUCT)


def build_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension from the curated zone."""
    return _build_staged_dimension(spark, folder, DIM_CUSTOMER)


def dim_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of each product's parent and title from the curated zone."""
    curated_df = read_table(spark, folder, "curated_reviews")
    return star_staging.stage_product_history(
        curated_df, new_workspace(spark, "staging")
    )


def dim_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new customers from the curated zone and return the customer dimension with an `is_new` flag."""
    staging_path = create_working_copy(spark, folder, "dim_customer")
    inserted_df = star_staging.extend_dimension(
        read_table(spark, folder, "curated_reviews"), staging_path, DIM_CUSTOMER
    )
    first_new_key = inserted_df.selectExpr("min(customer_key)").scalar()
    is_new = F.coalesce(F.col("customer_key") >= first_new_key, F.lit(False))
    return read_table(spark, staging_path, "dim_customer").select(
        "*", *alias_columns(is_new=is_new)
    )


def dim_product_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert products from the curated zone and return the product dimension with each row's `merge_action`."""
    staging_path = create_working_copy(spark, folder, "dim_product")
    upserted_df = star_staging.merge_products(
        read_table(spark, folder, "curated_reviews"), staging_path
    )
    products_df = read_table(spark, staging_path, "dim_product")
    actions_df = upserted_df.select("product_key", "merge_action")
    return products_df.join(actions_df, "product_key", "left").fillna(
        {"merge_action": "kept"}
    )


def fact_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append facts for curated reviews missing from the fact table and return the appended rows."""
    staging_path = create_working_copy(spark, folder, *STAR_TABLE_SCHEMAS)
    return star_staging.load_new_facts(
        read_table(spark, folder, "curated_reviews"), staging_path
    )


def fact_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Restate facts from the curated zone and return the updated reviews with their new values."""
    staging_path = create_working_copy(spark, folder, "fact_reviews")
    return star_staging.restate_facts(
        read_table(spark, folder, "curated_reviews"), staging_path
    )


def load_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema into a new warehouse and return staged, loaded and rejected row counts per table."""
    return warehouse.load_star_schema(
        spark, folder, unique_name("reviews"), new_workspace(spark, "warehouse")
    )


def warehouse_declared_layout(
    spark: SparkSession, folder: str, slices: int = 8
) -> DataFrame:
    """Load a warehouse distributed by product and sorted by date, and return each fact with its storage location."""
    schema = unique_name("reviews")
    warehouse.load_star_schema(
        spark, folder, schema, new_workspace(spark, "warehouse"), slices
    )
    return warehouse.read_fact_locations(spark, schema)


def saved_sql_results(spark: SparkSession, folder: str) -> DataFrame:
    """Save the results of all SQL statements bundled with the reports and return `suspect_reviews`."""
    views = {
        "curated": "curated_reviews",
        **{name: name for name in STAR_TABLE_SCHEMAS if name != "dim_customer"},
    }
    for view, name in views.items():
        read_table(spark, folder, name).createOrReplaceTempView(view)
    statements = saved_sql.read_statements([files("starloom.reports") / "statements"])
    return saved_sql.save_results(
        spark, statements, new_workspace(spark, "sql_results")
    )["suspect_reviews"]


def fact_by_product_layout(
    spark: SparkSession, folder: str, slices: int | None = None
) -> DataFrame:
    """Compute totals per product from a copy of the fact table bucketed by product."""
    star = Star.in_folder(spark, folder)
    label = "facts_by_product"
    bucketed_df = layouts.write_bucketed_by_product(
        star.facts, unique_name(label), new_workspace(spark, label), slices
    )
    return totals.product_totals(bucketed_df, star.products)


def fact_by_date_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Compute totals per day and category from a copy of the star schema sorted by date."""
    return totals.daily_totals(
        layouts.write_sorted_star(
            Star.in_folder(spark, folder), new_workspace(spark, "sorted_star")
        )
    )


def star_flat_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return a denormalized table of facts with the attributes of all four dimensions."""
    label = "review_extract"
    return layouts.publish_flat_extract(
        Star.in_folder(spark, folder), unique_name(label), new_workspace(spark, label)
    )
