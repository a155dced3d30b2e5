"""Maintenance jobs that update the curated zone in place, rewriting only the affected files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns
from starloom.functions.measures import (
    RATING_TOTALS,
    mean_rating,
    rating_total_aggs,
    sum_columns,
)
from starloom.operators.curation import curate, curate_categories
from starloom.operators.lookup import Lookup, join_lookups
from starloom.operators.reshaping import union_all
from starloom.schemas import CURATED_SCHEMA
from starloom.sources.mutable_table import MutableTable
from starloom.storage.workspace import materialize, materialize_summary


def upsert_delivery(
    raw_df: DataFrame, curated_path: str, processed_at: datetime | None = None
) -> DataFrame:
    """Curate raw records and upsert them, replacing all existing rows with the same `review_id`.

    The incoming version takes precedence even if it is older, since it has the current votes and text.
    Returns the updated zone, with a `merge_action` of 'inserted', 'replaced' or 'kept' for each row.
    """
    curated_table = MutableTable(raw_df.sparkSession, curated_path, CURATED_SCHEMA)
    incoming_df, unchanged_df, replaced_ids_df = curated_table.upsert(
        curate(raw_df, processed_at), "review_id"
    )

    replaced_df = replaced_ids_df.withColumn("merge_action", F.lit("replaced"))
    upserted_df = incoming_df.join(replaced_df, "review_id", "left").fillna(
        {"merge_action": "inserted"}
    )
    return upserted_df.unionByName(
        unchanged_df.withColumn("merge_action", F.lit("kept"))
    )


def compact(spark: SparkSession, curated_path: str) -> DataFrame:
    """Deduplicate reviews, keeping the most recently written row. Return `removed_rows` per affected review.

    The ID and timestamp columns suffice to find duplicates, since a run writes each review at most once.
    """
    curated_table = MutableTable(spark, curated_path, CURATED_SCHEMA)
    duplicate_aggs = alias_columns(
        removed_rows="count(*) - 1", last_written_at="max(etl_processed_at)"
    )
    duplicates_df = materialize_summary(
        curated_table.read()
        .groupBy("review_id")
        .agg(*duplicate_aggs)
        .where("removed_rows > 0")
    )
    affected_files = curated_table.files_holding(duplicates_df, "review_id")
    if affected_files:
        joined_df = join_lookups(
            curated_table.read_files(affected_files),
            Lookup(duplicates_df, "review_id", for_whole_texts=True),
        )
        curated_table.swap(
            affected_files,
            joined_df.where(
                "last_written_at IS NULL OR etl_processed_at = last_written_at"
            ),
        )
    return duplicates_df.drop("last_written_at")


def reload_categories(
    raw_df: DataFrame, curated_path: str, categories: Sequence[str]
) -> DataFrame:
    """Overwrite the given categories with newly curated raw records.

    Returns every category's row count before and after the reload, and its resulting mean rating.
    """
    curated_table = MutableTable(raw_df.sparkSession, curated_path, CURATED_SCHEMA)
    category_filter = F.col("product_category").isin(list(categories))
    before_df = materialize(
        curated_table.read()
        .groupBy("product_category")
        .agg(*alias_columns(rows_before="count(*)"))
    )
    curated_table.replace_where(category_filter, curate_categories(raw_df, categories))
    after_df = (
        curated_table.read().groupBy("product_category").agg(*rating_total_aggs())
    )

    combined_df = (
        union_all([before_df, after_df])
        .groupBy("product_category")
        .agg(*sum_columns("rows_before", *RATING_TOTALS))
    )
    summary_cols = alias_columns(
        reloaded=category_filter.eqNullSafe(True),
        rows_before="coalesce(rows_before, 0)",
        rows_after="coalesce(review_count, 0)",
        avg_star_rating=mean_rating(),
    )
    return combined_df.select("product_category", *summary_cols)
