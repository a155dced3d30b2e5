"""Jobs that fully rebuild or incrementally refresh the five analytics tables from the curated zone."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import aggregates
from starloom.schemas import CURATED_SCHEMA
from starloom.session import run_concurrently
from starloom.sources.ledger import (
    is_append_only,
    read_ledger,
    read_incremental_rows,
    write_ledger,
)
from starloom.sources.tables import (
    publish_tables,
    read_curated,
    read_parquet,
    require_complete_table,
    write_parquet,
)
from starloom.storage.folders import Logbook, child_path
from starloom.storage.workspace import materialize_summary

log = logging.getLogger(__name__)


def curated_to_analytics(
    spark: SparkSession, curated_path: str, analytics_path: str
) -> dict[str, DataFrame]:
    """Rebuild the five analytics tables and return the written tables, keyed by name."""
    curated_df = read_curated(spark, curated_path)
    segments_df = materialize_summary(aggregates.segment_totals(curated_df))
    return publish_tables(
        spark,
        aggregates.build_analytics_tables(
            segments_df, aggregates.product_totals(curated_df)
        ),
        analytics_path,
    )


def refresh_analytics(
    spark: SparkSession,
    curated_path: str,
    analytics_path: str,
    state_path: str,
    before: datetime | None = None,
) -> DataFrame:
    """Merge unprocessed curated rows into the tables, optionally only those timestamped earlier than `before`.

    The state directory stores unrounded totals and a ledger of processed files, so those files aren't
    read again. If a processed file is missing, e.g. after an upsert, the totals are fully rebuilt. State
    alternates between two directories and a checkpoint records the current one, so a refresh that fails
    before committing its checkpoint does not affect the next run.

    Returns the product table with each row's `added_count` from this refresh.
    """
    require_complete_table(spark, curated_path)
    checkpoint_log = Logbook(spark, child_path(state_path, "bookmarks"))
    previous_dir = checkpoint_log.last()
    target_dir = "totals_b" if previous_dir == "totals_a" else "totals_a"
    current_files = write_ledger(
        spark, curated_path, child_path(state_path, target_dir, "files"), before
    )
    processed_files = (
        read_ledger(spark, child_path(state_path, previous_dir, "files"))
        if previous_dir
        else None
    )
    if previous_dir and not is_append_only(processed_files, current_files):
        log.warning(
            "counted files of %s have changed, so the analytics tables are rebuilt",
            curated_path,
        )
        previous_dir = processed_files = None
    incremental_df = read_incremental_rows(
        processed_files, current_files, CURATED_SCHEMA
    )

    def update_totals(
        name: str, totals_df: DataFrame, grain: tuple[str, ...]
    ) -> DataFrame:
        if previous_dir:
            previous_df = read_parquet(
                spark, child_path(state_path, previous_dir, name), totals_df.schema
            )
            totals_df = aggregates.merge_totals(
                previous_df.withColumn("added_count", F.lit(0)), totals_df, grain
            )
        return write_parquet(totals_df, child_path(state_path, target_dir, name))

    select_exprs = ("*", "review_count AS added_count")
    segments_df, products_df = run_concurrently(
        spark,
        [
            partial(
                update_totals,
                "segments",
                aggregates.segment_totals(incremental_df).selectExpr(*select_exprs),
                aggregates.SEGMENT_GRAIN,
            ),
            partial(
                update_totals,
                "products",
                aggregates.product_totals(incremental_df).selectExpr(*select_exprs),
                aggregates.PRODUCT_GRAIN,
            ),
        ],
    )
    publish_tables(
        spark,
        aggregates.build_analytics_tables(segments_df, products_df),
        analytics_path,
    )
    checkpoint_log.append(target_dir)
    return aggregates.product_ratings(products_df, "added_count")
