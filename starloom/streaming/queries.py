"""Query wrappers for the streaming jobs. Each streams a full table into a new workspace and returns the output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.schemas import CURATED_SCHEMA, TABLE_SCHEMAS
from starloom.sources.tables import Star, read_parquet, resolve_table_path
from starloom.storage.folders import child_path
from starloom.storage.workspace import new_workspace
from starloom.streaming import loading, monitors, top_products
from starloom.streaming.runner import StreamRun, read_stream


def _run_stream_to_completion(
    spark: SparkSession,
    folder: str,
    table: str,
    start: Callable[[DataFrame, str, StreamRun], StreamingQuery],
) -> str:
    """Run a streaming job over an entire table and return its output path."""
    workspace = new_workspace(spark, "stream")
    output_path = child_path(workspace, "output")
    stream_df = read_stream(
        spark, resolve_table_path(spark, folder, table), TABLE_SCHEMAS[table]
    )
    start(
        stream_df, output_path, StreamRun(child_path(workspace, "checkpoint"))
    ).awaitTermination()
    return output_path


def stream_curate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw table and return the resulting curated zone."""
    return read_parquet(
        spark,
        _run_stream_to_completion(spark, folder, "raw_reviews", loading.keep_curated),
        CURATED_SCHEMA,
    )


def stream_fact_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimension keys resolved for each streamed curated review, and whether it is pending."""
    star = Star.in_folder(spark, folder)
    output_path = _run_stream_to_completion(
        spark,
        folder,
        "curated_reviews",
        lambda df, path, config: loading.start_fact_key_lookup(df, star, path, config),
    )
    return read_parquet(
        spark, child_path(output_path, "key_log"), loading.KEY_LOG_SCHEMA
    )


def stream_rating_by_category_year(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the curated zone and return the resulting rating trend table."""
    return read_parquet(
        spark,
        _run_stream_to_completion(
            spark, folder, "curated_reviews", monitors.keep_rating_trends
        ),
    )


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts of rejected, undated, inconsistent and late raw records per landing day."""
    return read_parquet(
        spark,
        _run_stream_to_completion(
            spark, folder, "raw_reviews", monitors.monitor_quality
        ),
    )


def stream_delivery_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delivery sessions for each category's feed."""
    return read_parquet(
        spark,
        _run_stream_to_completion(
            spark, folder, "raw_reviews", monitors.track_delivery_spells
        ),
    )


def stream_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by number of reviews landed in each 28-day window."""
    output_path = _run_stream_to_completion(
        spark, folder, "raw_reviews", top_products.keep_top_products
    )
    return read_parquet(
        spark, child_path(output_path, "ranking"), top_products.RANKING_SCHEMA
    )
