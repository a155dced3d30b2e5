"""CLI commands. Each takes the Spark session followed by its CLI arguments; checks return whether they passed."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from starloom.named_queries import QUERIES
from starloom.plans import (
    analytics_zone,
    curated_upkeep,
    curated_zone,
    full_reload,
    layouts,
    raw_zone,
    saved_sql,
    star_staging,
    warehouse,
)
from starloom.quality import freshness, raw_lines, star_integrity, validation
from starloom.schemas import CURATED_SCHEMA, RAW_REVIEWS_SCHEMA
from starloom.sources.raw_files import RawFiles
from starloom.sources.tables import Star, publish_tables, read_curated
from starloom.storage.folders import require_disjoint_paths
from starloom.storage.workspace import materialize
from starloom.streaming import loading, monitors, top_products
from starloom.streaming.runner import FILES_PER_BATCH, StreamRun, read_stream

# Previews indicate when rows are omitted. Commands with `--output` write the full result.
MAX_DISPLAY_ROWS = 50

# Source schema and start function for each stream.
STREAMS = {
    "curate": (RAW_REVIEWS_SCHEMA, loading.keep_curated),
    "quality": (RAW_REVIEWS_SCHEMA, monitors.monitor_quality),
    "delivery-spells": (RAW_REVIEWS_SCHEMA, monitors.track_delivery_spells),
    "top-products": (RAW_REVIEWS_SCHEMA, top_products.keep_top_products),
    "rating-trends": (CURATED_SCHEMA, monitors.keep_rating_trends),
}
# Arguments restricted to a fixed set of choices.
ARGUMENT_CHOICES = {"query_name": QUERIES, "stream_name": STREAMS}
COMMANDS: dict[str, Callable[..., bool | None]] = {}


def command(function: Callable[..., bool | None]) -> Callable[..., bool | None]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=40)


def _show_all(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        print(name)
        _show(df)


@command
def ingest(spark: SparkSession, raw: str, table: str, lenient: bool = False) -> None:
    """Append untyped records from new raw files to the raw table."""
    print(
        f"appended {raw_zone.ingest_new_files(spark, raw, table, lenient).count()} records"
    )


@command
def curate(
    spark: SparkSession,
    raw: str,
    curated: str,
    repair_tabs: bool = False,
    lenient: bool = False,
) -> None:
    """Rebuild the curated zone from all raw files."""
    counts = curated_zone.raw_to_curated(
        spark, raw, curated, repair_tabs=repair_tabs, lenient=lenient
    )
    _show(curated_zone.compute_storage_footprint(spark, raw, curated, counts))


@command
def curate_new(
    spark: SparkSession, raw: str, curated: str, bookmark: str, lenient: bool = False
) -> None:
    """Append reviews from unprocessed raw files to the curated zone."""
    print(
        f"appended {curated_zone.curate_new_files(spark, raw, curated, bookmark, lenient).count()} reviews"
    )


@command
def merge(spark: SparkSession, raw: str, curated: str, lenient: bool = False) -> None:
    """Upsert a directory of raw files into the curated zone, replacing redelivered reviews."""
    curated_upkeep.upsert_delivery(
        RawFiles(spark, raw, lenient=lenient).records_and_headers(), curated
    )


@command
def compact(spark: SparkSession, curated: str) -> None:
    """Deduplicate the curated zone, keeping the most recently written row for each review."""
    print(f"compacted {curated_upkeep.compact(spark, curated).count()} reviews")


@command
def reload_categories(
    spark: SparkSession, raw: str, curated: str, *categories: str
) -> None:
    """Add or reload the given categories in the curated zone."""
    _show(
        curated_upkeep.reload_categories(
            RawFiles(spark, raw).records_and_headers(), curated, categories
        )
    )


@command
def quarantine(spark: SparkSession, raw: str, output: str) -> None:
    """Write the raw records rejected during curation, with their rejection reasons."""
    require_disjoint_paths(spark, raw, output)
    _show(
        curated_zone.quarantine_rejects(RawFiles(spark, raw).records(), output)
        .groupBy("reason")
        .count()
    )


@command
def aggregate(spark: SparkSession, curated: str, analytics: str) -> None:
    """Rebuild the five analytics tables."""
    analytics_zone.curated_to_analytics(spark, curated, analytics)


@command
def aggregate_new(
    spark: SparkSession, curated: str, analytics: str, state: str
) -> None:
    """Incrementally update the five analytics tables with newly curated rows."""
    analytics_zone.refresh_analytics(spark, curated, analytics, state)


@command
def stage(spark: SparkSession, curated: str, staging: str) -> None:
    """Rebuild the staged star schema with new surrogate keys."""
    star_staging.curated_to_star(spark, curated, staging)


@command
def stage_new(spark: SparkSession, curated: str, staging: str) -> None:
    """Append new reviews to the staged star schema, preserving existing surrogate keys."""
    print(
        f"appended {star_staging.load_new_facts(read_curated(spark, curated), staging).count()} facts"
    )


@command
def restate(spark: SparkSession, curated: str, staging: str) -> None:
    """Update the staged products and facts from the curated zone, preserving their surrogate keys."""
    reviews = read_curated(spark, curated)
    print(f"merged {star_staging.merge_products(reviews, staging).count()} products")
    print(f"restated {star_staging.restate_facts(reviews, staging).count()} reviews")


@command
def stage_history(spark: SparkSession, curated: str, staging: str) -> None:
    """Rebuild the change history of each product's parent and title."""
    star_staging.stage_product_history(read_curated(spark, curated), staging)


@command
def load(
    spark: SparkSession,
    staging: str,
    schema: str,
    location: str | None = None,
    slices: int = 1,
) -> None:
    """Load the staged facts and dimensions into the typed tables of a warehouse schema."""
    _show(warehouse.load_star_schema(spark, staging, schema, location, slices))


@command
def sort_star(spark: SparkSession, staging: str, output: str) -> None:
    """Write a sorted copy of the staged star schema so that date-range queries skip most files."""
    require_disjoint_paths(spark, staging, output)
    layouts.write_sorted_star(Star.in_folder(spark, staging), output)


@command
def bucket_facts(
    spark: SparkSession, staging: str, table: str, output: str, slices: int = 0
) -> None:
    """Write the staged facts as a catalog table bucketed by product."""
    require_disjoint_paths(spark, staging, output)
    layouts.write_bucketed_by_product(
        Star.in_folder(spark, staging).facts, table, output, slices
    )


@command
def extract(spark: SparkSession, staging: str, table: str, output: str) -> None:
    """Publish the staged star schema as a single denormalised catalog table."""
    require_disjoint_paths(spark, staging, output)
    layouts.publish_flat_extract(Star.in_folder(spark, staging), table, output)


@command
def reload(
    spark: SparkSession,
    lake: str,
    schema: str,
    slices: int = full_reload.DEFAULT_SLICES,
    lenient: bool = False,
) -> None:
    """Run a full reload from the lake's raw zone to the reports, resuming any interrupted run."""
    _show_all(full_reload.run_full_reload(spark, lake, schema, slices, lenient))


@command
def refresh(
    spark: SparkSession,
    lake: str,
    schema: str,
    slices: int = full_reload.DEFAULT_SLICES,
    lenient: bool = False,
) -> None:
    """Incrementally refresh all zones and reports from newly landed files, resuming any interrupted run."""
    _show_all(full_reload.run_incremental_refresh(spark, lake, schema, slices, lenient))


@command
def stream(
    spark: SparkSession,
    stream_name: str,
    source: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Update a table by streaming from the raw table or curated zone, either once or at a trigger interval."""
    schema, start_query = STREAMS[stream_name]
    source_df = read_stream(spark, source, schema, files_per_batch)
    start_query(source_df, output, StreamRun(checkpoint, interval)).awaitTermination()


@command
def stream_facts(
    spark: SparkSession,
    curated: str,
    staging: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Stream curated reviews into facts by looking up dimension keys, deferring those with missing dimension rows."""
    reviews = read_stream(spark, curated, CURATED_SCHEMA, files_per_batch)
    star = Star.in_folder(spark, staging)
    loading.start_fact_key_lookup(
        reviews, star, output, StreamRun(checkpoint, interval)
    ).awaitTermination()


@command
def audit_raw(spark: SparkSession, raw: str, output: str) -> None:
    """Write line counts and header drift for each raw file, plus any lines misaligned by embedded tabs."""
    require_disjoint_paths(spark, raw, output)
    lines = RawFiles(spark, raw).numbered_lines()
    audit_tables = {
        "files": raw_lines.audit_files(lines),
        "misaligned_lines": raw_lines.repair_misaligned(lines),
    }
    _show(publish_tables(spark, audit_tables, output)["files"])


@command
def validate_raw(spark: SparkSession, raw: str) -> None:
    """Preview the raw records and list files with header drift."""
    files = RawFiles(spark, raw)
    _show(validation.validate_raw(files.records()))
    _show(files.drifted())


@command
def validate_curated(spark: SparkSession, curated: str) -> bool:
    """Check the curated zone's value ranges and preview it."""
    result = validation.validate_curated(spark, curated)
    _show(result.preview)
    _show(result.undated_preview)
    summary = result.summary.first()
    print("\n".join(f"{name}: {value}" for name, value in summary.asDict().items()))
    return summary.passed


@command
def check_freshness(spark: SparkSession, curated: str, hours: float = 36.0) -> bool:
    """Check that the curated zone and each category were refreshed within the given number of hours."""
    reviews = read_curated(spark, curated)
    stale_df = freshness.freshness(
        reviews, datetime.now(timezone.utc), timedelta(hours=hours)
    ).where("stale")
    _show(stale_df)
    return stale_df.isEmpty()


@command
def check_star(spark: SparkSession, staging: str) -> bool:
    """Check primary key uniqueness and referential integrity in the staged star schema."""
    star = Star.in_folder(spark, staging)
    key_checks = materialize(star_integrity.check_primary_keys(star))
    orphan_counts = materialize(
        star_integrity.find_orphan_facts(star).groupBy("dimension", "problem").count()
    )
    _show(key_checks)
    _show(orphan_counts)
    return (
        key_checks.where("NOT passed").isEmpty()
        and orphan_counts.where("problem = 'unknown_key'").isEmpty()
    )


@command
def query(
    spark: SparkSession, query_name: str, folder: str, output: str | None = None
) -> None:
    """Run a named query on a directory of tables, and show the result or write it to a new directory."""
    result = QUERIES[query_name](spark, folder)
    if output:
        result.write.parquet(output)
    else:
        _show(result)


@command
def sql(
    spark: SparkSession,
    lake: str,
    schema: str,
    *scripts: str,
    output: str | None = None,
    rows: int = MAX_DISPLAY_ROWS,
) -> None:
    """Run SQL from strings, .sql files or directories against a lake, and preview each result or save it in full."""
    statements = saved_sql.read_statements(scripts)
    mentions_raw = any("raw" in statement.lower() for statement in statements.values())
    full_reload.Lake(spark, lake, schema).register(with_raw=mentions_raw)
    if output:
        print("saved", *saved_sql.save_results(spark, statements, output))
    else:
        for statement in statements.values():
            spark.sql(statement).show(rows, truncate=False)
