"""Full and incremental loads of the curated zone from raw files."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns
from starloom.operators import curation
from starloom.operators.lookup import find_new_records
from starloom.operators.tally import ObservedMetrics
from starloom.schemas import CURATED_SCHEMA, INT, STRING, build_schema
from starloom.session import run_concurrently
from starloom.sources.mutable_table import MutableTable
from starloom.sources.raw_files import RawFiles
from starloom.sources.tables import create_small_df, write_counted, write_parquet
from starloom.storage.file_tasks import list_files
from starloom.storage.folders import require_disjoint_paths
from starloom.storage.workspace import materialize

log = logging.getLogger(__name__)

BOOKMARK_SCHEMA = build_schema(source_file=STRING, run_no=INT)


@dataclass(frozen=True)
class StageCounts:
    """Number of records remaining after each curation stage."""

    raw_rows: int
    after_null_drops: int
    after_quality_filters: int
    after_deduplication: int
    final_rows: int


def raw_to_curated(
    spark: SparkSession,
    raw_path: str,
    curated_path: str,
    processed_at: datetime | None = None,
    repair_tabs: bool = False,
    lenient: bool = False,
) -> StageCounts:
    """Overwrite the curated zone with the valid, deduplicated reviews from the raw zone.

    Uses one scan and one shuffle; the counts are collected as observed metrics during the write. With
    `repair_tabs`, records whose columns are shifted by tabs in the body keep their full body and date.
    With `lenient`, byte order marks and Windows line endings are stripped.
    """
    require_disjoint_paths(spark, raw_path, curated_path)
    raw_files = RawFiles(spark, raw_path, lenient=lenient)
    metrics = ObservedMetrics(
        curation.parse_with_defaults(raw_files.records_and_headers(repair_tabs)),
        curation.validation_count_aggs(),
    )
    reviews_df = curation.deduplicate_reviews(metrics.rows.where(curation.IS_VALID))
    written_count = write_counted(
        curation.with_processing_timestamp(reviews_df, processed_at), curated_path
    )
    # When no record is valid, Spark prunes the empty stage along with its observed metrics.
    validation_counts = metrics.observed() if written_count else metrics.recounted()
    validation_counts["raw_rows"] -= raw_files.header_count
    counts = StageCounts(
        **validation_counts, after_deduplication=written_count, final_rows=written_count
    )
    log.info("curated %s into %s: %s", raw_path, curated_path, counts)
    return counts


def curate_new_files(
    spark: SparkSession,
    raw_path: str,
    curated_path: str,
    bookmark_path: str,
    lenient: bool = False,
) -> DataFrame:
    """Curate unprocessed files and append the reviews that are not yet in the curated zone.

    Returns the appended rows, read back from storage, with the run number in `run_no`. The bookmark is
    written last: if a run fails before then, the retry rereads its files and skips existing reviews.
    """
    curated_table = MutableTable(spark, curated_path, CURATED_SCHEMA)
    bookmark_table = MutableTable(spark, bookmark_path, BOOKMARK_SCHEMA)
    processed_files_df = bookmark_table.read()
    run_no = processed_files_df.selectExpr("coalesce(max(run_no), 0) + 1").first()[0]
    new_files = RawFiles(spark, raw_path, lenient=lenient).without(processed_files_df)

    if new_files:
        incoming_df = materialize(curation.curate(new_files.records_and_headers()))
        appended_df = curated_table.append(
            find_new_records(curated_table.read(), incoming_df, "review_id")
        )
        bookmark_df = new_files.listing().hint("rebalance")
    else:
        # With no new files, write a null bookmark entry so the run number still increments.
        appended_df = curated_table.read_files([])
        bookmark_df = spark.sql("SELECT string(NULL) AS source_file")
    bookmark_table.append(bookmark_df.withColumn("run_no", F.lit(run_no)))
    return appended_df.withColumn("run_no", F.lit(run_no))


def quarantine_rejects(raw_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Overwrite the quarantine table with the raw records rejected by curation and return the written table."""
    return write_parquet(curation.get_rejected_records(raw_df), quarantine_path)


def compute_storage_footprint(
    spark: SparkSession, raw_path: str, curated_path: str, counts: StageCounts
) -> DataFrame:
    """Return row, data file and byte counts for both zones after a run, and the size reduction relative to raw."""
    file_aggs = alias_columns(files="count(*)", size="coalesce(sum(file_bytes), 0)")
    listings = RawFiles(spark, raw_path).listing(), list_files(spark, [curated_path])
    raw_stats, curated_stats = run_concurrently(
        spark, (listing_df.agg(*file_aggs).first for listing_df in listings)
    )
    rows = [
        ("raw", counts.raw_rows, raw_stats.files, raw_stats.size, 0.0),
        (
            "curated",
            counts.final_rows,
            curated_stats.files,
            curated_stats.size,
            1 - curated_stats.size / raw_stats.size if raw_stats.size else None,
        ),
    ]
    schema = "zone string, row_count bigint, file_count bigint, total_bytes bigint, reduction double"
    return create_small_df(spark, rows, schema)
