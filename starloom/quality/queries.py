"""Query entry points that run the data quality checks against a folder of tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from starloom.quality import freshness, raw_lines, raw_records, star_integrity
from starloom.sources.tables import Star, read_parquet, read_table, resolve_table_path


def raw_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report header drift, record counts and misaligned lines per source file."""
    return raw_lines.audit_files(read_table(spark, folder, "raw_lines"))


def repair_misaligned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines misaligned by unescaped tabs, with body and date recovered where possible."""
    return raw_lines.repair_misaligned(read_table(spark, folder, "raw_lines"))


def raw_schema_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the completeness, maximum length and inferred type of each raw column."""
    return raw_records.infer_schema(read_table(spark, folder, "raw_reviews"))


def folder_category_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each raw folder's category with the categories of its records."""
    return raw_records.find_folder_category_conflicts(
        read_table(spark, folder, "raw_reviews")
    )


def coerced_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each raw value that curation coerces to a default or null."""
    return raw_records.find_coerced_values(read_table(spark, folder, "raw_reviews"))


def duplicate_review_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate review ids, distinguishing exact duplicates from conflicting versions."""
    return raw_records.find_duplicate_conflicts(
        read_table(spark, folder, "raw_reviews")
    )


def freshness_check(
    spark: SparkSession,
    folder: str,
    as_of: datetime = datetime(2025, 1, 1, 12, tzinfo=timezone.utc),
) -> DataFrame:
    """Check the freshness of the curated zone and of each category at `as_of`."""
    return freshness.freshness(read_table(spark, folder, "curated_reviews"), as_of)


def missed_run_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return past gaps between curation writes that exceeded the expected window."""
    return freshness.find_missed_windows(read_table(spark, folder, "curated_reviews"))


def star_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate and conflicting primary keys in each star schema table."""
    return star_integrity.check_primary_keys(Star.in_folder(spark, folder))


def star_orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return facts with null or unmatched foreign keys."""
    return star_integrity.find_orphan_facts(Star.in_folder(spark, folder))


def lake_star_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each review between the curated zone and the fact table."""
    curated = read_table(spark, folder, "curated_reviews")
    facts = read_table(spark, folder, "fact_reviews")
    return star_integrity.reconcile(curated, facts)
