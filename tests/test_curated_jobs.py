"""Tests for the curated and analytics zone jobs: output, idempotency and crash recovery."""

from __future__ import annotations

import os
from datetime import date, timedelta
from pathlib import Path

import pytest

from starloom.plans import analytics_zone, curated_upkeep, curated_zone, raw_zone
from starloom.plans.curated_zone import StageCounts
from starloom.schemas import CURATED_SCHEMA
from starloom.storage.folders import Folder, Logbook
from tests.samples import (
    HEADER,
    NOON,
    curated_row,
    make_df,
    generate_edge_case_tables,
    raw_line,
    raw_record,
    write_raw_file,
    write_part,
)
from tests.support import CRASH_POINTS, assert_same_rows, stopping_at

LATER = NOON + timedelta(days=1)


@pytest.fixture
def zone(tmp_path) -> str:
    """Create a curated zone with two appended batches and return its path."""
    first_batch = [
        curated_row(review_id="twice"),
        curated_row(review_id="garden", product_category="Garden"),
    ]
    write_part(tmp_path / "curated", "first", "curated_reviews", first_batch)
    second_batch = [
        curated_row(
            review_id="twice",
            star_rating=1,
            review_date=date(2001, 1, 1),
            etl_processed_at=LATER,
        ),
        curated_row(review_id="loose", product_category=None, etl_processed_at=LATER),
    ]
    return write_part(tmp_path / "curated", "second", "curated_reviews", second_batch)


def read_stored_reviews(spark, zone):
    return spark.read.parquet(zone).select(
        "review_id", "star_rating", "etl_processed_at"
    )


def test_full_curation_reports_stage_counts_and_overwrites_zone(spark, tmp_path, zone):
    raw_dir = tmp_path / "raw"
    write_raw_file(
        raw_dir / "a.tsv.gz",
        HEADER,
        raw_line(),
        raw_line(review_body=None),
        raw_line(star_rating="6"),
    )
    write_raw_file(
        raw_dir / "deep" / "b.tsv",
        HEADER,
        raw_line(total_votes="9", star_rating="2"),
        raw_line(review_id="R2"),
    )
    counts = curated_zone.raw_to_curated(spark, str(raw_dir), zone, NOON)
    assert counts == StageCounts(5, 4, 3, 2, 2)
    assert spark.read.parquet(zone).schema == CURATED_SCHEMA
    assert_same_rows(
        read_stored_reviews(spark, zone), [("R1", 2, NOON), ("R2", 5, NOON)]
    )
    assert not any(entry.is_dir() for entry in Path(zone).iterdir())

    raw_bytes = sum(file.stat().st_size for file in raw_dir.rglob("*.tsv*"))
    sizes = [file.stat().st_size for file in Path(zone).glob("*.parquet")]
    expected = [
        ("raw", 5, 2, raw_bytes, 0.0),
        ("curated", 2, len(sizes), sum(sizes), 1 - sum(sizes) / raw_bytes),
    ]
    assert_same_rows(
        curated_zone.compute_storage_footprint(spark, str(raw_dir), zone, counts),
        expected,
    )


def test_stage_counts_are_reported_when_no_records_are_valid(spark, tmp_path):
    write_raw_file(
        tmp_path / "raw" / "a.tsv",
        HEADER,
        raw_line(star_rating="9"),
        raw_line(review_id=None),
    )
    assert curated_zone.raw_to_curated(
        spark, f"{tmp_path}/raw", f"{tmp_path}/curated"
    ) == StageCounts(2, 1, 0, 0, 0)


@pytest.mark.parametrize("curated", ["", "raw", "raw/curated"])
def test_curation_rejects_output_overlapping_input(spark, tmp_path, curated):
    write_raw_file(tmp_path / "raw" / "a.tsv", HEADER, raw_line())
    with pytest.raises(ValueError, match="overlaps the input"):
        curated_zone.raw_to_curated(spark, f"{tmp_path}/raw", f"{tmp_path}/{curated}")
    assert [file.name for file in (tmp_path / "raw").iterdir()] == ["a.tsv"]


def test_interrupted_ingest_does_not_duplicate_records(spark, tmp_path):
    paths = f"{tmp_path}/raw", f"{tmp_path}/raw_reviews"
    write_raw_file(tmp_path / "raw" / "a.tsv.gz", HEADER, raw_line(), raw_line())
    with stopping_at(Folder, "move", CRASH_POINTS["before new files move in"]):
        raw_zone.ingest_new_files(spark, *paths)
    write_raw_file(tmp_path / "raw" / "b.tsv", HEADER, raw_line(star_rating="five"))
    os.utime(tmp_path / "raw" / "b.tsv", (NOON.timestamp(), NOON.timestamp()))
    assert_same_rows(
        raw_zone.ingest_new_files(spark, *paths).select("source_file", "landed_at"),
        [("b.tsv", NOON)],
    )
    assert_same_rows(
        spark.read.parquet(paths[1]).select("star_rating"), [("5",), ("5",), ("five",)]
    )


def test_new_files_are_processed_exactly_once_despite_crash(spark, tmp_path, zone):
    raw_dir = tmp_path / "raw"

    def run_curation():
        appended_df = curated_zone.curate_new_files(
            spark, str(raw_dir), zone, f"{tmp_path}/bookmark"
        )
        return appended_df.select("review_id", "run_no")

    lines = [
        raw_line(),
        raw_line(review_id="twice"),
        raw_line(review_id="R2", star_rating="x"),
    ]
    write_raw_file(raw_dir / "a.tsv.gz", HEADER, *lines)
    assert_same_rows(run_curation(), [("R1", 1)])

    # Corrupt the processed file so that any attempt to reread it fails.
    (raw_dir / "a.tsv.gz").write_bytes(b"no longer gzip")
    write_raw_file(
        raw_dir / "b.tsv",
        HEADER,
        raw_line(review_date="2020-01-01", star_rating="1"),
        raw_line(review_id="R2"),
    )
    assert_same_rows(run_curation(), [("R2", 2)])

    write_raw_file(raw_dir / "c.tsv", HEADER, raw_line(review_id="R3"))
    with stopping_at(Folder, "move", CRASH_POINTS["before new files move in"]):
        run_curation()
    run_curation()
    assert_same_rows(run_curation(), [])
    new_reviews_df = (
        read_stored_reviews(spark, zone)
        .where("review_id LIKE 'R_'")
        .drop("etl_processed_at")
    )
    assert_same_rows(new_reviews_df, [("R1", 5), ("R2", 5), ("R3", 5)])


def test_run_without_new_files_increments_run_number(spark, tmp_path, zone):
    paths = f"{tmp_path}/raw", zone, f"{tmp_path}/bookmark"
    (tmp_path / "raw").mkdir()
    assert curated_zone.curate_new_files(spark, *paths).isEmpty()
    write_raw_file(tmp_path / "raw" / "a.tsv", HEADER, raw_line())
    assert_same_rows(
        curated_zone.curate_new_files(spark, *paths).select("review_id", "run_no"),
        [("R1", 2)],
    )


def test_rerun_completes_interrupted_upsert(spark, zone):
    records = [
        raw_record(review_id="twice", star_rating="3"),
        raw_record(review_id="new"),
    ]
    raw_df = make_df(
        spark,
        "raw_reviews",
        [*records, raw_record(review_id="garden", star_rating="0")],
    )
    with stopping_at(Folder, "move", CRASH_POINTS["before old files move out"]):
        curated_upkeep.upsert_delivery(raw_df, zone)
    rerun_at = NOON + timedelta(days=9)
    curated_upkeep.upsert_delivery(raw_df, zone, rerun_at)
    expected = [
        ("twice", 3, rerun_at),
        ("new", 5, rerun_at),
        ("garden", 5, NOON),
        ("loose", 5, LATER),
    ]
    assert_same_rows(read_stored_reviews(spark, zone), expected)


def test_rerun_completes_interrupted_compaction(spark, zone):
    with stopping_at(Folder, "move", CRASH_POINTS["before old files move out"]):
        curated_upkeep.compact(spark, zone)
    assert curated_upkeep.compact(spark, zone).count() == 0
    assert spark.read.parquet(zone).schema == CURATED_SCHEMA
    assert_same_rows(
        read_stored_reviews(spark, zone),
        [("twice", 1, LATER), ("garden", 5, NOON), ("loose", 5, LATER)],
    )


def test_category_reload_leaves_other_categories_unchanged(spark, zone):
    raw_df = make_df(
        spark,
        "raw_reviews",
        [raw_record(review_id="garden"), raw_record(product_category="Garden")],
    )
    for rows_before in (2, 1):
        report_df = curated_upkeep.reload_categories(
            raw_df, zone, ["Home Audio", "Cycling"]
        )
        assert_same_rows(
            report_df,
            [
                ("Home Audio", True, rows_before, 1, 5.0),
                ("Garden", False, 1, 1, 5.0),
                (None, False, 1, 1, 5.0),
            ],
        )
    other_categories_df = read_stored_reviews(spark, zone).where(
        "NOT product_category <=> 'Home Audio'"
    )
    assert_same_rows(other_categories_df, [("garden", 5, NOON), ("loose", 5, LATER)])


def test_analytics_tables_have_expected_columns_and_are_overwritten(
    spark, tmp_path, zone
):
    for _ in range(2):
        analytics_zone.curated_to_analytics(spark, zone, f"{tmp_path}/analytics")
    tables = {
        folder.name: spark.read.parquet(str(folder))
        for folder in (tmp_path / "analytics").iterdir()
    }
    assert {name: df.columns[1:] for name, df in tables.items()} == {
        "agg_rating_by_category_year": ["year", "avg_star_rating", "review_count"],
        "agg_helpfulness_by_category": ["avg_helpful_ratio", "review_count"],
        "agg_verified_vs_unverified": [
            "verified_purchase",
            "avg_star_rating",
            "review_count",
        ],
        "agg_vine_vs_non_vine": ["vine", "avg_star_rating", "review_count"],
        "agg_top_products": [
            "product_id",
            "product_title",
            "review_count",
            "avg_star_rating",
        ],
    }
    assert {
        df.selectExpr("sum(review_count)").first()[0] for df in tables.values()
    } == {4}


def assert_matches_full_rebuild(spark, zone: str, base_dir: Path) -> None:
    for name, rebuilt_df in analytics_zone.curated_to_analytics(
        spark, zone, f"{base_dir}/rebuilt"
    ).items():
        assert_same_rows(spark.read.parquet(f"{base_dir}/refreshed/{name}"), rebuilt_df)


def test_interrupted_and_repeated_refreshes_match_full_rebuild(
    spark, tmp_path, odd_tables
):
    timestamps = sorted(
        row["etl_processed_at"]
        for row in generate_edge_case_tables()["curated_reviews"]
    )
    zone = f"{odd_tables}/curated_reviews.parquet"
    output_paths = (f"{tmp_path}/refreshed", f"{tmp_path}/state")
    analytics_zone.refresh_analytics(
        spark, zone, *output_paths, before=timestamps[len(timestamps) // 2]
    )
    with stopping_at(Logbook, "append"):
        analytics_zone.refresh_analytics(spark, zone, *output_paths)
    analytics_zone.refresh_analytics(spark, zone, *output_paths)
    assert (
        analytics_zone.refresh_analytics(spark, zone, *output_paths)
        .where("added_count > 0")
        .isEmpty()
    )
    assert_matches_full_rebuild(spark, zone, tmp_path)


def test_refresh_reads_only_new_files_regardless_of_row_timestamps(
    spark, tmp_path, zone
):
    output_paths = (f"{tmp_path}/refreshed", f"{tmp_path}/state")
    processed_file = Path(zone, "first.parquet")
    analytics_zone.refresh_analytics(spark, zone, *output_paths)
    write_part(
        Path(zone), "third", "curated_reviews", [curated_row(review_id="same stamp")]
    )
    # Temporarily corrupt the processed file so that any attempt to reread it fails.
    original_bytes = processed_file.read_bytes()
    processed_file.write_bytes(bytes(len(original_bytes)))
    analytics_zone.refresh_analytics(spark, zone, *output_paths)
    processed_file.write_bytes(original_bytes)
    assert_matches_full_rebuild(spark, zone, tmp_path)


def test_refresh_after_upsert_does_not_double_count_reviews(spark, tmp_path, zone):
    output_paths = f"{tmp_path}/refreshed", f"{tmp_path}/state"
    analytics_zone.refresh_analytics(spark, zone, *output_paths)
    curated_upkeep.upsert_delivery(
        make_df(spark, "raw_reviews", [raw_record(review_id="twice")]), zone
    )
    analytics_zone.refresh_analytics(spark, zone, *output_paths)
    assert_matches_full_rebuild(spark, zone, tmp_path)


def test_upsert_returns_unchanged_rows_with_same_processing_timestamp(spark, zone):
    merged_df = curated_upkeep.upsert_delivery(
        make_df(spark, "raw_reviews", [raw_record(review_id="twice")]), zone, NOON
    )
    expected = [("twice", "replaced"), ("garden", "kept"), ("loose", "kept")]
    assert_same_rows(merged_df.select("review_id", "merge_action"), expected)
