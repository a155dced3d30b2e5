"""End-to-end CLI tests that run commands as a scheduler would, against a small synthetic data lake."""

from __future__ import annotations

import os

import pytest

from starloom.cli.main import main
from starloom.storage.workspace import unique_name
from tests.samples import HEADER, raw_line, write_raw_file
from tests.support import assert_same_rows


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a command, asserts that it succeeds and returns its stdout."""

    def run_command(*args) -> str:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def raw(tmp_path):
    lines = [
        raw_line(),
        raw_line(review_id="R2", star_rating="2", review_body="two\tparts"),
        raw_line(star_rating="9"),
    ]
    write_raw_file(
        tmp_path / "raw" / "product_category=Home_Audio" / "first.tsv.gz",
        HEADER,
        *lines,
    )
    return tmp_path / "raw"


def test_reloaded_tables_are_queryable_by_name(spark, run, raw, tmp_path):
    schema = unique_name("reviews")
    assert "product_performance" in run("reload", tmp_path, schema)
    script = tmp_path / "checks.sql"
    script.write_text(
        "-- Two statements; the second uses the warehouse's cast syntax.\n"
        "SELECT 'a;' || count(*) FROM curated WHERE year(review_date) IS NULL;\n"
        f"SELECT round(avg(star_rating::DECIMAL(10, 4)), 2) FROM {schema}.fact_reviews;\n"
    )
    count_queries = (
        "SELECT 'b' || count(*) FROM raw",
        "SELECT 'c' || review_count FROM agg_top_products",
    )
    stdout = run("sql", tmp_path, schema, script, *count_queries)
    assert {"a;1", "3.50", "b3", "c2"} <= {cell.strip() for cell in stdout.split("|")}

    large_result_sql = (
        "SELECT repeat('x', 99), explode(sequence(1, 40)) FROM fact_reviews"
    )
    run(
        "sql",
        tmp_path,
        schema,
        script,
        large_result_sql,
        "--output",
        tmp_path / "saved",
    )
    assert sorted(folder.name for folder in (tmp_path / "saved").iterdir()) == [
        "checks",
        "checks_2",
        "query",
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/saved/query"),
        [("x" * 99, number) for number in range(1, 41)] * 2,
    )


def test_nightly_commands_load_new_and_changed_reviews_into_star_schema(
    spark, run, raw, tmp_path
):
    curated_dir = tmp_path / "curated"
    staging_dir = tmp_path / "staging"
    redelivery_dir = tmp_path / "resent"
    assert "appended 2 reviews" in run(
        "curate-new", raw, curated_dir, tmp_path / "bookmark"
    )
    run("stage", curated_dir, staging_dir)

    write_raw_file(
        redelivery_dir / "a.tsv",
        HEADER,
        raw_line(total_votes="6"),
        raw_line(review_id="R3", product_title="Light"),
    )
    run("merge", redelivery_dir, curated_dir)
    assert "appended 1 facts" in run("stage-new", curated_dir, staging_dir)
    assert run("restate", curated_dir, staging_dir).splitlines() == [
        "merged 1 products",
        "restated 1 reviews",
    ]
    run("check-star", staging_dir)
    run(
        "extract",
        staging_dir,
        table_name := unique_name("extract"),
        tmp_path / "extract",
    )
    extract_df = spark.table(table_name).select(
        "review_id", "product_title", "helpful_ratio"
    )
    assert_same_rows(
        extract_df, [("R1", "Light", 0.5), ("R2", "Light", 0.75), ("R3", "Light", 0.75)]
    )


def test_ingested_files_feed_streams_and_queries(spark, run, raw, tmp_path):
    table_dir = tmp_path / "tables" / "raw_reviews"
    assert "appended 3 records" in run("ingest", raw, table_dir)
    assert "appended 0 records" in run("ingest", raw, table_dir)
    run("stream", "quality", table_dir, tmp_path / "quality", tmp_path / "checkpoint")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quality").select("row_count", "rejected_count"),
        [(3, 1)],
    )
    run(
        "query",
        "curation_stage_counts",
        table_dir.parent,
        "--output",
        tmp_path / "counts",
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/counts"), [(3, 3, 2, 2, 2)])


def test_embedded_tabs_are_detected_and_optionally_repaired(spark, run, raw, tmp_path):
    run("audit-raw", raw, tmp_path / "audit")
    misaligned_df = spark.read.parquet(f"{tmp_path}/audit/misaligned_lines")
    assert_same_rows(
        misaligned_df.select("line_no", "review_id", "repaired"), [(3, "R2", True)]
    )
    run("curate", raw, tmp_path / "curated", "--repair-tabs")
    curated_df = spark.read.parquet(f"{tmp_path}/curated").selectExpr(
        "review_body", "year(review_date)"
    )
    assert_same_rows(curated_df, [("Works well.", 2015), ("two parts", 2015)])


def test_pending_reviews_load_into_star_schema_on_later_run(spark, run, raw, tmp_path):
    curated_dir = tmp_path / "curated"
    staging_dir = tmp_path / "staging"
    keyed_dir = tmp_path / "keyed"
    run("curate-new", raw, curated_dir, tmp_path / "bookmark")
    run("stage-new", curated_dir, staging_dir)
    write_raw_file(
        raw / "second.tsv", HEADER, raw_line(review_id="R3", customer_id="43")
    )
    run("curate-new", raw, curated_dir, tmp_path / "bookmark")
    run("stream-facts", curated_dir, staging_dir, keyed_dir, tmp_path / "checkpoint")
    assert "appended 1 facts" in run("stage-new", keyed_dir / "pending", staging_dir)
    assert_same_rows(
        spark.read.parquet(f"{staging_dir}/dim_customer"), [(1, "42"), (2, "43")]
    )


def test_relative_paths_resolve_against_working_directory_for_catalog_tables(
    run, odd_tables, tmp_path
):
    relative_path = os.path.relpath(tmp_path)
    run(
        "bucket-facts",
        odd_tables,
        unique_name("facts"),
        f"{relative_path}/bucketed",
        "--slices",
        3,
    )
    run(
        "load",
        odd_tables,
        unique_name("reviews"),
        "--location",
        f"{relative_path}/warehouse",
    )
    assert any(tmp_path.glob("bucketed/*.parquet")) and any(
        tmp_path.glob("warehouse/fact_reviews/*.parquet")
    )


@pytest.mark.parametrize("name", ["sort-star", "quarantine", "audit-raw"])
def test_command_rejects_output_overlapping_input(run, raw, name):
    with pytest.raises(ValueError, match="overlaps the input"):
        run(name, raw, raw)


@pytest.mark.parametrize(
    "check, target",
    [
        ("validate-curated", "curated_reviews.parquet"),
        ("check-freshness", "curated_reviews.parquet"),
        ("check-star", ""),
    ],
)
def test_failed_check_returns_exit_code_one(spark, odd_tables, check, target):
    assert main([check, f"{odd_tables}/{target}"]) == 1


def test_unknown_query_is_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "anywhere"])
    assert "rating_trends" in capsys.readouterr().err
