"""Test scans and shuffles in the heaviest query plans, which can regress while results stay correct."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from starloom.named_queries import QUERIES
from starloom.operators import curation
from starloom.plans.star_staging import find_unloaded_reviews
from starloom.sources.raw_files import RawFiles
from starloom.sources.tables import read_table
from tests.samples import HEADER, raw_line, write_raw_file
from tests.support import CLUSTER_LIKE_SETTINGS, explain_plan, settings


@pytest.mark.parametrize(
    "name, columns",
    [
        (
            "rating_trends",
            {"date_key", "category_key", "star_rating", "product_category", "year"},
        ),
        (
            "helpfulness_analysis",
            {"category_key", "total_votes", "helpful_ratio", "product_category"},
        ),
        (
            "vine_program_impact",
            {"category_key", "star_rating", "vine_flag", "product_category"},
        ),
        (
            "agg_top_products",
            {"product_category", "product_id", "product_title", "star_rating"},
        ),
        ("missed_run_windows", {"etl_processed_at"}),
    ],
)
def test_unused_columns_are_pruned(spark, odd_tables, name, columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        explain_plan(QUERIES[name](spark, odd_tables), "formatted"),
    )
    assert {
        field.partition(":")[0] for schema in schemas for field in schema.split(",")
    } == columns


@pytest.mark.parametrize(
    "name, condition",
    [("helpfulness_analysis", "GreaterThan(total_votes,0)")],
)
def test_filters_are_pushed_down_to_scan(spark, odd_tables, name, condition):
    assert condition in explain_plan(QUERIES[name](spark, odd_tables), "formatted")


def test_curation_splits_lines_once_and_partially_deduplicates_before_single_shuffle(
    spark, tmp_path
):
    write_raw_file(tmp_path / "a.tsv", HEADER, raw_line())
    plan = explain_plan(
        curation.curate(RawFiles(spark, str(tmp_path)).records_and_headers())
    )
    _, before_shuffle = plan.split("Exchange hashpartitioning")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert plan.count("split(") == 1


@pytest.mark.parametrize(
    "name",
    ["rating_trends", "product_performance", "reviewer_activity", "star_orphan_facts"],
)
def test_dimension_joins_respect_broadcast_threshold(spark, odd_tables, name):
    assert "BroadcastHashJoin" in explain_plan(QUERIES[name](spark, odd_tables))
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        assert not re.search(
            "Broadcast|Cartesian|SinglePartition",
            explain_plan(QUERIES[name](spark, odd_tables)),
        )


def test_headers_are_broadcast_even_with_many_files(spark, tmp_path):
    for i in range(30):
        write_raw_file(tmp_path / f"{i}.tsv", HEADER, raw_line())
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.shuffle.partitions": "30",
    }
    with settings(
        spark, {**partition_conf, "spark.sql.autoBroadcastJoinThreshold": "5k"}
    ):
        assert "BroadcastHashJoin" in explain_plan(
            RawFiles(spark, str(tmp_path)).records()
        )


def shuffled_columns(plan: str) -> list[set[str]]:
    """Return the input columns of each shuffle in a formatted plan."""
    inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def get_write_plans(spark, query_name: str, data_dir: str) -> str:
    """Return the concatenated plans of a query's Parquet writes, with broadcast joins disabled."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        return original_write(writer, *args, **kwargs)

    with settings(spark, CLUSTER_LIKE_SETTINGS), mock.patch.object(
        DataFrameWriter, "parquet", capture_write
    ):
        QUERIES[query_name](spark, data_dir)
        return "".join(explain_plan(df, "formatted") for df in written_dfs)


def test_key_lookup_shuffles_review_body_only_once(spark, odd_tables):
    shuffles = shuffled_columns(
        get_write_plans(spark, "stream_fact_key_lookup", odd_tables)
    )
    assert sum("review_id" in columns for columns in shuffles) == 4
    assert sum("review_body" in columns for columns in shuffles) == 1


def test_find_unloaded_reviews_uses_timestamp_pushdown_and_broadcast_semi_join(
    spark, odd_tables
):
    curated_df, facts_df = (
        read_table(spark, odd_tables, name)
        for name in ("curated_reviews", "fact_reviews")
    )
    plan = explain_plan(find_unloaded_reviews(curated_df, facts_df), "formatted")
    assert (
        "GreaterThanOrEqual(etl_processed_at" in plan
        and "BroadcastHashJoin LeftSemi" in plan
    )
    assert len(shuffled_columns(plan)) == 1


def test_reviewer_activity_aggregates_before_joining_customer_ids(spark, odd_tables):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        shuffles = shuffled_columns(
            explain_plan(QUERIES["reviewer_activity"](spark, odd_tables), "formatted")
        )
    assert [columns for columns in shuffles if "customer_id" in columns] == [
        {"customer_key", "customer_id"}
    ]
