"""Test that streams match batch results however the input is split, and recover after a crash."""

from __future__ import annotations

import os
import random
from functools import partial

import pytest

from starloom.schemas import CURATED_SCHEMA, FACT_SCHEMA, TABLE_SCHEMAS
from starloom.session import run_concurrently
from starloom.sources.tables import Star
from starloom.sql_definitions import load_sql_definition
from starloom.storage.folders import Folder
from starloom.streaming import loading, monitors, queries, top_products
from starloom.streaming.runner import StreamRun, read_stream
from tests.samples import make_df, generate_edge_case_tables, raw_record, write_part
from tests.support import (
    CRASH_POINTS,
    assert_matches_sql,
    assert_same_rows,
    to_tuples,
    settings,
    stopping_at,
)


def stopping_mid_change():
    return stopping_at(Folder, "move", CRASH_POINTS["before the change is closed"])


@pytest.fixture
def feed(spark, tmp_path):
    """Stream an edge-case table in three micro-batches, crashing and replaying the second."""

    def run(table, start_query, inject_crash) -> str:
        rows = generate_edge_case_tables()[table]
        input_dir = tmp_path / "inbox"
        output_dir = str(tmp_path / "output")

        def process_available_files():
            stream_df = read_stream(
                spark, str(input_dir), TABLE_SCHEMAS[table], files_per_batch=1
            )
            start_query(
                stream_df, output_dir, StreamRun(str(tmp_path / "checkpoint"))
            ).awaitTermination()

        write_part(input_dir, "first", table, rows[0::3])
        process_available_files()
        write_part(input_dir, "second", table, rows[1::3])
        write_part(input_dir, "backdated", table, rows[2::3])
        os.utime(input_dir / "backdated.parquet", (1e9, 1e9))
        with inject_crash():
            process_available_files()
        process_available_files()
        return output_dir

    return run


@pytest.mark.parametrize(
    "table, start, definition",
    [
        ("curated_reviews", monitors.keep_rating_trends, "agg_rating_by_category_year"),
        ("raw_reviews", monitors.monitor_quality, "stream_quality_monitor"),
        ("raw_reviews", monitors.track_delivery_spells, "stream_delivery_spells"),
    ],
)
def test_streaming_aggregates_match_batch_sql(
    spark, odd_tables, feed, table, start, definition
):
    output_dir = feed(table, start, stopping_mid_change)
    assert_matches_sql(
        spark.read.parquet(output_dir), odd_tables, load_sql_definition(definition)
    )


def test_curated_zone_matches_batch_sql(spark, odd_tables, feed):
    curated_df = spark.read.parquet(
        feed("raw_reviews", loading.keep_curated, stopping_mid_change)
    )
    assert curated_df.where("etl_processed_at IS NULL").isEmpty()
    assert_matches_sql(
        curated_df.drop("etl_processed_at"),
        odd_tables,
        load_sql_definition("curate_reviews"),
    )


def test_top_products_match_batch_sql(spark, odd_tables, feed):
    output_dir = feed(
        "raw_reviews", top_products.keep_top_products, stopping_mid_change
    )
    assert_matches_sql(
        spark.read.parquet(f"{output_dir}/ranking"),
        odd_tables,
        load_sql_definition("stream_top_products"),
    )


def test_key_lookup_routes_every_review_once(spark, odd_tables, feed):
    star = Star.in_folder(spark, odd_tables)
    output_dir = feed(
        "curated_reviews",
        lambda df, *args: loading.start_fact_key_lookup(df, star, *args),
        stopping_mid_change,
    )
    facts_df, pending_df, key_log_df = (
        spark.read.parquet(f"{output_dir}/{name}")
        for name in ("facts", "pending", "key_log")
    )
    assert_matches_sql(
        key_log_df, odd_tables, load_sql_definition("stream_fact_key_lookup")
    )
    assert (facts_df.schema, pending_df.schema) == (
        FACT_SCHEMA,
        CURATED_SCHEMA,
    ) and facts_df.count() > 0
    assert_same_rows(
        facts_df.select(FACT_SCHEMA.names[:5]),
        key_log_df.where("NOT pending").select(FACT_SCHEMA.names[:5]),
    )
    assert_same_rows(
        pending_df.select(key_log_df.columns[:2]),
        key_log_df.where("pending").select(key_log_df.columns[:2]),
    )


def test_upserting_duplicate_or_lower_ranked_version_preserves_row_and_timestamp(
    spark, tmp_path
):
    curated_dir = str(tmp_path / "curated")
    upserter = loading.BestVersionUpserter(spark, curated_dir, f"{tmp_path}/waiting")
    upserter.merge(make_df(spark, "raw_reviews", [raw_record()]))
    rows_before = to_tuples(spark.read.parquet(curated_dir))
    upserter.merge(
        make_df(spark, "raw_reviews", [raw_record(), raw_record(total_votes="1")])
    )
    assert to_tuples(spark.read.parquet(curated_dir)) == rows_before


def test_repeated_upserts_keep_storage_overhead_bounded(spark, tmp_path):
    rng = random.Random(1)
    curated_dir = tmp_path / "curated"
    upserter = loading.BestVersionUpserter(
        spark, str(curated_dir), f"{tmp_path}/waiting"
    )
    reviews = [
        raw_record(review_id=f"R{i}", review_body=rng.randbytes(300).hex())
        for i in range(3000)
    ]
    upserter.merge(make_df(spark, "raw_reviews", reviews))
    for batch_id in range(1, 11):
        batch_rows = [
            raw_record(review_id=f"R{batch_id}", total_votes="9"),
            raw_record(review_id=f"new {batch_id}"),
        ]
        upserter.merge(
            make_df(spark, "raw_reviews", batch_rows), fold=batch_id % 5 == 0
        )
        assert spark.read.parquet(str(curated_dir)).count() == 3000 + batch_id
    assert spark.read.parquet(str(curated_dir)).where("total_votes = 9").count() == 10
    assert Folder(spark, str(curated_dir)).size() < 1.5 * sum(
        file.stat().st_size for file in curated_dir.glob("*.parquet")
    )


def test_concurrent_streams_preserve_session_config(spark, odd_tables):
    stream_fns = [
        queries.stream_quality_monitor,
        queries.stream_rating_by_category_year,
        queries.stream_delivery_spells,
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "6"}):
        run_concurrently(
            spark, (partial(stream_fn, spark, odd_tables) for stream_fn in stream_fns)
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "6"


def test_delivery_sessionization_uses_no_stateful_operators(
    spark, odd_tables, tmp_path
):
    raw_df = read_stream(
        spark, f"{odd_tables}/raw_reviews.parquet", TABLE_SCHEMAS["raw_reviews"]
    )
    query = monitors.track_delivery_spells(
        raw_df, f"{tmp_path}/spells", StreamRun(f"{tmp_path}/checkpoint")
    )
    query.awaitTermination()
    assert query.recentProgress and not any(
        progress.stateOperators for progress in query.recentProgress
    )
