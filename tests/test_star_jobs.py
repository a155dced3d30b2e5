"""Test star schema staging, incremental updates, warehouse loads, file layouts and the full reload pipeline."""

from __future__ import annotations

from datetime import datetime, timezone
from importlib.resources import files
from itertools import groupby, pairwise
from unittest import mock

import pyarrow.parquet as pq
import pytest

from starloom.operators.dimensions import DIM_CUSTOMER, MEASURES
from starloom.plans import (
    full_reload,
    layouts,
    queries,
    saved_sql,
    star_staging,
    warehouse,
)
from starloom.quality.star_integrity import find_orphan_facts, reconcile
from starloom.reports.standard import STANDARD_REPORTS
from starloom.schemas import (
    DIMENSION_SCHEMAS,
    SORT_KEYS,
    STAR_TABLE_SCHEMAS,
    SchemaError,
)
from starloom.sources.tables import (
    Star,
    IncompleteTableError,
    read_table,
    create_working_copy,
)
from starloom.sql_definitions import load_sql_definition
from starloom.storage.folders import Folder
from starloom.storage.workspace import unique_name
from tests.samples import (
    HEADER,
    curated_row,
    fact_row,
    make_df,
    raw_line,
    write_raw_file,
    write_part,
    write_tables,
)
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    CRASH_POINTS,
    assert_matches_sql,
    assert_same_rows,
    explain_plan,
    to_tuples,
    run_sql,
    settings,
    stopping_at,
)


def test_staging_writes_five_tables_and_returns_row_counts(spark, odd_tables, tmp_path):
    counts = star_staging.curated_to_star(
        spark, f"{odd_tables}/curated_reviews.parquet", str(tmp_path)
    )
    staged_tables = {
        name: spark.read.parquet(f"{tmp_path}/{name}") for name in STAR_TABLE_SCHEMAS
    }
    assert counts == {
        "rows_read": counts["fact_reviews"],
        **{name: df.count() for name, df in staged_tables.items()},
    }
    for name in DIMENSION_SCHEMAS:
        assert_matches_sql(
            staged_tables[name], odd_tables, load_sql_definition(f"build_{name}")
        )


def test_extend_dimension_assigns_same_surrogate_keys_after_restart(spark, tmp_path):
    reviews_df = make_df(
        spark,
        "curated_reviews",
        [curated_row(customer_id=customer_id) for customer_id in ("9", "10", "9", "1")],
    )
    star_staging.extend_dimension(
        reviews_df.where("customer_id = '9'"), str(tmp_path), DIM_CUSTOMER
    )
    with stopping_at(Folder, "move", CRASH_POINTS["before new files move in"]):
        star_staging.extend_dimension(reviews_df, str(tmp_path), DIM_CUSTOMER)
    assert star_staging.extend_dimension(
        reviews_df, str(tmp_path), DIM_CUSTOMER
    ).isEmpty()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/dim_customer"), [(1, "9"), (2, "1"), (3, "10")]
    )


def test_merge_products_is_idempotent(spark, odd_tables):
    staging_dir = create_working_copy(spark, odd_tables, "dim_product")
    curated_df = read_table(spark, odd_tables, "curated_reviews")
    merged_rows = star_staging.merge_products(curated_df, staging_dir).collect()
    assert {row.merge_action for row in merged_rows} == {"inserted", "updated"}
    assert star_staging.merge_products(curated_df, staging_dir).isEmpty()


def test_incremental_load_recovers_from_crash_between_dimensions_and_facts(
    spark, odd_tables
):
    staging_dir = create_working_copy(spark, odd_tables, *STAR_TABLE_SCHEMAS)
    curated_df = read_table(spark, odd_tables, "curated_reviews")
    with stopping_at(star_staging, "as_facts"):
        star_staging.load_new_facts(curated_df, staging_dir)
    appended_df = star_staging.load_new_facts(curated_df, staging_dir)
    assert_matches_sql(
        appended_df, odd_tables, load_sql_definition("fact_incremental_load")
    )
    assert star_staging.load_new_facts(curated_df, staging_dir).isEmpty()

    updated_star = Star.in_folder(spark, staging_dir)
    assert_same_rows(
        updated_star.facts,
        read_table(spark, odd_tables, "fact_reviews").union(appended_df),
    )
    # Reviews without a date or category get a null foreign key; every other key resolves.
    unresolved_df = (
        find_orphan_facts(updated_star)
        .join(appended_df, "review_id")
        .select("dimension", "problem")
        .distinct()
    )
    assert_same_rows(
        unresolved_df, [("dim_date", "null_key"), ("dim_category", "null_key")]
    )


def test_resumed_restatement_updates_measures_and_preserves_keys(spark, odd_tables):
    staging_dir = create_working_copy(spark, odd_tables, "fact_reviews")
    curated_df = read_table(spark, odd_tables, "curated_reviews")
    before_df = read_table(spark, odd_tables, "fact_reviews")
    assert not reconcile(curated_df, before_df).where("status = 'different'").isEmpty()
    with stopping_at(Folder, "move", CRASH_POINTS["before old files move out"]):
        star_staging.restate_facts(curated_df, staging_dir)
    assert star_staging.restate_facts(curated_df, staging_dir).isEmpty()

    after_df = read_table(spark, staging_dir, "fact_reviews")
    assert reconcile(curated_df, after_df).where("status = 'different'").isEmpty()
    assert_same_rows(after_df.drop(*MEASURES), before_df.drop(*MEASURES))
    assert_same_rows(
        *(
            facts_df.join(curated_df, "review_id", "left_anti")
            for facts_df in (after_df, before_df)
        )
    )


@pytest.fixture(scope="module")
def loaded(spark, odd_tables, tmp_path_factory):
    """Load the edge-case star schema into a warehouse twice and return its schema name and directory."""
    schema = unique_name("reviews")
    warehouse_dir = tmp_path_factory.mktemp("warehouse") / "it's here"
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        for _ in range(2):
            warehouse.load_star_schema(spark, odd_tables, schema, str(warehouse_dir))
    return schema, warehouse_dir


def test_warehouse_preserves_declared_types(spark, loaded):
    descriptions = {
        name: spark.sql(f"DESCRIBE {loaded[0]}.{name}").collect()
        for name in STAR_TABLE_SCHEMAS
    }
    column_types = {
        name: dict(row[:2] for row in rows) for name, rows in descriptions.items()
    }
    assert column_types["fact_reviews"]["review_id"] == "varchar(20)"
    assert column_types["fact_reviews"]["star_rating"] == "smallint"
    assert column_types["dim_product"]["product_title"] == "varchar(1000)"
    date_df = (
        spark.table(f"{loaded[0]}.dim_date")
        .where("date_key = 20200102")
        .select("review_date")
    )
    assert to_tuples(date_df) == [(datetime(2020, 1, 2, tzinfo=timezone.utc),)]


@pytest.mark.parametrize(
    "name", ["dim_category", "dim_product", "dim_customer", "fact_reviews"]
)
def test_loaded_plus_rejected_rows_equal_staged_rows_without_truncation(
    spark, odd_tables, loaded, name
):
    schema, warehouse_dir = loaded
    rejected_df = spark.read.parquet(f"{warehouse_dir}/rejected/{name}")
    assert not rejected_df.isEmpty()
    assert_same_rows(
        spark.table(f"{schema}.{name}").union(rejected_df),
        run_sql(odd_tables, f"FROM {name}"),
    )


@pytest.mark.parametrize("keys", [(1, 1), (1, None)])
def test_load_fails_on_primary_key_violation(spark, tmp_path, keys):
    staging_dir = write_tables(
        tmp_path,
        {"dim_customer": [{"customer_key": key, "customer_id": "a"} for key in keys]},
    )
    with pytest.raises(warehouse.PrimaryKeyError, match="dim_customer"):
        warehouse.load_star_schema(spark, staging_dir, "never_created")
    assert not spark.catalog.databaseExists("never_created")


def test_load_fails_on_schema_mismatch(spark, tmp_path):
    staging_dir = write_tables(tmp_path, {})
    pq.write_table(
        spark.sql("SELECT '1' AS customer_key, 1 AS age").toArrow(),
        tmp_path / "dim_customer.parquet",
    )
    with pytest.raises(
        SchemaError,
        match="customer_key is string, not bigint; customer_id is absent; age is not",
    ):
        warehouse.load_star_schema(spark, staging_dir, "never_created")


def test_bucketed_write_registers_bucket_spec_and_keeps_each_product_in_one_bucket(
    spark, odd_tables, tmp_path
):
    facts_df = read_table(spark, odd_tables, "fact_reviews")
    table_name = unique_name("facts")
    for num_buckets in (2, 5):
        bucketed_df = layouts.write_bucketed_by_product(
            facts_df, table_name, str(tmp_path), num_buckets
        )
    assert_same_rows(spark.table(table_name), facts_df)
    metadata = dict(
        row[:2] for row in spark.sql(f"DESCRIBE EXTENDED {table_name}").collect()
    )
    assert (metadata["Num Buckets"], metadata["Bucket Columns"]) == (
        "5",
        "[`product_key`]",
    )
    product_buckets_df = bucketed_df.selectExpr(
        "product_key", "regexp_extract(_metadata.file_name, '_([0-9]{5})')"
    ).distinct()
    assert (
        product_buckets_df.count() == facts_df.select("product_key").distinct().count()
    )
    assert "Exchange" not in explain_plan(
        spark.table(table_name).groupBy("product_key").count()
    )


def test_sorted_fact_files_overlap_only_at_range_boundaries(
    spark, odd_tables, tmp_path
):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        layouts.write_sorted_star(Star.in_folder(spark, odd_tables), str(tmp_path))
    assert_sorted_across_three_files(tmp_path / "fact_reviews")


def assert_ascending(keys: list[tuple]) -> None:
    nulls_last_keys = [[(value is None, value or 0) for value in key] for key in keys]
    assert all(previous <= current for previous, current in pairwise(nulls_last_keys))


def assert_sorted_across_three_files(table_dir) -> None:
    part_files = sorted(table_dir.glob("*.parquet"))
    sort_columns = list(SORT_KEYS[table_dir.name])
    assert len(part_files) == 3
    assert_ascending(
        [
            row
            for file in part_files
            for row in to_tuples(pq.read_table(file, columns=sort_columns))
        ]
    )


@pytest.mark.parametrize("name", ["fact_reviews", "dim_customer"])
def test_warehouse_files_are_sorted(loaded, name):
    assert_sorted_across_three_files(loaded[1] / name)


def test_bucketed_warehouse_colocates_products_and_sorts_buckets_by_date(
    spark, odd_tables
):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        layout_df = queries.warehouse_declared_layout(spark, odd_tables)
    assert_matches_sql(
        layout_df.drop("slice_no", "file_name", "row_no"),
        odd_tables,
        load_sql_definition("loaded_facts"),
    )
    assert layout_df.where("slice_no <> pmod(hash(product_key), 8)").isEmpty()
    rows = layout_df.orderBy("slice_no", "file_name", "row_no").collect()
    for _, group in groupby(rows, key=lambda row: row.slice_no):
        assert_ascending([(row.date_key, row.category_key) for row in group])
    for _, group in groupby(rows, key=lambda row: row.file_name):
        assert all(
            row.row_no == row_number for row_number, row in enumerate(group, start=1)
        )


def test_bucket_spec_is_updated_on_each_load_and_restored_in_new_catalog(
    spark, odd_tables, tmp_path
):
    original_schema = unique_name("reviews")
    new_schema = unique_name("reviews")
    for num_buckets in (1, 3):
        warehouse.load_star_schema(
            spark, odd_tables, original_schema, str(tmp_path), num_buckets
        )
    warehouse.create_star_tables(spark, new_schema, str(tmp_path))
    for schema in (original_schema, new_schema):
        assert "Exchange" not in explain_plan(
            spark.table(f"{schema}.fact_reviews").groupBy("product_key").count()
        )


def test_reports_updates_and_loads_reject_incomplete_staging(spark, tmp_path):
    curated_dir = write_part(
        tmp_path / "curated", "a", "curated_reviews", [curated_row()]
    )
    staging_dir = f"{tmp_path}/staging"
    star_staging.curated_to_star(spark, curated_dir, staging_dir)
    write_part(
        tmp_path / "curated",
        "b",
        "curated_reviews",
        [curated_row(review_id="R2", product_id="A")],
    )
    with stopping_at(star_staging, "as_facts"):
        star_staging.curated_to_star(spark, curated_dir, staging_dir)
    for reader in (
        lambda: STANDARD_REPORTS["product_performance"](
            Star.in_folder(spark, staging_dir)
        ),
        lambda: star_staging.load_new_facts(
            spark.read.parquet(curated_dir), staging_dir
        ),
        lambda: warehouse.load_star_schema(spark, staging_dir, "never_created"),
    ):
        with pytest.raises(IncompleteTableError):
            reader()
    star_staging.curated_to_star(spark, curated_dir, staging_dir)
    assert Star.in_folder(spark, staging_dir).facts.count() == 2


def test_reports_reject_incomplete_warehouse_load(spark, odd_tables, tmp_path):
    schema = unique_name("reviews")
    with stopping_at(
        warehouse,
        "_load_table",
        lambda _schema, _folder, name, *_: name == "fact_reviews",
    ):
        warehouse.load_star_schema(spark, odd_tables, schema, str(tmp_path))
    with pytest.raises(IncompleteTableError):
        Star.in_catalog(spark, schema)


def test_null_ids_are_excluded_from_their_fact_or_dimension_table(spark, tmp_path):
    rows = [
        curated_row(**{column: None})
        for column in ("review_id", "customer_id", "product_id")
    ]
    curated_dir = write_part(tmp_path / "curated", "a", "curated_reviews", rows)
    counts = star_staging.curated_to_star(spark, curated_dir, f"{tmp_path}/staging")
    assert (counts["fact_reviews"], counts["dim_customer"], counts["dim_product"]) == (
        2,
        1,
        1,
    )


def test_saved_reports_overwrite_previous_output_and_preserve_rows_and_order(
    spark, odd_tables, tmp_path
):
    queries.saved_sql_results(spark, odd_tables)
    statements = saved_sql.read_statements([files("starloom.reports") / "statements"])
    saved_sql.save_results(
        spark, {"rating_trends": "SELECT NULL AS nothing"}, str(tmp_path)
    )
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        saved_sql.save_results(spark, statements, str(tmp_path))
    for name, report in STANDARD_REPORTS.items():
        saved_rows = [
            row
            for file in sorted(tmp_path.glob(f"{name}/*.parquet"))
            for row in pq.read_table(file).to_pylist()
        ]
        assert (
            saved_rows
            == report(Star.in_folder(spark, odd_tables)).toArrow().to_pylist()
        )


def test_hot_key_is_written_by_multiple_tasks(spark, odd_tables, tmp_path):
    single_fact_df = make_df(spark, "fact_reviews", [fact_row()])
    facts_df = (
        single_fact_df.selectExpr("*", "explode(sequence(1, 6000))")
        .repartition(6)
        .drop("col")
    )
    base_star = Star.in_folder(spark, odd_tables)
    with settings(
        spark,
        {
            **CLUSTER_LIKE_SETTINGS,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
        },
    ):
        bucketed_df = layouts.write_bucketed_by_product(
            facts_df, unique_name("facts"), f"{tmp_path}/by_product"
        )
        skewed_star = Star(
            lambda name: facts_df if name == "fact_reviews" else base_star.table(name)
        )
        sorted_df = layouts.write_sorted_star(skewed_star, f"{tmp_path}/by_date").facts
    for df in (bucketed_df, sorted_df):
        assert (
            df.count() == 6000
            and df.select("_metadata.file_name").distinct().count() > 1
        )


def test_resumed_reload_skips_completed_stages_even_with_new_catalog(
    spark, tmp_path, caplog
):
    lines = [
        raw_line(),
        raw_line(review_id="R2", star_rating="2", helpful_votes="9"),
        raw_line(review_id="R" * 21),
    ]
    write_raw_file(tmp_path / "raw" / "a.tsv.gz", HEADER, *lines)
    with stopping_at(star_staging, "as_facts"):
        full_reload.run_full_reload(spark, str(tmp_path), unique_name("reviews"))
    assert "'ratios_out_of_range': 1" in caplog.text
    assert len(list((tmp_path / "analytics").iterdir())) == 5

    with mock.patch.object(full_reload, "raw_to_curated") as mock_curation:
        with stopping_at(full_reload, "create_star_tables"):
            full_reload.run_full_reload(spark, str(tmp_path), unique_name("reviews"))
        with mock.patch.object(full_reload, "load_star_schema") as mock_load:
            reports = full_reload.run_full_reload(
                spark, str(tmp_path), schema := unique_name("reviews")
            )
    assert not mock_curation.called and not mock_load.called
    assert_same_rows(reports["rating_trends"], [("Home Audio", 2015, 3.5, 2)])

    write_raw_file(tmp_path / "raw" / "b.tsv", HEADER, raw_line(review_id="R3"))
    reports = full_reload.run_full_reload(spark, str(tmp_path), schema)
    assert_same_rows(reports["rating_trends"], [("Home Audio", 2015, 4.0, 3)])


def test_incremental_refresh_appends_exactly_once_after_crash(spark, tmp_path):
    def refresh():
        return full_reload.run_incremental_refresh(
            spark, str(tmp_path), unique_name("reviews")
        )["product_performance"]

    write_raw_file(tmp_path / "raw" / "a.tsv", HEADER, raw_line())
    assert_same_rows(refresh(), [("Home Audio", "P1", "Lamp", 1, 5.0)])
    initial_files = set(tmp_path.glob("warehouse/fact_reviews/*.parquet"))

    write_raw_file(
        tmp_path / "raw" / "b.tsv",
        HEADER,
        raw_line(),
        raw_line(review_id="R2", product_title="Light"),
    )
    with stopping_at(star_staging, "merge_products"):
        refresh()
    for _ in range(2):
        assert_same_rows(refresh(), [("Home Audio", "P1", "Light", 2, 5.0)])
    assert initial_files < set(tmp_path.glob("warehouse/fact_reviews/*.parquet"))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/analytics/agg_vine_vs_non_vine"),
        [("Home Audio", False, 5.0, 2)],
    )
