"""Test that each query expressible in SQL returns the same columns and rows as its SQL definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from starloom.named_queries import QUERIES
from starloom.sql_definitions import SQL_FOLDERS, load_sql_definition
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_matches_sql,
    data_folder,
    settings,
)

SQL_DEFINITION_NAMES = {
    file.stem for folder in SQL_FOLDERS for file in folder.glob("*.sql")
}
QUERY_DEFINITIONS = {
    **{name: name for name in sorted(SQL_DEFINITION_NAMES & set(QUERIES))},
    "approx_heavy_products": "heavy_products",
    "stream_curate_reviews": "curate_reviews",
    "stream_rating_by_category_year": "agg_rating_by_category_year",
}


@pytest.fixture(
    scope="module",
    params=["sample_tables", "odd_tables_without_broadcasts", "empty_tables"],
)
def outcomes(request, spark, odd_tables, empty_tables):
    """Compare the selected queries with their SQL concurrently on one dataset and return futures by query name."""
    data_dir, conf_overrides = {
        "sample_tables": (data_folder("sf0.01"), {}),
        "odd_tables_without_broadcasts": (odd_tables, CLUSTER_LIKE_SETTINGS),
        "empty_tables": (empty_tables, {}),
    }[request.param]

    def compare_with_sql(name):
        result_df = QUERIES[name](spark, data_dir)
        if QUERY_DEFINITIONS[name] == "curate_reviews":
            result_df = result_df.drop("etl_processed_at")
        assert_matches_sql(
            result_df, data_dir, load_sql_definition(QUERY_DEFINITIONS[name])
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["outcomes"] == request.param
    ]
    with settings(spark, conf_overrides), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare_with_sql, name) for name in query_names}


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
