"""Test the generic operators against plain Spark equivalents and check task balance under skew."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.operators.lookup import (
    Lookup,
    find_new_records,
    join_lookups,
    fits_broadcast,
    semi_join,
    anti_join,
    repeated_lookup,
)
from starloom.operators.ranking import (
    latest_row_per_key,
    top_n_per_group,
    with_sequential_key,
)
from starloom.operators.skew import find_hot_keys
from starloom.operators.statistics import fit_least_squares
from starloom.operators.tally import ObservedMetrics
from starloom.sources.tables import create_small_df, write_parquet
from starloom.storage.folders import Folder
from starloom.storage.workspace import materialize
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    explain_plan,
    settings,
)


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_shuffle_lookup_spreads_identical_hot_key_rows_across_partitions(
    spark, hot_key
):
    df = spark.range(0, 30_000, numPartitions=24).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "id * 2 AS value")
    with settings(
        spark, {**CLUSTER_LIKE_SETTINGS, "spark.sql.shuffle.partitions": "12"}
    ):
        joined_df = join_lookups(df, Lookup(lookup_df, "key"))
        assert "Broadcast" not in explain_plan(joined_df)
        assert largest_task_share(joined_df) < 0.15
        assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))


def test_only_hot_keys_are_salted_in_proportion_to_frequency(spark):
    df = spark.range(200_000).selectExpr(
        "id AS even", "if(id % 2 = 0, 0, if(id % 10 = 1, 1, id)) AS skewed"
    )
    uniform_key, skewed_key = find_hot_keys(df, [["even"], ["skewed"]])
    assert uniform_key.join_columns == ["even"]
    min_salts, max_salts = sorted(skewed_key.salts.values())
    assert max_salts / min_salts == pytest.approx(5, abs=1)


def test_repeated_lookup_shuffles_only_the_lookup_table(spark):
    df = spark.range(0, 9000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 7, id) AS key"
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "id * 2 AS value")
    with settings(spark, CLUSTER_LIKE_SETTINGS), repeated_lookup(
        df, "key", table_bytes=80_000
    ) as join:
        left_plan = explain_plan(join(lookup_df)).partition("InMemoryTableScan")[0]
        assert (
            "SortMergeJoin" in left_plan
            and "Exchange" not in left_plan
            and "Sort [" not in left_plan
        )
        assert_same_rows(join(lookup_df), df.join(lookup_df, "key"))


def test_only_tables_within_threshold_are_broadcast(spark):
    df = spark.range(100).selectExpr("id AS small_key", "id AS large_key")
    sizes = {"small_key": 10, "large_key": 1000}
    lookups = [
        Lookup(materialize(spark.range(0, size, 1, 1).toDF(key)), key)
        for key, size in sizes.items()
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        plan = explain_plan(join_lookups(df, *lookups, how="inner"))
    assert (
        "BroadcastHashJoin [small_key" in plan
        and "BroadcastHashJoin [large_key" not in plan
    )


def test_table_small_on_disk_but_large_in_memory_is_not_broadcast(spark, tmp_path):
    titles_df = spark.range(0, 2000, numPartitions=1).selectExpr(
        "id AS key", "repeat('title ', 500) AS title"
    )
    lookup_df = write_parquet(titles_df, tmp_path / "titles")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert Folder(spark, tmp_path / "titles").size() < 100_000
        assert fits_broadcast(lookup_df.select("key")) and not fits_broadcast(lookup_df)
        assert "Broadcast" not in explain_plan(
            join_lookups(spark.range(10**5).toDF("key"), Lookup(lookup_df, "key"))
        )


@pytest.mark.parametrize("changes", [{}, CLUSTER_LIKE_SETTINGS])
def test_semi_join_anti_join_and_find_new_records(spark, changes):
    existing_df = create_small_df(
        spark, [("a",), ("a",), ("b",), (None,)], "key string"
    )
    keys_df = create_small_df(spark, [("a",), ("c",)], "key string")
    with settings(spark, changes):
        assert_same_rows(semi_join(existing_df, keys_df, "key"), [("a",), ("a",)])
        assert_same_rows(anti_join(existing_df, keys_df, "key"), [("b",), (None,)])
        assert_same_rows(find_new_records(existing_df, keys_df, "key"), [("c",)])


def test_observed_metrics_are_exact_when_tasks_run_twice(spark):
    metrics = ObservedMetrics(
        spark.range(1000, numPartitions=4), [F.count("*").alias("rows")]
    )
    # A global sort evaluates its input an extra time to sample range partition bounds.
    metrics.rows.orderBy(F.desc("id")).write.format("noop").mode("append").save()
    assert metrics.observed() == {"rows": 1000}


def test_sequential_keys_follow_code_point_order_across_partitions(spark):
    names = [str(i) for i in range(3000)] + ["", " ", "～", "\U0001f600", "é"]
    df = create_small_df(spark, [(name,) for name in [None, *names]], "name string")
    with settings(
        spark, {**CLUSTER_LIKE_SETTINGS, "spark.sql.shuffle.partitions": "11"}
    ):
        keyed_df = with_sequential_key(df, ["name"], "key", after=2**40)
        assert len(keyed_df.inputFiles()) == 11
        assert_same_rows(
            keyed_df, list(enumerate([*sorted(names), None], start=2**40 + 1))
        )


def test_latest_row_per_key_keeps_entire_row_and_orders_nulls_last(spark):
    df = create_small_df(
        spark,
        [("k", None, "a"), ("k", 2, None), ("k", 1, "b")],
        "key string, day int, title string",
    )
    assert_same_rows(latest_row_per_key(df, "key", ["day"]), [("k", 2, None)])


@pytest.mark.parametrize("size", [3, 1200])
def test_top_n_per_group_below_and_above_window_group_limit_threshold(spark, size):
    df = spark.range(0, 6000, numPartitions=3).selectExpr("id % 2 AS side", "id")
    expected = [(side, side + 2 * i, i + 1) for side in (0, 1) for i in range(size)]
    assert_same_rows(top_n_per_group(df, ["side"], ["id"], size, "place"), expected)


@pytest.mark.parametrize("links_per_task", [60, 1_000_000])
def test_connected_components_of_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(3)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(200)] + [
        ("hub", f"spoke{n}") for n in range(150)
    ]
    edges += [
        (str(rng.randrange(150)), str(rng.randrange(150, 300))) for _ in range(130)
    ]
    edges += [("a\0b", ""), ("a\0c", "z")]
    expected = []
    for edge in edges:
        overlapping = [nodes for nodes in expected if nodes & set(edge)]
        expected = [nodes for nodes in expected if nodes not in overlapping] + [
            set(edge).union(*overlapping)
        ]

    actual = defaultdict(set)
    for row in connected_components(
        create_small_df(spark, edges, "one string, other string"), links_per_task
    ).collect():
        actual[row.component].add(row.node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in actual.items())


def test_least_squares_distinguishes_ill_conditioned_from_singular(spark):
    num_rows = 10**11
    cells = [
        ("barely", 0, 0, num_rows, num_rows),
        ("barely", 1, 1, num_rows, 4 * num_rows),
        ("barely", 1, 0, 1000, 2000),
    ]
    cells += [("collinear", i, 2 * i, num_rows + i, 3 * num_rows) for i in range(3)]
    df = create_small_df(
        spark, cells, "name string, x int, z int, rows bigint, total bigint"
    )
    coefficients = {
        row.name: row[2:]
        for row in fit_least_squares(
            df, "name", {"a": "x", "b": "z"}, "rows", "total"
        ).collect()
    }
    np.testing.assert_allclose(coefficients["barely"], [1, 1, 2], atol=1e-6)
    assert coefficients["collinear"] == (None, None, None)
