"""Test working directories, checkpoint logs and crash-safe table updates."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starloom.schemas import DIM_CUSTOMER_SCHEMA
from starloom.session import run_concurrently
from starloom.sources.mutable_table import MutableTable
from starloom.sources.tables import (
    IncompleteTableError,
    read_complete_table,
    write_parquet,
)
from starloom.storage.folders import Folder, Logbook
from starloom.storage.workspace import (
    materialize,
    materialize_bucketed,
    materialize_summary,
    shared_folder,
)
from tests.samples import make_df, write_part
from tests.support import CRASH_POINTS, assert_same_rows, explain_plan, stopping_at


def customers(**keys_by_id):
    return [
        {"customer_key": key, "customer_id": customer_id}
        for customer_id, key in keys_by_id.items()
    ]


@pytest.fixture
def table(tmp_path):
    write_part(tmp_path / "table", "first", "dim_customer", customers(a=1, b=2))
    write_part(tmp_path / "table", "second [2]", "dim_customer", customers(c=3, d=4))
    return tmp_path / "table"


def test_upsert_rewrites_only_affected_files(spark, table):
    mutable_table = MutableTable(spark, str(table), DIM_CUSTOMER_SCHEMA)
    mutable_table.upsert(
        make_df(spark, "dim_customer", customers(x=3, y=9)), "customer_key"
    )
    assert_same_rows(
        mutable_table.read(), [(1, "a"), (2, "b"), (3, "x"), (4, "d"), (9, "y")]
    )
    assert (table / "first.parquet").exists()
    assert [file.name for file in table.glob("_changes/*/retired/*.parquet")] == [
        "second [2].parquet"
    ]


@pytest.mark.parametrize("moment", CRASH_POINTS)
def test_interrupted_update_commits_or_rolls_back_without_data_loss(
    spark, table, moment
):
    rows_before = [(1, "a"), (2, "b"), (3, "c"), (4, "d")]
    rows_after = [(1, "a"), (4, "d"), (5, "e")]
    with stopping_at(Folder, "move", CRASH_POINTS[moment]):
        updates_df = make_df(spark, "dim_customer", customers(e=5))
        MutableTable(spark, str(table), DIM_CUSTOMER_SCHEMA).replace_where(
            F.expr("customer_key IN (2, 3)"), updates_df
        )
    assert {"a", "d"} <= {
        row.customer_id for row in spark.read.parquet(str(table)).collect()
    }
    recovered_df = MutableTable(spark, str(table), DIM_CUSTOMER_SCHEMA).read()
    assert_same_rows(
        recovered_df,
        rows_before if moment == "before the change is noted" else rows_after,
    )


def test_partially_updated_table_is_rejected_until_recovered(spark, table):
    with stopping_at(Folder, "move", CRASH_POINTS["before old files move out"]):
        updates_df = make_df(spark, "dim_customer", customers(x=3))
        MutableTable(spark, str(table), DIM_CUSTOMER_SCHEMA).upsert(
            updates_df, "customer_key"
        )
    with pytest.raises(IncompleteTableError):
        read_complete_table(spark, str(table), DIM_CUSTOMER_SCHEMA)
    MutableTable(spark, str(table), DIM_CUSTOMER_SCHEMA)
    assert read_complete_table(spark, str(table), DIM_CUSTOMER_SCHEMA).count() == 4


def test_failed_overwrite_is_not_read_as_empty_table(spark, table):
    failing_df = spark.range(1, numPartitions=1).selectExpr(
        "string(raise_error('stopped by the test')) AS customer_id"
    )
    with pytest.raises(Exception, match="stopped by the test"):
        write_parquet(failing_df, str(table))
    with pytest.raises(IncompleteTableError):
        read_complete_table(spark, str(table), DIM_CUSTOMER_SCHEMA)
    write_parquet(make_df(spark, "dim_customer", []), str(table))
    assert read_complete_table(spark, str(table), DIM_CUSTOMER_SCHEMA).isEmpty()


def test_append_with_same_change_id_is_idempotent(spark, tmp_path):
    mutable_table = MutableTable(spark, str(tmp_path / "new"), DIM_CUSTOMER_SCHEMA)
    assert mutable_table.read().count() == 0
    for _ in range(2):
        assert_same_rows(
            mutable_table.append(
                make_df(spark, "dim_customer", customers(a=1)), "night_1"
            ),
            [(1, "a")],
        )
    assert mutable_table.read().count() == 1


def test_checkpoint_log_preserves_order_beyond_nine_entries(spark, tmp_path):
    checkpoint_log = Logbook(spark, str(tmp_path / "log"))
    assert checkpoint_log.last() is None
    for number in range(11):
        checkpoint_log.append({"number": number})
    assert Logbook(spark, str(tmp_path / "log")).last() == {"number": 10}


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_materialize_summary_writes_many_partitions_to_single_file(spark):
    summary_df = materialize_summary(spark.range(40, numPartitions=20))
    assert len(summary_df.inputFiles()) == 1 and summary_df.count() == 40


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_run_concurrently_raises_after_other_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]


def test_materialize_bucketed_avoids_group_by_shuffle_and_leaves_no_catalog_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "starloom.storage.workspace.shared_folder",
        lambda _: str(tmp_path / "it's [2] 5%"),
    )
    tables_before = spark.catalog.listTables()
    input_dfs = [
        spark.range(start, start + 6).selectExpr("nullif(id % 3, 0) AS key")
        for start in (0, 6)
    ]
    counts_df = materialize_bucketed(input_dfs, "key", 2).groupBy("key").count()
    assert (
        "Exchange" not in explain_plan(counts_df)
        and spark.catalog.listTables() == tables_before
    )
    assert_same_rows(counts_df, [(None, 4), (1, 4), (2, 4)])
