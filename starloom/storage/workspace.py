"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starloom.storage.folders import ScratchFolder, child_path, literal_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. The setting is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a directory or catalog object name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return an unused path in the shared directory, for output with no caller-specified location."""
    return child_path(shared_folder(spark), unique_name(prefix))


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a temporary Parquet table in the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the table
    supports column pruning and gives the planner accurate size statistics. It is deleted when the
    application exits.
    """
    return _write_and_read_back(rows, _create_scratch_folder(rows.sparkSession))


def materialize_summary(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but rebalance into few files, for results that are usually much smaller than their input.

    Otherwise thousands of tasks would each write a tiny file, and the per-file overhead alone could
    make the table look too large to broadcast.
    """
    return materialize(rows.hint("rebalance"))


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but have Spark delete the upstream shuffle files as soon as the write finishes.

    Otherwise they stay on the executors' disks until the application's garbage collection happens to run.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows)


def materialize_bucketed(
    dfs: Sequence[DataFrame], bucket_key: str, num_buckets: int
) -> DataFrame:
    """Like `materialize_and_release`, but write the DataFrames sequentially into one table bucketed by `bucket_key`.

    Grouping or joining on that key then avoids shuffling the table. Spark tracks bucketing only in
    its catalog, so the table is registered in the current schema until this function returns.
    """
    spark = dfs[0].sparkSession
    table_name = unique_name("buckets")
    # Without this option, Spark treats characters such as brackets in the table path as glob patterns.
    writer = dfs[0].limit(0).write.option("__globPaths__", False)
    try:
        writer.bucketBy(num_buckets, bucket_key).saveAsTable(
            table_name, format="parquet", path=_create_scratch_folder(spark).full_path()
        )
        with _shuffle_cleanup_enabled(spark):
            for df in dfs:
                df.write.insertInto(table_name)
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the block exits, so long-running streams don't leak storage."""
    folder = _create_scratch_folder(rows.sparkSession)
    try:
        yield _write_and_read_back(rows, folder)
    finally:
        folder.remove()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def _create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    return ScratchFolder(spark, shared_folder(spark))


def _write_and_read_back(rows: DataFrame, folder: ScratchFolder) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(folder.path))
