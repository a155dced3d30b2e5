"""SparkSession defaults for the jobs, and helpers for running multiple actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Settings that must be in place before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job runs many similar queries. These two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or the caller. They don't affect results.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    # Unlike the default INT96, this type has statistics, so filters on run timestamps skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str = "starloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults; sizing is left to `spark-submit` or `settings`."""
    merged_settings = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, which serves as the cluster's hint for job size."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks needed to saturate the cluster, even if most executors have yet to start."""
    return max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, so that small ones don't leave the cluster idle.

    Results are returned in input order. An exception is raised only after all actions have finished, so
    no write is still in progress when the caller handles it.
    """
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=len(targets)) as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
