"""Shared test helpers for data paths, Spark config overrides, DuckDB comparisons and crash simulation."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout, suppress
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from starloom.schemas import TABLE_SCHEMAS

# Force the join and shuffle plans used for large tables, with a time zone far from UTC and ANSI mode off.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
    "spark.sql.ansi.enabled": "false",
}


def data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a folder."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first, so floating-point error doesn't affect the order."""

    def sort_key(row: tuple) -> list:
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [
            repr(round(value, 6) if isinstance(value, float) else value)
            for value in values
        ]

    return sorted(rows, key=sort_key)


def _values_match(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    actual_rows = sort_rows(to_tuples(actual))
    expected_rows = sort_rows(
        expected if isinstance(expected, list) else to_tuples(expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that a DataFrame matches a DuckDB query in column names, column order, types and rows."""

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert get_column_types(actual) == get_column_types(expected), (
        get_column_types(actual),
        get_column_types(expected),
    )
    assert_same_rows(actual, expected)


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of `DataFrame.explain` as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file currently on disk for a local session."""
    sizes = {}
    for local_dir in (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    ):
        for path in Path(local_dir.getPath()).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def folder_bytes(folder: Path) -> int:
    """Return the total size in bytes of all files under a folder, ignoring files deleted during the scan."""
    total_bytes = 0
    for parent, _, filenames in os.walk(folder):
        for filename in filenames:
            with suppress(FileNotFoundError):
                total_bytes += Path(parent, filename).stat().st_size
    return total_bytes


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the cumulative shuffle write bytes of a local session."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(
    owner: object, function: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Crash the enclosed job when `function` is called with positional arguments that satisfy `when`."""
    original = getattr(owner, function)

    def maybe_crash(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, function, maybe_crash), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


# Points at which a table commit can be interrupted, each identified by a predicate on the next file move.
CRASH_POINTS = {
    "before the change is noted": lambda _, src, dst: dst.endswith("pending.json"),
    "before new files move in": lambda _, src, dst: "/added/" in src,
    "before old files move out": lambda _, src, dst: "/retired/" in dst,
    "before the change is closed": lambda _, src, dst: dst.endswith("applied.json"),
}
