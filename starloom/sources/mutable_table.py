"""Crash-safe, in-place updates to an unpartitioned Parquet table.

Spark can't overwrite a directory that it is reading, and an interrupted append leaves a partial write
behind. Each change is therefore staged in a hidden directory and recorded as pending before its files
are moved in and the superseded files are moved out. A pending change is completed the next time the
table is opened. Only files that contain affected rows are rewritten.

A writer deletes the superseded files that it wrote itself, so they don't accumulate in a long-running stream.
Superseded files that predate the writer stay under `_changes/<change>/retired`, hidden from readers. A
table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from posixpath import basename
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.lookup import semi_join, anti_join
from starloom.sources.tables import CHANGES_DIR, PENDING_CHANGE_FILE, read_parquet
from starloom.storage.folders import Folder, child_path, literal_path
from starloom.storage.workspace import materialize_summary, unique_name


class UpsertResult(NamedTuple):
    """The result of an upsert: the upserted `rows`, the unchanged rows (`kept`) and the distinct `replaced_keys`."""

    rows: DataFrame
    kept: DataFrame
    replaced_keys: DataFrame


class MutableTable:
    """An unpartitioned Parquet table, opened for writing."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self._folder = Folder(spark, path)
        self._own_files = set()
        if self._folder.has(PENDING_CHANGE_FILE):
            self._finish(**self._folder.read_note(PENDING_CHANGE_FILE))

    def exists(self) -> bool:
        return self._folder.exists()

    def read(self) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if the table doesn't exist yet."""
        if not self.exists():
            return self.read_files([])
        return read_parquet(self.spark, self.path, self.schema)

    def read_files(self, file_names: Sequence[str]) -> DataFrame:
        """Read the given files, named relative to the table directory."""
        paths = [literal_path(child_path(self.path, name)) for name in file_names]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def files(self) -> list[str]:
        """Return the names of all data files."""
        return self._folder.names()

    def files_where(self, condition: Column) -> list[str]:
        """Return the files that contain a row matching the condition."""
        return collect_file_names(
            self.read().where(condition).select("_metadata.file_name")
        )

    def files_holding(self, keys: DataFrame, key_col: str) -> list[str]:
        """Return the files that contain any of the given distinct keys. Only the key column is scanned."""
        return collect_file_names(self.places(keys, key_col))

    def places(self, keys: DataFrame, key_col: str) -> DataFrame:
        """Locate the given distinct keys in the table, returning one row per matching key and `file_name`."""
        return semi_join(
            self.read().select(key_col, "_metadata.file_name"), keys, key_col
        ).distinct()

    def append(self, df: DataFrame, change: str | None = None) -> DataFrame:
        """Append rows as an all-or-nothing change, even if interrupted. See `swap`."""
        return self.swap([], df, change)

    def upsert(self, df: DataFrame, key_col: str) -> UpsertResult:
        """Insert rows, replacing all existing rows with the same key. Keys in `df` must be unique.

        The input is computed and written once, and the existing keys are scanned once.
        """
        change = unique_name("change")
        added = self._stage(df, f"{CHANGES_DIR}/{change}/added")
        key_locations = materialize_summary(
            self.places(self.read_files(added), key_col)
        )
        self._apply_replacing(change, added, key_locations, key_col)
        unchanged_rows = self.read().where(
            ~F.col("_metadata.file_name").isin(list(map(basename, added)))
        )
        return UpsertResult(
            self._moved_in(added),
            unchanged_rows,
            key_locations.select(key_col).distinct(),
        )

    def replace_at(self, key_locations: DataFrame, df: DataFrame, key_col: str) -> None:
        """Replace the rows at known `key_locations` (see `places`) with `df`, without scanning the table."""
        change = unique_name("change")
        self._apply_replacing(
            change,
            self._stage(df, f"{CHANGES_DIR}/{change}/added"),
            key_locations,
            key_col,
        )

    def replace_where(self, condition: Column, df: DataFrame) -> None:
        """Replace the existing rows that match the condition with `df`."""
        affected_files = self.files_where(condition)
        unchanged_rows = self.read_files(affected_files).where(
            ~condition.eqNullSafe(True)
        )
        self.swap(
            affected_files, unchanged_rows.unionByName(df.select(self.schema.names))
        )

    def swap(
        self, retired: Sequence[str], df: DataFrame | None, change: str | None = None
    ) -> DataFrame:
        """Replace the `retired` files with the rows of `df`, if any, and return those rows read back from the table.

        Passing a `change` name makes the call idempotent: a named change is applied only once.
        """
        change = change or unique_name("change")
        commit_marker = f"{CHANGES_DIR}/{change}/applied.json"
        if self._folder.has(commit_marker):
            return self._moved_in(self._folder.read_note(commit_marker)["added"])
        added = [] if df is None else self._stage(df, f"{CHANGES_DIR}/{change}/added")
        self._apply(change, added, list(retired))
        return self._moved_in(added)

    def _stage(self, df: DataFrame, staging_dir: str) -> list[str]:
        """Write rows to a hidden staging directory inside the table, and return the files' relative paths."""
        path = child_path(self.path, staging_dir)
        df.selectExpr(*self.schema.names).write.mode("overwrite").parquet(path)
        return [f"{staging_dir}/{name}" for name in Folder(self.spark, path).names()]

    def _moved_in(self, staged_files: Sequence[str]) -> DataFrame:
        return self.read_files([basename(file) for file in staged_files])

    def _apply_replacing(
        self, change: str, added: list[str], key_locations: DataFrame, key_col: str
    ) -> None:
        """Apply a change, rewriting the affected files without the replaced keys.

        The anti join uses only the replaced keys, which are usually few enough to avoid shuffling existing rows.
        """
        affected_files = collect_file_names(key_locations)
        if affected_files:
            unchanged_rows = anti_join(
                self.read_files(affected_files),
                key_locations.select(key_col).distinct(),
                key_col,
            )
            added = added + self._stage(unchanged_rows, f"{CHANGES_DIR}/{change}/kept")
        self._apply(change, added, affected_files)

    def _apply(self, change: str, added: list[str], retired: list[str]) -> None:
        self._folder.write_note(
            PENDING_CHANGE_FILE, {"change": change, "added": added, "retired": retired}
        )
        self._finish(change, added, retired)
        for name in self._own_files.intersection(retired):
            self._folder.remove_own_file(f"{CHANGES_DIR}/{change}/retired/{name}")
        self._own_files = self._own_files.difference(retired).union(
            map(basename, added)
        )

    def _finish(self, change: str, added: list[str], retired: list[str]) -> None:
        change_dir = f"{CHANGES_DIR}/{change}"
        self._folder.move_all({file: basename(file) for file in added})
        self._folder.move_all(
            {name: f"{change_dir}/retired/{name}" for name in retired}
        )
        self._folder.move(PENDING_CHANGE_FILE, f"{change_dir}/applied.json")


def collect_file_names(df: DataFrame) -> list[str]:
    """Collect the distinct values of the `file_name` column, URL-decoded and sorted."""
    return sorted(
        unquote(row.file_name) for row in df.select("file_name").distinct().collect()
    )
