"""Parquet table I/O with declared schemas, and access to the star schema as a single object."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import contextmanager
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.functions.columns import alias_columns
from starloom.functions.dates import to_utc_date
from starloom.operators.reshaping import union_all
from starloom.schemas import CURATED_SCHEMA, STAR_TABLE_SCHEMAS, TABLE_SCHEMAS
from starloom.session import run_concurrently
from starloom.sources.catalog import get_schema_location
from starloom.storage.file_tasks import copy_files, list_files, is_arrow_accessible
from starloom.storage.folders import Folder, Logbook, child_path, literal_path
from starloom.storage.workspace import new_workspace

# The change directory of a mutable table, and the marker file for a change in progress.
CHANGES_DIR = "_changes"
PENDING_CHANGE_FILE = f"{CHANGES_DIR}/pending.json"
STAR_STATE_DIR = "_star_state"


class IncompleteTableError(RuntimeError):
    """Raised when the job that writes a table is still running or was interrupted."""


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory. Passing a schema avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(literal_path(path))


def require_complete_table(spark: SparkSession, path: str) -> None:
    """Raise `IncompleteTableError` if a table produced by another job is only partially written."""
    folder = Folder(spark, path)
    if not folder.is_file():
        is_uncommitted = not folder.has("_SUCCESS") and (
            folder.has("_temporary") or folder.is_empty()
        )
        if is_uncommitted or folder.has(PENDING_CHANGE_FILE):
            raise IncompleteTableError(
                f"{path} is half written; let the job that writes it end, or run it again"
            )


def read_complete_table(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a table produced by another job, raising `IncompleteTableError` instead of returning partial data."""
    require_complete_table(spark, path)
    return read_parquet(spark, path, schema)


def read_star_state(spark: SparkSession, folder: str) -> dict:
    """Return the state recorded by the latest star schema rewrite: the `whole` completion flag and any details."""
    return Logbook(spark, child_path(folder, STAR_STATE_DIR)).last() or {"whole": True}


def require_complete_star(spark: SparkSession, folder: str) -> None:
    """Raise `IncompleteTableError` if the directory may mix tables from two versions of the star schema."""
    if not read_star_state(spark, folder)["whole"]:
        raise IncompleteTableError(
            f"the star in {folder} is half rewritten; let that job end, or run it again"
        )


@contextmanager
def rewriting_star(spark: SparkSession, folder: str, **details) -> Iterator[None]:
    """Mark the star schema as incomplete, so readers reject it until the block exits successfully.

    During a rewrite, every table can look complete even though old facts sit alongside dimensions with new keys.
    """
    state_log = Logbook(spark, child_path(folder, STAR_STATE_DIR))
    state_log.append({"whole": False, **details})
    yield
    state_log.append({"whole": True, **details})


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Read the curated zone."""
    return read_complete_table(spark, path, CURATED_SCHEMA)


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned Parquet table and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").parquet(str(path))
    return read_parquet(rows.sparkSession, path, rows.schema)


def write_counted(rows: DataFrame, path: str, replace: bool = True) -> int:
    """Overwrite or append to an unpartitioned Parquet table and return the row count observed during the write."""
    observation = Observation()
    rows.observe(observation, *alias_columns(rows="count(*)")).write.parquet(
        str(path), "overwrite" if replace else "append"
    )
    return observation.get["rows"]


def publish_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], zone_path: str
) -> dict[str, DataFrame]:
    """Overwrite each table's directory in the zone and return DataFrames that read them back."""
    writes = (
        partial(write_parquet, df, child_path(zone_path, name))
        for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, writes)))


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as job counts. Arrow avoids starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def resolve_table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return a table's path within `folder`: `<name>.parquet` if it exists, otherwise `<name>`."""
    parquet_name = f"{name}.parquet"
    return child_path(
        folder, parquet_name if Folder(spark, folder).has(parquet_name) else name
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table from `folder` using its declared schema."""
    if name in STAR_TABLE_SCHEMAS:
        require_complete_star(spark, folder)
    return read_complete_table(
        spark, resolve_table_path(spark, folder, name), TABLE_SCHEMAS[name]
    )


def create_working_copy(spark: SparkSession, folder: str, *names: str) -> str:
    """Copy the named unpartitioned tables into a new workspace and return its path."""
    workspace = new_workspace(spark, "working_copy")
    copy_tables(spark, folder, workspace, dict(zip(names, names)))
    return workspace


def copy_tables(
    spark: SparkSession, folder: str, target_root: str, target_paths: Mapping[str, str]
) -> None:
    """Copy unpartitioned tables to new paths under `target_root`, byte for byte where the file system allows."""
    tables = {
        target_path: read_table(spark, folder, name)
        for name, target_path in target_paths.items()
    }
    if not all(
        is_arrow_accessible(Folder(spark, path)) for path in (folder, target_root)
    ):
        publish_tables(spark, tables, target_root)
        return

    def list_files_to_copy(name: str) -> DataFrame:
        target_uri = Folder(spark, child_path(target_root, target_paths[name])).uri()
        return list_files(spark, [resolve_table_path(spark, folder, name)]).withColumn(
            "folder_uri", F.lit(target_uri)
        )

    copy_files(union_all(map(list_files_to_copy, target_paths)))


class Star:
    """The fact table and its four dimensions, each loaded lazily on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Star:
        """Open a star schema stored as five Parquet tables, such as the staging zone."""
        return cls(partial(read_table, spark, folder))

    @classmethod
    def in_catalog(cls, spark: SparkSession, schema: str) -> Star:
        """Open a star schema from the catalog tables of a loaded warehouse."""
        require_complete_star(spark, get_schema_location(spark, schema))
        return cls(lambda name: spark.table(f"{schema}.{name}"))

    @property
    def facts(self) -> DataFrame:
        return self.table("fact_reviews")

    @property
    def dates(self) -> DataFrame:
        """The date dimension, with `review_date` as a date even if the warehouse stores a timestamp."""
        dates_df = self.table("dim_date")
        if dict(dates_df.dtypes)["review_date"] == "timestamp":
            return dates_df.withColumn("review_date", to_utc_date("review_date"))
        return dates_df

    @property
    def categories(self) -> DataFrame:
        return self.table("dim_category")

    @property
    def products(self) -> DataFrame:
        return self.table("dim_product")

    @property
    def customers(self) -> DataFrame:
        return self.table("dim_customer")
