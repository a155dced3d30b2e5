"""Helpers for managing schemas and tables in the session catalog.

The catalog resolves relative paths against its own directory, so it is always given fully qualified paths.
"""

from __future__ import annotations

from collections.abc import Sequence
from posixpath import basename
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from starloom.storage.folders import Folder, ScratchFolder, child_path


def sql_string_literal(value: str) -> str:
    """Quote and escape a string for SQL statements that don't support parameter binding."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_schema(spark: SparkSession, schema: str, location: str | None = None) -> str:
    """Create the schema if it doesn't exist, using the catalog's default location if none is given.

    Returns the location registered in the catalog.
    """
    location_clause = (
        f" LOCATION {sql_string_literal(Folder(spark, location).full_path())}"
        if location
        else ""
    )
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}{location_clause}")
    return get_schema_location(spark, schema)


def get_schema_location(spark: SparkSession, schema: str) -> str:
    return unquote(dict(spark.sql(f"DESCRIBE SCHEMA {schema}").collect())["Location"])


def replace_table(
    spark: SparkSession, writer: DataFrameWriter, table: str, path: str
) -> None:
    """Overwrite a catalog table with the writer's data, stored as Parquet at `path`."""
    writer.saveAsTable(
        table, format="parquet", mode="overwrite", path=Folder(spark, path).full_path()
    )


def insert_into_buckets(
    df: DataFrame,
    schema: str,
    table_name: str,
    bucket_col: str,
    num_buckets: int,
    sort_cols: Sequence[Column],
    overwrite: bool,
) -> None:
    """Insert rows into the bucketed table at `<schema location>/<table_name>`, sorting each file by `sort_cols`.

    Spark's bucketed writer can only sort nulls first, so the rows are staged in one directory per bucket.
    The files are then moved into the table and renamed with the bucket ID suffix that Spark expects.
    """
    spark = df.sparkSession
    qualified_name = f"{schema}.{table_name}"
    schema_dir = Folder(spark, get_schema_location(spark, schema))
    staging_dir = ScratchFolder(spark, schema_dir.path)
    bucketed = df.withColumn(
        "bucket", F.pmod(F.hash(bucket_col), F.lit(num_buckets))
    ).sortWithinPartitions("bucket", *sort_cols)
    bucketed.write.partitionBy("bucket").parquet(staging_dir.path, mode="append")
    df.limit(0).write.insertInto(qualified_name, overwrite=overwrite)
    for partition in staging_dir.names():
        suffix = f"_{int(partition.removeprefix('bucket=')):05d}."
        files = Folder(spark, child_path(staging_dir.path, partition)).names()
        source_dir = child_path(basename(staging_dir.path), partition)
        schema_dir.move_all(
            {
                f"{source_dir}/{file}": f"{table_name}/{file.replace('.', suffix, 1)}"
                for file in files
            }
        )
    staging_dir.remove()
    spark.catalog.refreshTable(qualified_name)
