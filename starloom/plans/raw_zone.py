"""Ingest source files into the raw table used by the profiling and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.schemas import RAW_REVIEWS_SCHEMA
from starloom.sources.mutable_table import MutableTable
from starloom.sources.raw_files import RawFiles


def ingest_new_files(
    spark: SparkSession, raw_path: str, table_path: str, lenient: bool = False
) -> DataFrame:
    """Append records from files not yet in the raw table and return the written rows.

    Records are not cast or filtered. Gzipped files are decompressed and parsed once, and downstream readers
    get splittable Parquet that supports pruning. The table itself tracks ingested files, so retries are idempotent.
    """
    raw_table = MutableTable(spark, table_path, RAW_REVIEWS_SCHEMA)
    new_files = RawFiles(spark, raw_path, lenient=lenient).without(raw_table.read())
    return (
        raw_table.append(new_files.landed_records())
        if new_files
        else raw_table.read_files([])
    )
