"""Track which files of an append-only table a job has already processed.

Tracking files rather than a row timestamp means a job never misses a row, whatever its timestamp, and
can detect when previously processed rows have been rewritten.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.reshaping import union_all
from starloom.schemas import BIGINT, STRING, build_schema
from starloom.sources.tables import read_parquet, write_parquet
from starloom.storage.file_tasks import list_files
from starloom.storage.folders import literal_path

# `taken_before` is a per-file watermark in epoch microseconds: rows with earlier timestamps have been processed.
LEDGER_SCHEMA = build_schema(
    file_name=STRING, file_bytes=BIGINT, path=STRING, taken_before=BIGINT
)
WHOLE_FILE_WATERMARK = 2**63 - 1


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    return read_parquet(spark, ledger_path, LEDGER_SCHEMA)


def write_ledger(
    spark: SparkSession,
    table_path: str,
    ledger_path: str,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Record the table's current files as processed, either fully or up to an exclusive `etl_processed_at` cutoff."""
    watermark = (
        F.lit(WHOLE_FILE_WATERMARK) if cutoff is None else F.unix_micros(F.lit(cutoff))
    )
    files = list_files(spark, [table_path]).withColumns(
        {"file_name": F.substring_index("path", "/", -1), "taken_before": watermark}
    )
    return write_parquet(
        files.select(LEDGER_SCHEMA.names).hint("rebalance"), ledger_path
    )


def is_append_only(previous: DataFrame, current: DataFrame) -> bool:
    """Return whether the current ledger still covers everything in the previous one."""
    join_conditions = [
        previous[column] == current[column] for column in ("file_name", "file_bytes")
    ]
    return previous.join(
        current,
        [*join_conditions, previous.taken_before <= current.taken_before],
        "left_anti",
    ).isEmpty()


def read_incremental_rows(
    previous: DataFrame | None, current: DataFrame, schema: StructType
) -> DataFrame:
    """Read the rows covered by the current ledger but not the previous one, opening only their files."""
    previous_watermarks = (
        current.limit(0) if previous is None else previous
    ).selectExpr("file_name", "taken_before AS taken_from")
    pending_files = current.join(previous_watermarks, "file_name", "left").where(
        "NOT taken_from <=> taken_before"
    )
    paths_by_range = defaultdict(list)
    for file in pending_files.collect():
        paths_by_range[file.taken_from, file.taken_before].append(
            literal_path(file.path)
        )

    dfs = [current.sparkSession.read.schema(schema).parquet()]
    for (start, end), paths in paths_by_range.items():
        df = current.sparkSession.read.schema(schema).parquet(*paths)
        if start is not None:
            df = df.where(
                f"etl_processed_at >= timestamp_micros({start}L) OR etl_processed_at IS NULL"
            )
        dfs.append(
            df
            if end == WHOLE_FILE_WATERMARK
            else df.where(f"etl_processed_at < timestamp_micros({end}L)")
        )
    return union_all(dfs)
