"""Rank and number rows without moving an entire group or table into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import ROW_BITS, asc_nulls_last
from starloom.storage.workspace import materialize


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `n` rows per group by the SQL sort expressions, numbered from 1 in `rank_column`.

    Each input partition shuffles only its local top rows, so groups of any size are safe. Spark does this
    automatically up to `windowGroupLimitThreshold`; for larger `n`, each partition is ranked explicitly first.
    """

    def select_top_n(candidates: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        rank_sql = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)})"
        return candidates.withColumn(rank_column, F.expr(rank_sql)).where(
            f"{rank_column} <= {n}"
        )

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = select_top_n(
            df.withColumn("_part", F.spark_partition_id()), [*group_by, "_part"]
        ).drop("_part")
    return select_top_n(df, group_by)


def first_row_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row for each key, ordered by the SQL sort expressions."""
    return top_n_per_group(df, [key], order_by, 1, "_place").drop("_place")


def latest_row_per_key(
    df: DataFrame, key: str, recency_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by `recency_columns` and then the other columns, descending with nulls last."""
    sort_columns = [
        *recency_columns,
        *(
            column
            for column in df.columns
            if column != key and column not in recency_columns
        ),
    ]
    return first_row_per_key(
        df, key, [f"{column} DESC NULLS LAST" for column in sort_columns]
    )


def with_sequential_key(
    df: DataFrame, order_by: Sequence[str], key: str, after: int = 0
) -> DataFrame:
    """Assign keys `after + 1`, `after + 2`, ... sorted by `order_by`, which must uniquely identify each row.

    This is equivalent to a global `row_number` but runs in parallel: rows are range-partitioned and
    sorted, numbered within each partition, and offset by the sizes of the preceding partitions.
    The sorted rows are materialized first, since range bounds are sampled and vary between runs.
    """
    sorted_df = materialize(
        df.orderBy(*asc_nulls_last(order_by)).withColumn(
            "_place", F.monotonically_increasing_id()
        )
    )
    partition_id_sql = f"int(shiftright(_place, {ROW_BITS}))"
    row_counts = dict(sorted_df.groupBy(F.expr(partition_id_sql)).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=after + 1,
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    )
    return sorted_df.selectExpr(
        f"{offset_sql} + _place % {1 << ROW_BITS}L AS {key}", *df.columns
    )
