"""Helpers for adding columns, unioning DataFrames and unpivoting."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown so each is evaluated only once per row.

    Spark pushes a filter below a projection by inlining the expression into every predicate. It can't
    do that through a generator, so the values are emitted by a single-row generator.
    """
    other_columns = [name for name in df.columns if name not in columns]
    computed_df = df.select(
        *other_columns, F.inline(F.array(F.struct(*alias_columns(**columns))))
    )
    return computed_df.select(*dict.fromkeys([*df.columns, *columns]))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source_label(
    tables: Mapping[str, DataFrame], label_column: str, columns: Sequence[str]
) -> DataFrame:
    """Union the tables, recording each row's source table name in `label_column`."""
    labelled_tables = (
        table.selectExpr(f"'{name}' AS {label_column}", "*")
        for name, table in tables.items()
    )
    return union_all(labelled_tables).selectExpr(label_column, *columns)


def unpivot_columns(
    df: DataFrame,
    columns: Iterable[str],
    value_column: str,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot `columns` to long format, with their names in `column_name` and their values in `value_column`."""
    return df.unpivot(list(id_columns), list(columns), "column_name", value_column)
