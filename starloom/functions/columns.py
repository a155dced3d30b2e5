"""Small helpers for building column lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
ROW_BITS = 33
# Fixed size of each field in a Spark row, excluding variable-length data.
FIELD_BYTES = 8


def alias_columns(**expressions: str | Column) -> list[Column]:
    """Alias each SQL string or Column with its keyword name."""
    return [
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in expressions.items()
    ]


def column_names_array_sql(names: Iterable[str]) -> str:
    """Return a SQL array literal of column names."""
    return "array(" + ", ".join(f"'{name}'" for name in names) + ")"


def asc_nulls_last(columns: Iterable[str]) -> list[Column]:
    """Return sort expressions for the library's standard order: ascending, strings by code point, nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size of a decoded row in bytes."""
    size_exprs = [f"{FIELD_BYTES * (len(schema) + 1)}L"]
    for field in schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            size_exprs.append(f"coalesce(octet_length(string(`{field.name}`)), 0)")
        if isinstance(field.dataType, (ArrayType, MapType)):
            size_exprs.append(f"{FIELD_BYTES}L * greatest(size(`{field.name}`), 0)")
    return F.expr(" + ".join(size_exprs))
