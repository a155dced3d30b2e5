"""Run user-supplied SQL queries and save their full results."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Mapping
from itertools import chain, count
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.tables import publish_tables

# A semicolon at the end of a line terminates a statement.
STATEMENT_END = re.compile(r";[ \t]*$", re.MULTILINE)
COMMENT_LINE = re.compile(r"^\s*--.*$", re.MULTILINE)


def read_statements(scripts: Iterable[str]) -> dict[str, str]:
    """Parse named statements from scripts given as SQL text, `.sql` files or directories of `.sql` files.

    Statements are named after their file, or `query` for inline SQL. Duplicate names are suffixed `_2`, `_3`, etc.
    """
    named_scripts = []
    for script in map(str, scripts):
        if os.path.isdir(script) or script.endswith(".sql"):
            files = (
                sorted(Path(script).glob("*.sql"))
                if os.path.isdir(script)
                else [Path(script)]
            )
            named_scripts += [
                (file.stem, file.read_text(encoding="utf-8")) for file in files
            ]
        else:
            named_scripts.append(("query", script))

    statements = {}
    for stem, sql_text in named_scripts:
        for statement in (
            part
            for part in STATEMENT_END.split(sql_text)
            if COMMENT_LINE.sub("", part).strip()
        ):
            candidate_names = chain([stem], (f"{stem}_{suffix}" for suffix in count(2)))
            statements[
                next(name for name in candidate_names if name not in statements)
            ] = statement
    return statements


def save_results(
    spark: SparkSession, statements: Mapping[str, str], output_path: str
) -> dict[str, DataFrame]:
    """Overwrite one Parquet directory per query with its full result and return the written tables, keyed by name.

    Queries can reference any table or view in the session. A sorted result preserves its order when its
    files are read in filename order.
    """
    results = {
        name: _cast_null_types_to_string(spark.sql(statement))
        for name, statement in statements.items()
    }
    return publish_tables(
        spark, {name: df for name, df in results.items() if df.columns}, output_path
    )


def _cast_null_types_to_string(df: DataFrame) -> DataFrame:
    """Cast NullType (void) columns to string, since Spark cannot write them to Parquet."""
    return df.withColumns(
        {
            name: F.lit(None).cast("string")
            for name, dtype in df.dtypes
            if dtype == "void"
        }
    )
