"""Reference SQL definitions of the query results.

Each package stores them in its `sql` directory, in DuckDB's dialect. They are written for clarity, not
for scale: they document the expected results, and the tests validate the Spark code against them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

SQL_FOLDERS = tuple(sorted(Path(__file__).parent.glob("*/sql")))


def load_sql_definition(name: str, folders: Sequence[Path] = SQL_FOLDERS) -> str:
    """Load `<name>.sql`, recursively expanding each `{{other}}` placeholder into a subquery."""
    for folder in folders:
        sql_file = folder / f"{name}.sql"
        if sql_file.exists():
            statement = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{load_sql_definition(match[1], folders)})",
                statement,
            )
    raise KeyError(f"there is no SQL definition named {name}")
