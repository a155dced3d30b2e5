"""Registry of all queries that run against a directory of tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.models import queries as models
from starloom.plans import queries as jobs
from starloom.quality import queries as checks
from starloom.reports import queries as reports
from starloom.streaming import queries as streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (jobs, checks, reports, models, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
