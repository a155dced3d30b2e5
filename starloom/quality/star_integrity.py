"""Integrity checks for star schema constraints that Parquet doesn't enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.columns import alias_columns
from starloom.operators.dimensions import FLAG_SOURCE_COLUMNS
from starloom.operators.lookup import with_existence_flags
from starloom.operators.reshaping import union_all
from starloom.schemas import DIMENSION_SCHEMAS, PRIMARY_KEYS
from starloom.sources.tables import Star


def check_primary_keys(star: Star) -> DataFrame:
    """Count the duplicate primary keys in each table, and how many of them have conflicting rows."""
    return union_all(
        _check_primary_key(star.table(name), name, key)
        for name, key in PRIMARY_KEYS.items()
    )


def _check_primary_key(table: DataFrame, name: str, key: str) -> DataFrame:
    non_key_struct = (
        f"struct({', '.join(column for column in table.columns if column != key)})"
    )
    per_key = table.groupBy(key).agg(
        *alias_columns(
            rows="count(*)", differs=f"min({non_key_struct}) <> max({non_key_struct})"
        )
    )
    return per_key.selectExpr(
        f"'{name}' AS table_name",
        f"'{key}' AS key_column",
        "coalesce(sum(rows), 0) AS row_count",
        "count(*) AS distinct_keys",
        "count_if(rows > 1) AS repeated_keys",
        "count_if(differs) AS conflicting_keys",
        "count_if(rows > 1) = 0 AS passed",
    )


def find_orphan_facts(star: Star) -> DataFrame:
    """Return one row per fact and null or unmatched foreign key. Inner joins drop these facts."""
    foreign_keys = {name: PRIMARY_KEYS[name] for name in DIMENSION_SCHEMAS}
    facts = star.facts.select("review_id", *foreign_keys.values())
    flagged = with_existence_flags(
        facts,
        {
            f"in_{name}": star.table(name).select(key)
            for name, key in foreign_keys.items()
        },
    )
    orphans = flagged.where(" OR ".join(f"NOT in_{name}" for name in foreign_keys))
    stack_args = ", ".join(
        f"'{name}', {key}, in_{name}" for name, key in foreign_keys.items()
    )
    unpivoted = orphans.selectExpr(
        "review_id",
        f"stack({len(foreign_keys)}, {stack_args}) AS (dimension, key_value, found)",
    )
    problem_sql = "if(key_value IS NULL, 'null_key', 'unknown_key') AS problem"
    return unpivoted.where("NOT found").selectExpr(
        "review_id", "dimension", "key_value", problem_sql
    )


def reconcile(curated: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each review's curated and fact row counts, and whether all its facts are up to date.

    Uses a union and a single aggregation instead of a join, so heavily duplicated ids cause no fan-out.
    """
    measures = (
        "star_rating",
        "helpful_votes",
        "total_votes",
        "verified_purchase",
        "vine",
    )
    curated_measures = curated.selectExpr(
        "review_id", "etl_processed_at", *measures, "false AS is_fact"
    )
    fact_measures = facts.withColumnsRenamed(FLAG_SOURCE_COLUMNS).selectExpr(
        "review_id", *measures, "true AS is_fact"
    )
    match_sql = " AND ".join(
        f"{agg_func}({measure}) FILTER (WHERE is_fact) = max_by({measure}, etl_processed_at)"
        for measure in measures
        for agg_func in ("min", "max")
    )
    status_sql = f"""
        CASE WHEN count_if(is_fact) = 0 THEN 'curated_only'
             WHEN count_if(NOT is_fact) = 0 THEN 'star_only'
             WHEN {match_sql} THEN 'equal'
             ELSE 'different' END
    """
    aggs = alias_columns(
        curated_rows="count_if(NOT is_fact)",
        fact_rows="count_if(is_fact)",
        status=status_sql,
    )
    return union_all([curated_measures, fact_measures]).groupBy("review_id").agg(*aggs)
