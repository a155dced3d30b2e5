"""Checks for stale curated data and missed curation runs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns
from starloom.functions.dates import HOUR, to_microseconds, epoch_period_index
from starloom.operators.reshaping import union_all

EXPECTED_WINDOW = timedelta(hours=36)


def freshness(
    curated: DataFrame, as_of: datetime, window: timedelta = EXPECTED_WINDOW
) -> DataFrame:
    """Return the latest run overall and per category, flagged as stale if it is older than `window`."""
    category_col = "product_category"
    timestamp_col = "etl_processed_at"
    runs = curated.groupingSets(
        [[category_col, timestamp_col], [timestamp_col]], category_col, timestamp_col
    ).agg(
        *alias_columns(
            scope=f"if(grouping({category_col}) = 1, 'all', 'category')",
            rows="count(*)",
            date="max(review_date)",
        )
    )
    # Add a placeholder row so that an empty zone is still reported, as stale.
    placeholder = curated.sparkSession.sql("SELECT 'all' AS scope, 0L AS rows")
    aggs = alias_columns(
        last_processed_at=f"max({timestamp_col})",
        last_run_rows=f"coalesce(max_by(rows, {timestamp_col}), 0)",
        latest_review_date="max(date)",
    )
    last_runs = union_all([runs, placeholder]).groupBy("scope", category_col).agg(*aggs)
    age_micros = F.unix_micros(F.lit(as_of)) - F.unix_micros("last_processed_at")
    is_stale = F.coalesce(age_micros > to_microseconds(window), F.lit(True))
    return last_runs.withColumns(
        {"age_hours": age_micros / to_microseconds(HOUR), "stale": is_stale}
    )


def find_missed_windows(
    curated: DataFrame, window: timedelta = EXPECTED_WINDOW
) -> DataFrame:
    """Return consecutive runs more than `window` apart, with the later run's row count.

    Runs are grouped into tumbling windows of that length. Such a gap always crosses a window boundary, so only
    each window's first and last run need sorting: a few hundred rows a year, regardless of the number of runs.
    """
    runs = curated.groupBy("etl_processed_at").count()
    periods = runs.groupBy(
        *alias_columns(period=epoch_period_index("etl_processed_at", window))
    ).agg(
        *alias_columns(
            next_run_at="min(etl_processed_at)",
            last_run_at="max(etl_processed_at)",
            catch_up_rows="min_by(count, etl_processed_at)",
        )
    )
    gap_sql = "unix_micros(next_run_at) - unix_micros(previous_run_at)"
    return (
        periods.selectExpr(
            "*", "lag(last_run_at) OVER (ORDER BY period) AS previous_run_at"
        )
        .where(f"{gap_sql} > {to_microseconds(window)}L")
        .selectExpr(
            "previous_run_at",
            "next_run_at",
            f"({gap_sql}) / {to_microseconds(HOUR)}L AS gap_hours",
            "catch_up_rows",
        )
    )
