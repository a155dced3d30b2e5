"""Streaming jobs that maintain small summary tables: rating trends, data quality and delivery sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.columns import alias_columns
from starloom.functions.dates import to_microseconds, epoch_period_index, to_utc_date
from starloom.functions.measures import mean_rating, rating_total_aggs
from starloom.functions.parsing import extract_category_from_path
from starloom.operators.curation import IS_VALID, parse_with_defaults
from starloom.operators.lookup import Lookup, join_lookups
from starloom.schemas import BIGINT, STRING, TIMESTAMP, build_schema
from starloom.sources.mutable_table import MutableTable
from starloom.storage.folders import child_path
from starloom.storage.workspace import materialized
from starloom.streaming.runner import StreamRun

ARRIVALS_SCHEMA = build_schema(
    folder_category=STRING,
    source_file=STRING,
    period=BIGINT,
    earliest=TIMESTAMP,
    latest=TIMESTAMP,
    rows=BIGINT,
)
SESSIONS_SCHEMA = build_schema(
    folder_category=STRING,
    first_landed_at=TIMESTAMP,
    last_landed_at=TIMESTAMP,
    row_count=BIGINT,
    file_count=BIGINT,
)


def keep_rating_trends(
    curated: DataFrame, table_path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain the mean rating and review count per category and year from a stream of curated reviews."""
    totals = curated.groupBy(
        "product_category", *alias_columns(year="year(review_date)")
    ).agg(*rating_total_aggs())
    trends = totals.select(
        "product_category",
        "year",
        *alias_columns(avg_star_rating=mean_rating()),
        "review_count",
    )
    return run.for_summary(trends, table_path)


def monitor_quality(
    raw: DataFrame, table_path: str, run: StreamRun, late_after_days: int = 30
) -> StreamingQuery:
    """Maintain counts of rejected records, and of valid records with quality issues, per UTC landing day."""
    aggs = alias_columns(
        row_count="count(*)",
        rejected_count=f"count_if(NOT {IS_VALID})",
        null_date_count=f"count_if({IS_VALID} AND review_date IS NULL)",
        excess_helpful_count=f"count_if({IS_VALID} AND helpful_votes > total_votes)",
        late_count=f"count_if({IS_VALID} AND datediff(landing_day, review_date) > {late_after_days})",
    )
    daily_counts = (
        parse_with_defaults(raw)
        .withColumn("landing_day", to_utc_date("landed_at"))
        .groupBy("landing_day")
        .agg(*aggs)
    )
    report = daily_counts.selectExpr(
        "*", "rejected_count / row_count AS rejected_share"
    )
    return run.for_summary(report, table_path)


def track_delivery_spells(
    raw: DataFrame,
    table_path: str,
    run: StreamRun,
    silence: timedelta = timedelta(hours=72),
) -> StreamingQuery:
    """Sessionize deliveries per category folder. A gap longer than `silence` starts a new session.

    Time is bucketed into periods of length `silence`, since a period cannot be split across sessions. Each
    batch appends one row per file and period to a Parquet table stored with the checkpoint. Sessions are then
    recomputed only for the batch's categories, starting from the earliest session its rows can affect, so a
    late-arriving file can still merge two sessions while an on-time file stays cheap to process.
    """
    arrivals_table = MutableTable(
        raw.sparkSession, child_path(run.checkpoint_path, "arrivals"), ARRIVALS_SCHEMA
    )
    sessions_table = MutableTable(raw.sparkSession, table_path, SESSIONS_SCHEMA)

    def join_cutoffs(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
        return join_lookups(
            df, Lookup(cutoffs, "folder_category", null_matches_null=True)
        )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        file_stats = batch_df.groupBy(
            "source_file",
            *alias_columns(period=epoch_period_index("landed_at", silence)),
        ).agg(
            *alias_columns(
                earliest="min(landed_at)", latest="max(landed_at)", rows="count(*)"
            )
        )
        new_arrivals = arrivals_table.append(
            file_stats.withColumn(
                "folder_category", extract_category_from_path("source_file")
            ),
            batch_name,
        )
        batch_starts = new_arrivals.groupBy("folder_category").agg(
            *alias_columns(since="min(earliest)")
        )
        is_affected = f"unix_micros(last_landed_at) + {to_microseconds(silence)}L >= unix_micros(since)"
        affected_starts = (
            join_cutoffs(sessions_table.read(), batch_starts)
            .where(is_affected)
            .select("folder_category", "first_landed_at")
        )

        with materialized(
            batch_starts.union(affected_starts)
            .groupBy("folder_category")
            .agg(*alias_columns(since="min(since)"))
        ) as cutoffs:
            min_cutoff_micros = cutoffs.selectExpr(
                "coalesce(unix_micros(min(since)), 0)"
            ).first()[0]
            recent_arrivals = arrivals_table.read().where(
                f"latest >= timestamp_micros({min_cutoff_micros}L)"
            )
            recomputed = _sessionize_arrivals(
                join_cutoffs(recent_arrivals, cutoffs).where("latest >= since"), silence
            )
            unchanged = join_cutoffs(sessions_table.read(), cutoffs).where(
                "since IS NULL OR last_landed_at < since"
            )
            sessions_table.swap(
                sessions_table.files(),
                recomputed.unionByName(unchanged.drop("since")).hint("rebalance"),
            )

    return run.for_new_rows(raw.select("source_file", "landed_at"), process_batch)


def _sessionize_arrivals(arrivals: DataFrame, session_gap: timedelta) -> DataFrame:
    periods = arrivals.groupBy("folder_category", "period").agg(
        *alias_columns(start="min(earliest)", end="max(latest)")
    )
    over_clause = "OVER (PARTITION BY folder_category ORDER BY period)"
    gaps = periods.selectExpr(
        "*", f"unix_micros(start) - unix_micros(lag(end) {over_clause}) AS pause"
    )
    session_ids = gaps.selectExpr(
        "folder_category AS feed",
        "period AS feed_period",
        f"count_if(pause > {to_microseconds(session_gap)}L) {over_clause} AS spell",
    )
    aggs = alias_columns(
        first_landed_at="min(earliest)",
        last_landed_at="max(latest)",
        row_count="sum(rows)",
        file_count="count(DISTINCT source_file)",
    )
    sessionized = arrivals.join(
        session_ids, F.expr("folder_category <=> feed AND period = feed_period")
    )
    return sessionized.groupBy("folder_category", "spell").agg(*aggs).drop("spell")
