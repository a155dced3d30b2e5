"""Sliding-window ranking of products by number of reviews landed.

Time is bucketed into fixed-length steps, indexed from 1970-01-01 UTC. A window spans several consecutive
steps and is identified by the index of its first step.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.columns import alias_columns
from starloom.functions.dates import epoch_period_index
from starloom.operators.curation import get_valid_records
from starloom.operators.lookup import Lookup, join_lookups
from starloom.operators.ranking import top_n_per_group
from starloom.schemas import BIGINT, DATE, INT, STRING, build_schema
from starloom.sources.mutable_table import MutableTable
from starloom.storage.folders import child_path
from starloom.storage.workspace import materialized
from starloom.streaming.batch_log import BatchLog
from starloom.streaming.runner import StreamRun

LANDINGS_SCHEMA = build_schema(step=BIGINT, product_id=STRING, review_id=STRING)
COUNTS_SCHEMA = build_schema(window=BIGINT, product_id=STRING, review_count=BIGINT)
RANKING_SCHEMA = build_schema(
    window_start=DATE, product_rank=INT, product_id=STRING, review_count=BIGINT
)


def count_reviews_per_window(landings: DataFrame, window_steps: int) -> DataFrame:
    """Count the distinct reviews landed per `window` and product, as `review_count`.

    A record counts only toward windows that contain no earlier record of the same review. This shuffles
    each review ID once rather than once per overlapping window.
    """
    previous_step = "lag(step) OVER (PARTITION BY product_id, review_id ORDER BY step)"
    window_ranges = landings.selectExpr(
        "*", f"greatest(step - {window_steps}, {previous_step}) + 1 AS first_window"
    )
    exploded = window_ranges.where("first_window <= step").selectExpr(
        "*", "explode(sequence(first_window, step)) AS window"
    )
    return exploded.groupBy("window", "product_id").agg(
        *alias_columns(review_count="count(*)")
    )


def keep_top_products(
    raw: DataFrame,
    output_path: str,
    run: StreamRun,
    size: int = 10,
    step_days: int = 7,
    window_steps: int = 4,
) -> StreamingQuery:
    """Maintain each sliding window's top products, by distinct valid reviews, in the `ranking` directory.

    Duplicates can arrive arbitrarily late, so the deduplication history can never expire. It is stored by
    step in the `landings` Parquet directory rather than in a state store that would grow without bound. Each
    batch looks up nearby steps for its own reviews only, adds the increments to `counts` for the affected
    windows, and re-ranks those windows.
    """
    step_index = epoch_period_index("landed_at", timedelta(days=step_days))
    spark = raw.sparkSession
    landings_log = BatchLog(spark, child_path(output_path, "landings"), LANDINGS_SCHEMA)
    counts_log = BatchLog(spark, child_path(output_path, "counts"), COUNTS_SCHEMA)
    ranking_table = MutableTable(
        spark, child_path(output_path, "ranking"), RANKING_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with materialized(batch_df.distinct()) as new_landings:
            new_steps = [
                row.step for row in new_landings.select("step").distinct().collect()
            ]
            affected_windows = {
                new_step - offset
                for new_step in new_steps
                for offset in range(window_steps)
            }
            nearby_landings = landings_log.read(
                {
                    window + offset
                    for window in affected_windows
                    for offset in range(window_steps)
                }
            )
            batch_keys = Lookup(
                new_landings.drop("step").distinct(), "product_id", "review_id"
            )
            prior_landings = join_lookups(
                nearby_landings.where(F.col("batch") != batch_name).drop("batch"),
                batch_keys,
                how="left_semi",
            )
            updated_counts, prior_counts = (
                count_reviews_per_window(df, window_steps)
                for df in (new_landings.unionByName(prior_landings), prior_landings)
            )
            count_deltas = _sum_review_counts(
                updated_counts.union(
                    prior_counts.withColumn("review_count", -F.col("review_count"))
                )
            )
            counts_log.write(count_deltas.where("review_count > 0"), batch_name)
            landings_log.write(new_landings, batch_name)

        order_by = ["review_count DESC", "product_id"]
        top_products = top_n_per_group(
            _sum_review_counts(counts_log.read(affected_windows)),
            ["window"],
            order_by,
            size,
            "product_rank",
        )
        ranking_table.replace_where(
            F.expr(f"unix_date(window_start) div {step_days}").isin(affected_windows),
            top_products.selectExpr(
                "*", f"date_from_unix_date(int(window * {step_days})) AS window_start"
            ),
        )

    return run.for_new_rows(
        get_valid_records(raw).select(
            *alias_columns(step=step_index), "product_id", "review_id"
        ),
        process_batch,
    )


def _sum_review_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window", "product_id").agg(
        *alias_columns(review_count="sum(review_count)")
    )
