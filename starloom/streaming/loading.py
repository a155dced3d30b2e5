"""Streaming queries that load reviews into the curated zone and from there into the fact table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.curation import deduplicate_reviews, curate
from starloom.operators.dimensions import (
    SURROGATE_KEY_DIMENSIONS,
    as_facts,
    with_dimension_keys,
)
from starloom.operators.lookup import (
    Lookup,
    join_lookups,
    semi_join,
    materialise_for_size_estimate,
    anti_join,
)
from starloom.schemas import (
    BIGINT,
    CURATED_SCHEMA,
    FACT_SCHEMA,
    BOOLEAN,
    FREE_TEXT_COLUMNS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from starloom.session import run_concurrently
from starloom.sources.mutable_table import MutableTable, collect_file_names
from starloom.sources.tables import Star
from starloom.storage.folders import child_path
from starloom.storage.workspace import materialized
from starloom.streaming.runner import StreamRun

KEY_LOG_SCHEMA = build_schema(
    review_id=STRING,
    etl_processed_at=TIMESTAMP,
    customer_key=BIGINT,
    product_key=BIGINT,
    date_key=BIGINT,
    category_key=BIGINT,
    pending=BOOLEAN,
)
IS_PENDING = "customer_key IS NULL OR product_key IS NULL OR (category_key IS NULL AND product_category IS NOT NULL)"
MEMBER_COLUMNS = tuple(
    column for dimension in SURROGATE_KEY_DIMENSIONS for column in dimension.identity
)
CATCH_UP_BATCHES = 8


class BestVersionUpserter:
    """Upserts raw records into the curated zone, replacing a stored review only with a higher-ranked version.

    Updating even one row rewrites its whole file, so new reviews are appended immediately, while redelivered ones
    can be buffered in a small staging table and merged in bulk. Each step scans the stored IDs once. A stored row
    takes precedence over its own duplicate, so merging the same records again is idempotent.
    """

    def __init__(self, spark: SparkSession, curated_path: str, staging_path: str):
        self._zone, self._waiting = (
            MutableTable(spark, path, CURATED_SCHEMA)
            for path in (curated_path, staging_path)
        )

    def merge(self, raw: DataFrame, fold: bool = True) -> None:
        if not self._zone.exists():
            self._zone.append(curate(raw))
        elif fold:
            self._waiting.append(curate(raw))
            self.fold()
        else:
            with (
                materialized(curate(raw)) as incoming_df,
                self._places_of(incoming_df) as locations_df,
            ):
                existing_ids_df = locations_df.select("review_id").distinct()
                self._waiting.append(
                    semi_join(incoming_df, existing_ids_df, "review_id")
                )
                self._zone.append(anti_join(incoming_df, existing_ids_df, "review_id"))

    def fold(self) -> None:
        """Deduplicate buffered reviews against stored ones and upsert the best, rewriting only affected files."""
        staged_files = self._waiting.files()
        candidates_df = self._waiting.read_files(staged_files)
        if not candidates_df.isEmpty():
            with self._places_of(candidates_df) as locations_df:
                stored_df = self._zone.read_files(collect_file_names(locations_df))
                matched_df = semi_join(
                    stored_df, locations_df.select("review_id").distinct(), "review_id"
                )
                version_keys_df = candidates_df.select("review_id", "etl_processed_at")
                best_df = deduplicate_reviews(
                    matched_df.unionByName(candidates_df)
                ).join(version_keys_df, version_keys_df.columns, "left_semi")
                with (
                    materialized(best_df) as upserts_df,
                    materialized(
                        locations_df.join(upserts_df, "review_id", "semi")
                    ) as superseded_df,
                ):
                    self._zone.replace_at(superseded_df, upserts_df, "review_id")
            self._waiting.swap(staged_files, None)

    @contextmanager
    def _places_of(self, reviews_df: DataFrame) -> Iterator[DataFrame]:
        with (
            materialized(reviews_df.select("review_id").distinct()) as ids_df,
            materialized(self._zone.places(ids_df, "review_id")) as locations_df,
        ):
            yield locations_df


def keep_curated(
    raw: DataFrame, curated_path: str, run: StreamRun, fold_every: int | None = None
) -> StreamingQuery:
    """Upsert the best valid version of each review from a raw stream into the curated zone.

    The zone itself serves as the state, so review text never enters a state store. Redelivered reviews are merged
    every `fold_every` batches. The default is every batch with an interval trigger, and every eighth batch in
    catch-up mode. In catch-up mode, this call blocks until the query terminates and then runs a final merge.
    """
    upserter = BestVersionUpserter(
        raw.sparkSession, curated_path, child_path(run.checkpoint_path, "waiting")
    )
    merge_schedule = cycle(
        [False] * ((fold_every or (1 if run.interval else CATCH_UP_BATCHES)) - 1)
        + [True]
    )
    query = run.for_new_rows(
        raw, lambda batch_df, _: upserter.merge(batch_df, next(merge_schedule))
    )
    if not run.interval:
        query.awaitTermination()
        upserter.fold()
    return query


def start_fact_key_lookup(
    curated_df: DataFrame, star: Star, output_path: str, run: StreamRun
) -> StreamingQuery:
    """Look up dimension keys for a stream of curated reviews, appending to three output tables.

    `facts` receives reviews whose dimension members all exist. `pending` receives the rest as full records, to be
    loaded once the dimensions catch up. `key_log` records the lookup result for every review. Free-text columns
    are dropped before the lookup and retrieved afterwards only for pending reviews.
    """
    dimension_tables = {
        dimension: materialise_for_size_estimate(
            dimension.unambiguous(star.table(dimension.name))
        )
        for dimension in SURROGATE_KEY_DIMENSIONS
    }

    def route_batch(batch_df: DataFrame, batch_name: str) -> None:
        spark = batch_df.sparkSession
        flagged_df = with_dimension_keys(
            batch_df.drop(*FREE_TEXT_COLUMNS), dimension_tables
        ).selectExpr("*", f"{IS_PENDING} AS pending")
        with (
            materialized(flagged_df) as keyed_df,
            materialized(
                keyed_df.where("pending").select(*MEMBER_COLUMNS).distinct()
            ) as unmatched_keys_df,
        ):
            pending_df = join_lookups(
                batch_df,
                Lookup(unmatched_keys_df, *MEMBER_COLUMNS, null_matches_null=True),
                how="left_semi",
            )
            outputs = [
                ("facts", FACT_SCHEMA, as_facts(keyed_df.where("NOT pending"))),
                ("pending", CURATED_SCHEMA, pending_df),
                ("key_log", KEY_LOG_SCHEMA, keyed_df),
            ]
            appends = (
                partial(
                    MutableTable(spark, child_path(output_path, name), schema).append,
                    df,
                    batch_name,
                )
                for name, schema, df in outputs
            )
            run_concurrently(spark, appends)

    return run.for_new_rows(curated_df, route_batch)
