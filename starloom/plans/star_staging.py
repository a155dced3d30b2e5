"""Jobs that stage the star schema as Parquet, by full rebuild or by incremental load with stable keys."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns
from starloom.operators.dimensions import (
    ALL_DIMENSIONS,
    FLAG_SOURCE_COLUMNS,
    MEASURES,
    SURROGATE_KEY_DIMENSIONS,
    DIM_PRODUCT,
    Dimension,
    as_facts,
    build_product_history,
    with_dimension_keys,
)
from starloom.operators.lookup import Lookup, join_lookups, semi_join
from starloom.operators.ranking import latest_row_per_key
from starloom.operators.reshaping import union_with_source_label
from starloom.schemas import STAR_TABLE_SCHEMAS
from starloom.session import run_concurrently
from starloom.sources.mutable_table import MutableTable, collect_file_names
from starloom.sources.tables import (
    Star,
    read_curated,
    read_parquet,
    require_complete_star,
    rewriting_star,
    write_counted,
    write_parquet,
)
from starloom.storage.folders import child_path
from starloom.storage.workspace import materialize, materialize_summary

log = logging.getLogger(__name__)


def stage_dimension(curated: DataFrame, staging_path: str, dimension: Dimension) -> int:
    """Rebuild and overwrite one staged dimension with new keys, and return its row count."""
    return write_counted(
        dimension.build(curated), child_path(staging_path, dimension.name)
    )


def curated_to_star(
    spark: SparkSession, curated_path: str, staging_path: str
) -> dict[str, int]:
    """Overwrite the five staged tables, and return `rows_read` and the row count written per table.

    Fact foreign keys are looked up in the written dimensions, and reads fail until all five tables are
    complete. Surrogate keys are reassigned on every run; use `load_new_facts` to preserve them.
    """
    curated = read_curated(spark, curated_path)
    tasks = {"rows_read": curated.count}
    tasks.update(
        {
            dim.name: partial(stage_dimension, curated, staging_path, dim)
            for dim in ALL_DIMENSIONS
        }
    )
    with rewriting_star(spark, staging_path):
        counts = dict(zip(tasks, run_concurrently(spark, tasks.values())))
        paths = {
            dim: child_path(staging_path, dim.name) for dim in SURROGATE_KEY_DIMENSIONS
        }
        keyed_reviews = with_dimension_keys(
            curated, {dim: read_parquet(spark, paths[dim], dim.schema) for dim in paths}
        )
        counts["fact_reviews"] = write_counted(
            as_facts(keyed_reviews), child_path(staging_path, "fact_reviews")
        )
    log.info("staged the star in %s: %s", staging_path, counts)
    return counts


def stage_product_history(curated: DataFrame, staging_path: str) -> DataFrame:
    """Overwrite the staged `dim_product_history`, and return it as read back from storage.

    The product dimension keeps only the latest parent and title; this table gives their values as of any date.
    """
    return write_parquet(
        build_product_history(curated), child_path(staging_path, "dim_product_history")
    )


def _open_staged_table(
    spark: SparkSession, staging_path: str, name: str
) -> MutableTable:
    require_complete_star(spark, staging_path)
    return MutableTable(spark, child_path(staging_path, name), STAR_TABLE_SCHEMAS[name])


def extend_dimension(
    curated: DataFrame,
    staging_path: str,
    dimension: Dimension,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Append new members from the reviews to a staged dimension, and return the inserted rows.

    The append is atomic and keys are assigned in order, so a restart produces the same keys. Keys already
    referenced by `facts`, if given, are skipped.
    """
    table = _open_staged_table(curated.sparkSession, staging_path, dimension.name)
    return table.append(
        dimension.additions(dimension.members(curated), table.read(), facts)
    )


def merge_products(
    curated: DataFrame, staging_path: str, facts: DataFrame | None = None
) -> DataFrame:
    """Upsert products into the staged dimension with their latest parent and title.

    Returns the upserted rows, with a `merge_action` of 'inserted' or 'updated'.
    """
    table = _open_staged_table(curated.sparkSession, staging_path, DIM_PRODUCT.name)
    target = table.read()
    source = materialize(DIM_PRODUCT.members(curated))
    matched = source.join(
        target.toDF("product_key", "product_id", "old_parent", "old_title"),
        "product_id",
    )
    changes = {
        "updated": matched.where(
            "NOT (product_parent <=> old_parent AND product_title <=> old_title)"
        ),
        "inserted": DIM_PRODUCT.additions(source, target, facts),
    }
    upserts = materialize(
        union_with_source_label(changes, "merge_action", DIM_PRODUCT.schema.names)
    )
    table.upsert(upserts, "product_key")
    return upserts


def find_unloaded_reviews(curated: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the latest row of each review missing from the fact table, without its headline and body.

    Only ids are compared. Filtering on the new reviews' earliest timestamp then lets the scan skip older files.
    """
    last_processed = (
        curated.where("review_id IS NOT NULL")
        .groupBy("review_id")
        .agg(*alias_columns(last="max(etl_processed_at)"))
    )
    new_ids = materialize_summary(
        last_processed.join(
            facts.select("review_id").distinct(), "review_id", "left_anti"
        )
    )
    earliest_micros = new_ids.selectExpr("coalesce(unix_micros(min(last)), 0)").first()[
        0
    ]
    recent = curated.where(
        f"etl_processed_at >= timestamp_micros({earliest_micros}L) OR etl_processed_at IS NULL"
    )
    new_reviews = semi_join(
        recent.drop("review_headline", "review_body"), new_ids, "review_id"
    )
    return latest_row_per_key(new_reviews, "review_id", ["etl_processed_at"])


def load_new_facts(
    curated: DataFrame, staging_path: str, spare_orphans: bool = False
) -> DataFrame:
    """Append a fact for each review not yet staged, and return the new facts as read back from storage.

    Dimensions are loaded first to preserve referential integrity. New surrogate keys start above the
    dimension's maximum key or, with `spare_orphans`, above the maximum across the dimension and the facts.
    """
    spark = curated.sparkSession
    facts = _open_staged_table(spark, staging_path, "fact_reviews")
    new_reviews = materialize(find_unloaded_reviews(curated, facts.read()))
    extend = partial(
        extend_dimension,
        new_reviews,
        staging_path,
        facts=facts.read() if spare_orphans else None,
    )
    run_concurrently(spark, (partial(extend, dim) for dim in ALL_DIMENSIONS))

    staged = Star.in_folder(spark, staging_path)
    dim_tables = {
        dim: dim.unambiguous(staged.table(dim.name)) for dim in ALL_DIMENSIONS
    }
    return facts.append(as_facts(with_dimension_keys(new_reviews, dim_tables)))


def sync_star(curated: DataFrame, staging_path: str) -> None:
    """Load new reviews and upsert products from the curated zone into staging, preserving existing keys."""
    load_new_facts(curated, staging_path, spare_orphans=True)
    merge_products(
        curated, staging_path, Star.in_folder(curated.sparkSession, staging_path).facts
    )


def restate_facts(curated: DataFrame, staging_path: str) -> DataFrame:
    """Update stale facts with the rating, votes and flags from each review's latest curated row.

    Reviews keep receiving votes after they are loaded, which `load_new_facts` does not pick up. Keys are
    preserved, and only files containing stale facts are rewritten. Returns the affected reviews with their
    new values and a `restated_rows` count.
    """
    facts = _open_staged_table(curated.sparkSession, staging_path, "fact_reviews")
    measures_sql = f"struct({', '.join(f'{FLAG_SOURCE_COLUMNS.get(name, name)} AS {name}' for name in MEASURES)}) AS latest"
    curated_measures = curated.selectExpr("review_id", "etl_processed_at", measures_sql)
    latest_lookup = Lookup(
        latest_row_per_key(curated_measures, "review_id", ["etl_processed_at"]),
        "review_id",
    )
    joined = join_lookups(
        facts.read().select("*", "_metadata.file_name"), latest_lookup, how="inner"
    )
    stale_facts = joined.where(f"NOT latest <=> struct({', '.join(MEASURES)})")
    changes_by_file = materialize_summary(
        stale_facts.groupBy("review_id", "latest", "file_name").count()
    )
    changes = changes_by_file.groupBy("review_id", "latest").agg(
        *alias_columns(restated_rows="sum(count)")
    )

    affected_files = collect_file_names(changes_by_file)
    if affected_files:
        update_exprs = {
            name: F.expr(f"if(latest IS NULL, {name}, latest.{name})")
            for name in MEASURES
        }
        facts.swap(
            affected_files,
            join_lookups(
                facts.read_files(affected_files), Lookup(changes, "review_id")
            ).withColumns(update_exprs),
        )
    return changes.select("review_id", "latest.*", "restated_rows")
