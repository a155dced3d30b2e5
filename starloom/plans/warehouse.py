"""Create the typed warehouse tables in the catalog and load the staged star schema into them."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from starloom.functions.columns import asc_nulls_last, alias_columns
from starloom.functions.dates import utc_midnight
from starloom.operators.reshaping import union_with_source_label
from starloom.schemas import (
    DIMENSION_SCHEMAS,
    FACT_SCHEMA,
    PRIMARY_KEYS,
    SORT_KEYS,
    STAR_TABLE_SCHEMAS,
    VARCHAR_LENGTHS,
    validate_schema,
)
from starloom.session import run_concurrently
from starloom.sources.catalog import (
    create_schema,
    insert_into_buckets,
    sql_string_literal,
)
from starloom.sources.ledger import (
    is_append_only,
    read_ledger,
    read_incremental_rows,
    write_ledger,
)
from starloom.sources.tables import (
    Star,
    read_parquet,
    rewriting_star,
    create_small_df,
    read_star_state,
    resolve_table_path,
    write_counted,
)
from starloom.storage.folders import child_path

log = logging.getLogger(__name__)

# Columns whose warehouse type differs from the staged type, excluding strings that become VARCHAR(n).
RETYPED_COLUMNS = {"review_date": "timestamp", "star_rating": "smallint"}
FACTS = "fact_reviews"
DISTRIBUTION_KEY = "product_key"


class PrimaryKeyError(ValueError):
    """Raised when a dimension has a null or duplicate primary key."""


def get_warehouse_type(field: StructField) -> str:
    """Return the warehouse SQL type for a staged column."""
    if field.name in VARCHAR_LENGTHS:
        return f"varchar({VARCHAR_LENGTHS[field.name]})"
    return RETYPED_COLUMNS.get(field.name, field.dataType.simpleString())


def create_star_tables(
    spark: SparkSession, schema: str, location: str | None = None
) -> str:
    """Create the schema and its five tables if they don't exist, and return the schema's folder.

    The tables are external and the fact table's bucket count (`slices`) is stored in the folder, so both
    data and layout can be recovered if the catalog loses the table definitions.
    """
    folder = create_schema(spark, schema, location)
    slices = read_star_state(spark, folder).get("slices", 1)
    if spark.catalog.tableExists(f"{schema}.{FACTS}"):
        table_properties = dict(
            spark.sql(f"SHOW TBLPROPERTIES {schema}.{FACTS}").collect()
        )
        if table_properties.get("slices") != str(slices):
            spark.sql(f"DROP TABLE {schema}.{FACTS}")
    for name, staged_schema in STAR_TABLE_SCHEMAS.items():
        columns = ", ".join(
            f"`{field.name}` {get_warehouse_type(field)}" for field in staged_schema
        )
        num_buckets = slices if name == FACTS else 1
        bucket_clause = (
            f"CLUSTERED BY ({DISTRIBUTION_KEY}) INTO {num_buckets} BUCKETS"
            if num_buckets > 1
            else ""
        )
        key_properties = f"'key' = '{PRIMARY_KEYS[name]}', 'sorted_by' = '{','.join(SORT_KEYS[name])}'"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {schema}.{name} ({columns}) USING parquet {bucket_clause} "
            f"LOCATION {sql_string_literal(child_path(folder, name))} TBLPROPERTIES ({key_properties}, 'slices' = '{num_buckets}')"
        )
    return folder


def require_primary_keys(star: Star) -> None:
    """Raise `PrimaryKeyError` unless every dimension's primary key is non-null and unique."""
    keys = {
        name: star.table(name).selectExpr(f"{PRIMARY_KEYS[name]} AS key")
        for name in DIMENSION_SCHEMAS
    }
    key_counts = (
        union_with_source_label(keys, "table_name", ["key"])
        .groupBy("table_name", "key")
        .count()
    )
    invalid_tables = (
        key_counts.where("key IS NULL OR count > 1")
        .select("table_name")
        .distinct()
        .collect()
    )
    if invalid_tables:
        raise PrimaryKeyError(
            "null or repeated primary keys in "
            + ", ".join(sorted(row[0] for row in invalid_tables))
        )


def load_star_schema(
    spark: SparkSession,
    staging_path: str,
    schema: str,
    location: str | None = None,
    slices: int = 1,
    only_new_facts: bool = False,
) -> DataFrame:
    """Overwrite the five warehouse tables with the staged data, sorting each table across its files.

    Staged schemas and primary keys are validated before any write, and warehouse reads fail until all five
    tables are loaded. Rows that violate the declared types are written, untruncated, to
    `rejected/<table>` in the schema's folder. With `slices` > 1, each date range is also bucketed
    by product, so joins on the product key avoid a shuffle.

    With `only_new_facts`, only fact files staged since the last incremental load are appended, sorted
    within the batch. Falls back to a full load if that load was interrupted or files were since rewritten.

    Returns per-table counts of staged rows read, total rows now loaded, and rows rejected by this run.
    """
    staged = Star.in_folder(spark, staging_path)

    def validate_staged_schema(name: str) -> None:
        validate_schema(
            read_parquet(spark, resolve_table_path(spark, staging_path, name)),
            STAR_TABLE_SCHEMAS[name],
            name,
        )

    schema_checks = (
        partial(validate_staged_schema, name) for name in STAR_TABLE_SCHEMAS
    )
    run_concurrently(spark, [*schema_checks, partial(require_primary_keys, staged)])
    folder = create_schema(spark, schema, location)
    previous_state = read_star_state(spark, folder)
    ledger = None
    new_facts = None
    if only_new_facts:
        ledger = (
            "loaded_files_b"
            if previous_state.get("ledger") == "loaded_files_a"
            else "loaded_files_a"
        )
        staged_files = write_ledger(
            spark,
            resolve_table_path(spark, staging_path, FACTS),
            child_path(folder, ledger),
        )
        if (
            previous_state["whole"]
            and previous_state.get("ledger")
            and previous_state["slices"] == slices
        ):
            loaded_files = read_ledger(
                spark, child_path(folder, previous_state["ledger"])
            )
            new_facts = (
                read_incremental_rows(loaded_files, staged_files, FACT_SCHEMA)
                if is_append_only(loaded_files, staged_files)
                else None
            )

    with rewriting_star(spark, folder, slices=slices, ledger=ledger):
        create_star_tables(spark, schema, location)
        load = partial(_load_table, schema, folder)
        sources = {name: staged.table(name) for name in DIMENSION_SCHEMAS}
        rejected_counts = run_concurrently(
            spark, (partial(load, name, df) for name, df in sources.items())
        )
        sources[FACTS] = staged.facts if new_facts is None else new_facts
        rejected_counts.append(
            load(FACTS, sources[FACTS], slices, replace=new_facts is None)
        )
    staged_counts, loaded_counts = _count_table_rows(
        spark, sources, {name: spark.table(f"{schema}.{name}") for name in sources}
    )
    counts = [
        (name, staged_counts[name], loaded_counts[name], rejected_count)
        for name, rejected_count in zip(sources, rejected_counts)
    ]
    log.info("rows read, loaded and rejected in %s: %s", schema, counts)
    return create_small_df(
        spark,
        counts,
        "table_name string, staged_rows bigint, loaded_rows bigint, rejected_rows bigint",
    )


def read_fact_locations(spark: SparkSession, schema: str) -> DataFrame:
    """Return warehouse facts with their physical location: `slice_no`, `file_name` and 1-based `row_no`."""
    slice_no = r"coalesce(try_cast(regexp_extract(_metadata.file_name, r'_(\d+)\.c\d+\.') AS INT), 0)"
    location_columns = alias_columns(
        slice_no=slice_no,
        file_name="_metadata.file_name",
        row_no="_metadata.row_index + 1",
    )
    return Star.in_catalog(spark, schema).facts.select("*", *location_columns)


def _type_violation_sql(columns: list[str]) -> str:
    """Build a SQL predicate matching rows with a value that its warehouse type would truncate or reject."""
    conditions = [
        f"length({column}) > {VARCHAR_LENGTHS[column]}"
        for column in columns
        if column in VARCHAR_LENGTHS
    ]
    if "star_rating" in columns:
        conditions.append("star_rating NOT BETWEEN -32768 AND 32767")
    return f"coalesce({' OR '.join(conditions)}, false)" if conditions else "false"


def _write_with_layout(
    rows: DataFrame, schema: str, name: str, slices: int, replace: bool
) -> None:
    """Write rows range-partitioned by sort key. The source partition id breaks ties, so a skewed key can span files."""
    sort_order = asc_nulls_last(SORT_KEYS[name])
    partitioned = (
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_order, "_origin")
        .drop("_origin")
    )
    if slices > 1:
        insert_into_buckets(
            partitioned, schema, name, DISTRIBUTION_KEY, slices, sort_order, replace
        )
    else:
        partitioned.sortWithinPartitions(*sort_order).write.insertInto(
            f"{schema}.{name}", overwrite=replace
        )


def _load_table(
    schema: str,
    folder: str,
    name: str,
    staged: DataFrame,
    slices: int = 1,
    replace: bool = True,
) -> int:
    """Load valid rows into the table, quarantine type violations, and return the rejected row count."""
    spark = staged.sparkSession
    violation_sql = _type_violation_sql(staged.columns)
    casts = {
        "review_date": utc_midnight("review_date"),
        "star_rating": F.expr("smallint(star_rating)"),
    }
    valid_rows = staged.where(f"NOT {violation_sql}").withColumns(
        {column: casts[column] for column in casts if column in staged.columns}
    )
    write_valid = partial(_write_with_layout, valid_rows, schema, name, slices, replace)
    write_rejected = partial(
        write_counted,
        staged.where(violation_sql),
        child_path(folder, "rejected", name),
        replace,
    )
    _, rejected_count = run_concurrently(spark, [write_valid, write_rejected])
    return rejected_count


def _count_table_rows(
    spark: SparkSession, *groups: Mapping[str, DataFrame]
) -> list[Counter]:
    """Return row counts by table name for each group. Counting Parquet rows reads no column data."""
    unions = (
        union_with_source_label(
            {name: df.select() for name, df in group.items()}, "name", []
        )
        for group in groups
    )
    group_counts = run_concurrently(
        spark, (unioned.groupBy("name").count().collect for unioned in unions)
    )
    return [Counter(dict(rows)) for rows in group_counts]
