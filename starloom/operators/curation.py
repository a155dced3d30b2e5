"""Data quality rules that turn raw records into curated reviews.

Records are parsed, filled with defaults, validated, and deduplicated to one version per review. The
rules are defined once here and shared by the batch jobs, the streams and the quality reports.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import parsing
from starloom.functions.columns import alias_columns
from starloom.operators.ranking import first_row_per_key
from starloom.operators.reshaping import with_columns_no_pushdown
from starloom.schemas import CURATED_SCHEMA, FREE_TEXT_COLUMNS, SOURCE_COLUMNS

# Defaults for missing or unparseable values.
DEFAULTS = {
    "review_headline": "[No Title]",
    "helpful_votes": 0,
    "total_votes": 0,
    "verified_purchase": False,
    "vine": False,
}

NUMERIC_COLUMNS = ("star_rating", "helpful_votes", "total_votes")

# A record is rejected if any of these columns is null.
REQUIRED_COLUMNS = (
    "review_id",
    "customer_id",
    "product_id",
    "star_rating",
    "review_body",
)

# Each rule maps a rejection reason to the predicate a parsed record must satisfy, in evaluation order.
NOT_NULL_RULES = {
    f"missing_{column}": f"{column} IS NOT NULL" for column in REQUIRED_COLUMNS
}
RANGE_RULES = {
    "star_rating_out_of_range": "star_rating BETWEEN 1 AND 5",
    "negative_helpful_votes": "helpful_votes >= 0",
    "negative_total_votes": "total_votes >= 0",
}
VALIDATION_RULES = {**NOT_NULL_RULES, **RANGE_RULES}

# Duplicates are ranked by these columns descending, then by the tie-breakers ascending.
DEDUP_ORDER_COLUMNS = ("review_date", "total_votes", "helpful_votes")
TIE_BREAKERS = tuple(
    column
    for column in CURATED_SCHEMA.names
    if column not in ("review_id", "helpful_ratio", *DEDUP_ORDER_COLUMNS)
)


def _all_of(conditions: Iterable[str]) -> str:
    return "(" + " AND ".join(conditions) + ")"


# SQL predicates on a parsed record. Neither ever evaluates to null.
IS_COMPLETE = _all_of(NOT_NULL_RULES.values())
IS_VALID = _all_of(VALIDATION_RULES.values())


def parse_column(column: str) -> Column:
    """Parse a source column into its curated type. Missing or unparseable values become null."""
    data_type = CURATED_SCHEMA[column].dataType.simpleString()
    if column in NUMERIC_COLUMNS:
        return parsing.parse_integer(column, data_type)
    return {
        "string": parsing.present_text,
        "date": parsing.loose_date,
        "boolean": parsing.yes_no,
    }[data_type](column)


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Replace each source column with its parsed value. Other columns pass through."""
    records = with_columns_no_pushdown(
        raw_df, {column: parse_column(column) for column in NUMERIC_COLUMNS}
    )
    return records.withColumns(
        {
            column: parse_column(column)
            for column in SOURCE_COLUMNS
            if column not in NUMERIC_COLUMNS
        }
    )


def with_defaults(records: DataFrame) -> DataFrame:
    """Fill nulls in parsed records with the default values."""
    return records.fillna(DEFAULTS)


def parse_with_defaults(raw_df: DataFrame) -> DataFrame:
    """Parse the source columns and fill nulls with the default values."""
    return with_defaults(parse_records(raw_df))


def get_valid_records(raw_df: DataFrame) -> DataFrame:
    """Return the parsed records that pass all validation rules. A missing date is allowed."""
    return parse_with_defaults(raw_df).where(IS_VALID)


def get_rejected_records(raw_df: DataFrame) -> DataFrame:
    """Return the invalid records with their raw values and the first failed rule as `reason`."""
    with_raw_df = raw_df.withColumn(
        "delivered", F.expr(f"struct(source_file, {', '.join(SOURCE_COLUMNS)})")
    )
    cases = " ".join(
        f"WHEN NOT ({rule}) THEN '{reason}'"
        for reason, rule in VALIDATION_RULES.items()
    )
    return (
        parse_with_defaults(with_raw_df)
        .where(f"NOT {IS_VALID}")
        .selectExpr(f"CASE {cases} END AS reason", "delivered.*")
    )


def deduplicate_reviews(records: DataFrame) -> DataFrame:
    """Deduplicate valid, parsed records by review_id, add `helpful_ratio` and apply the curated column order.

    Versions are ranked by latest review_date, then most total and helpful votes, then the other columns
    ascending, always with nulls last. Among otherwise identical versions with a processing timestamp, the
    earliest is kept. This is a total order, so the result doesn't depend on partitioning or arrival
    order, and each task can drop its local duplicates before the shuffle.
    """
    order_by = [f"{column} DESC NULLS LAST" for column in DEDUP_ORDER_COLUMNS]
    order_by += [
        f"{column} NULLS LAST" for column in TIE_BREAKERS if column in records.columns
    ]
    ratio = F.try_divide("helpful_votes", "total_votes")
    deduplicated_df = first_row_per_key(records, "review_id", order_by).withColumn(
        "helpful_ratio", ratio
    )
    return deduplicated_df.selectExpr(
        *(
            column
            for column in CURATED_SCHEMA.names
            if column in deduplicated_df.columns
        )
    )


def with_processing_timestamp(
    records: DataFrame, processed_at: datetime | None = None
) -> DataFrame:
    """Add `etl_processed_at` as a literal, so it doesn't change if the DataFrame is recomputed."""
    return records.withColumn(
        "etl_processed_at", F.lit(processed_at or datetime.now(timezone.utc))
    )


def curate(raw_df: DataFrame, processed_at: datetime | None = None) -> DataFrame:
    """Validate and deduplicate raw reviews, returning the 17 curated columns. Requires one shuffle."""
    return with_processing_timestamp(
        deduplicate_reviews(get_valid_records(raw_df)), processed_at
    )


def curate_categories(raw_df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Deduplicate across all categories, then return the curated reviews in the given ones.

    Free text is nulled out for other categories first. This is safe because category is an earlier tie-breaker.
    """
    is_selected = F.col("product_category").isin(list(categories))
    records = get_valid_records(raw_df).withColumns(
        {name: F.when(is_selected, F.col(name)) for name in FREE_TEXT_COLUMNS}
    )
    return with_processing_timestamp(deduplicate_reviews(records).where(is_selected))


def validation_count_aggs() -> list[Column]:
    """Return aggregates that count all parsed records and those passing each group of rules."""
    return alias_columns(
        raw_rows="count(*)",
        after_null_drops=f"count_if({IS_COMPLETE})",
        after_quality_filters=f"count_if({IS_VALID})",
    )


def count_records_by_stage(raw_df: DataFrame) -> DataFrame:
    """Return one row with the record count after each curation stage. Only review IDs are shuffled."""
    dedup_aggs = alias_columns(
        after_deduplication=f"count(DISTINCT if({IS_VALID}, review_id, NULL))"
    )
    return (
        parse_with_defaults(raw_df)
        .agg(*validation_count_aggs(), *dedup_aggs)
        .selectExpr("*", "after_deduplication AS final_rows")
    )
