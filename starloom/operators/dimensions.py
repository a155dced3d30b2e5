"""Build the star schema's dimension tables and fact rows from curated reviews."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starloom.functions.columns import alias_columns
from starloom.functions.dates import date_key
from starloom.operators.lookup import Lookup, join_lookups
from starloom.operators.ranking import latest_row_per_key, with_sequential_key
from starloom.schemas import DIMENSION_SCHEMAS, FACT_SCHEMA, PRIMARY_KEYS

# Maps each fact flag column to its source column in the curated zone.
FLAG_SOURCE_COLUMNS = {
    "verified_purchase_flag": "verified_purchase",
    "vine_flag": "vine",
}
# The fact columns that are copied from the review.
MEASURES = (
    "star_rating",
    "helpful_votes",
    "total_votes",
    "helpful_ratio",
    *FLAG_SOURCE_COLUMNS,
)


def review_days(curated: DataFrame) -> DataFrame:
    """Return the distinct review dates with their calendar attributes. Sunday is day 1."""
    dates = curated.select("review_date").where("review_date IS NOT NULL").distinct()
    date_parts = {
        "year": "YEAR",
        "month": "MONTH",
        "day": "DAY",
        "day_of_week": "DAYOFWEEK",
        "quarter": "QUARTER",
    }
    return dates.selectExpr(
        "review_date",
        *(
            f"smallint(extract({part} FROM review_date)) AS {name}"
            for name, part in date_parts.items()
        ),
    )


def category_markets(curated: DataFrame) -> DataFrame:
    """Return the distinct (category, marketplace) pairs, keeping null marketplaces but not null categories."""
    return (
        curated.select("product_category", "marketplace")
        .where("product_category IS NOT NULL")
        .distinct()
    )


def current_products(curated: DataFrame) -> DataFrame:
    """Return each product with the parent and title from its latest review."""
    product_columns = ("product_id", "product_parent", "product_title")
    recency_columns = ("review_date", "review_id", "etl_processed_at")
    products = curated.selectExpr(*product_columns, *recency_columns).where(
        "product_id IS NOT NULL"
    )
    return latest_row_per_key(products, "product_id", recency_columns).selectExpr(
        *product_columns
    )


def build_product_history(curated: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's parent and title, with a count of dated reviews per version.

    Each day takes its attributes from its latest review, so the window sorts one row per day even for popular products.
    `valid_from` is inclusive; `valid_to` is exclusive, and null for the current version.
    """
    latest_attributes = "max(struct(review_id, etl_processed_at, struct(product_parent, product_title) AS shown)).shown"
    dated_df = curated.where("review_date IS NOT NULL")
    daily_df = dated_df.groupBy("product_id", "review_date").agg(
        *alias_columns(shown=latest_attributes, rows="count(*)")
    )
    window = "OVER (PARTITION BY product_id ORDER BY review_date)"
    flagged_df = daily_df.selectExpr(
        "*",
        f"NOT shown <=> lag(shown) {window} AS is_change",
        f"sum(rows) {window} - rows AS rows_before",
        "sum(rows) OVER (PARTITION BY product_id) AS all_rows",
    )
    return flagged_df.where("is_change").selectExpr(
        "product_id",
        f"row_number() {window} AS version_no",
        "shown.*",
        "review_date AS valid_from",
        f"lead(review_date) {window} AS valid_to",
        f"coalesce(lead(rows_before) {window}, all_rows) - rows_before AS review_count",
    )


def customer_ids(curated: DataFrame) -> DataFrame:
    """Return the distinct IDs of customers who wrote a review."""
    return curated.select("customer_id").where("customer_id IS NOT NULL").distinct()


@dataclass(frozen=True)
class Dimension:
    """A dimension table, defined by its natural key (`identity`) and a function that extracts its members."""

    name: str
    identity: tuple[str, ...]
    members: Callable[[DataFrame], DataFrame]

    @property
    def key(self) -> str:
        return PRIMARY_KEYS[self.name]

    @property
    def schema(self) -> StructType:
        return DIMENSION_SCHEMAS[self.name]

    def with_keys(
        self, members: DataFrame, used_keys: DataFrame | None = None
    ) -> DataFrame:
        """Assign consecutive surrogate keys in natural key order, starting after the maximum in `used_keys`."""
        max_key = (
            0
            if used_keys is None
            else used_keys.selectExpr(f"coalesce(max({self.key}), 0)").first()[0]
        )
        return with_sequential_key(members, self.identity, self.key, max_key)

    def build(self, curated: DataFrame) -> DataFrame:
        """Build the full dimension with newly assigned keys."""
        return self.with_keys(self.members(curated))

    def additions(
        self, members: DataFrame, existing_df: DataFrame, facts: DataFrame | None = None
    ) -> DataFrame:
        """Return the members missing from the existing dimension, with keys assigned.

        If `facts` is given, new keys also start above its keys, so orphaned facts can't match an unrelated new member.
        """
        join_condition = [
            members[column].eqNullSafe(existing_df[column]) for column in self.identity
        ]
        used_keys = (
            existing_df
            if facts is None
            else existing_df.select(self.key).union(facts.select(self.key))
        )
        return self.with_keys(
            members.join(existing_df, join_condition, "left_anti"), used_keys
        )

    def unambiguous(self, existing_df: DataFrame) -> DataFrame:
        """Deduplicate an externally built dimension, keeping the lowest surrogate key per natural key."""
        return existing_df.groupBy(*self.identity).agg(
            *alias_columns(**{self.key: f"min({self.key})"})
        )


class DateDimension(Dimension):
    """A dimension whose key is derived from the date itself."""

    def with_keys(
        self, members: DataFrame, used_keys: DataFrame | None = None
    ) -> DataFrame:
        # The few date rows are spread over many partitions, so rebalance to avoid writing many small files.
        return members.select(
            *alias_columns(date_key=date_key("review_date")), "*"
        ).hint("rebalance")


DIM_DATE = DateDimension("dim_date", ("review_date",), review_days)
DIM_CATEGORY = Dimension(
    "dim_category", ("product_category", "marketplace"), category_markets
)
DIM_PRODUCT = Dimension("dim_product", ("product_id",), current_products)
DIM_CUSTOMER = Dimension("dim_customer", ("customer_id",), customer_ids)

SURROGATE_KEY_DIMENSIONS = (DIM_CATEGORY, DIM_PRODUCT, DIM_CUSTOMER)
ALL_DIMENSIONS = (DIM_DATE, *SURROGATE_KEY_DIMENSIONS)


def with_dimension_keys(
    curated: DataFrame, tables: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Add each dimension's key to the reviews, or null where no member matches.

    Each table must be unique on its natural key. Categories are joined on both category and marketplace,
    so a category in several marketplaces causes no fan-out. The date table is optional.
    """
    lookups = [
        Lookup(
            table.select(dimension.key, *dimension.identity),
            *dimension.identity,
            null_matches_null=dimension is DIM_CATEGORY,
        )
        for dimension, table in tables.items()
    ]
    keyed_df = join_lookups(curated, *lookups)
    return (
        keyed_df
        if DIM_DATE in tables
        else keyed_df.withColumn("date_key", date_key("review_date"))
    )


def as_facts(keyed_df: DataFrame) -> DataFrame:
    """Select the 11 fact columns from reviews with dimension keys, dropping rows with a null review_id."""
    columns = (
        f"{FLAG_SOURCE_COLUMNS.get(column, column)} AS {column}"
        for column in FACT_SCHEMA.names
    )
    return keyed_df.where("review_id IS NOT NULL").selectExpr(*columns)
