"""Table schemas for every zone, and schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The columns of a source review file, in their usual order.
SOURCE_COLUMNS = (
    "marketplace",
    "customer_id",
    "review_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "vine",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
)
# These columns account for nearly all of a review's size in bytes.
FREE_TEXT_COLUMNS = ("product_title", "review_headline", "review_body")

SOURCE_SCHEMA = build_schema(**dict.fromkeys(SOURCE_COLUMNS, STRING))
RAW_REVIEWS_SCHEMA = build_schema(
    **dict.fromkeys(SOURCE_COLUMNS, STRING), source_file=STRING, landed_at=TIMESTAMP
)
RAW_LINES_SCHEMA = build_schema(
    source_file=STRING, line_no=BIGINT, line_text=STRING, landed_at=TIMESTAMP
)

CURATED_SCHEMA = build_schema(
    review_id=STRING,
    customer_id=STRING,
    product_id=STRING,
    product_parent=STRING,
    product_category=STRING,
    product_title=STRING,
    review_headline=STRING,
    review_body=STRING,
    review_date=DATE,
    star_rating=INT,
    helpful_votes=BIGINT,
    total_votes=BIGINT,
    helpful_ratio=DOUBLE,
    verified_purchase=BOOLEAN,
    vine=BOOLEAN,
    marketplace=STRING,
    etl_processed_at=TIMESTAMP,
)

DIM_DATE_SCHEMA = build_schema(
    date_key=BIGINT,
    review_date=DATE,
    year=SMALLINT,
    month=SMALLINT,
    day=SMALLINT,
    day_of_week=SMALLINT,
    quarter=SMALLINT,
)
DIM_CATEGORY_SCHEMA = build_schema(
    category_key=BIGINT, product_category=STRING, marketplace=STRING
)
DIM_PRODUCT_SCHEMA = build_schema(
    product_key=BIGINT, product_id=STRING, product_parent=STRING, product_title=STRING
)
DIM_CUSTOMER_SCHEMA = build_schema(customer_key=BIGINT, customer_id=STRING)
FACT_SCHEMA = build_schema(
    review_id=STRING,
    customer_key=BIGINT,
    product_key=BIGINT,
    date_key=BIGINT,
    category_key=BIGINT,
    star_rating=INT,
    helpful_votes=BIGINT,
    total_votes=BIGINT,
    helpful_ratio=DOUBLE,
    verified_purchase_flag=BOOLEAN,
    vine_flag=BOOLEAN,
)
# Star ratings submitted without a written review.
QUICK_RATINGS_SCHEMA = build_schema(
    customer_key=BIGINT, product_key=BIGINT, date_key=BIGINT, star_rating=INT
)

DIMENSION_SCHEMAS = {
    "dim_date": DIM_DATE_SCHEMA,
    "dim_category": DIM_CATEGORY_SCHEMA,
    "dim_product": DIM_PRODUCT_SCHEMA,
    "dim_customer": DIM_CUSTOMER_SCHEMA,
}
STAR_TABLE_SCHEMAS = {**DIMENSION_SCHEMAS, "fact_reviews": FACT_SCHEMA}
TABLE_SCHEMAS = {
    "raw_reviews": RAW_REVIEWS_SCHEMA,
    "raw_lines": RAW_LINES_SCHEMA,
    "curated_reviews": CURATED_SCHEMA,
    "quick_ratings": QUICK_RATINGS_SCHEMA,
    **STAR_TABLE_SCHEMAS,
}

# The intended primary key of each star schema table.
PRIMARY_KEYS = {name: schema.names[0] for name, schema in STAR_TABLE_SCHEMAS.items()}

# The sort order of each star schema table in the warehouse.
SORT_KEYS = {
    **{name: (PRIMARY_KEYS[name],) for name in DIMENSION_SCHEMAS},
    "fact_reviews": ("date_key", "category_key"),
}

# Maximum lengths of the warehouse's text columns, in code points.
VARCHAR_LENGTHS = {
    "review_id": 20,
    "customer_id": 20,
    "product_id": 50,
    "product_parent": 50,
    "product_title": 1000,
    "product_category": 50,
    "marketplace": 5,
}


class SchemaError(ValueError):
    """Raised when a table doesn't match its declared schema."""


def validate_schema(
    df: DataFrame,
    expected_schema: StructType,
    table_name: str,
    allow_extra: bool = False,
) -> None:
    """Raise `SchemaError` listing any columns that are missing, mistyped or (unless `allow_extra`) undeclared."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is absent")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if not allow_extra:
        errors += [
            f"{column} is not declared"
            for column in actual_types
            if column not in expected_schema.names
        ]
    if errors:
        raise SchemaError(f"{table_name}: " + "; ".join(errors))
