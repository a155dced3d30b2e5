"""Test reports and checks against hand-calculated results on a small synthetic dataset."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from starloom.named_queries import QUERIES
from tests.samples import (
    NOON,
    curated_row,
    date_row,
    fact_row,
    raw_record,
    write_tables,
)
from tests.support import assert_same_rows

DAY = date(2020, 1, 1)
WINDOW = timedelta(hours=36)
JUST_LATE = NOON + 2 * WINDOW + timedelta(microseconds=1)


def make_fact(
    category_key,
    year,
    product_key,
    star_rating,
    verified=False,
    vine=False,
    votes=(0, 0),
    customer=1,
) -> dict:
    keys = {
        "category_key": category_key,
        "product_key": product_key,
        "customer_key": customer,
    }
    flags = {"verified_purchase_flag": verified, "vine_flag": vine}
    measures = {
        "star_rating": star_rating,
        "helpful_votes": votes[0],
        "total_votes": votes[1],
    }
    return fact_row(date_key=year and year * 10000 + 101, **keys, **flags, **measures)


# Category A is sold in two marketplaces and has no reviews in 2003. Category key 9 is missing from dim_category.
STAR_ROWS = {
    "dim_category": [
        {"category_key": key, "product_category": name, "marketplace": marketplace}
        for key, name, marketplace in [(1, "A", "US"), (2, "A", "UK"), (3, "B", "US")]
    ],
    "dim_customer": [
        {"customer_key": key, "customer_id": "two keys"} for key in (1, 2)
    ],
    "dim_date": [date_row(date(year, 1, 1)) for year in range(2001, 2006)],
    "dim_product": [
        {"product_key": key, "product_id": product_id}
        for key, product_id in [(1, "a"), (2, "Z"), (3, "c")]
    ],
    "fact_reviews": [
        make_fact(1, 2001, 1, 5, verified=True, vine=True, votes=(1, 4)),
        make_fact(2, 2001, 1, 3),
        make_fact(1, 2002, 1, 4, verified=True, customer=2),
        make_fact(1, 2002, 2, 2, verified=True, vine=True, customer=None),
        make_fact(2, 2002, 2, 3, votes=(0, 2)),
        make_fact(1, 2004, None, 3),
        make_fact(1, 2005, 3, 5, votes=(6, 6)),
        make_fact(1, None, 2, 1),
        make_fact(3, 2002, 3, 2, verified=True),
        make_fact(9, 2002, 3, 5, votes=(1, 1)),
        make_fact(None, 2002, 3, 5),
    ],
}
CURATED_ROWS = [
    curated_row(review_id="1", review_date=DAY, product_title="b"),
    curated_row(
        review_id="2",
        review_date=DAY + timedelta(89),
        product_title="a",
        etl_processed_at=NOON + WINDOW,
    ),
    curated_row(
        review_id="3",
        review_date=DAY + timedelta(90),
        product_title="a",
        etl_processed_at=JUST_LATE,
    ),
    curated_row(
        review_id="4",
        review_date=DAY + timedelta(90),
        product_title="b",
        etl_processed_at=JUST_LATE,
    ),
    curated_row(
        review_id="é" * 20, product_id="P2", review_date=DAY, marketplace="US    "
    ),
    curated_row(
        review_id="6",
        product_id="P2",
        review_date=DAY + timedelta(90),
        product_title=None,
    ),
    curated_row(review_id="7", product_id="P3", review_date=None, marketplace="US    "),
]
RAW_ROWS = [
    raw_record(),
    raw_record(source_file="raw/product_category=Home_Audio/deeper/b.tsv"),
    raw_record(
        review_id="R2",
        star_rating="5.0",
        vine="y",
        helpful_votes="2.0",
        product_category="home audio",
    ),
    raw_record(review_id="R2", vine="", review_date="soon", product_category=""),
    raw_record(review_id="r2", star_rating="9", vine="?", source_file="raw/loose.tsv"),
]
EXPECTED_SUBSETS = {
    ("rating_cube", "rolled_up IN (7, 14, 15)"): [
        (7, "A", None, None, None, 8, 3, 2, 3.25),
        (7, "B", None, None, None, 1, 0, 1, 2.0),
        (7, None, None, None, None, 2, 1, 1, 5.0),
        (14, None, None, None, True, 2, 1, 1, 3.5),
        (14, None, None, None, False, 9, 3, 2, 3.44),
        (15, None, None, None, None, 11, 4, 2, 3.45),
    ],
    ("raw_schema_discovery", "column_name RLIKE 'total|star|date|verified|category'"): [
        ("total_votes", 0, 5, 5, 0, 0, 1, "bigint"),
        ("star_rating", 0, 5, 4, 0, 0, 3, "string"),
        ("review_date", 0, 5, 0, 4, 0, 10, "string"),
        ("verified_purchase", 0, 5, 0, 0, 5, 1, "boolean"),
        ("product_category", 1, 4, 0, 0, 0, 10, "string"),
    ],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        {**STAR_ROWS, "curated_reviews": CURATED_ROWS, "raw_reviews": RAW_ROWS},
    )


@pytest.mark.parametrize("name, condition", EXPECTED_SUBSETS)
def test_filtered_result_matches_expected_rows(spark, tables, name, condition):
    assert_same_rows(
        QUERIES[name](spark, tables).where(condition), EXPECTED_SUBSETS[name, condition]
    )
