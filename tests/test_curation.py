"""Tests for the individual data quality rules. The malformed values are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from starloom.operators import curation
from starloom.schemas import CURATED_SCHEMA
from tests.samples import NOON, make_df, raw_record
from tests.support import settings

PARSING_CASES = {
    "star_rating": {
        **{
            "5": 5,
            " 5 ": 5,
            "+5": 5,
            "05": 5,
            "5.0": 5,
            "4.7": 4,
            "-0.5": 0,
            "0" * 30 + "3": 3,
        },
        **dict.fromkeys(
            [
                "",
                " ",
                "x",
                "+",
                ".5",
                "1e0",
                "5\n",
                "\t5",
                "5 stars",
                "٥",
                "3000000000",
                None,
            ]
        ),
    },
    "total_votes": {
        "3000000000": 3_000_000_000,
        "-1": -1,
        "2.9": 2,
        "1,204": 0,
        "9" * 20: 0,
        "": 0,
        None: 0,
    },
    "review_date": {
        **dict.fromkeys(
            ["2015-08-01", "2015-8-1", " 2015-08-01 ", "2015-8", "2015-08-01T9:00"],
            date(2015, 8, 1),
        ),
        **{"2015": date(2015, 1, 1), "2016-02-29 or\nso": date(2016, 2, 29)},
        **dict.fromkeys(
            [
                "2015-02-29",
                "0000-01-01",
                "20150801",
                "2015-08 x",
                "2015-08-01\t",
                "+2015-08-01",
                "",
                None,
            ]
        ),
    },
    "vine": {"Y": True, **dict.fromkeys(["N", "y", "Y ", "Yes", "", None], False)},
    "review_headline": {" ": " ", "NULL": "NULL", "": "[No Title]", None: "[No Title]"},
    "customer_id": {"00042": "00042", "": None},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("column", PARSING_CASES)
def test_parsing_casts_values_and_applies_defaults(spark, column, ansi):
    raw_df = make_df(
        spark,
        "raw_reviews",
        [raw_record(**{column: text}) for text in PARSING_CASES[column]],
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_rows = (
            curation.parse_with_defaults(raw_df.selectExpr("*", f"{column} AS text"))
            .select("text", column)
            .collect()
        )
    assert dict(parsed_rows) == PARSING_CASES[column]


def test_valid_record_produces_curated_row(spark):
    curated_df = curation.curate(make_df(spark, "raw_reviews", [raw_record()]), NOON)
    assert curated_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in CURATED_SCHEMA
    ]
    [row] = curated_df.toArrow().to_pylist()
    assert (
        row["helpful_ratio"],
        row["verified_purchase"],
        row["etl_processed_at"],
    ) == (0.75, True, NOON)


def test_helpful_ratio_is_uncapped_and_null_without_votes(spark):
    votes = {"over": ("5", "4"), "none": ("2", "0")}
    records = [
        raw_record(review_id=name, helpful_votes=h, total_votes=t)
        for name, (h, t) in votes.items()
    ]
    ratios_df = curation.curate(make_df(spark, "raw_reviews", records)).select(
        "review_id", "helpful_ratio"
    )
    assert dict(ratios_df.collect()) == {"over": 1.25, "none": None}


def test_rejected_record_reports_first_failed_rule(spark):
    cases = [
        ("missing_review_id", {"review_id": ""}),
        ("missing_customer_id", {"customer_id": None}),
        ("missing_product_id", {"product_id": ""}),
        ("missing_star_rating", {"star_rating": "five"}),
        ("missing_review_body", {"review_body": None}),
        ("star_rating_out_of_range", {"star_rating": "6"}),
        ("negative_helpful_votes", {"helpful_votes": "-1"}),
        ("negative_total_votes", {}),
    ]
    records = [
        raw_record(source_file=reason, total_votes="-3", **overrides)
        for reason, overrides in cases
    ]
    records.append(
        raw_record(review_body=" ", total_votes="-0.5", review_date="unknown")
    )
    rejected_rows = curation.get_rejected_records(
        make_df(spark, "raw_reviews", records)
    ).collect()
    assert [
        (row.reason, row.source_file, row.total_votes) for row in rejected_rows
    ] == [(r, r, "-3") for r, _ in cases]


def test_deduplication_keeps_preferred_record_regardless_of_input_order(spark):
    cases = {
        "valid": ({}, {"review_date": "2020-01-01", "star_rating": "0"}),
        "later": ({"review_date": "2016-01-01"}, {"total_votes": "99"}),
        "dated": (
            {"review_date": "1900-01-01"},
            {"review_date": None, "total_votes": "99"},
        ),
        "more votes": (
            {"total_votes": "10"},
            {"total_votes": "9", "helpful_votes": "9"},
        ),
        "more helpful": ({"helpful_votes": "4"}, {"customer_id": "1"}),
        "least text": ({"customer_id": "10"}, {"customer_id": "9"}),
        "not null": ({"marketplace": "ZZ"}, {"marketplace": None}),
        "false first": ({"vine": "N"}, {"vine": "Y"}),
    }
    preferred, duplicates = (
        [raw_record(review_id=name, **pair[i]) for name, pair in cases.items()]
        for i in (0, 1)
    )
    expected = sorted(
        curation.curate(make_df(spark, "raw_reviews", preferred), NOON).collect()
    )
    for records in (preferred + duplicates, duplicates + preferred):
        assert (
            sorted(
                curation.curate(make_df(spark, "raw_reviews", records), NOON).collect()
            )
            == expected
        )
