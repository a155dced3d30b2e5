"""Test data builders. All reviews, ids and malformed values are synthetic."""

from __future__ import annotations

import gzip
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.schemas import SOURCE_COLUMNS, TABLE_SCHEMAS

NOON = datetime(2024, 6, 1, 12, tzinfo=timezone.utc)
HEADER = "\t".join(SOURCE_COLUMNS)


def raw_record(**overrides) -> dict:
    return {
        "marketplace": "US",
        "customer_id": "42",
        "review_id": "R1",
        "product_id": "P1",
        "product_parent": "7",
        "product_title": "Lamp",
        "product_category": "Home Audio",
        "star_rating": "5",
        "helpful_votes": "3",
        "total_votes": "4",
        "vine": "N",
        "verified_purchase": "Y",
        "review_headline": "Bright",
        "review_body": "Works well.",
        "review_date": "2015-08-31",
        "source_file": "raw/product_category=Home_Audio/a.tsv",
        "landed_at": NOON,
        **overrides,
    }


def raw_line(columns: Sequence[str] = SOURCE_COLUMNS, **overrides) -> str:
    record = raw_record(**overrides)
    return "\t".join(record.get(column) or "" for column in columns)


def curated_row(**overrides) -> dict:
    typed_fields = {
        "review_date": date(2015, 8, 31),
        "star_rating": 5,
        "helpful_votes": 3,
        "total_votes": 4,
        "helpful_ratio": 0.75,
        "verified_purchase": True,
        "vine": False,
        "etl_processed_at": NOON,
    }
    return {**raw_record(), **typed_fields, **overrides}


def fact_row(**overrides) -> dict:
    foreign_keys = {
        "customer_key": 1,
        "product_key": 1,
        "date_key": 20150831,
        "category_key": 1,
    }
    return {
        **curated_row(),
        **foreign_keys,
        "verified_purchase_flag": True,
        "vine_flag": False,
        **overrides,
    }


def date_row(day: date) -> dict:
    return {
        "date_key": day.year * 10000 + day.month * 100 + day.day,
        "review_date": day,
        "year": day.year,
        "month": day.month,
        "day": day.day,
        "day_of_week": day.isoweekday() % 7 + 1,
        "quarter": (day.month + 2) // 3,
    }


def arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_part(
    folder: Path, file_stem: str, table_name: str, rows: Iterable[Mapping]
) -> str:
    """Write one Parquet file to a table's folder and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table_name, rows), folder / f"{file_stem}.parquet")
    return str(folder)


def write_tables(folder: Path, rows_by_table: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all declared tables and return the folder path. Tables missing from `rows_by_table` are empty."""
    for table_name in TABLE_SCHEMAS:
        write_part(folder, table_name, table_name, rows_by_table.get(table_name, []))
    return str(folder)


def write_raw_file(path: Path, *lines: str, line_end: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(line + line_end for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
TEXTS = [
    "a",
    "A",
    "a ",
    " ",
    "é",
    "é",
    "～",
    "\U0001f600",
    '"open',
    "back\\slash",
    "NULL",
    "",
    None,
]
NUMBERS = ["0", "1", "2", "2", "7", "5.0", " 3 ", "+4", "-0.5", "-1", "1e1", "1,204"]
NUMBERS += ["3000000000", "9" * 20, "x", "", None]
RATINGS = ["1", "2", "3", "4", "5"] * 6 + [
    "0",
    "6",
    "4.7",
    " 5 ",
    "05",
    "5\n",
    "٥",
    "3000000000",
    "five",
    "",
    None,
]
FLAGS = ["Y", "N", "Y", "N", "y", "Y ", "Yes", "", None]
DATES = ["2025-03-01"] * 4 + [
    "2025-3-1",
    " 2024-02-29 ",
    "2023-02-29",
    "2015",
    "2015-8",
    "2015-08-31T10:00",
    "2015-08-31 noon",
    "2015-08 noon",
    "0000-01-01",
    "1500-01-01",
    "20150831",
    "31/08/2015",
    "",
    None,
]
CATEGORIES = ["Home Audio"] * 3 + [
    "Cycling",
    "Garden",
    "garden",
    "Home_Audio",
    "\U0001f600" * 50,
    "x" * 51,
    "",
    None,
]
MARKETPLACES = ["US", "US", "UK", "US    ", "", None]
FILES = [
    "raw/product_category=Home_Audio/a.tsv.gz",
    "raw/product_category=Home_Audio/resent/b.tsv",
    "raw/product_category=Kids' [A+B] 100%41/{c}.tsv.gz",
    "raw/product_category=/d.tsv",
    "raw/loose.tsv.gz",
    "raw/product_category=Garden",
]
HEADERS = [
    SOURCE_COLUMNS,
    SOURCE_COLUMNS[::-1],
    ("language", "review_id ", *SOURCE_COLUMNS),
    tuple(column for column in SOURCE_COLUMNS if column != "vine"),
    ("star_rating", "", *SOURCE_COLUMNS),
    SOURCE_COLUMNS,
]


def generate_edge_case_tables(
    seed: int = 1, num_rows: int = 400
) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, respecting only not-null and uniqueness constraints.

    The data is skewed: hot keys account for about a third of the rows.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def sample_skewed(values: Sequence):
        return values[0] if rng.random() < 1 / 3 else choice(values)

    non_null_texts = [text for text in TEXTS if text is not None]
    review_ids = [f"R{i}" for i in range(num_rows // 2)] + ["r1", "R1 ", "R" * 21, ""]
    customer_ids = [str(i) for i in range(30)] + ["007", "c" * 21, *non_null_texts]
    product_ids = [f"P{i}" for i in range(25)] + ["p" * 51, *non_null_texts]
    parent_ids = [f"P{i}" for i in range(150)] + ["", None] * 200
    titles = [*TEXTS, "t" * 1000, "t" * 1000 + " "]
    review_dates = [
        date(2020, 1, 1) + timedelta(days=offset)
        for offset in (0, 1, 88, 89, 90, 365, 366, 1200, 1500)
    ]
    review_dates += [date(1500, 1, 1), date(2099, 12, 31)]
    landing_times = [
        datetime(2025, 3, 27, tzinfo=timezone.utc) + timedelta(hours=72 * step)
        for step in range(0, 120)
    ]
    etl_run_times = [
        datetime(2024, 12, 1, tzinfo=timezone.utc) + timedelta(hours=36 * step)
        for step in (-9, -1, 0, 1, 20, 21)
    ]

    def add_jitter(timestamp: datetime) -> datetime:
        return timestamp + timedelta(microseconds=choice([0, 0, 1, -1]))

    def generate_common_fields() -> dict:
        return {
            "review_id": sample_skewed(review_ids),
            "customer_id": sample_skewed(customer_ids),
            "product_id": sample_skewed(product_ids),
            "product_parent": choice(parent_ids),
            "product_title": choice(titles),
            "product_category": choice(CATEGORIES),
            "marketplace": choice(MARKETPLACES),
            "review_body": choice(TEXTS),
        }

    def generate_source_record() -> dict:
        raw_fields = {
            "star_rating": choice(RATINGS),
            "helpful_votes": sample_skewed(NUMBERS),
            "total_votes": sample_skewed(NUMBERS),
            "vine": choice(FLAGS),
            "verified_purchase": choice(FLAGS),
            "review_headline": choice(TEXTS),
            "review_date": choice(DATES),
        }
        return {**generate_common_fields(), **raw_fields, choice(SOURCE_COLUMNS): None}

    def generate_measures() -> dict:
        helpful = choice([0, 1, 1, 2, 5])
        total = choice([0, 0, 3, 4, 32, 160, 3_000_000_000])
        ratio = helpful / total if total and rng.random() < 0.9 else None
        rating = choice([0, 1, 2, 3, 4, 5, 5, 5, 6])
        return {
            "star_rating": rating,
            "helpful_votes": helpful,
            "total_votes": total,
            "helpful_ratio": ratio,
        }

    raw_rows = [
        {
            **generate_source_record(),
            "source_file": sample_skewed(FILES),
            "landed_at": add_jitter(choice(landing_times)),
        }
        for _ in range(num_rows)
    ]
    near_duplicates = [
        {**record, column: generate_source_record()[column]}
        for record in raw_rows[:12]
        for column in SOURCE_COLUMNS
    ]

    line_rows = []
    for file_index, (source_file, columns) in enumerate(zip(FILES, HEADERS)):
        lines = [
            raw_line(
                columns,
                **{**generate_source_record(), "star_rating": choice("123456x")},
            )
            for _ in range(num_rows // 8)
        ]
        bodies = ("a\tb", "\t\tb", "cut\rshort")
        lines += [
            raw_line(columns, review_id=f"S{file_index}", review_body=body)
            for body in bodies
        ]
        lines += [
            "",
            " \t ",
            "\t" * 20,
            "\t".join(columns),
            lines[0],
            lines[1][:9],
            lines[2] + "\t",
        ]
        rng.shuffle(lines)
        for line_no, text in enumerate(
            ["\t".join(columns), *lines], start=1 + 3 * (file_index % 2)
        ):
            landed_at = landing_times[file_index // 2 + line_no % 2]
            line_rows.append(
                {
                    "source_file": source_file,
                    "line_no": line_no,
                    "line_text": text,
                    "landed_at": landed_at,
                }
            )
    for source_file, lines in {
        "raw/only_header.tsv.gz": [HEADER],
        "raw/blank_header.tsv": ["", HEADER, raw_line()],
    }.items():
        for line_no, text in enumerate(lines, start=1):
            line_rows.append(
                {
                    "source_file": source_file,
                    "line_no": line_no,
                    "line_text": text,
                    "landed_at": landing_times[0],
                }
            )
    rng.shuffle(line_rows)

    curated_by_key = {}
    for _ in range(num_rows):
        row = {
            **generate_common_fields(),
            **generate_measures(),
            "review_headline": choice(non_null_texts),
            "review_date": choice([*review_dates, None]),
        }
        row.update(
            verified_purchase=rng.random() < 0.6,
            vine=rng.random() < 0.3,
            etl_processed_at=add_jitter(choice(etl_run_times)),
        )
        curated_by_key[row["review_id"], row["etl_processed_at"]] = row

    date_rows = [date_row(day) for day in review_dates[1:]]
    category_marketplaces = [
        ("Garden", None),
        ("Garden", None),
        ("Home Audio", "US"),
        ("Home Audio", "US    "),
    ]
    category_marketplaces += [("x" * 51, "UK"), ("", "")]
    surrogate_keys = [5_000_000_000, -3, 0, *range(7, 100, 4)]

    def to_fact_row(row: Mapping) -> dict:
        return {
            **row,
            "customer_key": sample_skewed([None, *surrogate_keys, 1]),
            "product_key": sample_skewed([*surrogate_keys, 1, None]),
            "date_key": choice([*(day["date_key"] for day in date_rows), 1, None]),
            "category_key": sample_skewed([*surrogate_keys[:7], None]),
            "verified_purchase_flag": row.get("verified_purchase", rng.random() < 0.6),
            "vine_flag": row.get("vine", rng.random() < 0.3),
        }

    fact_rows = [
        to_fact_row(
            {"review_id": sample_skewed(review_ids[40:]), **generate_measures()}
        )
        for _ in range(num_rows)
    ]
    fact_rows += [to_fact_row(row) for row in list(curated_by_key.values())[:60]] + [
        fact_row(review_id="wide", star_rating=40_000)
    ]
    return {
        "raw_reviews": raw_rows + near_duplicates + raw_rows[-20:],
        "raw_lines": line_rows,
        "curated_reviews": list(curated_by_key.values()),
        "fact_reviews": fact_rows + fact_rows[:20],
        "dim_date": date_rows,
        "dim_category": [
            {
                "category_key": key,
                "product_category": category,
                "marketplace": marketplace,
            }
            for key, (category, marketplace) in zip(
                surrogate_keys, category_marketplaces
            )
        ],
        "dim_product": [
            {**generate_common_fields(), "product_key": key, "product_id": product_id}
            for key, product_id in zip(surrogate_keys, product_ids[8:])
        ],
        "dim_customer": [
            {"customer_key": key, "customer_id": customer_id}
            for key, customer_id in zip(surrogate_keys, customer_ids[12:])
        ],
    }
