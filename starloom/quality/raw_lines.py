"""Audits of source files stored as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns
from starloom.functions.lines import (
    count_fields,
    get_field_by_name,
    split_fields,
    has_tabs_in_body,
    detect_header_drift,
    is_blank,
    repair_trailing_fields,
)
from starloom.operators.lookup import (
    Lookup,
    join_lookups,
    materialise_for_size_estimate,
)


def with_headers(lines: DataFrame) -> DataFrame:
    """Add the file's `header`, its line number `header_no`, and a `surplus_fields` count to each line."""
    header_positions = lines.groupBy("source_file").agg(
        *alias_columns(line_no="min(line_no)")
    )
    # This predicate is pushed down to the scan, which then skips nearly all of the text.
    header_candidates = lines.where(
        F.col("line_no") <= header_positions.selectExpr("max(line_no)").scalar()
    )
    header_aggs = alias_columns(
        header_no="min(line_no)", header="min_by(line_text, line_no)"
    )
    headers = header_candidates.groupBy("source_file").agg(*header_aggs)
    headers = materialise_for_size_estimate(
        headers.withColumn("header_fields", count_fields("header"))
    )
    joined = join_lookups(lines, Lookup(headers, "source_file", for_whole_texts=True))
    return joined.withColumn(
        "surplus_fields", count_fields("line_text") - F.col("header_fields")
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Report header drift and counts of records, blank lines and misaligned lines per file."""
    after_header = F.expr("line_no > header_no")
    blank = is_blank("line_text")
    flagged = with_headers(lines).withColumns(
        {"is_record": after_header & ~blank, "is_gap": after_header & blank}
    )
    aggs = alias_columns(
        record_count="count_if(is_record)",
        blank_lines="count_if(is_gap)",
        short_records="count_if(is_record AND surplus_fields < 0)",
        long_records="count_if(is_record AND surplus_fields > 0)",
        repeated_headers="count_if(is_record AND line_text = header)",
    )
    file_stats = flagged.groupBy("source_file", "header").agg(*aggs)
    return (
        file_stats.withColumn("names", split_fields("header"))
        .withColumns(detect_header_drift("names"))
        .drop("header", "names")
    )


def repair_misaligned(lines: DataFrame) -> DataFrame:
    """Return lines with more fields than their header, recovering body and date where it is safe."""
    misaligned = with_headers(lines).where("line_no > header_no AND surplus_fields > 0")
    parsed = misaligned.withColumns(
        {"names": split_fields("header"), "fields": split_fields("line_text")}
    )
    trailing_fields = repair_trailing_fields("names", "fields")
    output_columns = alias_columns(
        review_id=F.nullif(
            get_field_by_name("review_id", "names", "fields"), F.lit("")
        ),
        repaired="repaired",
        review_body=F.when(F.col("repaired"), trailing_fields["review_body"]),
        review_date=F.when(
            F.col("repaired"), trailing_fields["review_date"].try_cast("date")
        ),
    )
    flagged = parsed.withColumn("repaired", has_tabs_in_body("names", "fields"))
    return flagged.select("source_file", "line_no", "surplus_fields", *output_columns)
