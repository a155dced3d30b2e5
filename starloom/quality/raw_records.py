"""Data profiling for raw records: column contents and how curation will transform them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import parsing
from starloom.functions.columns import column_names_array_sql, alias_columns
from starloom.operators import curation
from starloom.operators.lookup import semi_join, materialise_for_size_estimate
from starloom.operators.reshaping import unpivot_columns
from starloom.schemas import SOURCE_COLUMNS


def infer_schema(raw: DataFrame, min_percent: float = 95) -> DataFrame:
    """Profile the completeness, maximum length and inferred type of each source column.

    A type is inferred when at least `min_percent` of the non-empty values match it.
    """
    aggs = alias_columns(
        missing_count="count_if(value IS NULL OR value = '')",
        present_count="count_if(value <> '')",
        integer_count=F.count_if(parsing.is_plain_integer("value")),
        date_count=F.count(parsing.parse_iso_date("value")),
        flag_count=F.count(parsing.yes_no("value")),
        max_length="nullif(max(length(value)), 0)",
    )
    column_stats = (
        unpivot_columns(raw, SOURCE_COLUMNS, "value").groupBy("column_name").agg(*aggs)
    )
    expected = raw.sparkSession.sql(
        f"SELECT explode({column_names_array_sql(SOURCE_COLUMNS)}) AS column_name"
    )
    count_columns = [
        column for column in column_stats.columns if column.endswith("_count")
    ]
    profile = expected.join(column_stats, "column_name", "left").fillna(
        0, count_columns
    )

    count_col_by_type = {
        "bigint": "integer_count",
        "date": "date_count",
        "boolean": "flag_count",
    }
    when_clauses = " ".join(
        f"WHEN {count_col} > 0 AND {count_col} * 100 >= present_count * {min_percent} THEN '{data_type}'"
        for data_type, count_col in count_col_by_type.items()
    )
    return profile.selectExpr(
        "*", f"CASE {when_clauses} ELSE 'string' END AS inferred_type"
    )


def find_folder_category_conflicts(raw: DataFrame) -> DataFrame:
    """Count rows and files per (folder category, record category) pair, and flag whether the two match."""
    per_file = raw.groupBy(
        "source_file",
        *alias_columns(product_category=parsing.present_text("product_category")),
    ).count()
    category_pairs = per_file.groupBy(
        *alias_columns(
            folder_category=parsing.extract_category_from_path("source_file")
        ),
        "product_category",
    )
    match_sql = "coalesce(replace(folder_category, ' ', '_') = replace(product_category, ' ', '_'), false) AS agrees"
    return category_pairs.agg(
        *alias_columns(row_count="sum(count)", file_count="count(*)")
    ).selectExpr("*", match_sql)


def find_coerced_values(raw: DataFrame) -> DataFrame:
    """Report the values in valid records that curation silently coerces to a default or null."""
    replacements = {**curation.DEFAULTS, "review_date": None}

    def build_coercion_struct(column: str) -> Column:
        fields = alias_columns(
            column_name=F.lit(column),
            raw_value=parsing.present_text(f"raw_{column}"),
            replacement=F.lit(replacements[column]).cast("string"),
        )
        return F.when(F.col(column).isNull(), F.struct(*fields))

    records = curation.parse_records(
        raw.selectExpr("*", *(f"{column} AS raw_{column}" for column in replacements))
    )
    affected = records.where(
        " OR ".join(f"{column} IS NULL" for column in replacements)
    )
    annotated = curation.with_defaults(
        affected.withColumn(
            "coercions", F.array(*map(build_coercion_struct, replacements))
        )
    )
    coercions = (
        annotated.where(curation.IS_VALID)
        .selectExpr("inline(coercions)")
        .where("column_name IS NOT NULL")
    )
    return coercions.groupBy(*coercions.columns).agg(
        *alias_columns(row_count="count(*)")
    )


def find_duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Return duplicate review ids with their version counts and the columns that differ between versions.

    Duplicates are detected from the id column alone, so only their rows are compared. These are pre-aggregated
    to distinct files and distinct versions across all tasks before the final aggregation by id.
    """
    compare_columns = sorted(
        column for column in SOURCE_COLUMNS if column != "review_id"
    )
    rows_with_id = raw.where("review_id <> ''")
    duplicate_ids = materialise_for_size_estimate(
        rows_with_id.groupBy("review_id").count().where("count > 1").select("review_id")
    )
    grouping_sets = [["review_id", "source_file"], ["review_id", *compare_columns]]
    grouped = semi_join(rows_with_id, duplicate_ids, "review_id").groupingSets(
        grouping_sets, "review_id", "source_file", *compare_columns
    )
    pre_aggregated = grouped.agg(
        *alias_columns(rows="count(*)", is_version="grouping(source_file) = 1")
    )

    def build_column_diff_sql(column: str) -> str:
        partly_null = f"count({column}) NOT IN (0, count_if(is_version))"
        return f"if(min({column}) <> max({column}) OR {partly_null}, '{column}', NULL)"

    aggs = alias_columns(
        row_count="sum(rows) FILTER (WHERE is_version)",
        file_count="count_if(NOT is_version)",
        version_count="count_if(is_version)",
        differing_columns=f"concat_ws(',', {', '.join(map(build_column_diff_sql, compare_columns))})",
    )
    return pre_aggregated.groupBy("review_id").agg(*aggs)
