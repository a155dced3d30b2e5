"""Per-group ranks, correlation and least squares regression over frequency-weighted rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns

EXACT_DECIMAL_TYPE = "DECIMAL(38, 0)"


def with_centred_rank(
    df: DataFrame, group_col: str, weight_col: str, bucket_exprs: Mapping[str, str]
) -> DataFrame:
    """Add `<value>_rank` for each value column: its rank within the group minus the group's mean rank.

    Ties get their average rank. `bucket_exprs` maps each value column to a low-cardinality expression
    that is non-decreasing in that value. Rows are ranked within their bucket and offset by the
    cumulative weight of the lower buckets, so no task has to sort an entire group.
    """
    ranked_df = df
    for value_col, bucket_expr in bucket_exprs.items():
        group_window = f"PARTITION BY {group_col}"
        bucket_window = f"PARTITION BY {group_col}, _band ORDER BY {value_col}"
        sizes_df = df.groupBy(group_col, *alias_columns(_band=bucket_expr)).agg(
            *alias_columns(size=f"sum({weight_col})")
        )
        preceding_weight = f"sum(size) OVER ({group_window} ORDER BY _band) - size"
        offsets_df = sizes_df.selectExpr(
            group_col,
            "_band",
            f"{preceding_weight} - sum(size) OVER ({group_window}) / 2 AS _start",
        )
        cumulative_weight = f"sum({weight_col}) OVER ({bucket_window})"
        tied_weight = f"sum({weight_col}) OVER ({bucket_window} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
        bucketed_df = ranked_df.withColumn("_band", F.expr(bucket_expr)).join(
            offsets_df, [group_col, "_band"]
        )
        ranked_df = bucketed_df.selectExpr(
            *ranked_df.columns,
            f"_start + {cumulative_weight} - {tied_weight} / 2 AS {value_col}_rank",
        )
    return ranked_df


def weighted_correlation(x: str, y: str, weight_col: str) -> Column:
    """Return an aggregate expression for the weighted Pearson correlation, null if either column is constant."""

    def mean(expr: str) -> str:
        return f"(sum(double({weight_col}) * {expr}) / sum({weight_col}))"

    def covariance(left: str, right: str) -> str:
        return f"({mean(f'{left} * {right}')} - {mean(left)} * {mean(right)})"

    correlation = (
        f"try_divide({covariance(x, y)}, sqrt({covariance(x, x)} * {covariance(y, y)}))"
    )
    return F.expr(
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN {correlation} END"
    )


def fit_least_squares(
    df: DataFrame,
    group_col: str,
    features: Mapping[str, str],
    count_col: str,
    sum_col: str,
) -> DataFrame:
    """Fit a linear model per group on a few integer features, returning `intercept` and named coefficients.

    Each row represents `count_col` observations with identical features whose targets sum to `sum_col`.
    Moments are summed and centred in exact arithmetic, and the normal equations are solved by Cramer's
    rule. Coefficients are null if the system is singular. Singularity depends only on which feature
    combinations occur, so it is checked exactly using the much smaller unweighted moments.
    """
    xs = [f"CAST({expr} AS {EXACT_DECIMAL_TYPE})" for expr in features.values()]
    indices = range(len(xs))
    moments = {
        count_col: f"sum({count_col})",
        "mean_y": f"sum({sum_col}) / sum({count_col})",
    }
    for i in indices:
        moments[f"mean_{i}"] = f"double(sum({count_col} * {xs[i]})) / sum({count_col})"
        moments[f"xy_{i}"] = (
            f"double(sum({count_col}) * sum({sum_col} * {xs[i]}) - sum({sum_col}) * sum({count_col} * {xs[i]}))"
        )
    for i, j in combinations_with_replacement(indices, 2):
        moments[f"xx_{i}_{j}"] = (
            f"double({_centred_product_sql(xs[i], xs[j], count_col)})"
        )
        moments[f"shape_{i}_{j}"] = _centred_product_sql(xs[i], xs[j], "1")

    def build_symmetric_matrix(prefix: str) -> list[list[str]]:
        return [[f"{prefix}_{min(i, j)}_{max(i, j)}" for j in indices] for i in indices]

    xx = build_symmetric_matrix("xx")
    xy = [f"xy_{i}" for i in indices]
    divisor = f"CASE WHEN {_determinant_sql(build_symmetric_matrix('shape'))} <> 0 THEN {_determinant_sql(xx)} END AS divisor"
    cramer_matrices = {
        name: [*xx[:i], xy, *xx[i + 1 :]] for i, name in enumerate(features)
    }
    slopes = [
        f"try_divide({_determinant_sql(cramer_matrices[name])}, divisor) AS {name}"
        for name in features
    ]
    intercept = "mean_y - " + " - ".join(
        f"{name} * mean_{i}" for i, name in enumerate(features)
    )
    fitted_df = (
        df.groupBy(group_col)
        .agg(*alias_columns(**moments))
        .selectExpr("*", divisor)
        .selectExpr("*", *slopes)
    )
    return fitted_df.selectExpr(
        group_col, count_col, f"{intercept} AS intercept", *features
    )


def _centred_product_sql(left: str, right: str, weight: str) -> str:
    return f"sum({weight}) * sum({weight} * {left} * {right}) - sum({weight} * {left}) * sum({weight} * {right})"


def _determinant_sql(matrix: Sequence[Sequence[str]]) -> str:
    """Build SQL for the determinant of a small matrix of columns by cofactor expansion along the first row."""
    if len(matrix) == 1:
        return matrix[0][0]
    products = []
    for col_index, entry in enumerate(matrix[0]):
        minor = [[*row[:col_index], *row[col_index + 1 :]] for row in matrix[1:]]
        products.append(
            f"{'-' if col_index % 2 else '+'} {entry} * {_determinant_sql(minor)}"
        )
    return f"({' '.join(products)})"
