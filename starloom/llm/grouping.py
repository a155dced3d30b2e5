"""Split groups of any size into blocks that one task can compare, and label connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns
from starloom.operators.components import connected_components
from starloom.operators.lookup import Lookup, join_lookups
from starloom.storage.workspace import materialize, materialize_summary


def split_groups_into_blocks(
    members_df: DataFrame, group_key: str, member_key: str, num_blocks_expr: str
) -> DataFrame:
    """Hash-partition each group's members into `parts` blocks, adding the zero-based block index as `part`.

    `num_blocks_expr` is a SQL aggregate giving the number of blocks per group. `members_df` is read more than once.
    """
    block_counts_df = members_df.groupBy(group_key).agg(
        *alias_columns(parts=f"int(ceil({num_blocks_expr}))")
    )
    joined_df = join_lookups(
        members_df,
        Lookup(materialize_summary(block_counts_df.where("parts > 1")), group_key),
    ).fillna({"parts": 1})
    return joined_df.withColumn(
        "part", F.expr(f"int(pmod(xxhash64({member_key}), parts))")
    )


def find_component_min_ids(edges_df: DataFrame) -> DataFrame:
    """Return each `node` in the edges (`one`, `other`) with the `smallest` node ID in its connected component."""
    components_df = connected_components(edges_df)
    min_ids_df = materialize(
        components_df.groupBy("component").agg(*alias_columns(smallest="min(node)"))
    )
    return materialize(
        join_lookups(components_df, Lookup(min_ids_df, "component")).drop("component")
    )
