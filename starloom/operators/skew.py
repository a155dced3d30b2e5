"""Detect skewed join keys and mitigate the skew by salting."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.ranking import top_n_per_group
from starloom.session import get_shuffle_partitions
from starloom.storage.workspace import unique_name

SALT_COLUMN = unique_name("_salt")
# Fraction of rows sampled to estimate skew. Query results do not depend on which rows are sampled.
SAMPLE_FRACTION = 0.01
# Any key value outside the top 999 accounts for at most 0.1% of the rows.
MAX_HOT_KEYS = 999
# Hot key threshold and target size per salt, both as fractions of an average task's row count.
# Salted keys are assigned to tasks at random, so each must be small for the load to balance.
HOT_LOAD, PIECE_LOAD = 1 / 4, 1 / 16


@dataclass(frozen=True)
class HotKeys:
    """Skewed values of a join key, stored as a mapping from value hash to number of salts.

    If there are none, salting is skipped so downstream steps can reuse the join's partitioning.
    """

    on: Sequence[str]
    salts: Mapping[int, int]

    @property
    def join_columns(self) -> list[str]:
        return [*self.on, SALT_COLUMN] if self.salts else list(self.on)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Salt rows with hot keys using their source partition ID.

        This distributes even identical rows, and a retried task assigns the same salts.
        """
        return self._salted(df, "spark_partition_id() % {salts}")

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate lookup rows with hot keys once per salt."""
        return self._salted(lookup_df, "explode(sequence(0, {salts} - 1))")

    def _salted(self, df: DataFrame, salt_template: str) -> DataFrame:
        if not self.salts:
            return df
        key_hash = _key_hash(self.on)
        hot_hashes = ", ".join(f"{value}L" for value in self.salts)
        salt_map = f"map_from_arrays(array({hot_hashes}), array({', '.join(map(str, self.salts.values()))}))"
        return df.withColumn(
            SALT_COLUMN,
            F.expr(
                salt_template.format(
                    salts=f"if({key_hash} IN ({hot_hashes}), {salt_map}[{key_hash}], 1)"
                )
            ),
        )


def find_hot_keys(df: DataFrame, join_keys: Sequence[Sequence[str]]) -> list[HotKeys]:
    """Find the skewed values of each join key, including null, in one pass over the key columns."""
    if not join_keys:
        return []
    hashes_sql = (
        f"posexplode(array({', '.join(map(_key_hash, join_keys))})) AS (key, value)"
    )
    sample_df = df.sample(SAMPLE_FRACTION, seed=0).selectExpr(hashes_sql)
    counts_df = sample_df.groupingSets(
        [["key", "value"], ["key"]], "key", "value"
    ).count()
    # Each key's subtotal row (null `value`) sorts first, so it is collected with the most frequent values.
    top_counts = top_n_per_group(
        counts_df,
        ["key"],
        ["count DESC", "value NULLS FIRST"],
        MAX_HOT_KEYS + 1,
        "place",
    ).collect()
    num_partitions = get_shuffle_partitions(df.sparkSession)

    def compute_salt_counts(key_index: int) -> dict[int, int]:
        counts = {
            row["value"]: row["count"] for row in top_counts if row["key"] == key_index
        }
        loads = {
            value: num_partitions * count / counts[None]
            for value, count in counts.items()
            if value is not None
        }
        return {
            value: math.ceil(load / PIECE_LOAD)
            for value, load in loads.items()
            if load > HOT_LOAD
        }

    return [
        HotKeys(on, compute_salt_counts(key_index))
        for key_index, on in enumerate(join_keys)
    ]


def _key_hash(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(on)})"
