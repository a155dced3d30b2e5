"""Skew-resistant joins against lookup tables with unique keys.

A lookup table is broadcast if its decoded size is within the session's broadcast threshold. Otherwise,
hot keys are salted across many tasks, and only the lookup rows for those keys are replicated.
Spark's own skew join handling can't be relied on here: it doesn't apply when one side of the join
comes directly from an aggregation.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import accumulate, compress, takewhile
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import estimate_row_bytes
from starloom.operators.skew import SALT_COLUMN, HotKeys, find_hot_keys
from starloom.session import cached, run_concurrently, get_shuffle_partitions
from starloom.storage.folders import Folder
from starloom.storage.workspace import materialize_summary, unique_name

# Decoded size in bytes worth broadcasting, even above the session threshold, to avoid shuffling full-text rows.
WIDE_ROW_BROADCAST_LIMIT = 32 << 20
BYTE_UNITS = ("", "k", "m", "g", "t", "p")
MAX_CACHED_SIZES = 256
LOOKUP_ALIAS = unique_name("_lookup")

_decoded_size_cache: dict[int, int] = {}


def get_broadcast_threshold(spark: SparkSession, for_whole_texts: bool = False) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if it allows none."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    threshold = int(number) * 1024 ** BYTE_UNITS.index(unit)
    return (
        max(threshold, WIDE_ROW_BROADCAST_LIMIT)
        if for_whole_texts and threshold >= 0
        else threshold
    )


def estimate_decoded_size(table: DataFrame, max_bytes: int) -> int | None:
    """Estimate a table's in-memory bytes. Return None without scanning if it has no files or they exceed `max_bytes`.

    Compressed size doesn't bound decoded size, so the rows are measured. The result is cached per query and input files.
    """
    spark = table.sparkSession
    files = sorted(table.inputFiles())
    running_totals = accumulate(Folder(spark, unquote(file)).size() for file in files)
    totals = list(takewhile(lambda total: total <= max_bytes, running_totals))
    if not files or len(totals) < len(files):
        return None
    cache_key = hash((table.semanticHash(), *files, *totals))
    size = _decoded_size_cache.get(cache_key)
    if size is None:
        if len(_decoded_size_cache) >= MAX_CACHED_SIZES:
            _decoded_size_cache.clear()
        size = _decoded_size_cache[cache_key] = (
            table.agg(F.sum(estimate_row_bytes(table.schema))).first()[0] or 0
        )
    return size


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's decoded size is known to be within the broadcast threshold."""
    return Lookup(table).fits()


def materialise_for_size_estimate(table: DataFrame) -> DataFrame:
    """Materialize a derived table so its own size can be measured, unless it is already known to be broadcastable.

    Writing an aggregate once to measure it may avoid shuffling the other side of a join.
    """
    return table if fits_broadcast(table) else materialize_summary(table)


class Lookup:
    """A lookup table with at most one row per key, and its join key columns.

    Set `for_whole_texts` when the other side's rows are so wide that a larger broadcast is cheaper than shuffling
    them. Pass `known_bytes` if the table's decoded size, or an upper bound on it, is already known.
    """

    def __init__(
        self,
        table: DataFrame,
        *on: str,
        null_matches_null: bool = False,
        for_whole_texts: bool = False,
        known_bytes: int | None = None,
    ):
        self.table = table
        self.on = on
        self._for_whole_texts = for_whole_texts
        self._known_bytes = known_bytes
        self._equals = "<=>" if null_matches_null else "="

    def fits(self) -> bool:
        threshold = get_broadcast_threshold(
            self.table.sparkSession, self._for_whole_texts
        )
        size = (
            estimate_decoded_size(self.table, threshold)
            if self._known_bytes is None
            else self._known_bytes
        )
        return size is not None and size <= threshold

    def join(self, rows: DataFrame, hot_keys: HotKeys | None, how: str) -> DataFrame:
        """Join with a salted shuffle join, or with a broadcast join if `hot_keys` is None."""
        if hot_keys is None:
            table, on = F.broadcast(self.table), self.on
        else:
            rows, table, on = (
                hot_keys.scatter(rows),
                hot_keys.replicate(self.table),
                hot_keys.join_columns,
            )
            if self.table.inputFiles():
                # Force a sort-merge join: the planner uses compressed file sizes and might otherwise broadcast the table.
                table = table.hint("merge")
        key_aliases = {column: f"{LOOKUP_ALIAS}_{column}" for column in on}
        join_condition = F.expr(
            " AND ".join(
                f"{column} {self._equals} {alias}"
                for column, alias in key_aliases.items()
            )
        )
        return rows.join(
            table.withColumnsRenamed(key_aliases), join_condition, how
        ).drop(SALT_COLUMN, *key_aliases.values())


def join_lookups(rows: DataFrame, *lookups: Lookup, how: str = "left") -> DataFrame:
    """Add each lookup table's non-key columns to `rows`, without fan-out.

    If a table is too large to broadcast, the join keys of `rows` are read twice, so `rows` should be a
    scan or otherwise cheap to compute. Large tables are joined first, while the rows are still narrow.
    """
    broadcast_lookups = list(
        compress(
            lookups,
            run_concurrently(rows.sparkSession, (lookup.fits for lookup in lookups)),
        )
    )
    shuffle_lookups = [lookup for lookup in lookups if lookup not in broadcast_lookups]
    for lookup, hot_keys in zip(
        shuffle_lookups, find_hot_keys(rows, [lookup.on for lookup in shuffle_lookups])
    ):
        rows = lookup.join(rows, hot_keys, how)
    for lookup in broadcast_lookups:
        rows = lookup.join(rows, None, how)
    return rows


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str, table_bytes: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that inner-joins `rows` to a lookup table of at most `table_bytes`.

    If that size is too large to broadcast, `rows` is shuffled, sorted and cached once for the duration
    of the context, so each join only shuffles its lookup table.
    """
    spark = rows.sparkSession
    if table_bytes <= get_broadcast_threshold(spark):
        yield lambda table: rows.join(F.broadcast(table), key)
        return
    [hot_keys] = find_hot_keys(rows, [[key]])
    on = hot_keys.join_columns
    with cached(
        hot_keys.scatter(rows)
        .repartition(get_shuffle_partitions(spark), *on)
        .sortWithinPartitions(*on)
    ) as cached_df:
        # Populate the cache: the planner only knows a cached DataFrame's partitioning once it has been computed.
        cached_df.count()
        yield lambda table: cached_df.join(
            hot_keys.replicate(table).hint("merge"), on
        ).drop(SALT_COLUMN)


def semi_join(
    rows: DataFrame, keys_df: DataFrame, key: str, for_whole_texts: bool = False
) -> DataFrame:
    """Return the rows whose key is in `keys_df`, handling skew. `keys_df` must have unique keys."""
    return join_lookups(
        rows,
        Lookup(keys_df.select(key), key, for_whole_texts=for_whole_texts),
        how="left_semi",
    )


def anti_join(
    rows: DataFrame, keys_df: DataFrame, key: str, for_whole_texts: bool = False
) -> DataFrame:
    """Return the rows whose key is not in `keys_df`, handling skew. `keys_df` must have unique keys."""
    return join_lookups(
        rows,
        Lookup(keys_df.select(key), key, for_whole_texts=for_whole_texts),
        how="left_anti",
    )


def with_existence_flags(
    rows: DataFrame, key_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a flag for each single-column table of unique keys, indicating whether it contains the row's key.

    If a table is too large to broadcast, the keys missing from it are computed first. There are usually
    few of them, so only distinct keys are shuffled rather than full rows.
    """
    lookups, flags = [], {}
    for flag, table in key_tables.items():
        [key] = table.columns
        if fits_broadcast(table):
            flags[flag] = F.col(flag).isNotNull()
        else:
            table = materialize_summary(
                rows.select(key).distinct().join(table, key, "left_anti")
            )
            flags[flag] = F.col(flag).isNull() & F.col(key).isNotNull()
        lookups.append(Lookup(table.withColumn(flag, F.lit(True)), key))
    return join_lookups(rows, *lookups).withColumns(flags)


def find_new_records(
    existing_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return the incoming records whose key is not in `existing_df`, which may be large and have duplicate keys.

    `incoming_df` must have unique keys and is read twice. If its keys are small enough to broadcast,
    `existing_df` is filtered during the scan and neither side is shuffled.
    """
    matched_keys = semi_join(
        existing_df.select(key), materialize_summary(incoming_df.select(key)), key
    )
    return anti_join(incoming_df, materialize_summary(matched_keys.distinct()), key)
