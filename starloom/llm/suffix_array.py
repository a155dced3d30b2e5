"""A distributed suffix array over many sequences, with longest common prefixes (LCP) and longest previous factors.

The sequences are concatenated in a table with one row per symbol:

    place        the symbol's global position; consecutive within a sequence
    symbol       any number
    size         the length of its sequence
    remaining    the length of the suffix from this position to the end of the sequence
"""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns
from starloom.operators.ranking import with_sequential_key
from starloom.operators.reshaping import union_all
from starloom.session import get_shuffle_partitions
from starloom.storage.workspace import materialize

SUFFIXES_PER_TASK = 1 << 16
UNLIMITED = 1 << 62


def suffix_array(symbols: DataFrame) -> DataFrame:
    """Return the 1-based `rank` of the suffix at each `place`, and its `lcp` with the previous suffix in rank order."""
    ranked = with_sequential_key(
        _rank_by_prefix_doubling(symbols), ["names", "place"], "rank"
    )
    predecessors = ranked.selectExpr(
        "rank + 1 AS rank",
        "place AS other",
        "names AS other_names",
        "remaining AS other_size",
    )
    # If `names` first differ in pass k, the prefixes differ within 2^k symbols.
    first_mismatch = "nullif(array_position(zip_with(names, other_names, (a, b) -> a = b), false), 0)"
    lcp_upper_bound = f"if(other IS NULL, 0, least(remaining, other_size, shiftleft(1L, int({first_mismatch} - 1)) - 1))"
    neighbours = ranked.join(predecessors, "rank", "left").selectExpr(
        "rank",
        "place",
        "place + remaining AS sequence",
        "other",
        f"{lcp_upper_bound} AS at_most",
    )
    return _with_lcp(neighbours, symbols)


def longest_previous_factors(
    suffixes: DataFrame, suffixes_per_task: int = SUFFIXES_PER_TASK
) -> DataFrame:
    """Return the `length` of the longest run starting at each `place` that also starts at an earlier position.

    Suffixes that share a run form a suffix array interval in which `lcp` is at least the run's length, and
    all but the earliest suffix in that interval are duplicates. Each task scans a block of the array. Only the
    earliest suffixes of intervals that touch a block boundary remain unresolved, and those few are reprocessed
    in larger blocks.
    """
    resolved, num_suffixes = [], suffixes.count()
    block_size = min(
        suffixes_per_task,
        num_suffixes // get_shuffle_partitions(suffixes.sparkSession) + 1,
    )
    while True:
        blocks = suffixes.select("rank", "place", "lcp").groupBy(
            F.expr(f"(rank - 1) div {block_size}")
        )
        matches = materialize(
            blocks.applyInArrow(
                _match_within_block,
                "rank bigint, place bigint, lcp bigint, length bigint",
            )
        )
        if block_size >= num_suffixes:
            return union_all([*resolved, matches]).select("place", "length")
        resolved.append(matches.where("lcp IS NULL"))
        suffixes = matches.where("lcp IS NOT NULL")
        max_block_rows = (
            suffixes.groupBy(F.expr(f"(rank - 1) div {block_size}"))
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        block_size *= max(suffixes_per_task // max_block_rows, 2)


def _rank_by_prefix_doubling(symbols: DataFrame) -> DataFrame:
    """Add the sort key `names`, which holds the ranks of each suffix's prefixes of 1, 2, 4, ... symbols.

    Ranks for 2n symbols come from sorting the distinct pairs of ranks for n (Manber and Myers, 1993), so a
    frequent run adds only one row to the sort. Ranks are attached with a regular join, whose skewed partitions are
    split by adaptive query execution. Each pass is materialized once, and a sequence drops out when the prefix
    length covers it.
    """
    active = symbols.selectExpr(
        "place", "size", "remaining", "array(bigint(symbol)) AS names"
    )
    finished = []
    max_length = symbols.agg(F.max("size")).first()[0] or 1
    for prefix_length in (1 << step for step in range((max_length - 1).bit_length())):
        lead_rank = f"lead(element_at(names, -1), {prefix_length}, 0) OVER (PARTITION BY place + remaining ORDER BY place)"
        pair_keys = {
            "front": "element_at(names, -1)",
            "goes_on": f"remaining > {prefix_length}",
            "back": lead_rank,
        }
        paired = materialize(active.select("*", *alias_columns(**pair_keys)))
        finished.append(paired.where(f"size <= {prefix_length}").select(active.columns))

        unfinished = paired.where(f"size > {prefix_length}")
        sorted_pairs = unfinished.select(*pair_keys).distinct().orderBy(*pair_keys)
        pair_ranks = sorted_pairs.withColumn("name", F.monotonically_increasing_id())
        reranked = unfinished.join(pair_ranks.hint("merge"), list(pair_keys))
        active = reranked.withColumn(
            "names", F.array_append("names", F.col("name"))
        ).select(active.columns)
    return union_all([*finished, active])


def _with_lcp(neighbours: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute the `lcp` of the suffix at each `place` with `other`, its predecessor in the suffix array.

    If the suffix at `place - 1` has predecessor `other - 1` and shares more than one symbol with it, the LCP
    is that pair's LCP minus 1. Only the remaining pairs are compared symbol by symbol, which takes O(n log n)
    comparisons in the worst case (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    sequence_window = "OVER (PARTITION BY sequence ORDER BY place)"
    is_reducible = f"coalesce(lag(at_most) {sequence_window} > 1 AND lag(other) {sequence_window} = other - 1, false)"
    neighbours = materialize(neighbours.withColumn("follows", F.expr(is_reducible)))

    offsets = neighbours.where("NOT follows AND at_most > 1").selectExpr(
        "*", "explode(sequence(1, at_most - 1)) AS step"
    )
    comparisons = offsets.selectExpr(
        "place", "step", "place + step AS here", "other + step AS there"
    )
    for join_key in ("here", "there"):
        comparisons = comparisons.join(
            symbols.selectExpr(f"place AS {join_key}", f"symbol AS symbol_{join_key}"),
            join_key,
        )
    mismatches = (
        comparisons.where("symbol_here <> symbol_there")
        .groupBy("place")
        .agg(*alias_columns(mismatch="min(step)"))
    )

    match_end = "if(follows, NULL, place + coalesce(mismatch, at_most))"
    lcp = f"last({match_end}, true) {sequence_window} - place AS lcp"
    return materialize(
        neighbours.join(mismatches, "place", "left").selectExpr("rank", "place", lcp)
    )


def _match_within_block(block: pa.Table) -> pa.Table:
    """Match each suffix with the nearest one on either side that starts earlier (Crochemore and Ilie, 2008).

    `length` is the longer of the two matches within the block. A suffix is unresolved if it could have a longer
    match outside the block, which always applies to the last one. Only unresolved suffixes keep an `lcp`,
    recomputed against the previous unresolved suffix.
    """
    block = block.sort_by("rank")
    positions = block["place"].to_pylist()
    lcps = block["lcp"].to_pylist()
    left_matches, lcps_to_start = _previous_smaller_lcps(positions, lcps)
    right_matches, lcps_to_end = (
        values[::-1]
        for values in _previous_smaller_lcps(positions[::-1], [UNLIMITED, *lcps[:0:-1]])
    )
    lengths = list(map(max, left_matches, right_matches))

    unresolved_lcps, min_lcp = [], UNLIMITED
    for lcp, length, boundary_lcp in zip(
        lcps, lengths, map(max, lcps_to_start, lcps_to_end)
    ):
        min_lcp = min(min_lcp, lcp)
        unresolved_lcps.append(min_lcp if boundary_lcp > length else None)
        min_lcp = UNLIMITED if boundary_lcp > length else min_lcp
    columns = {
        "lcp": pa.array(unresolved_lcps, pa.int64()),
        "length": pa.array(lengths, pa.int64()),
    }
    return pa.table({"rank": block["rank"], "place": block["place"], **columns})


def _previous_smaller_lcps(
    positions: list[int], lcps: list[int]
) -> tuple[list[int], list[int]]:
    """Return each suffix's LCP with the nearest preceding suffix at a smaller position, and the running minimum LCP."""
    stack, matches = [], []
    for position, lcp in zip(positions, lcps):
        while stack and stack[-1][0] > position:
            lcp = min(lcp, stack.pop()[1])
        matches.append(lcp if stack else 0)
        stack.append((position, lcp))
    return matches, list(accumulate(lcps, min))
