"""Helpers for building test documents. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.tables import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "class_id",
        "kept",
        "count",
        "first",
        "score",
        "features",
        "trusted",
        "language",
        "item_id",
        "text_hash",
        "runs",
    ),
    *(
        "whole",
        "cut",
        "place",
        "line",
        "serial",
        "start",
        "ids",
        "shard",
        "content",
        "copies",
        "piece",
        "turns",
    ),
    *("_salt", "_place", "_draw", "_lookup_doc_id"),
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\0\x1c\x85 ",
    "É İ ẞ ΟΔΟΣ é 中文 \U0001f600",
    "it's  I'll\r\n'l",
]


def random_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    ]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(random_words(rng, num_words, alphabet))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced by new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1) + "q"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition (`doc_id`, `text`) DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_small_df(spark, list(rows), "doc_id bigint, text string").repartition(3)
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
