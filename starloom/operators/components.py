"""Connected components by iterative graph contraction.

Edges are split into partitions of bounded size. Each task finds the components in its partition and
labels each with its lowest-hash node. Edges are then rewritten in terms of those labels, and
self-loops are dropped. The hash seed changes on every iteration, as in randomized contraction
(Bögeholz, Brand and Todor, 2020), so the graph shrinks by a constant factor regardless of its shape: a
chain of n nodes takes O(log n) iterations, and the edges of a high-degree node are spread across
all partitions.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.functions.columns import alias_columns
from starloom.operators.lookup import Lookup, join_lookups
from starloom.storage.workspace import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign each node in the edge list (`one`, `other`) a `component`, identified by one of its nodes."""
    mappings = []
    for seed in itertools.count():
        canonical_edges = edges.where("one <> other").selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other"
        )
        edges = materialize(canonical_edges.distinct())
        num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
        mapping = materialize(_find_local_components(edges, num_partitions, seed))
        mappings.append(mapping)
        if num_partitions == 1:
            break
        endpoint_lookups = [
            Lookup(mapping.toDF(endpoint, f"new_{endpoint}"), endpoint)
            for endpoint in ("one", "other")
        ]
        edges = join_lookups(edges, *endpoint_lookups).selectExpr(
            "new_one AS one", "new_other AS other"
        )

    # Later mappings are smaller, so composing them in reverse joins the largest only once.
    components = mappings.pop()
    for mapping in reversed(mappings):
        joined_df = join_lookups(
            mapping, Lookup(components.toDF("component", "final"), "component")
        )
        components = materialize(
            joined_df.selectExpr("node", "coalesce(final, component) AS component")
        )
    return components


def _find_local_components(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Map each node to the lowest-hash node it is connected to within any single partition of the edges."""

    # Nested so that it is pickled by value and executors don't need to import this library.
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        partition = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(
            partition["one"].chunks + partition["other"].chunks
        ).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
        hashes[node_indices] = np.concatenate(
            [partition["one_hash"].to_numpy(), partition["other_hash"].to_numpy()]
        )

        hash_order = np.argsort(hashes)
        src, dst = np.split(np.argsort(hash_order)[node_indices], 2)
        root = np.arange(len(hash_order))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]

        nodes = endpoints.dictionary.take(hash_order)
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes.take(root),
                "root_hash": hashes[hash_order][root],
            }
        )

    partitioned_df = (
        edges.repartition(num_partitions, "one", "other")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    hashed_df = partitioned_df.selectExpr(
        "*",
        f"xxhash64({seed}, one) AS one_hash",
        f"xxhash64({seed}, other) AS other_hash",
    )
    node_type = dict(edges.dtypes)["one"]
    roots = hashed_df.mapInArrow(
        label_partition, f"node {node_type}, component {node_type}, root_hash bigint"
    )
    if num_partitions == 1:
        return roots.drop("root_hash")
    return roots.groupBy("node").agg(
        *alias_columns(component="min_by(component, root_hash)")
    )
