"""Find cliques in clusters of near-duplicate vectors without pairwise comparisons.

Angular distance satisfies the triangle inequality, so all vectors within half the threshold angle of a centroid
form a clique. This requires one cosine similarity per vector, regardless of cluster size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.functions.columns import alias_columns
from starloom.llm.binary_codes import to_unit_vectors
from starloom.llm.ragged import RaggedArray
from starloom.llm.tasks import map_batches
from starloom.operators.lookup import Lookup, join_lookups
from starloom.storage.workspace import materialize, materialize_summary

# Well above cosine rounding error. Vectors this close to the boundary fall back to pairwise comparison.
MARGIN = 1e-9


def find_cliques(clusters: DataFrame, threshold: float) -> DataFrame:
    """Return `vec_id`, `copies` and `clique` for rows whose `embedding` is near the centroid of their cluster (`crowd`)."""
    min_similarity = math.sqrt((1 + threshold) / 2) + MARGIN

    def filter_near_centroid(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            vectors = RaggedArray.from_arrow(batch["embedding"])
            centroids = RaggedArray.from_arrow(batch["centre"])
            dimension = centroids.sizes().max()
            similarities = (
                to_unit_vectors(vectors, dimension)
                * to_unit_vectors(centroids, dimension)
            ).sum(axis=1)
            yield batch.select(["vec_id", "copies", "crowd"]).filter(
                similarities >= min_similarity
            ).columns

    with_centroids = join_lookups(
        clusters,
        Lookup(_compute_centroids(clusters), "crowd", for_whole_texts=True),
        how="inner",
    )
    return materialize(
        map_batches(
            with_centroids,
            filter_near_centroid,
            "vec_id bigint, copies bigint, clique bigint",
        )
    )


def count_clique_edges(cliques: DataFrame) -> DataFrame:
    """For each `vec_id`, return its number of clique neighbours including their copies (`n_links`) and the minimum id (`root`)."""
    totals = materialize_summary(
        cliques.groupBy("clique").agg(
            *alias_columns(total="sum(copies)", root="min(vec_id)")
        )
    )
    return join_lookups(cliques, Lookup(totals, "clique")).selectExpr(
        "vec_id", "total - copies AS n_links", "root"
    )


def _compute_centroids(clusters: DataFrame) -> DataFrame:
    """Sum the unit vectors of each `crowd` into an unnormalized centroid, `centre`, using map-side partial aggregation."""

    def sum_by_cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            vectors = RaggedArray.from_arrow(batch["embedding"])
            cluster_ids, cluster_indices = np.unique(
                batch["crowd"].to_numpy(), return_inverse=True
            )
            sums = np.zeros((len(cluster_ids), vectors.sizes().max()))
            np.add.at(sums, cluster_indices, to_unit_vectors(vectors, sums.shape[1]))
            yield [cluster_ids, RaggedArray.of_matrix(sums).to_arrow()]

    partial_sums = map_batches(
        clusters.select("crowd", "embedding"),
        sum_by_cluster,
        "crowd bigint, sums array<double>",
    )
    by_axis = partial_sums.selectExpr(
        "crowd", "posexplode(sums) AS (axis, total)"
    ).groupBy("crowd", "axis")
    centroid_aggs = alias_columns(
        centre="sort_array(collect_list((axis, total))).total"
    )
    return materialize_summary(
        by_axis.agg(*alias_columns(total="sum(total)"))
        .groupBy("crowd")
        .agg(*centroid_aggs)
    )
