"""Find near-duplicate embeddings using multi-index Hamming search, then rerank with the original vectors.

Codes that differ in few bits match exactly on at least one substring (Norouzi, Punjani and Fleet, 2012), so each
substring keys one hash table, implemented as a shuffle. Only keys are shuffled at first; vectors are fetched only
for buckets with multiple members. Large buckets are compared in tiles of bounded size. Instead of pairs, a tile
emits each vector's degree and one vector it is connected to. Exact duplicates are searched only once, and the
dense core of a near-duplicate cluster forms a clique, whose members need no pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns
from starloom.llm.binary_codes import BinaryCoder, fit_coder, to_unit_vectors
from starloom.llm.grouping import find_component_min_ids
from starloom.llm.ragged import RaggedArray
from starloom.llm.tasks import bounded_sample, map_batches
from starloom.llm.vector_cliques import find_cliques, count_clique_edges
from starloom.operators.lookup import Lookup, join_lookups, semi_join
from starloom.operators.ranking import first_row_per_key
from starloom.storage.workspace import materialize, materialize_summary

# Extra key bits beyond those needed to enumerate the vectors, to keep random collisions rare.
SPARE_BITS = 4
VECTORS_PER_STEP = 1024


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Similarity threshold and search settings for embedding deduplication.

    `recall` is the probability of finding a pair that just meets the threshold; it is higher for closer pairs.
    The codes are trained on at most `sample_size` vectors, but all vectors are indexed. Clique detection runs
    on buckets with more than `crowd_vectors` members; pairwise comparison is cheaper for smaller buckets.
    """

    threshold: float = 0.98
    recall: float = 0.999
    sample_size: int = 4000
    block_vectors: int = 512
    crowd_vectors: int = 4096


def find_embedding_components(
    embeddings_df: DataFrame, rules: EmbeddingDedupConfig = EmbeddingDedupConfig()
) -> DataFrame:
    """Return each `vec_id` with its degree (`n_links`), smallest connected ID (`component_id`) and `kept` flag.

    Two rows share an edge if they have the same `label`, the same `embedding` dimension, and a double-precision
    cosine similarity of at least the threshold. Rows with a null label have no edges, nor do vectors that are
    null, empty, all zeros or contain a null or non-finite value. Rows are deduplicated by `vec_id`, using one
    valid row per ID, and rows with a null ID are dropped. Other columns are ignored, and empty input produces
    an empty result.
    """
    keyed_df = embeddings_df.where("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS vec_id", "label", "embedding"
    )
    vectors_df = _prepare_valid_vectors(keyed_df)
    encoded_df = materialize(
        first_row_per_key(
            _with_bucket_keys(vectors_df, _fit_coder_on_sample(vectors_df, rules)),
            "vec_id",
            ["content"],
        )
    )
    representatives_df = (
        encoded_df.groupBy("content")
        .agg(*alias_columns(vec_id="min(vec_id)", copies="count(*)"))
        .drop("content")
    )
    distinct_df = materialize(encoded_df.join(representatives_df, "vec_id"))

    edges_df = materialize(_find_similarity_edges(distinct_df, vectors_df, rules))
    degrees_df = edges_df.groupBy("vec_id").agg(*alias_columns(n_links="sum(n_links)"))
    components_df = find_component_min_ids(
        edges_df.selectExpr("vec_id AS one", "root AS other")
    ).toDF("vec_id", "smallest")
    content_stats_df = (
        distinct_df.join(degrees_df, "vec_id", "left")
        .join(components_df, "vec_id", "left")
        .selectExpr(
            "content",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
            "coalesce(smallest, vec_id) AS smallest",
        )
    )
    duplicates_lookup = Lookup(
        materialize_summary(content_stats_df.where("n_links > 0")), "content"
    )
    duplicates_df = join_lookups(
        encoded_df.select("vec_id", "content"), duplicates_lookup, how="inner"
    )
    all_ids_df = (
        keyed_df.select("vec_id").distinct().join(duplicates_df, "vec_id", "left")
    )
    result_df = all_ids_df.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(smallest, vec_id) AS component_id",
    )
    return result_df.withColumn("kept", F.expr("vec_id = component_id"))


def _prepare_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with a label and a finite, nonzero vector, and add a 128-bit hash of both as `content`."""
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid_df = df.where(
        f"label IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    hash_exprs = (
        f"lpad(hex(xxhash64({seed}, label, embedding)), 16, '0')" for seed in (1, 2)
    )
    return valid_df.withColumn("content", F.expr(f"unhex({' || '.join(hash_exprs)})"))


def _find_similarity_edges(
    encoded_df: DataFrame, vectors_df: DataFrame, rules: EmbeddingDedupConfig
) -> DataFrame:
    """Return (`vec_id`, `n_links`, `root`) rows that together count each edge once per endpoint."""
    entries_df = encoded_df.selectExpr(
        "vec_id", "scope", "posexplode(keys) AS (table, key)"
    ).selectExpr("vec_id", "table", "xxhash64(scope, table, key) AS bucket")
    bucket_sizes_df = entries_df.groupBy("bucket").agg(*alias_columns(size="count(*)"))
    candidate_buckets_df = materialize_summary(bucket_sizes_df.where("size > 1"))
    members_df = materialize(semi_join(entries_df, candidate_buckets_df, "bucket"))
    candidates_df = materialize_summary(
        encoded_df.join(members_df.select("vec_id").distinct(), "vec_id")
    )
    joined_df = join_lookups(
        vectors_df,
        Lookup(candidates_df, "vec_id", "content", for_whole_texts=True),
        how="inner",
    )
    candidate_vectors_df = first_row_per_key(joined_df, "vec_id", ["copies"])

    large_buckets_df = candidate_buckets_df.where(f"size > {rules.crowd_vectors}")
    if large_buckets_df.isEmpty():
        return _find_edges_in_tiles(
            members_df.withColumn("clique", F.expr("bigint(NULL)")),
            candidate_vectors_df,
            rules,
        )
    candidate_vectors_df = materialize(candidate_vectors_df)
    cliques_df = find_cliques(
        _assign_candidate_clusters(
            semi_join(members_df, large_buckets_df, "bucket"), candidate_vectors_df
        ),
        rules.threshold,
    )
    with_cliques_df = materialize(
        members_df.join(cliques_df.drop("copies"), "vec_id", "left")
    )
    return _find_edges_in_tiles(with_cliques_df, candidate_vectors_df, rules).union(
        count_clique_edges(cliques_df)
    )


def _assign_candidate_clusters(
    members_df: DataFrame, vectors_df: DataFrame
) -> DataFrame:
    """Derive each vector's cluster (`crowd`) from the minimum ID hash in its buckets, which near-duplicates share."""
    bucket_leaders_df = materialize_summary(
        members_df.groupBy("bucket").agg(*alias_columns(leader="min(xxhash64(vec_id))"))
    )
    vector_leaders_df = (
        join_lookups(members_df, Lookup(bucket_leaders_df, "bucket"))
        .groupBy("vec_id")
        .agg(*alias_columns(leader="min(leader)"))
    )
    clusters_df = vector_leaders_df.join(vectors_df.hint("merge"), "vec_id")
    return materialize(
        clusters_df.selectExpr(
            "vec_id", "copies", "embedding", "xxhash64(scope, leader) AS crowd"
        )
    )


def split_buckets_into_blocks(members_df: DataFrame, block_size: int) -> DataFrame:
    """Split buckets into blocks, adding each member's block index (`part`) and number of blocks to compare (`faced`).

    In a multi-block bucket, each clique gets its own range of `skipped` blocks starting at `first_part`. Clique
    members are compared only against blocks outside that range, and are dropped if there are none.
    """
    group_sizes_df = members_df.groupBy("bucket", "clique").agg(
        *alias_columns(size="count(*)")
    )
    block_counts_df = group_sizes_df.selectExpr(
        "*", f"int(ceil(size / {block_size})) AS parts"
    ).selectExpr(
        "*",
        "sum(size) OVER (PARTITION BY bucket) AS bucket_size",
        "int(sum(parts) OVER (PARTITION BY bucket)) AS all_parts",
        "int(sum(parts) OVER (PARTITION BY bucket ORDER BY clique) - parts) AS first_part",
    )
    layouts_df = materialize_summary(
        block_counts_df.where(f"bucket_size > {block_size}").drop("size", "bucket_size")
    )
    joined_df = join_lookups(
        members_df, Lookup(layouts_df, "bucket", "clique", null_matches_null=True)
    )
    with_skipped_df = joined_df.withColumn(
        "skipped", F.expr("if(clique IS NULL, 0, coalesce(parts, 0))")
    )
    filled_df = with_skipped_df.fillna({"parts": 1, "all_parts": 1, "first_part": 0})
    block_columns = alias_columns(
        part="first_part + int(pmod(xxhash64(vec_id), parts))",
        faced="all_parts - skipped",
    )
    return filled_df.select("*", *block_columns).where("faced > 0")


def _find_edges_in_tiles(
    members_df: DataFrame, vectors_df: DataFrame, rules: EmbeddingDedupConfig
) -> DataFrame:
    """Find edges that are not internal to a `clique`. Count each pair only in the first table where it collides."""

    def rerank_tile(key: tuple, tile: pa.Table) -> pa.Table:
        _, table_index, low_block, high_block = (value.as_py() for value in key)
        embeddings = RaggedArray.from_arrow(tile["embedding"].combine_chunks())
        unit_vectors = to_unit_vectors(embeddings, embeddings.sizes().max())
        dimensions = embeddings.sizes()
        labels = tile["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        block_ids = tile["part"].to_numpy()
        is_comparable = (labels[:, None] == labels) & (
            dimensions[:, None] == dimensions
        )
        cliques = (
            tile["clique"]
            .combine_chunks()
            .dictionary_encode()
            .indices.fill_null(-1)
            .to_numpy()
        )
        is_comparable &= (cliques[:, None] != cliques) | (cliques < 0)
        adjacency = np.triu(
            is_comparable & (unit_vectors @ unit_vectors.T >= rules.threshold), 1
        )
        if low_block != high_block:
            adjacency &= block_ids[:, None] != block_ids
        src, dst = np.nonzero(adjacency)
        for keys in (
            RaggedArray.from_arrow(tile["keys"].combine_chunks())
            .values.reshape(len(tile), -1)
            .T[:table_index]
        ):
            is_new = keys[src] != keys[dst]
            src, dst = src[is_new], dst[is_new]

        ids = tile["vec_id"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        degrees = np.bincount(
            np.append(src, dst), copy_counts[np.append(dst, src)], len(ids)
        ).astype(np.int64)
        return pa.table(
            {
                "vec_id": ids,
                "n_links": degrees,
                "root": ids[_find_component_roots(len(ids), src, dst)],
            }
        ).filter(degrees > 0)

    blocks_df = split_buckets_into_blocks(members_df, rules.block_vectors).join(
        vectors_df.hint("merge"), "vec_id"
    )
    replicated_df = blocks_df.selectExpr("*", "explode(sequence(0, faced - 1)) AS turn")
    comparison_columns = ("vec_id", "copies", "clique", "label", "embedding", "keys")
    tile_members_df = replicated_df.selectExpr(
        *comparison_columns,
        "bucket",
        "table",
        "part",
        "turn + if(turn < first_part, 0, skipped) AS facing",
    )
    tiles = tile_members_df.groupBy(
        "bucket", "table", F.least("part", "facing"), F.greatest("part", "facing")
    )
    return tiles.applyInArrow(rerank_tile, "vec_id bigint, n_links bigint, root bigint")


def _fit_coder_on_sample(
    vectors_df: DataFrame, rules: EmbeddingDedupConfig
) -> BinaryCoder:
    """Fit a binary coder on a sample, using the sample's most common embedding dimension."""
    sample = bounded_sample(vectors_df.select("vec_id", "embedding"), rules.sample_size)
    embeddings = RaggedArray.from_arrow(sample["embedding"].combine_chunks())
    unit_vectors = (
        to_unit_vectors(embeddings, np.bincount(embeddings.sizes()).argmax())
        if len(sample)
        else np.ones((1, 1))
    )
    return fit_coder(
        unit_vectors,
        vectors_df.count().bit_length() + SPARE_BITS,
        rules.threshold,
        rules.recall,
    )


def _with_bucket_keys(vectors_df: DataFrame, coder: BinaryCoder) -> DataFrame:
    broadcast_coder = vectors_df.sparkSession.sparkContext.broadcast(vars(coder))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        local_coder = BinaryCoder(**broadcast_coder.value)
        for batch in batches:
            for offset in range(0, len(batch), VECTORS_PER_STEP):
                sub_batch = batch.slice(offset, VECTORS_PER_STEP)
                keys = local_coder.keys(
                    to_unit_vectors(
                        RaggedArray.from_arrow(sub_batch["embedding"]),
                        len(local_coder.centre),
                    )
                )
                yield [
                    sub_batch["vec_id"],
                    sub_batch["content"],
                    sub_batch["scope"],
                    RaggedArray.of_matrix(keys).to_arrow(),
                ]

    scoped_df = vectors_df.selectExpr(
        "vec_id", "content", "xxhash64(label, size(embedding)) AS scope", "embedding"
    )
    return map_batches(
        scoped_df,
        encode_batches,
        "vec_id bigint, content binary, scope bigint, keys array<bigint>",
    )


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given the edges (`src`, `dst`)."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
