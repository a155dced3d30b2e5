"""Near-duplicate document clustering with ProbMinHash LSH banding and exact verification.

Candidate pairs are never materialized. Documents that share a bucket are compared in tasks of bounded size,
which emit only the verified links that merge separate clusters:

1. Exact duplicates are linked to the copy with the smallest id, and only that copy is processed further.
2. Each document is compared with its anchor (the smallest id in any of its buckets) and with the other documents
   that have the same anchor. This resolves small groups. A very large group is partitioned into blocks in two
   different ways, which connects it at linear cost.
3. Where a bucket still spans several clusters and blocks, documents with too much unique content
   to match any other are pruned, and the rest are compared across block pairs.

As a result, every pair that shares a bucket is verified, proven to be below the threshold, or already in one cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns
from starloom.llm.grouping import find_component_min_ids, split_groups_into_blocks
from starloom.llm.prob_minhash import WeightedShingleSets
from starloom.llm.ragged import RaggedArray
from starloom.llm.tasks import select_document_texts, map_texts
from starloom.llm.words import SHINGLE_WORDS
from starloom.operators.lookup import Lookup, join_lookups, semi_join, anti_join
from starloom.operators.ranking import first_row_per_key
from starloom.operators.skew import find_hot_keys
from starloom.storage.workspace import materialize, materialize_summary

# Tolerances so that a similarity equal to the threshold matches despite rounding. Bounds are summed in float32.
ROUNDING, BOUND_ROUNDING = 1e-9, 1e-3


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity, LSH banding and block size settings for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_rows) ** bands: three in a
    million at the default threshold. The block limits bound task memory and do not affect which documents match.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 32
    band_rows: int = 5
    block_docs: int = 1024
    block_bytes: int = 4 << 20


def find_near_duplicate_clusters(
    docs: DataFrame, rules: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return each `doc_id` with its `class_id` (the smallest id in its connected component) and a `kept` flag.

    Two documents are linked if their lowercased word shingles, weighted by count, have a probability
    Jaccard similarity of at least the threshold. Texts are never truncated. A text shorter than a shingle
    matches only texts with the same words; null, empty and blank texts are duplicates of each other.
    Rows that share a `doc_id` are treated as one document, linked through any of their texts. Rows with a
    null id are excluded, other columns are ignored, and empty input gives an empty result.
    """
    texts = select_document_texts(docs).where("doc_id IS NOT NULL")
    clustered = _with_cluster_ids(
        texts.select("doc_id").distinct(), _cluster_linked_documents(texts, rules)
    )
    return clustered.selectExpr("doc_id", "class_id", "doc_id = class_id AS kept")


def drop_near_duplicates(
    docs: DataFrame, rules: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one representative row, with all its columns, per cluster from `find_near_duplicate_clusters`.

    If several rows share a retained `doc_id`, the one whose text sorts last is kept. All rows with a null id are kept.
    """
    texts = select_document_texts(docs).where("doc_id IS NOT NULL")
    duplicates = _cluster_linked_documents(texts, rules).where("doc_id <> class_id")
    deduplicated = anti_join(docs, duplicates, "doc_id", for_whole_texts=True)
    repeated_ids = materialize_summary(
        texts.groupBy("doc_id").count().where("count > 1")
    )
    if repeated_ids.isEmpty():
        return deduplicated
    versions = semi_join(deduplicated, repeated_ids, "doc_id").selectExpr(
        "doc_id", "struct(*) AS whole"
    )
    selected_versions = first_row_per_key(
        versions, "doc_id", ["whole.text DESC", "to_json(whole)"]
    ).select("whole.*")
    return anti_join(deduplicated, repeated_ids, "doc_id").union(selected_versions)


def _cluster_linked_documents(
    texts: DataFrame, rules: NearDuplicateConfig
) -> DataFrame:
    """Return the `doc_id` and `class_id` of every document with at least one link."""
    sketches = materialize(_compute_sketches(texts, rules))
    id_ranges = sketches.groupBy("fingerprint").agg(
        *alias_columns(first="min(doc_id)", last="max(doc_id)")
    )
    duplicate_lookup = Lookup(
        materialize_summary(id_ranges.where("first < last").drop("last")), "fingerprint"
    )
    exact_duplicates = join_lookups(
        sketches.select("doc_id", "fingerprint"), duplicate_lookup, how="inner"
    )
    exact_links = exact_duplicates.selectExpr("doc_id AS one", "first AS other")

    members = _find_bucket_collisions(
        materialize(first_row_per_key(sketches, "fingerprint", ["doc_id"]))
    )
    doc_anchors = materialize(
        members.groupBy("doc_id").agg(
            *alias_columns(lot="min(first)", n_bytes="max(n_bytes)")
        )
    )
    candidates = materialize(
        semi_join(texts, doc_anchors, "doc_id", for_whole_texts=True)
    )
    blocks = _assign_blocks(doc_anchors, rules)
    links = _verified_links(_plan_within_block_comparisons(blocks), candidates, rules)
    clusters = find_component_min_ids(links.union(exact_links)).toDF(
        "doc_id", "class_id"
    )

    unresolved = _get_unresolved_bucket_members(
        members, _with_cluster_ids(blocks, clusters)
    )
    if unresolved.isEmpty():
        return clusters
    high_overlap = materialize(
        _prune_low_overlap_documents(
            materialize(semi_join(candidates, _ids_of(unresolved), "doc_id")), rules
        )
    )
    assignments = _plan_cross_block_comparisons(
        materialize(semi_join(unresolved, _ids_of(high_overlap), "doc_id")), rules
    )
    return find_component_min_ids(
        _verified_links(assignments, high_overlap, rules).union(clusters)
    ).toDF("doc_id", "class_id")


def _compute_sketches(texts: DataFrame, rules: NearDuplicateConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> list:
        shingle_sets = WeightedShingleSets(batch["text"], rules.shingle_words)
        buckets = RaggedArray.of_matrix(
            shingle_sets.band_keys(rules.bands, rules.band_rows)
        )
        return [
            batch["doc_id"],
            shingle_sets.fingerprints(),
            pc.binary_length(batch["text"]),
            buckets.to_arrow(),
        ]

    return map_texts(
        texts,
        sketch_batch,
        "doc_id bigint, fingerprint binary, n_bytes bigint, buckets array<bigint>",
    )


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return one row per member of each multi-document bucket, with the bucket's smallest id as `first`."""
    members = sketches.selectExpr("doc_id", "n_bytes", "explode(buckets) AS bucket")
    buckets = members.groupBy("bucket").agg(
        *alias_columns(first="min(doc_id)", last="max(doc_id)")
    )
    shared_buckets = materialize_summary(buckets.where("first < last").drop("last"))
    return materialize(
        join_lookups(members, Lookup(shared_buckets, "bucket"), how="inner")
    )


def _assign_blocks(documents: DataFrame, rules: NearDuplicateConfig) -> DataFrame:
    """Split each `lot` group into `parts` blocks of bounded size and add each document's `block` id."""
    load_expr = (
        f"greatest(count(*) / {rules.block_docs}, sum(n_bytes) / {rules.block_bytes})"
    )
    return materialize(
        split_groups_into_blocks(documents, "lot", "doc_id", load_expr).withColumn(
            "block", F.xxhash64("lot", "part")
        )
    )


def _plan_within_block_comparisons(blocks: DataFrame) -> DataFrame:
    """Create a comparison group (`meeting`) for each block and its anchor document (`lot`).

    Where an anchor has several blocks, their documents are also regrouped by a second hash to connect the blocks.
    """
    rehashed = blocks.where("parts > 1").selectExpr(
        "doc_id", "xxhash64(lot, pmod(xxhash64(1, doc_id), parts), parts)"
    )
    assignments = (
        blocks.select("doc_id", "block")
        .union(blocks.select("lot", "block"))
        .union(rehashed)
    )
    return assignments.distinct().selectExpr(
        "doc_id", "doc_id AS class_id", "block AS meeting"
    )


def _with_cluster_ids(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    return documents.join(clusters, "doc_id", "left").withColumn(
        "class_id", F.coalesce("class_id", "doc_id")
    )


def _ids_of(rows: DataFrame) -> DataFrame:
    return materialize(rows.select("doc_id").distinct())


def _get_unresolved_bucket_members(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return members of buckets spanning several clusters and blocks, with the smallest cluster id as `first`."""
    member_blocks = materialize(
        members.select("doc_id", "bucket").join(
            blocks.drop("lot", "part", "parts"), "doc_id"
        )
    )
    agg_exprs = alias_columns(
        first="min(class_id)",
        is_open="min(class_id) < max(class_id) AND min(block) < max(block)",
    )
    buckets = materialize_summary(
        member_blocks.groupBy("bucket").agg(*agg_exprs).where("is_open").drop("is_open")
    )
    return materialize(
        join_lookups(
            member_blocks.drop("block"), Lookup(buckets, "bucket"), how="inner"
        )
    )


def _prune_low_overlap_documents(
    texts: DataFrame, rules: NearDuplicateConfig
) -> DataFrame:
    """Keep documents whose total weight of shingles shared with other documents reaches the threshold.

    That weight is an upper bound on similarity, so the many documents that only quote a common passage are
    pruned with no false negatives.
    """

    def explode_shingle_weights(batch: pa.RecordBatch) -> list:
        shingle_sets = WeightedShingleSets(batch["text"], rules.shingle_words)
        return [
            shingle_sets.elements.values.view(np.int64),
            batch["doc_id"].take(shingle_sets.elements.owners()),
            shingle_sets.weights.values,
        ]

    weights = map_texts(
        texts, explode_shingle_weights, "shingle bigint, doc_id bigint, weight double"
    )
    shingle_stats = weights.groupBy("shingle").agg(
        *alias_columns(holders="count(*)", doc_id="min(doc_id)", weight="min(weight)")
    )
    unique_weights = shingle_stats.where("holders = 1").selectExpr(
        "doc_id", "-weight AS weight"
    )
    shared_weights = (
        unique_weights.union(texts.selectExpr("doc_id", "1D"))
        .groupBy("doc_id")
        .agg(*alias_columns(weight="sum(weight)"))
    )
    high_overlap = shared_weights.where(
        F.col("weight") >= rules.threshold - BOUND_ROUNDING
    )
    return semi_join(
        texts, materialize_summary(high_overlap.select("doc_id")), "doc_id"
    )


def _plan_cross_block_comparisons(
    members: DataFrame, rules: NearDuplicateConfig
) -> DataFrame:
    """Assign each document to comparison groups that pair its block with every block it shares a bucket with.

    A large cluster (marked by `clan`) gets dedicated blocks, since those need not be compared with each other.
    """
    agg_exprs = alias_columns(first="min(first)", n_bytes="max(n_bytes)")
    documents = materialize(members.groupBy("doc_id", "class_id").agg(*agg_exprs))
    large_clusters = (
        documents.groupBy("class_id").count().where(f"count > {rules.block_docs // 4}")
    )
    large_cluster_ids = materialize_summary(
        large_clusters.selectExpr("class_id", "class_id AS clan")
    )
    tagged = join_lookups(documents, Lookup(large_cluster_ids, "class_id"))
    doc_groups = materialize(
        tagged.withColumn(
            "lot", F.expr("xxhash64(clan IS NULL, coalesce(clan, first))")
        )
    )
    blocks = _assign_blocks(doc_groups, rules).select(
        "doc_id", "class_id", "clan", "block"
    )

    member_blocks = materialize(
        members.select("doc_id", "bucket").join(blocks, "doc_id")
    )
    bucket_blocks = materialize(
        member_blocks.selectExpr(
            "bucket", "clan AS other_clan", "block AS other"
        ).distinct()
    )
    [hot_keys] = find_hot_keys(member_blocks, [["bucket"]])
    block_pairs = hot_keys.scatter(member_blocks).join(
        hot_keys.replicate(bucket_blocks), hot_keys.join_columns
    )
    group_id_expr = "xxhash64(least(block, other), greatest(block, other)) AS meeting"
    return (
        block_pairs.where("clan IS NULL OR NOT clan <=> other_clan")
        .selectExpr("doc_id", "class_id", group_id_expr)
        .distinct()
    )


def _verified_links(
    seats: DataFrame, texts: DataFrame, rules: NearDuplicateConfig
) -> DataFrame:
    """Verify similarity within each comparison group and return a spanning forest of links between its clusters.

    `seats` assigns documents to comparison groups, identified by the `meeting` column.
    """

    def verify_group(group: pa.Table) -> pa.Table:
        shingle_sets = WeightedShingleSets(
            group["text"].combine_chunks(), rules.shingle_words
        )
        candidate_mask = np.tril(
            shingle_sets.similarity_ceilings() >= rules.threshold - BOUND_ROUNDING, -1
        )
        cluster_ids = group["class_id"].to_numpy().copy()
        links = []
        for i in np.flatnonzero(candidate_mask.any(axis=1)):
            candidates = np.flatnonzero(candidate_mask[i])
            while len(
                candidates := candidates[cluster_ids[candidates] != cluster_ids[i]]
            ):
                if (
                    shingle_sets.similarity(i, candidates[0])
                    >= rules.threshold - ROUNDING
                ):
                    links.append((i, candidates[0]))
                    cluster_ids[cluster_ids == cluster_ids[i]] = cluster_ids[
                        candidates[0]
                    ]
                candidates = candidates[1:]
        id_pairs = group["doc_id"].to_numpy()[np.array(links, np.int64).reshape(-1, 2)]
        return pa.table({"one": id_pairs[:, 0], "other": id_pairs[:, 1]})

    return (
        seats.join(texts.hint("merge"), "doc_id")
        .groupBy("meeting")
        .applyInArrow(verify_group, "one bigint, other bigint")
    )
