"""Detect benchmark contamination in documents using size-partitioned MinHash search and exact containment.

MinHash estimates Jaccard similarity, which is tiny between a short item and a long document even if the
document contains the entire item. Items are therefore partitioned by size, as in LSH Ensemble (Zhu, Nargesian,
Pu and Miller, 2016). Each partition is queried with overlapping document windows that are just long enough to
contain one of its items. This turns the containment threshold into a minimum Jaccard similarity that is
independent of document length. The corpus is scanned and never shuffled.

A verbatim passage leaks part of an item even if it is a small fraction of the whole. Passages are matched
exactly: every item passage is indexed by hash, and every document passage is looked up. Items shorter than one
shingle, and items in scripts without word spacing, are looked up the same way, each at its full length.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.functions.columns import alias_columns
from starloom.llm.ragged import RaggedArray, concat_ranges
from starloom.llm.tasks import WorkerCache, select_document_texts, map_texts, slices
from starloom.llm.words import (
    GOLDEN,
    SHINGLE_WORDS,
    extract_alphanumeric_words,
    hash_words,
    mix64,
    hash_shingles,
)
from starloom.operators.lookup import anti_join
from starloom.operators.reshaping import union_all
from starloom.storage.workspace import materialize_summary

MATCH_SCHEMA = "doc_id bigint, item_id bigint, containment double"
# Maximum shingles per item in the first size partition. The limit doubles for each subsequent partition.
MIN_PARTITION_SPAN = 4
# Estimated index overhead per item, excluding its text, and the number of shingles verified per batch.
ITEM_BYTES, VERIFIED_SHINGLES = 512, 1 << 20
# Matches one character of a script that is written without spaces between words.
UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}\p{Yi}\p{Javanese}]"


@dataclass(frozen=True)
class ContaminationConfig:
    """Match criteria and search settings for contamination detection.

    `miss_chance` is the false negative probability for an item that just meets the threshold within a passage no
    longer than itself. A benchmark larger than `index_bytes` is split into shards of about that size, which takes
    one corpus scan per shard and gives the same result. A match of `passage_words` consecutive words is always found.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    miss_chance: float = 1e-5
    index_bytes: int = 32 << 20
    passage_words: int = 13


class InvertedIndex:
    """An index from each hash to the items that contain it."""

    def __init__(self, hashes: np.ndarray, numbers: np.ndarray):
        keys, sizes = np.unique(hashes, return_counts=True)
        self._keys = pd.Index(keys)
        self._items = RaggedArray.of_sizes(numbers[np.argsort(hashes)], sizes)

    def hits(
        self, hashes: np.ndarray, doc_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of documents and items that share a hash, in batches of bounded size."""
        key_indices = self._keys.get_indexer(hashes)
        doc_indices, key_indices = np.unique(
            [doc_indices[key_indices >= 0], key_indices[key_indices >= 0]], axis=1
        )
        for batch_slice in slices(
            self._items.offsets[key_indices + 1] - self._items.offsets[key_indices],
            VERIFIED_SHINGLES,
        ):
            postings = self._items.take(key_indices[batch_slice])
            yield doc_indices[batch_slice][postings.owners()], postings.values


class ExactMatchIndex:
    """An exact-match index that stores each item as one shingle of all its tokens (see `_get_token_hashes`)."""

    def __init__(self, texts: pa.Array, numbers: np.ndarray):
        tokens = _get_token_hashes(texts.take(numbers))
        cumulative_sums = np.cumsum(
            _positional_hashes(
                tokens.values, concat_ranges(np.zeros_like(numbers), tokens.sizes())
            )
        )
        prefix_hashes = cumulative_sums - np.repeat(
            np.insert(cumulative_sums, 0, 0)[tokens.offsets[:-1]], tokens.sizes()
        )
        self._prefixes = pd.Index(prefix_hashes).unique()
        self._items = InvertedIndex(prefix_hashes[tokens.offsets[1:] - 1], numbers)

    def hits(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching text and item indices, extending an n-gram from each position while it is an item prefix."""
        if self._prefixes.empty:
            return
        tokens, length = _get_token_hashes(texts), 0
        starts = np.arange(len(tokens.values))
        doc_indices = tokens.owners()
        hashes = np.zeros_like(tokens.values)
        while len(starts):
            hashes += _positional_hashes(
                tokens.values[starts + length], np.array([length])
            )
            yield from self._items.hits(hashes, doc_indices)
            length += 1
            can_extend = (self._prefixes.get_indexer(hashes) >= 0) & (
                starts + length < tokens.offsets[doc_indices + 1]
            )
            starts = starts[can_extend]
            doc_indices = doc_indices[can_extend]
            hashes = hashes[can_extend]


class SizePartition:
    """A MinHash index of the items that have at most `span` shingles."""

    def __init__(
        self,
        item_shingles: RaggedArray,
        numbers: np.ndarray,
        span: int,
        rules: ContaminationConfig,
    ):
        self.span = span
        partition_shingles = item_shingles.take(numbers)
        min_size = partition_shingles.sizes().min()
        min_jaccard = (
            rules.threshold * min_size / (2 * span + (1 - rules.threshold) * min_size)
        )
        hash_count = math.ceil(math.log(rules.miss_chance) / math.log1p(-min_jaccard))
        self.hash_count, self._tables = hash_count, []
        for hash_index in range(hash_count):
            minhashes = np.minimum.reduceat(
                _permute_hashes(
                    partition_shingles.values.astype(np.uint32), hash_index
                ),
                partition_shingles.offsets[:-1],
            )
            keys, sizes = np.unique(minhashes, return_counts=True)
            self._tables.append(
                (
                    pd.Index(keys),
                    RaggedArray.of_sizes(numbers[np.argsort(minhashes)], sizes),
                )
            )

    def hits(
        self, hash_index: int, minhashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of windows and items with equal MinHash values under the given hash function."""
        keys, postings = self._tables[hash_index]
        key_indices = keys.get_indexer(minhashes)
        window_indices = np.flatnonzero(key_indices >= 0)
        matched_items = postings.take(key_indices[window_indices])
        return window_indices[matched_items.owners()], matched_items.values


class ContainmentIndex:
    """An index of benchmark items, partitioned by size, and of their passages."""

    def __init__(self, items: pa.Table, rules: ContaminationConfig):
        self._rules = rules
        self._ids = items["item_id"].combine_chunks()
        texts = items["text"].combine_chunks()
        words = _get_word_hashes(texts)
        self._items, _ = hash_shingles(words, rules.shingle_words).tally()
        passages, _ = hash_shingles(words, rules.passage_words).tally()
        self._passages = InvertedIndex(passages.values, passages.owners())
        sizes = self._items.sizes()
        has_unspaced_script = pc.match_substring_regex(
            texts, UNSPACED_SCRIPT_PATTERN
        ).to_numpy(zero_copy_only=False)
        self._wholes = ExactMatchIndex(
            texts,
            np.flatnonzero(((sizes == 0) | has_unspaced_script) & (words.sizes() > 0)),
        )
        spans = np.where(
            sizes > 0, 2 ** np.ceil(np.log2(np.maximum(sizes, MIN_PARTITION_SPAN))), 0
        ).astype(np.int64)
        self._partitions = [
            SizePartition(self._items, np.flatnonzero(spans == span), span, rules)
            for span in np.unique(spans)
            if span
        ]

    def matches(self, batch: pa.RecordBatch) -> list:
        """Return the `MATCH_SCHEMA` columns for a batch of documents."""
        words = _get_word_hashes(batch["text"])
        doc_shingles = hash_shingles(words, self._rules.shingle_words)
        passages = hash_shingles(words, self._rules.passage_words)
        passage_pairs = self._pairs(
            self._passages.hits(passages.values, passages.owners())
        )
        exact_pairs = self._pairs(self._wholes.hits(batch["text"]))
        pairs = reduce(
            np.union1d, (self._candidates(doc_shingles), passage_pairs, exact_pairs)
        )
        doc_indices, item_indices = np.divmod(pairs, max(len(self._items), 1))
        containment = np.ones(len(pairs))
        needs_verification = ~np.isin(pairs, exact_pairs)
        containment[needs_verification] = self._containment(
            doc_shingles,
            doc_indices[needs_verification],
            item_indices[needs_verification],
        )
        is_match = (containment >= self._rules.threshold) | np.isin(
            pairs, passage_pairs
        )
        return [
            batch["doc_id"].take(doc_indices[is_match]),
            self._ids.take(item_indices[is_match]),
            containment[is_match],
        ]

    def _pairs(self, hits: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Return the distinct (document, item) pairs, each encoded as one integer."""
        pairs = (
            doc_indices * len(self._items) + item_indices
            for doc_indices, item_indices in hits
        )
        return reduce(np.union1d, pairs, np.zeros(0, np.int64))

    def _candidates(self, doc_shingles: RaggedArray) -> np.ndarray:
        """Return the integer-encoded (document, item) pairs where a document window shares a MinHash with the item.

        A window covers two consecutive strides of a partition's span, so any passage of that span fits in a window.
        """
        window_layouts = []
        for partition in self._partitions:
            stride_counts = -(-doc_shingles.sizes() // partition.span)
            doc_indices = np.repeat(np.arange(len(doc_shingles)), stride_counts)
            starts = doc_shingles.offsets[doc_indices] + partition.span * concat_ranges(
                np.zeros_like(stride_counts), stride_counts
            )
            next_strides = np.arange(len(starts)) + (
                starts + partition.span < doc_shingles.offsets[1:][doc_indices]
            )
            window_layouts.append((partition, doc_indices, starts, next_strides))

        pairs = np.zeros(0, np.int64)
        shingle_hashes = doc_shingles.values.astype(np.uint32)
        for hash_index in range(
            max((partition.hash_count for partition in self._partitions), default=0)
        ):
            permuted_hashes = _permute_hashes(shingle_hashes, hash_index)
            for partition, doc_indices, starts, next_strides in window_layouts:
                if hash_index < partition.hash_count:
                    minhashes = np.minimum.reduceat(permuted_hashes, starts)
                    window_indices, item_indices = partition.hits(
                        hash_index, np.minimum(minhashes, minhashes[next_strides])
                    )
                    pairs = np.union1d(
                        pairs,
                        doc_indices[window_indices] * len(self._items) + item_indices,
                    )
        return pairs

    def _containment(
        self,
        doc_shingles: RaggedArray,
        doc_indices: np.ndarray,
        item_indices: np.ndarray,
    ) -> np.ndarray:
        """For each pair, return the exact fraction of the item's distinct shingles found anywhere in the document."""
        candidate_docs, doc_indices = np.unique(doc_indices, return_inverse=True)
        candidate_shingles = doc_shingles.take(candidate_docs)
        shingle_index = pd.Index(
            candidate_shingles.values
            + candidate_shingles.owners().astype(np.uint64) * GOLDEN
        ).unique()
        containment = np.zeros(len(item_indices))
        for batch_slice in slices(self._items.sizes()[item_indices], VERIFIED_SHINGLES):
            item_shingles = self._items.take(item_indices[batch_slice])
            is_present = (
                shingle_index.get_indexer(
                    item_shingles.values
                    + doc_indices[batch_slice][item_shingles.owners()].astype(np.uint64)
                    * GOLDEN
                )
                >= 0
            )
            containment[batch_slice] = (
                item_shingles.sums(is_present) / item_shingles.sizes()
            )
        return containment


def find_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return (`doc_id`, `item_id`, `containment`) for each benchmark item (`item_id`, `text`) found in a document.

    `containment` is the fraction of the item's distinct word shingles that appear in the document. A document
    matches if this meets the threshold, or if it contains `passage_words` consecutive words of the item, ignoring
    case, punctuation and spacing. An item shorter than one shingle, or in a script without word spacing, has a
    containment of 1 wherever it appears in full, even if it is a single common word. Texts are never truncated.
    On either side, null texts and texts with no words match nothing. IDs are passed through, so null IDs are
    reported as null and each duplicate row is reported separately. Other columns are ignored. If either input
    is empty, the result is empty.
    """
    items_df = benchmark_df.selectExpr(
        "bigint(item_id) AS item_id", "coalesce(string(text), '') AS text"
    )
    total_bytes = (
        items_df.agg(
            *alias_columns(size=f"sum(octet_length(text) + {ITEM_BYTES}L)")
        ).first()["size"]
        or 1
    )
    num_shards = math.ceil(total_bytes / rules.index_bytes)

    def search_shard(shard: int) -> DataFrame:
        shard_items = items_df.where(
            f"pmod(xxhash64(item_id, text), {num_shards}) = {shard}"
        ).toArrow()
        index_cache = WorkerCache(
            docs_df.sparkSession, partial(ContainmentIndex, rules=rules), shard_items
        )
        return materialize_summary(
            map_texts(
                select_document_texts(docs_df),
                lambda batch: index_cache.get().matches(batch),
                MATCH_SCHEMA,
            )
        )

    return union_all(map(search_shard, range(num_shards)))


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop rows whose `doc_id` is flagged by `find_benchmark_matches`. Keep all columns and rows with a null ID."""
    contaminated_df = (
        find_benchmark_matches(docs_df, benchmark_df, rules).select("doc_id").distinct()
    )
    return anti_join(
        docs_df, materialize_summary(contaminated_df), "doc_id", for_whole_texts=True
    )


def _get_word_hashes(texts: pa.Array) -> RaggedArray:
    return hash_words(extract_alphanumeric_words(texts))


def _get_token_hashes(texts: pa.Array) -> RaggedArray:
    """Hash each word, or each character for scripts without word spacing."""
    return _get_word_hashes(
        pc.replace_substring_regex(texts, UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )


def _positional_hashes(token_hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return each token's additive contribution to an n-gram hash, given its position in the n-gram."""
    return mix64(token_hashes + positions.astype(np.uint64) * GOLDEN)


def _permute_hashes(hashes: np.ndarray, hash_index: int) -> np.ndarray:
    """Permute 32-bit hashes by multiplying them by an odd constant derived from `hash_index`."""
    return hashes * (
        mix64(np.array([hash_index + 1], np.uint64) * GOLDEN).astype(np.uint32) | 1
    )
