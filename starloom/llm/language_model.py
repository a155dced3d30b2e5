"""Text scoring with an n-gram language model whose counts are stored in a log-frequency Bloom filter."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise, starmap

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns
from starloom.llm.bloom_counts import (
    CountTable,
    Quantiser,
    get_shard_min_keys,
    interleave_counts,
    concat_shards,
    probe_keys,
    spare_bits,
)
from starloom.llm.ngram_counts import (
    NO_NGRAM,
    split_keys_by_shard,
    build_count_shards,
    count_distinct_keys,
    ngram_keys,
    tokenize_texts,
    unpack_blobs,
)
from starloom.llm.parcels import pack_batches, unpack_batch
from starloom.llm.ragged import RaggedArray
from starloom.llm.rice_codes import decode_rows, encode_rows
from starloom.llm.tasks import (
    ROW_OVERHEAD_BYTES,
    WorkerCache,
    select_document_texts,
    map_batches,
    map_texts,
    text_slices,
)
from starloom.storage.workspace import (
    materialize,
    materialize_and_release,
    materialize_bucketed,
    materialized,
)

SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
LOOKUP_REQUEST_SCHEMA = "asker bigint, shard int, words binary, ngrams binary"
LOOKUP_RESPONSE_SCHEMA = "asker bigint, shard int, word_counts binary, levels binary"
SHARD_TEXT_BYTES = 2 << 20
# Bytes of text per scoring batch, and bytes of text whose lookups are served by one shard replica.
PARCEL_BYTES, ASKING_TEXT_BYTES = 6 << 20, 4 << 20
MAX_BROADCAST_BYTES = 192 << 20
# Bytes of training text per bucket of the stored model, and Spark's default limit on the number of buckets.
BUCKET_TEXT_BYTES, MAX_BUCKETS = 32 << 20, 100_000
# Each pass rescans the texts, so the number of passes must not grow with the corpus.
SCORING_PASSES = 8
# Cumulative fraction of shards built after each pass. Later passes are smaller because the model has grown.
COUNTING_PASS_BOUNDARIES = (0.36, 0.63, 0.84, 1)
# A task's last packed batch is rarely full, so each task packs several.
PACKED_BATCHES_PER_TASK = 4


@dataclass(frozen=True)
class NgramConfig:
    """Settings for n-gram order, count quantisation and smoothing.

    Smoothing uses interpolation (Jelinek and Mercer, 1980). A context seen c times gets the weight
    `trust * c / (c + patience)`, and the next shorter context gets the rest. The base case is the unigram count
    plus 0.5. N-grams are never pruned, not even singletons, regardless of corpus size.
    """

    order: int = 3
    quantiser: Quantiser = Quantiser()
    trust: float = 0.2
    patience: float = 10.0


@dataclass(frozen=True)
class NgramScorer:
    """Model parameters and scoring logic, without the counts."""

    rules: NgramConfig
    shards: int
    train_tokens: int
    vocabulary: int

    def table(self, shard_data: dict) -> CountTable:
        return CountTable(shard_data, self.shards, self.rules.quantiser)

    def scores(
        self, tokens: RaggedArray, lookup_counts: Callable[[np.ndarray], np.ndarray]
    ) -> list[np.ndarray]:
        """Return the `SCORE_SCHEMA` columns after `doc_id`, calling `lookup_counts` once with the distinct keys."""
        keys = ngram_keys(tokens, self.rules.order)
        inverse, distinct_keys = pd.factorize(keys[keys != NO_NGRAM])
        return self.scores_by_counts(
            tokens, keys, lookup_counts(distinct_keys)[inverse]
        )

    def scores_by_counts(
        self, tokens: RaggedArray, keys: np.ndarray, key_counts: np.ndarray
    ) -> list[np.ndarray]:
        """Compute `scores` from precomputed `ngram_keys` and a count for every key other than `NO_NGRAM`."""
        counts = np.zeros(keys.shape)
        counts[keys != NO_NGRAM] = key_counts
        probs = unigram_probs = (counts[0] + 0.5) / (
            self.train_tokens + 0.5 * (self.vocabulary + 1)
        )
        clipped_counts = counts[0]
        for order_keys, order_counts in zip(keys[1:], counts[1:]):
            context_counts = np.roll(clipped_counts, 1) * (order_keys != NO_NGRAM)
            # An n-gram cannot be more frequent than its parts, so clipping removes most Bloom filter false positives.
            clipped_counts = np.minimum(
                order_counts, np.minimum(context_counts, clipped_counts)
            )
            probs = probs + self.rules.trust * (
                clipped_counts - context_counts * probs
            ) / (context_counts + self.rules.patience)
        n_known = tokens.sums(counts[0] > 0).astype(np.int64)
        return [
            tokens.sizes(),
            n_known,
            tokens.sums(np.log10(unigram_probs)),
            tokens.sums(np.log10(probs)),
        ]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: stored `counts` as `bloom_counts.SHARD_SCHEMA` rows, their measured size, and a scorer."""

    counts: DataFrame
    size_bytes: int
    scorer: NgramScorer


def fit_language_model(
    docs: DataFrame,
    rules: NgramConfig = NgramConfig(),
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> LanguageModel:
    """Fit a model by counting all words and n-grams in each untruncated `text`.

    The Bloom filter grows with the data, so its error rate stays constant. A null text is treated as empty and adds
    only its end token; duplicate rows are counted each time. Empty input gives a model that maps every token to the
    unknown word, with probability 1.

    Partial counts are larger than the input, so shards are built in multiple passes, with only one pass's partial
    counts on disk at a time. Every pass reads `docs`, which must be deterministic.
    """

    def compute_shard_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            counts = unpack_blobs(batch["word_counts"], np.int64)
            yield [[counts.sum()], [len(counts)], [batch.nbytes]]

    texts = select_document_texts(docs)
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(text_bytes / shard_text_bytes)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_buckets = min(
        max(math.ceil(text_bytes / BUCKET_TEXT_BYTES), parallelism),
        n_shards,
        MAX_BUCKETS,
    )
    shard_ranges = starmap(
        range,
        pairwise(
            sorted(
                {
                    0,
                    *(
                        math.ceil(fraction * n_shards)
                        for fraction in COUNTING_PASS_BOUNDARIES
                    ),
                }
            )
        ),
    )
    parts = [
        build_count_shards(
            texts, rules.order, n_shards, rules.quantiser, shard_range, n_buckets
        )
        for shard_range in shard_ranges
    ]
    counts = materialize_bucketed(parts, "shard", n_buckets)
    totals = (
        map_batches(
            counts, compute_shard_stats, "tokens bigint, words bigint, size bigint"
        )
        .groupBy()
        .sum()
        .first()
    )
    train_tokens, vocab_size, size_bytes = (total or 0 for total in totals)
    return LanguageModel(
        counts, size_bytes, NgramScorer(rules, n_shards, train_tokens, vocab_size)
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    parcel_bytes: int = PARCEL_BYTES,
) -> DataFrame:
    """Score each untruncated `text`, returning `doc_id`, `n_tokens`, `n_known` and two log10 probabilities.

    `n_known` counts in-vocabulary tokens. `score` uses the full model, and `base_score` only its exact unigram
    counts. A null or empty text consists of just its end token. Null ids and duplicate rows are scored normally,
    other columns are ignored, and empty input gives an empty result.

    A model within `max_broadcast_bytes` is broadcast, which avoids a shuffle. For a larger model, lookups are sent
    to its shards in batches of about `parcel_bytes` of text, with the same result. That path reads `docs` several
    times, so `docs` must be deterministic.
    """
    scorer = model.scorer
    texts = select_document_texts(docs)
    if model.size_bytes > max_broadcast_bytes:
        return _score_with_shard_lookups(texts, model, parcel_bytes)
    shards = model.counts.orderBy("shard").toLocalIterator()
    table = WorkerCache(docs.sparkSession, scorer.table, concat_shards(shards))

    def score_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            *scorer.scores(tokenize_texts(batch["text"]), table.get().counts),
        ]

    return map_texts(texts, score_batch, SCORE_SCHEMA)


def _score_with_shard_lookups(
    texts: DataFrame, model: LanguageModel, parcel_bytes: int
) -> DataFrame:
    """Score each packed batch of texts by looking up its distinct keys in the model's shards.

    Request keys are delta-encoded, and n-gram counts are returned as quantisation levels. Responses omit the keys:
    they follow request order, which each batch recomputes from its texts.

    Lookups are larger than the input, so scoring runs in multiple passes, with only one pass's texts and shuffle
    files on disk at a time. The model stays bucketed. All passes but the last are scored and materialized eagerly.
    """
    scorer = model.scorer
    order = model.scorer.rules.order
    quantiser = model.scorer.rules.quantiser
    to_probe_keys = partial(probe_keys, shards=scorer.shards)
    n_spare_bits = spare_bits(scorer.shards)

    def build_requests(packed_batch: pa.Table) -> pa.Table:
        keys, _ = count_distinct_keys(
            unpack_batch(packed_batch)["text"], order, to_probe_keys
        )
        shard_ids, words, ngrams = split_keys_by_shard(keys, scorer.shards)
        batch_ids = pa.repeat(packed_batch["parcel"][0], len(shard_ids))
        min_keys = get_shard_min_keys(shard_ids, scorer.shards)
        encoded_keys = _encode_keys(words, min_keys, 0), _encode_keys(
            ngrams, min_keys, n_spare_bits
        )
        return pa.table(
            [batch_ids, shard_ids.astype(np.int32), *encoded_keys],
            LOOKUP_REQUEST_SCHEMA.split()[::2],
        )

    def serve_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
        table = scorer.table(concat_shards(shard.to_pylist()))
        shard_ids = requests["shard"].to_numpy()
        min_keys = get_shard_min_keys(shard_ids, scorer.shards)
        words = _decode_keys(requests["words"], min_keys)
        ngrams = _decode_keys(requests["ngrams"], min_keys | 1)
        levels = RaggedArray(
            table.levels(ngrams.values, np.repeat(shard_ids, ngrams.sizes())),
            ngrams.offsets,
        )
        encoded_counts = encode_rows(
            RaggedArray(table.word_counts(words.values), words.offsets)
        ), encode_rows(levels)
        return pa.table(
            [requests["asker"], requests["shard"], *encoded_counts],
            LOOKUP_RESPONSE_SCHEMA.split()[::2],
        )

    def score_batch(packed_batch: pa.Table, responses: pa.Table) -> pa.Table:
        batch, responses = unpack_batch(packed_batch), responses.sort_by("shard")
        tokens = [
            tokenize_texts(batch["text"][part]) for part in text_slices(batch["text"])
        ]
        keys = [ngram_keys(part, order) for part in tokens]
        word_counts, levels = (
            decode_rows(responses[name]).values.view(np.int64)
            for name in ("word_counts", "levels")
        )
        counts = _scatter_counts(
            [to_probe_keys(part[part != NO_NGRAM]) for part in keys],
            word_counts,
            quantiser.counts(levels),
        )
        parts = map(scorer.scores_by_counts, tokens, keys, counts)
        return pa.table(
            [batch["doc_id"], *map(np.concatenate, zip(*parts))],
            SCORE_SCHEMA.split()[::2],
        )

    total_bytes = (
        texts.agg(
            *alias_columns(size=f"sum(octet_length(text) + {ROW_OVERHEAD_BYTES}L)")
        ).first()["size"]
        or 1
    )
    n_passes = min(SCORING_PASSES, math.ceil(total_bytes / parcel_bytes))
    batches_per_pass = math.ceil(total_bytes / (n_passes * parcel_bytes))
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        max(batches_per_pass // PACKED_BATCHES_PER_TASK, parallelism), batches_per_pass
    )
    # Shards are sized for the training corpus, so a much larger pass queries several shuffled replicas of each.
    n_replicas = math.ceil(total_bytes / (n_passes * scorer.shards * ASKING_TEXT_BYTES))
    group_keys = ["shard", "copy"] if n_replicas > 1 else ["shard"]
    grouped_shards = model.counts.withColumn(
        "copy", F.expr(f"explode(sequence(0, {n_replicas - 1}))")
    ).groupBy(group_keys)

    def pack_pass(pass_index: int) -> DataFrame:
        pass_texts = texts.where(
            f"pmod(xxhash64(doc_id, text), {n_passes}) = {pass_index}"
        )
        return pack_batches(pass_texts.coalesce(n_partitions), parcel_bytes)

    def score_pass(packed_batches: DataFrame) -> DataFrame:
        grouped_batches = packed_batches.groupBy("parcel")
        requests = grouped_batches.applyInArrow(build_requests, LOOKUP_REQUEST_SCHEMA)
        grouped_requests = requests.withColumn(
            "copy", F.expr(f"int(pmod(xxhash64(asker), {n_replicas}))")
        ).groupBy(group_keys)
        responses = grouped_requests.cogroup(grouped_shards).applyInArrow(
            serve_requests, LOOKUP_RESPONSE_SCHEMA
        )
        return grouped_batches.cogroup(responses.groupBy("asker")).applyInArrow(
            score_batch, SCORE_SCHEMA
        )

    # Materialize each pass first, so that rows stay in the same batch if a task is retried.
    scored, last_pass = [], n_passes - 1
    for pass_index in range(last_pass):
        with materialized(pack_pass(pass_index)) as packed_batches:
            scored.append(materialize_and_release(score_pass(packed_batches)))
    return reduce(
        DataFrame.union, [*scored, score_pass(materialize(pack_pass(last_pass)))]
    )


def _encode_keys(
    keys: RaggedArray, min_keys: np.ndarray, n_spare_bits: int
) -> pa.Array:
    """Encode sorted rows of word or n-gram `probe_keys` as offsets from `min_keys`, dropping the shared low bits."""
    key_offsets = (keys.values - np.repeat(min_keys, keys.sizes())) >> (
        n_spare_bits + 1
    )
    return encode_rows(RaggedArray(key_offsets, keys.offsets), ascending=True)


def _decode_keys(blobs: pa.ChunkedArray, min_keys: np.ndarray) -> RaggedArray:
    """Decode `CountTable` lookup keys, given the minimum word or n-gram key of each row's shard."""
    key_offsets = decode_rows(blobs, ascending=True)
    return RaggedArray(
        (key_offsets.values << 1) + np.repeat(min_keys, key_offsets.sizes()),
        key_offsets.offsets,
    )


def _scatter_counts(
    parts: list[np.ndarray], word_counts: np.ndarray, ngram_counts: np.ndarray
) -> list[np.ndarray]:
    """Map the counts of distinct words and n-grams, given in ascending key order, back to every key in `parts`."""
    keys, sort_indices = _sort_with_indices(np.concatenate(parts))
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    keys = keys[starts]
    counts = np.empty(len(sort_indices))
    counts[sort_indices] = np.repeat(
        interleave_counts(keys, word_counts, ngram_counts),
        np.diff(starts, append=len(sort_indices)),
    )
    return np.split(counts, np.cumsum([part.size for part in parts])[:-1])


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash keys in ascending order, along with their `argsort` indices.

    A plain sort is several times faster than `argsort`, so the indices are packed into the low bits of the keys.
    The result is nearly sorted, which makes the final exact sort cheap.
    """
    index_bits = len(keys).bit_length()
    indices = keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    indices.sort()
    indices &= (1 << index_bits) - 1
    keys = keys[indices.view(np.int64)]
    exact_order = np.argsort(keys, kind="stable")
    return keys[exact_order], indices.view(np.int64)[exact_order]
