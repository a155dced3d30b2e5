"""Test Bloom filter error rates and compare language model scores with an exact-count reference."""

from __future__ import annotations

import math
import random
import time
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.bloom_counts import (
    CountTable,
    Quantiser,
    build_bloom_filter,
    concat_shards,
)
from starloom.llm.language_model import NgramConfig, fit_language_model, score_texts
from starloom.storage.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    data_folder,
    folder_bytes,
    explain_plan,
    to_tuples,
    settings,
    get_shuffle_file_sizes,
    get_shuffle_write_bytes,
)


def reference_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return each text's token count, known token count, base score and smoothed score using exact counts."""

    def extract_ngrams(text: str | None) -> list[list[tuple]]:
        tokens = [None, *(text or "").encode().lower().split(), None]
        ends = range(2, len(tokens) + 1)
        return [
            [tuple(tokens[end - size : end]) for size in (1, 2, 3) if size <= end]
            for end in ends
        ]

    counts = Counter(
        ngram
        for text in train_texts
        for group in extract_ngrams(text)
        for ngram in group
    )
    config = NgramConfig()
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    scores = []
    total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
    for ngram_groups in map(extract_ngrams, texts):
        base_score = score = 0.0
        for unigram, *higher_order_ngrams in ngram_groups:
            probability = (counts[unigram] + 0.5) / total
            base_score += math.log10(probability)
            for ngram in (ngram for ngram in higher_order_ngrams if counts[ngram[:-1]]):
                weight = (
                    config.trust
                    * counts[ngram[:-1]]
                    / (counts[ngram[:-1]] + config.patience)
                )
                probability = (
                    weight * counts[ngram] / counts[ngram[:-1]]
                    + (1 - weight) * probability
                )
            score += math.log10(probability)
        scores.append(
            (
                len(ngram_groups),
                sum(counts[group[0]] > 0 for group in ngram_groups),
                base_score,
                score,
            )
        )
    return scores


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(1)
    quantiser = Quantiser()
    stored_keys, absent_keys = (
        rng.integers(2**64, size=(2, 50_000), dtype=np.uint64) | 1
    )
    counts = rng.zipf(1.6, len(stored_keys)).clip(1, 10**12)
    shard = {
        "shard": 0,
        "words": b"",
        "word_counts": b"",
        "filter": build_bloom_filter(stored_keys, counts, quantiser).tobytes(),
    }
    table = CountTable(concat_shards([shard]), 1, quantiser)
    quantised = quantiser.counts(quantiser.levels(counts))
    assert (
        np.abs(np.log(quantised / counts)).max() < math.log(quantiser.growth) / 2 + 0.01
    )
    assert (table.counts(stored_keys) >= quantised).all() and (
        table.counts(stored_keys) > quantised
    ).mean() < 0.015
    assert (table.counts(absent_keys) > 0).mean() < 0.015


def test_sample_scores_match_reference_and_beat_baseline_on_held_out_texts(spark):
    folder = data_folder("sf0.01")
    docs = sorted(
        to_tuples(
            queries.read_corpus_table(spark, folder, "documents").select(
                "doc_id", "text"
            )
        )
    )
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in docs]
    )
    texts = np.array([text for _, text in docs], object)
    expected = np.array(reference_scores(texts[~held_out], texts))
    actual = (
        queries.language_model_scores(spark, folder).toPandas().sort_values("doc_id")
    )
    assert (actual.held_out == held_out).all() and (
        actual.train_tokens == expected[~held_out, 0].sum()
    ).all()
    np.testing.assert_allclose(
        actual[["n_tokens", "n_known", "base_score"]], expected[:, :3], rtol=1e-9
    )
    assert np.abs(actual.score - expected[:, 3]).sum() / actual.n_tokens.sum() < 0.02
    assert (actual.score > actual.base_score)[held_out].mean() > 0.8


def test_singleton_ngrams_contribute_to_score(spark):
    text = random_text(random.Random(4), 200)
    docs_df = make_documents_df(spark, [(1, text)])
    [actual], [(*_, expected_score)] = score_texts(
        docs_df, fit_language_model(docs_df)
    ).collect(), reference_scores([text], [text])
    assert (
        actual.score == pytest.approx(expected_score, abs=0.5)
        and actual.score > actual.base_score + 100
    )


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "A a\x0b\x0cÀ à",
        *(random_text(rng, 50, "ab") for _ in range(40)),
        random_text(rng, 200_000, "ab"),
    ]
    return [*enumerate(texts), (None, "unheard of"), (9, texts[9])]


def test_routed_scoring_matches_broadcast_scoring(spark, odd_rows):
    train_rows = odd_rows[:30]
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        model = fit_language_model(
            make_documents_df(spark, train_rows), shard_text_bytes=4
        )
        docs_df = make_documents_df(spark, odd_rows)
        broadcast_df = score_texts(docs_df, model)
        routed_df = score_texts(docs_df, model, max_broadcast_bytes=0)
        assert "hashpartitioning" not in explain_plan(
            broadcast_df
        ) and "CoGroups" in explain_plan(routed_df)
        assert_same_rows(routed_df, broadcast_df)
    expected = reference_scores(
        [text for _, text in train_rows], [text for _, text in odd_rows]
    )
    assert_same_rows(
        broadcast_df.drop("score"),
        [(row[0], *scores[:3]) for row, scores in zip(odd_rows, expected)],
    )


def test_routed_scoring_matches_broadcast_across_batches_and_shuffles_texts_once(spark):
    rng = random.Random(3)
    rows = [
        *enumerate(random_text(rng, 60, "abc") for _ in range(60)),
        *[(7, "the same row again")] * 30,
    ]
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        # This growth factor produces more quantisation levels than fit in one byte.
        config = NgramConfig(quantiser=Quantiser(growth=1.05))
        model = fit_language_model(make_documents_df(spark, rows[20:]), config, 2000)
        docs_df = make_documents_df(spark, rows)
        routed_df = score_texts(
            docs_df, model, max_broadcast_bytes=0, parcel_bytes=3000
        )
        assert_same_rows(
            score_texts(docs_df, model), list(map(tuple, routed_df.collect()))
        )
        assert "ReusedExchange" in explain_plan(routed_df)


def test_fitting_and_routed_scoring_clean_up_shuffle_files(spark):
    rng = random.Random(5)
    texts = [random_text(rng, 500) for _ in range(400)]
    docs_df = materialize(make_documents_df(spark, enumerate(texts)))
    text_bytes = sum(map(len, texts))
    existing_files = get_shuffle_file_sizes(spark)

    def wait_for_shuffle_bytes_below(limit: float) -> bool:
        for _ in range(50):
            if (
                sum(
                    size
                    for path, size in get_shuffle_file_sizes(spark).items()
                    if path not in existing_files
                )
                < limit
            ):
                return True
            time.sleep(0.1)
        return False

    model = fit_language_model(docs_df)
    assert wait_for_shuffle_bytes_below(0.1 * text_bytes)
    routed_df = score_texts(docs_df, model, max_broadcast_bytes=0, parcel_bytes=50_000)
    scores = list(map(tuple, routed_df.collect()))
    assert wait_for_shuffle_bytes_below(model.size_bytes + text_bytes)
    assert_same_rows(score_texts(docs_df, model), scores)


def test_routed_scoring_does_not_shuffle_model(spark):
    rng = random.Random(6)
    rows = list(enumerate(random_text(rng, 500) for _ in range(400)))
    model = fit_language_model(make_documents_df(spark, rows), shard_text_bytes=100_000)
    subset_df = make_documents_df(spark, rows[:3])
    bytes_before = get_shuffle_write_bytes(spark)
    scores = to_tuples(score_texts(subset_df, model, max_broadcast_bytes=0))
    assert get_shuffle_write_bytes(spark) - bytes_before < 0.05 * model.size_bytes
    assert_same_rows(score_texts(subset_df, model), scores)


def test_routed_scoring_with_replicated_small_model_matches_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("starloom.llm.language_model.ASKING_TEXT_BYTES", 1000)
    rng = random.Random(8)
    rows = [
        *enumerate(random_text(rng, 30, "abc") for _ in range(20)),
        *[(None, None)] * 5,
    ]
    model = fit_language_model(make_documents_df(spark, rows[:5]))
    docs_df = make_documents_df(spark, rows)
    assert_same_rows(
        score_texts(docs_df, model, max_broadcast_bytes=0, parcel_bytes=5000),
        score_texts(docs_df, model),
    )


def test_peak_disk_usage_stays_below_twice_model_size(spark, tmp_path, monkeypatch):
    rng = random.Random(7)
    docs_df = materialize(
        make_documents_df(spark, enumerate(random_text(rng, 500) for _ in range(800)))
    )
    monkeypatch.setattr(
        "starloom.storage.workspace.shared_folder", lambda _: str(tmp_path)
    )
    existing_files = get_shuffle_file_sizes(spark)
    peak_bytes = 0

    def fit_and_score() -> int:
        model = fit_language_model(docs_df, shard_text_bytes=100_000)
        model_bytes = folder_bytes(tmp_path)
        assert (
            len(
                score_texts(
                    docs_df, model, max_broadcast_bytes=0, parcel_bytes=100_000
                ).collect()
            )
            == 800
        )
        return model_bytes

    with ThreadPoolExecutor() as pool:
        future = pool.submit(fit_and_score)
        while not future.done():
            shuffle_bytes = sum(
                size
                for path, size in get_shuffle_file_sizes(spark).items()
                if path not in existing_files
            )
            peak_bytes = max(peak_bytes, shuffle_bytes + folder_bytes(tmp_path))
            time.sleep(0.05)
    assert peak_bytes < 2 * future.result()


def test_word_order_affects_score_and_model_size_grows_with_corpus(spark):
    rng = random.Random(2)
    texts = [random_text(rng, 100) for _ in range(20)] * 3
    small_model, large_model = (
        fit_language_model(make_documents_df(spark, enumerate(texts[::step])))
        for step in (10, 1)
    )
    permuted_text = " ".join(rng.sample(texts[0].split(), 100))
    original, permuted = (
        score_texts(
            make_documents_df(spark, [(1, texts[0]), (2, permuted_text)]), large_model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (
        original.base_score == pytest.approx(permuted.base_score)
        and original.score > permuted.score + 100
    )
    assert large_model.size_bytes > 5 * small_model.size_bytes


def test_empty_tables(spark):
    model = fit_language_model(make_documents_df(spark, []))
    for broadcast_limit in (-1, 1000):
        assert_same_rows(
            score_texts(make_documents_df(spark, [(1, "a b")]), model, broadcast_limit),
            [(1, 3, 0, 0.0, 0.0)],
        )
        assert score_texts(
            make_documents_df(spark, []), model, broadcast_limit
        ).isEmpty()
