"""Test near-duplicate clustering against a brute-force pairwise reference."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import near_duplicates
from starloom.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from starloom.llm.prob_minhash import WeightedShingleSets
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    random_text,
    reference_connected_components,
)
from tests.support import CLUSTER_LIKE_SETTINGS, assert_same_rows, settings


def bag(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def probability_jaccard(x: Counter, y: Counter) -> Fraction:
    weight_pair_counts = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        Fraction(
            count * a * b,
            sum(
                other_count * max(c * b, d * a)
                for (c, d), other_count in weight_pair_counts.items()
            ),
        )
        for (a, b), count in weight_pair_counts.items()
        if a and b
    )


def reference_duplicate_clusters(texts: list[str | None]) -> list[tuple]:
    bags = list(map(bag, texts))
    pairs = (
        pair
        for pair in combinations(range(len(bags)), 2)
        if not bags[pair[0]].keys().isdisjoint(bags[pair[1]])
    )
    edges = [
        (i, j)
        for i, j in pairs
        if probability_jaccard(bags[i], bags[j]) >= Fraction(4, 5)
    ]
    return [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in reference_connected_components(
            range(len(bags)), edges
        ).items()
    ]


@pytest.fixture(scope="module")
def corpus():
    """Return test texts and their expected clusters.

    Includes exact duplicates, near duplicates around the threshold, a chain of transitive matches,
    and otherwise unrelated documents that share a passage.
    """
    rng = random.Random(1)
    base_text = random_text(rng, 150)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 20_000)
    texts = [base_text] * 20 + [
        replace_random_words(rng, base_text, rng.randint(1, 6)) for _ in range(70)
    ]
    texts += [f"{random_text(rng, rng.randint(3, 40))} {passage}" for _ in range(40)]
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts += [
        *chain,
        long_text,
        replace_random_words(rng, long_text, 50),
        " ".join(long_text.split()[:9000]),
    ]
    texts += [None, "", " ", "A b", "a  B", "a b c"]
    rng.shuffle(texts)
    return texts, reference_duplicate_clusters(texts)


def test_clusters_match_pairwise_reference(spark, corpus):
    texts, expected = corpus
    assert_same_rows(
        find_near_duplicate_clusters(make_documents_df(spark, enumerate(texts))),
        expected,
    )


def test_clusters_are_unchanged_with_small_block_size(spark, corpus):
    texts, expected = corpus
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        clusters_df = find_near_duplicate_clusters(
            make_documents_df(spark, enumerate(texts)),
            NearDuplicateConfig(block_docs=8),
        )
        assert_same_rows(clusters_df, expected)


def test_similarity_and_upper_bound_agree_with_reference_for_repeated_shingles():
    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(12)]
    shingle_sets = WeightedShingleSets(pa.array(texts), 5)
    upper_bounds = shingle_sets.similarity_ceilings()
    for i, j in combinations(range(len(texts)), 2):
        expected = float(probability_jaccard(bag(texts[i]), bag(texts[j])))
        assert (
            shingle_sets.similarity(i, j) == pytest.approx(expected)
            and upper_bounds[i, j] >= expected - 1e-5
        )


def test_signatures_estimate_weighted_similarity_and_are_batch_independent():
    rng = random.Random(3)
    shared_text = random_text(rng, 40)
    texts = [f"{shared_text} {'ha ' * 60}", f"{shared_text} {'ha ' * 10}"]
    signatures = WeightedShingleSets(pa.array(texts), 5).signatures(4000)
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        probability_jaccard(*map(bag, texts)), abs=0.03
    )
    assert np.array_equal(
        WeightedShingleSets(pa.array(["x", texts[1]]), 5).signatures(4000)[1],
        signatures[1],
    )


def test_threshold_is_inclusive_and_duplicate_or_null_ids_are_handled(spark):
    rng = random.Random(4)
    at_threshold, below_threshold = (random_text(rng, 104).split() for _ in range(2))
    rows = [
        (1, " ".join(at_threshold)),
        (2, " ".join(at_threshold[:84])),
        (3, " ".join(below_threshold)),
        (4, " ".join(below_threshold[:83])),
    ]
    rows += [
        (5, "twice"),
        (5, "twice"),
        (6, "one version"),
        (6, "the other"),
        (7, "one version"),
        (None, "twice"),
    ]
    docs_df = make_documents_df(spark, rows)
    expected_clusters = [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 6), (7, 6)]
    assert_same_rows(
        find_near_duplicate_clusters(docs_df).drop("kept"), expected_clusters
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [rows[i] for i in (0, 2, 3, 4, 7, 9)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_clusters(make_documents_df(spark, [])).isEmpty()


def test_large_group_is_clustered_at_linear_cost_when_first_document_is_an_outlier(
    spark,
):
    rng = random.Random(5)
    base_text = random_text(rng, 300)
    texts = [
        replace_random_words(rng, base_text, 9),
        *(replace_random_words(rng, base_text, 1) for _ in range(600)),
    ]
    with mock.patch.object(
        near_duplicates, "_verified_links", wraps=near_duplicates._verified_links
    ) as verify_spy:
        clusters_df = find_near_duplicate_clusters(
            make_documents_df(spark, enumerate(texts)),
            NearDuplicateConfig(block_docs=20),
        )
    assert_same_rows(clusters_df.groupBy("class_id").count(), [(0, 1), (1, 600)])
    assert sum(call.args[0].count() for call in verify_spy.call_args_list) < 6 * len(
        texts
    )
