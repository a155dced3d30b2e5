"""Test benchmark matching against brute-force n-gram containment over all document-item pairs."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from starloom.llm import queries
from starloom.llm.decontamination import (
    ContaminationConfig,
    find_benchmark_matches,
    drop_contaminated,
)
from starloom.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
)
from tests.support import assert_same_rows, data_folder, to_tuples


def reference_matches(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    def get_ngrams(words: list[str], n: int) -> set[tuple]:
        return {tuple(words[start : start + n]) for start in range(len(words) - n + 1)}

    def shingle_rows(rows: list[tuple]) -> list[tuple]:
        word_lists = (
            (key, re.findall(r"[^\W_]+", (text or "").lower())) for key, text in rows
        )
        return [
            (key, words, get_ngrams(words, 5), get_ngrams(words, 13))
            for key, words in word_lists
        ]

    matches = []
    for (doc_id, doc_words, doc_ngrams, doc_passages), (
        item_id,
        item_words,
        item_ngrams,
        item_passages,
    ) in product(shingle_rows(docs), shingle_rows(items)):
        if 0 < len(item_words) < 5:
            item_ngrams = {tuple(item_words)}
            doc_ngrams = get_ngrams(doc_words, len(item_words))
        containment = len(item_ngrams & doc_ngrams) / max(len(item_ngrams), 1)
        if containment >= 0.8 or item_passages & doc_passages:
            matches.append((doc_id, item_id, containment))
    return matches


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string").selectExpr(
        "*", "0 AS doc_id"
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 6000])
def test_finds_items_of_all_sizes_verbatim_edited_and_in_long_documents(
    spark, index_bytes
):
    rng = random.Random(1)
    texts = [
        random_text(rng, size)
        for size in (4, 5, 6, 9, 14, 20, 21, 36, 37, 60, 130, 500)
    ]
    items = [
        *enumerate([*texts, texts[5], *EDGE_CASE_TEXTS]),
        (None, texts[6]),
        (3, texts[3]),
    ]
    injected = [
        *texts,
        *(
            replace_random_words(rng, text, num_edits)
            for text in texts
            for num_edits in (1, 2)
        ),
    ]
    injected += [text.upper().replace(" ", ",\n") for text in texts] + [
        " ".join(texts[4].split()[:12])
    ]
    docs = [
        f"{random_text(rng, rng.randint(0, 300))} {text} {random_text(rng, rng.randint(0, 9))}"
        for text in injected
    ]
    docs = [
        *enumerate(
            [*docs, f"{random_text(rng, 200_000)} {texts[2]}", *EDGE_CASE_TEXTS]
        ),
        (None, texts[7]),
        (1, texts[1]),
    ]
    config = ContaminationConfig(index_bytes=index_bytes)
    actual = find_benchmark_matches(
        make_documents_df(spark, docs), make_benchmark_df(spark, items), config
    )
    expected = reference_matches(docs, items)
    assert len(expected) > 40 and 0.8 in {containment for *_, containment in expected}
    assert_same_rows(actual, expected)


def test_every_13_gram_matches_all_items_containing_it(spark):
    rng = random.Random(2)
    words = random_text(rng, 44).split()
    passages = [
        " ".join(words[start : start + size])
        for size in (13, 12)
        for start in range(32)
    ]
    docs = make_documents_df(
        spark,
        enumerate(
            f"{random_text(rng, 30, 'xyz')} {passage} {random_text(rng, 30, 'xyz')}"
            for passage in passages
        ),
    )
    actual = find_benchmark_matches(
        docs, make_benchmark_df(spark, [(1, " ".join(words)), (2, "\n".join(words))])
    )
    assert_same_rows(
        actual,
        [(doc_id, item_id, 9 / 40) for doc_id in range(32) for item_id in (1, 2)],
    )


def test_short_and_unsegmented_items_match_when_fully_contained(spark):
    # Synthetic questions and documents.
    items = [
        "Who wrote the play?",
        "Who wrote",
        "水的沸点是多少？",
        "แมวกินปลา",
        "甲一，乙二，丙三，丁四，戊五",
        "?!",
    ]
    contaminated = [
        "So WHO wrote\nthe play",
        "请问水的沸点是多少度",
        "วันนี้แมวกินปลาทู",
        "有甲一，乙二，丙三，丁四，戊五等",
    ]
    clean = [
        "who rewrote the play?!",
        "wrote who",
        "wrote the play",
        "水的冰点是多少？",
        None,
    ]
    actual = find_benchmark_matches(
        make_documents_df(spark, enumerate(contaminated + clean)),
        make_benchmark_df(spark, list(enumerate(items))),
    )
    assert_same_rows(
        actual, [(0, 0, 1.0), (0, 1, 1.0), (1, 2, 1.0), (2, 3, 1.0), (3, 4, 1.0)]
    )


def test_sample_corpus_matches_brute_force_reference(spark):
    folder = data_folder("sf0.01")
    docs = to_tuples(
        queries.read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )
    expected = reference_matches(
        docs, to_tuples(queries.read_corpus_table(spark, folder, "benchmark"))
    )
    assert expected
    assert_same_rows(queries.contaminated_documents(spark, folder), expected)


def test_drops_only_contaminated_rows_and_handles_empty_tables(spark):
    item = "one two three four five six"
    docs = make_documents_df(
        spark, [(1, f"Say: {item}."), (2, "one two three four five"), (3, None)]
    )
    clean = drop_contaminated(docs, make_benchmark_df(spark, [(1, item)]))
    assert clean.columns == docs.columns
    assert_same_rows(clean, docs.where("doc_id > 1"))
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 3
    assert find_benchmark_matches(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, item)])
    ).isEmpty()
