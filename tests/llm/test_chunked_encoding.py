"""Test byte-level BPE against tiktoken's output on unchunked texts and with exact round trips."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken

from starloom.llm import queries
from starloom.llm.byte_pairs import SPLIT_PATTERN, BytePairTokenizer
from starloom.llm.chunked_encoding import ChunkedEncoder
from starloom.llm.vocabulary_files import read_vocabulary
from starloom.sources.tables import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    data_folder,
    to_tuples,
    settings,
)

FRAGMENTS = [
    *filter(None, EDGE_CASE_TEXTS),
    " ",
    "  ",
    "'",
    "'ll",
    "l",
    "s",
    "<|endoftext|>",
    " word",
    "1234567",
    "a" * 9,
]


@pytest.fixture(scope="module")
def ranks():
    return read_vocabulary(queries.BYTE_RANKS)


def make_tiktoken_encoding(
    ranks: bytes, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    mergeable_ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=mergeable_ranks, special_tokens={}
    )


def make_mixed_texts(num_texts: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 40))) for _ in range(num_texts)
    ]


def test_merges_match_tiktoken_for_short_and_very_long_pieces(ranks):
    rng = random.Random(2)
    tokenizer = BytePairTokenizer(ranks)
    texts = [
        *make_mixed_texts(200),
        random_text(rng, 2000),
        "a" * 5001,
        " " * 777 + "x",
    ]
    texts += [
        "".join(rng.choices("ethaion", k=9000)),
        "".join(chr(rng.randrange(0x500)) for _ in range(3000)),
        "",
    ]
    token_ids = tokenizer.encode(list(map(tokenizer.split, texts)))
    assert token_ids.to_arrow().to_pylist() == make_tiktoken_encoding(
        ranks
    ).encode_ordinary_batch(texts)
    assert tokenizer.decode(token_ids).to_pylist() == [text.encode() for text in texts]
    assert tokenizer.encode([[]]).to_arrow().to_pylist() == [[]]


@pytest.mark.parametrize(
    "pattern, chunk_chars, overlap_chars",
    [
        (SPLIT_PATTERN, 40, 24),
        (SPLIT_PATTERN, 7, 5),
        (r"\p{N}{1,3}| ?\p{L}+|[^\p{L}\p{N}]", 20, 12),
    ],
)
def test_chunked_encoding_matches_unchunked_even_when_overlaps_never_align(
    spark, ranks, pattern, chunk_chars, overlap_chars
):
    texts = [
        *make_mixed_texts(150),
        *EDGE_CASE_TEXTS,
        "1234567890" * 30,
        "ab " * 30 + "x" * 300 + " cd" * 30,
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (0, texts[0]), (0, texts[1])]
    encoder = ChunkedEncoder(spark, ranks, pattern, chunk_chars, overlap_chars)
    reference = make_tiktoken_encoding(ranks, pattern)
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        encoded = encoder.encode(make_documents_df(spark, rows))
        assert_same_rows(
            encoded,
            [(doc_id, reference.encode_ordinary(text or "")) for doc_id, text in rows],
        )
        assert_same_rows(
            encoder.decode(encoded),
            [(doc_id, (text or "").encode()) for doc_id, text in rows],
        )


def test_sample_corpus_digests_match_tiktoken(spark, ranks):
    folder = data_folder("sf0.01")
    reference = make_tiktoken_encoding(ranks)
    expected = []
    for doc_id, text in to_tuples(
        queries.read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    ):
        token_ids = np.array(reference.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(token_ids),
                hashlib.sha256(token_ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert_same_rows(queries.byte_pair_round_trip(spark, folder), expected)


def test_decode_returns_raw_bytes_for_partial_utf8_character(spark, ranks):
    lead_byte_id = make_tiktoken_encoding(ranks).encode_single_token(b"\xc3")
    encoded = create_small_df(
        spark, [(1, [lead_byte_id]), (2, None)], "doc_id bigint, ids array<int>"
    )
    assert_same_rows(
        ChunkedEncoder(spark, ranks).decode(encoded), [(1, b"\xc3"), (2, b"")]
    )


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        ChunkedEncoder(spark, ranks).round_trip(make_documents_df(spark, [])).isEmpty()
    )
