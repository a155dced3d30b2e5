"""Test range coder round trips and compare token files with reference tokenizer output for full texts."""

from __future__ import annotations

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import queries, word_tokenizer
from starloom.llm.range_coder import (
    MAX_ALPHABET,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from starloom.llm.token_files import read_token_files, write_token_files
from starloom.llm.vocabulary_files import read_vocabulary
from tests import support
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text


@pytest.fixture(scope="module")
def definition():
    return read_vocabulary(queries.WORD_TOKENIZER)


def reference_documents(definition: bytes, rows: list[tuple]) -> list[tuple]:
    """Return the expected output of `read_token_files`. The input rows must already be sorted."""
    tokenizer = Tokenizer.from_buffer(definition)
    id_lists = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in rows
    ]
    return [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids)
        for (doc_id, _), start, ids in zip(
            rows, accumulate(map(len, id_lists), initial=0), id_lists
        )
    ]


@settings(max_examples=40, deadline=None, database=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 70_000), max_size=200))
def test_short_id_lists_round_trip(ids):
    assert decode_block(encode_block(np.array(ids, np.int64))).tolist() == ids


@pytest.mark.parametrize(
    "kind, most_bits",
    [
        ("constant", 0.4),
        ("noise", 26),
        ("skewed", 3.5),
        ("order_1", 1.0),
        ("order_2", 1.5),
    ],
)
def test_long_blocks_round_trip_and_compress_at_each_context_order(kind, most_bits):
    rng, size = np.random.default_rng(1), 200_001
    # In the order-2 sequence each pair of ids occurs once per period, so the previous id alone is not predictive.
    pairs = [
        token_id
        for low in range(32)
        for high in range(low, 32)
        for token_id in dict.fromkeys((low, high))
    ]
    ids = {
        "constant": np.full(size, 7),
        "noise": rng.integers(MAX_ALPHABET, size=size),
        "skewed": 1000 * rng.geometric(0.4, size),
        "order_1": np.resize(rng.permutation(500), size),
        "order_2": np.resize([*pairs, 40], size),
    }[kind]
    block = encode_block(ids)
    assert (
        np.array_equal(decode_block(block), ids) and 8 * len(block) / size < most_bits
    )


def test_detects_block_corruption_at_any_offset():
    block = encode_block(np.arange(60))
    # Corrupt the block at every byte offset by truncating it or flipping one bit.
    for offset in range(len(block)):
        for corrupted in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)


@pytest.mark.parametrize("outside", [-1, MAX_ALPHABET])
def test_rejects_out_of_range_token_ids(outside):
    with pytest.raises(ValueError, match="token ids"):
        encode_block(np.array([outside]))


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_word_caching_and_eviction_do_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(word_tokenizer, "REMEMBERED_WORDS", 300)
    rng = random.Random(1)
    definition = read_vocabulary(name)
    fragments = [
        *filter(None, EDGE_CASE_TEXTS),
        " ",
        " ",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    fragments += ["Word", "Çà", "ß", "İ", "12", "\u0301", ",", ")", "'", "s"]
    tokenizer = word_tokenizer.WordTokenizer(definition)
    reference_tokenizer = Tokenizer.from_buffer(definition)
    assert tokenizer.encode(pa.array([""])).sizes().tolist() == [0]
    for _ in range(30):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(60)
        ]
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert (
            tokenizer.encode(pa.array(["skipped", *texts])[1:]).to_arrow().to_pylist()
            == expected
        )


def test_edge_case_documents_round_trip_in_order_across_blocks_and_files(
    spark, definition, tmp_path
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 40_000),
        *(random_text(rng, 30) for _ in range(60)),
    ]
    rows = [
        (None, "no id"),
        (-7, "a"),
        (-7, "a"),
        (-7, "b"),
        *enumerate(texts),
        (2**62, "last"),
    ]
    with support.settings(spark, support.CLUSTER_LIKE_SETTINGS):
        docs_df = make_documents_df(spark, rng.sample(rows, len(rows)))
        write_token_files(
            docs_df, tmp_path / "ids", definition, end_id=1, block_text_bytes=2000
        )
    assert (
        len(list(tmp_path.glob("ids/*.parquet")))
        == 3
        < len(pq.read_table(tmp_path / "ids"))
    )
    support.assert_same_rows(
        read_token_files(spark, f"{tmp_path}/ids"),
        reference_documents(definition, rows),
    )


def test_sample_corpus_manifest_matches_reference(spark, definition):
    folder = support.data_folder("sf0.001")
    rows = sorted(
        support.to_tuples(
            queries.read_corpus_table(spark, folder, "documents").select(
                "doc_id", "text"
            )
        )
    )
    expected = [document[:4] for document in reference_documents(definition, rows)]
    support.assert_same_rows(queries.token_file_manifest(spark, folder), expected)


def test_empty_input_writes_files_with_no_documents(spark, definition, tmp_path):
    write_token_files(
        make_documents_df(spark, []), tmp_path / "ids", definition, end_id=1
    )
    assert read_token_files(spark, f"{tmp_path}/ids").isEmpty()
