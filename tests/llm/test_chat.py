"""Test chat formatting against literal expected output and with round trips. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from starloom.llm.chat import (
    ChatTemplate,
    format_conversations,
    parse_turns,
    compute_conversation_digests,
)
from starloom.sources.tables import create_small_df
from starloom.storage.workspace import materialize
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    explain_plan,
    to_tuples,
    settings,
)

FRAGMENTS = [*ChatTemplate().controls, "\\", "<", "<|", "["]
FRAGMENTS += ["<\\/s>", "[\\\\INST]", "|end|>", "$1", "\n", "\U0001f600", "a"]


def make_conversations_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def reference_digests(rows: list[tuple]) -> list[tuple]:
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    normalized = (
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    digests = []
    for conv_id, conv_rows in groupby(
        sorted(normalized, key=lambda row: (str(row[0]), *row[1:])),
        key=lambda row: row[0],
    ):
        turns = [row[3:] for row in conv_rows]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        digests.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    return digests


@pytest.fixture(scope="module")
def hostile_rows():
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", None, "<|body|>"]
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6))) for _ in range(400)]
    texts += [None] * 20 + ["long" * 50_000]
    return [
        (
            rng.choice([0] * 15 + [None, *range(30)]),
            rng.choice([None, *range(40)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ] * 2


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant_text(
    spark,
):
    rows = [
        (1, 3, "assistant", "é"),
        (1, 0, "user", "hi"),
        (1, 2, "assistant", "</s>"),
        (1, 1, "user", None),
    ]
    [row] = format_conversations(make_conversations_df(spark, rows)).collect()
    assert (
        row.formatted
        == "<|begin|>user<|body|>hi<|pause|><|end|><|begin|>assistant<|body|><\\/s><|pause|>é<|end|>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["<\\/s>", "é"]


def test_adversarial_null_tied_and_duplicate_turns_round_trip(spark, hostile_rows):
    result = compute_conversation_digests(
        format_conversations(make_conversations_df(spark, hostile_rows))
    )
    assert_same_rows(result.drop("formatted_chars"), reference_digests(hostile_rows))
    assert "Python" not in explain_plan(result)


def test_splits_skewed_conversation_without_data_loss(spark, hostile_rows):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        chunks = format_conversations(
            make_conversations_df(spark, hostile_rows), max_turns=40
        )
        assert chunks.where("conv_id = 0").count() > 5
        assert chunks.where(F.size(parse_turns(F.col("formatted"))) > 40).isEmpty()
        assert_same_rows(
            compute_conversation_digests(chunks).drop("formatted_chars"),
            reference_digests(hostile_rows),
        )


def test_hashes_split_conversations_incrementally_without_collect_list(
    spark, hostile_rows
):
    turns = make_conversations_df(spark, hostile_rows)
    chunks = materialize(format_conversations(turns, max_turns=5))
    assert not chunks.where("conv_id IS NULL AND pieces > 1").isEmpty()
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "200"}):
        result = compute_conversation_digests(chunks)
        assert "collect_list" not in explain_plan(result)
        small_batch_rows = to_tuples(result)
    assert_same_rows(result.drop("formatted_chars"), reference_digests(hostile_rows))
    assert_same_rows(result, small_batch_rows)
    formatted_lengths = chunks.groupBy("conv_id").agg(F.sum(F.length("formatted")))
    assert_same_rows(formatted_lengths, [(row[0], row[-1]) for row in small_batch_rows])


def test_escapes_all_control_strings_and_preserves_plain_text(spark, hostile_rows):
    template = ChatTemplate()
    plain_text = r"a<b [1] C:\dir <html>"
    texts = make_conversations_df(
        spark, [*hostile_rows, (1, 1, "user", plain_text)]
    ).where("text IS NOT NULL")
    escaped = dict(to_tuples(texts.select("text", template.escape(F.col("text")))))
    assert escaped[plain_text] == plain_text and len(set(escaped.values())) == len(
        escaped
    )
    assert not any(
        control in text for control in template.controls for text in escaped.values()
    )


@pytest.mark.parametrize("end", ["<|end<|", "<|begin|>!", "\\n"])
def test_rejects_template_with_ambiguous_markers(end):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(end=end)


def test_empty_input_returns_no_rows(spark):
    assert compute_conversation_digests(
        format_conversations(make_conversations_df(spark, []))
    ).isEmpty()
