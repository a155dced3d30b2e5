"""Convert chat turns to and from training text with a loss mask, using Spark expressions."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns
from starloom.llm.tasks import map_batches
from starloom.operators.lookup import Lookup, join_lookups
from starloom.operators.ranking import with_sequential_key
from starloom.operators.reshaping import with_columns_no_pushdown
from starloom.storage.workspace import materialize_summary

MAX_TURNS, MAX_BYTES = 2048, 4 << 20
SPANS_TYPE = "array<struct<start: int, length: int>>"
DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings used to render a message as `begin` role `body` text `end`.

    Consecutive turns with the same role are merged into one message, with their texts separated by `pause`.

    These markers and the `reserved` strings are escaped in roles and texts by inserting a backslash after their
    first character. Sequences that already look escaped get an additional backslash. Other text is unchanged.
    """

    begin: str = "<|begin|>"
    body: str = "<|body|>"
    pause: str = "<|pause|>"
    end: str = "<|end|>"
    # Control strings of widely used tokenizers and templates.
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string needs a first character that is no backslash and inside no other"
            )
        if sum(
            control.startswith(prefix)
            for control in self.controls
            for prefix in self.controls
        ) > len(self.controls):
            raise ValueError("no control string may start with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.begin, self.body, self.pause, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._opener_of_control(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._opener_of_control() + r"\\", "$1")

    def _opener_of_control(self) -> str:
        first_chars = dict.fromkeys(control[0] for control in self.controls)
        suffixes = {
            char: [
                re.escape(control[1:])
                for control in self.controls
                if control[0] == char
            ]
            for char in first_chars
        }
        return (
            "("
            + "|".join(
                rf"{re.escape(char)}(?=\\*+(?:{'|'.join(suffixes[char])}))"
                for char in first_chars
            )
            + ")"
        )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = MAX_TURNS,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Format turns (`conv_id`, `turn`, `role`, `text`) as (`conv_id`, `piece`, `pieces`, `formatted`, `loss_spans`).

    Each loss span holds the zero-based `start` and the `length`, in code points, of one text of the trained role.
    A conversation produces one row unless it exceeds `max_turns` or `max_bytes`, in which case it is split into
    `pieces` rows so that no task has to collect all of it. Individual turns are never split or dropped.

    Turns are ordered by `turn` (nulls last), with ties broken by role and text. Duplicate rows are kept. A null
    role or text is treated as empty, and rows with a null `conv_id` form one conversation. Other columns are
    ignored, and empty input produces an empty result.
    """
    normalized_df = turns_df.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    sorted_turns_expr = (
        "sort_array(collect_list((turn IS NULL AS unnumbered, turn, role, text)))"
    )
    pieces_df = (
        _split_oversized_conversations(normalized_df, max_turns, max_bytes)
        .groupBy("conv_id", "piece", "pieces")
        .agg(*alias_columns(turns=sorted_turns_expr))
    )

    def escape_turn(turn: Column) -> Column:
        is_trained = turn.role == template.trained_role
        return F.struct(
            *alias_columns(
                role=template.escape(turn.role),
                text=template.escape(turn.text),
                trained=is_trained,
            )
        )

    messages_df = with_columns_no_pushdown(
        pieces_df, {"turns": F.transform("turns", escape_turn)}
    )
    messages_df = with_columns_no_pushdown(
        messages_df, {"messages": _merge_adjacent_turns(F.col("turns"))}
    )
    output_columns = alias_columns(
        formatted=_render_messages(F.col("messages"), template),
        loss_spans=_compute_loss_spans(F.col("turns"), template),
    )
    return messages_df.select("conv_id", "piece", "pieces", *output_columns)


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into an array of (`role`, `text`) turns."""

    def parse_message(message: Column) -> Column:
        role = template.unescape(F.substring_index(message, template.body, 1))
        texts = F.substring_index(
            F.substring_index(message, template.body, -1), template.end, 1
        )
        return F.transform(
            F.split(texts, re.escape(template.pause)),
            lambda text: F.struct(
                *alias_columns(role=role, text=template.unescape(text))
            ),
        )

    messages = F.filter(
        F.split(formatted, re.escape(template.begin)), lambda _, index: index > 0
    )
    return F.flatten(F.transform(messages, parse_message))


def extract_masked_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    texts = F.transform(
        spans,
        lambda span: template.unescape(
            F.substr(formatted, span.start + 1, span.length)
        ),
    )
    return F.array_join(texts, "")


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute digests per `conv_id` from `formatted` and `loss_spans` alone, to verify stored output is complete.

    `turns_sha256` hashes the role and text, each followed by a newline, of all `n_turns` turns. `loss_sha256` hashes
    the `loss_chars` code points in the loss spans. The pieces of a split conversation are streamed in order through
    one task, so it is never fully in memory. Unsplit conversations are not shuffled. `formatted_df` is read more
    than once.
    """
    text = F.col("formatted")
    parsed_columns = {
        "turns": parse_turns(text, template),
        "loss": extract_masked_text(text, F.col("loss_spans"), template),
    }
    pieces_df = with_columns_no_pushdown(formatted_df, parsed_columns).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS listed",
        "loss",
        "bigint(length(loss)) AS loss_chars",
        "bigint(length(formatted)) AS formatted_chars",
        "piece",
        "pieces",
    )
    unsplit_digests_df = pieces_df.where("pieces = 1").selectExpr(
        "conv_id",
        "n_turns",
        "sha2(listed, 256) AS turns_sha256",
        "loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )
    if formatted_df.where("pieces > 1").isEmpty():
        return unsplit_digests_df
    split_df = (
        pieces_df.where("pieces > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
    )
    return unsplit_digests_df.unionByName(
        map_batches(
            split_df,
            _digest_pieces,
            f"conv_id {dict(split_df.dtypes)['conv_id']}, {DIGEST_SCHEMA}",
        )
    )


def _digest_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield each conversation's ID and `DIGEST_SCHEMA` columns. Its pieces must be contiguous and sorted."""
    pieces = (piece for batch in batches for piece in batch.to_pylist())
    for conv_id, conv_pieces in groupby(pieces, key=lambda piece: piece["conv_id"]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for piece in conv_pieces:
            turns_hash.update(piece["listed"].encode())
            loss_hash.update(piece["loss"].encode())
            n_turns += piece["n_turns"]
            loss_chars += piece["loss_chars"]
            formatted_chars += piece["formatted_chars"]
        yield [
            [conv_id],
            [n_turns],
            [turns_hash.hexdigest()],
            [loss_chars],
            [loss_hash.hexdigest()],
            [formatted_chars],
        ]


def _split_oversized_conversations(
    turns_df: DataFrame, max_turns: int, max_bytes: int
) -> DataFrame:
    """Add the `piece` and `pieces` columns. Only oversized conversations are globally sorted to find split points."""

    def build_conversation_lookup(df: DataFrame) -> Lookup:
        return Lookup(
            materialize_summary(df),
            "conv_id",
            null_matches_null=True,
            for_whole_texts=True,
        )

    num_pieces_expr = (
        f"ceil(greatest(count(*) / {max_turns}, sum(octet_length(text)) / {max_bytes}))"
    )
    sizes_df = turns_df.groupBy("conv_id").agg(
        *alias_columns(size="count(*)", per_piece=f"ceil(count(*) / {num_pieces_expr})")
    )
    oversized_lookup = build_conversation_lookup(sizes_df.where("per_piece < size"))
    unsplit_df = join_lookups(turns_df, oversized_lookup, how="left_anti").selectExpr(
        "*", "0L AS piece", "1L AS pieces"
    )
    if oversized_lookup.table.isEmpty():
        return unsplit_df
    numbered_df = with_sequential_key(
        join_lookups(turns_df, oversized_lookup, how="inner"),
        turns_df.columns,
        "serial",
    )
    with_offsets_df = join_lookups(
        numbered_df,
        build_conversation_lookup(
            numbered_df.groupBy("conv_id").agg(*alias_columns(first="min(serial)"))
        ),
    )
    return unsplit_df.union(
        with_offsets_df.selectExpr(
            *turns_df.columns,
            "(serial - first) div per_piece",
            "ceil(size / per_piece)",
        )
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge each run of consecutive turns with the same role into one (`role`, `texts`) message."""

    def update_runs(runs: Column, turn: Column) -> Column:
        last_run = F.try_element_at(runs, F.lit(-1))
        extended_runs = F.array_append(
            F.slice(runs, 1, F.size(runs) - 1),
            last_run.withField("turns", last_run.turns + 1),
        )
        new_run = F.struct(
            *alias_columns(
                role=turn.role,
                first=F.coalesce(last_run.first + last_run.turns, F.lit(1)),
                turns=F.lit(1),
            )
        )
        return F.when(last_run.role == turn.role, extended_runs).otherwise(
            F.array_append(runs, new_run)
        )

    def build_message(run: Column) -> Column:
        texts = F.transform(
            F.sequence(run.first, run.first + run.turns - 1),
            lambda index: F.element_at(turns, index).text,
        )
        return F.struct(*alias_columns(role=run.role, texts=texts))

    empty_runs = F.array().cast("array<struct<role: string, first: int, turns: int>>")
    return F.transform(F.aggregate(turns, empty_runs, update_runs), build_message)


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    def render_message(message: Column) -> Column:
        texts = F.array_join(message.texts, template.pause)
        return F.concat(
            F.lit(template.begin),
            message.role,
            F.lit(template.body),
            texts,
            F.lit(template.end),
        )

    return F.array_join(F.transform(messages, render_message), "")


def _compute_loss_spans(turns: Column, template: ChatTemplate) -> Column:
    """Compute the span of each trained turn by tracking the end offset of the previous turn's text."""
    marker_chars = len(template.end) + len(template.begin) + len(template.body)

    def update_state(state: Column, turn: Column) -> Column:
        gap = F.when(state.role == turn.role, len(template.pause)).otherwise(
            marker_chars + F.length(turn.role)
        )
        start = state.place + gap
        length = F.length(turn.text)
        spans = F.when(
            turn.trained,
            F.array_append(
                state.spans, F.struct(*alias_columns(start=start, length=length))
            ),
        )
        return F.struct(
            *alias_columns(
                place=start + length, role=turn.role, spans=spans.otherwise(state.spans)
            )
        )

    initial_state = F.struct(F.lit(-len(template.end)), F.lit(None), F.array())
    return F.aggregate(
        turns,
        initial_state.cast(f"struct<place: int, role: string, spans: {SPANS_TYPE}>"),
        update_state,
    ).spans
