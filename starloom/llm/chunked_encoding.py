"""Byte-level BPE encoding of arbitrarily long documents, using overlapping chunks pre-tokenized in parallel.

A chunk may start in the middle of a piece (pre-token), so its first boundaries can be wrong. However, the split
pattern only looks ahead: once a chunk shares a boundary with the previous chunk, the two agree from there on.
Chunks are stitched at the first shared boundary in their overlap, and the pieces between stitch points are then
encoded. The token IDs are identical to those produced by encoding the text without chunking.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import alias_columns
from starloom.llm.byte_pairs import SPLIT_PATTERN, BytePairTokenizer
from starloom.llm.ragged import RaggedArray
from starloom.llm.tasks import (
    SLICE_BYTES,
    WorkerCache,
    select_document_texts,
    map_batches,
    map_texts,
    slices,
)
from starloom.operators.lookup import Lookup, join_lookups
from starloom.storage.workspace import materialize

CHUNK_CHARS, OVERLAP_CHARS = 1 << 15, 256
# Truncating a chunk can change its last pieces: for example, "'l" splits into two pieces but "'ll" is one.
UNSTABLE_BOUNDARY_PIECES = 2
TOKEN_IDS_SCHEMA = "doc_id bigint, ids array<int>"
DIGEST_SCHEMA = (
    "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
)


class ChunkedEncoder:
    """Encode and decode DataFrames using the ranks of a byte-level BPE vocabulary, without special tokens.

    Each input row produces one output row, including duplicates and rows with a null `doc_id`. Null or empty
    text produces no token IDs, and rank ties merge leftmost first. Other columns are ignored, and empty input
    produces an empty result. Texts of at most `chunk_chars` are encoded as a single chunk without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_file: bytes,
        pattern: str = SPLIT_PATTERN,
        chunk_chars: int = CHUNK_CHARS,
        overlap_chars: int = OVERLAP_CHARS,
    ):
        if not 0 < overlap_chars < chunk_chars:
            raise ValueError("the overlap must be positive and shorter than a chunk")
        self._pairs = WorkerCache(spark, BytePairTokenizer, rank_file, pattern)
        self._chunk = chunk_chars
        self._overlap = overlap_chars

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Encode the full `text` of each document, returning `doc_id` and `ids`."""
        return self._encode(docs_df, lambda ids: [ids.to_arrow()], TOKEN_IDS_SCHEMA)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode `ids`, returning `doc_id` and `decoded` bytes. Null arrays count as empty; unknown IDs raise."""
        tokenizer_cache = self._pairs
        return _map_ids(
            encoded_df,
            lambda ids: [tokenizer_cache.get().decode(ids)],
            "doc_id bigint, decoded binary",
        )

    def round_trip(self, docs_df: DataFrame, with_ids: bool = False) -> DataFrame:
        """Encode then decode, returning `n_tokens` and SHA-256 digests of the token IDs and the decoded bytes.

        Token IDs are hashed as little-endian unsigned 32-bit integers, and are returned only if `with_ids` is set.
        """
        tokenizer_cache = self._pairs

        def compute_digests(ids: RaggedArray) -> list:
            id_digests = [
                hashlib.sha256(row.astype("<u4")).hexdigest() for row in ids.rows()
            ]
            decoded_digests = [
                hashlib.sha256(row).hexdigest()
                for row in tokenizer_cache.get().decode(ids).to_pylist()
            ]
            return [
                ids.sizes(),
                id_digests,
                decoded_digests,
                *([ids.to_arrow()] if with_ids else []),
            ]

        return self._encode(
            docs_df,
            compute_digests,
            f"{DIGEST_SCHEMA}, ids array<int>" if with_ids else DIGEST_SCHEMA,
        )

    def _encode(
        self,
        docs_df: DataFrame,
        postprocess: Callable[[RaggedArray], Sequence],
        schema: str,
    ) -> DataFrame:
        tokenizer_cache = self._pairs

        def encode_unchunked(batch: pa.RecordBatch) -> list:
            pieces = list(map(tokenizer_cache.get().split, batch["text"].to_pylist()))
            return [batch["doc_id"], *postprocess(tokenizer_cache.get().encode(pieces))]

        texts_df = select_document_texts(docs_df)
        is_long = F.expr(
            f"octet_length(text) > {self._chunk} AND length(text) > {self._chunk}"
        )
        stitched_df = self._encode_spans(
            self._stitch(materialize(self._split_chunks(texts_df.where(is_long))))
        )
        return map_texts(texts_df.where(~is_long), encode_unchunked, schema).union(
            _map_ids(stitched_df, postprocess, schema)
        )

    def _split_chunks(self, texts_df: DataFrame) -> DataFrame:
        """Split texts into chunks, repartition them across tasks, and find the piece boundaries in each chunk.

        `head` and `tail` list the boundaries that are safe to stitch at, as offsets from the start of the overlap.
        """
        tokenizer_cache = self._pairs
        chunk_chars = self._chunk
        overlap_chars = self._overlap

        def chunk_texts(batch: pa.RecordBatch) -> list:
            chunks = [
                (
                    row["serial"],
                    row["doc_id"],
                    start,
                    row["text"][start : start + chunk_chars + overlap_chars],
                )
                for row in batch.to_pylist()
                for start in range(0, len(row["text"]) - overlap_chars, chunk_chars)
            ]
            return [list(column) for column in zip(*chunks)]

        def find_boundaries(batch: pa.RecordBatch) -> list:
            chunk_pieces = map(tokenizer_cache.get().split, batch["text"].to_pylist())
            bounds = [
                list(accumulate(map(len, pieces), initial=0)) for pieces in chunk_pieces
            ]
            heads = [
                [offset for offset in offsets[:overlap_chars] if offset < overlap_chars]
                for offsets in bounds
            ]
            tails = [
                [
                    offset - chunk_chars
                    for offset in offsets[
                        -overlap_chars - 1 : -UNSTABLE_BOUNDARY_PIECES
                    ]
                    if offset >= chunk_chars
                ]
                for offsets in bounds
            ]
            return [*batch.columns, bounds, heads, tails]

        # Materialize so that each row's `serial` is stable across task retries.
        numbered_df = materialize(
            texts_df.withColumn("serial", F.monotonically_increasing_id())
        )
        schema = "serial bigint, doc_id bigint, start bigint, text string"
        chunks_df = map_texts(numbered_df, chunk_texts, schema).repartition(
            "serial", "start"
        )
        return map_texts(
            chunks_df,
            find_boundaries,
            f"{schema}, bounds array<int>, head array<int>, tail array<int>",
        )

    def _stitch(self, chunks_df: DataFrame) -> DataFrame:
        """Return the text spans between stitch points that cover each document, with the `bounds` of their pieces.

        If two chunks share no boundary (e.g. inside a piece longer than the overlap), all later chunks are
        unreliable. The remainder of that document becomes one span with null bounds, to be pre-tokenized again.
        """
        window_clause = "OVER (PARTITION BY serial ORDER BY start)"
        span_start_expr = f"if(start = 0, 0, array_min(array_intersect(head, lag(tail) {window_clause})))"
        span_end_expr = f"if(lead(start) {window_clause} IS NULL, {self._chunk + self._overlap}, {self._chunk} + lead(entry) {window_clause})"
        stitch_points_df = chunks_df.selectExpr(
            "serial", "start", f"{span_start_expr} AS entry"
        ).selectExpr("*", f"{span_end_expr} AS leave")
        stitch_points_df = stitch_points_df.selectExpr(
            "*",
            f"bool_and(entry IS NOT NULL) {window_clause} AS entered",
            f"bool_and(leave IS NOT NULL) {window_clause} AS in_step",
        )
        joined_df = join_lookups(
            chunks_df,
            Lookup(
                materialize(stitch_points_df), "serial", "start", for_whole_texts=True
            ),
            how="inner",
        )

        span_bounds_expr = "filter(bounds, at -> at BETWEEN entry AND leave) AS bounds"
        spans_df = joined_df.where("in_step").selectExpr(
            "serial", "doc_id", "start", "text", span_bounds_expr
        )
        trimmed_text_expr = f"substr(text, 1 + if(entered, entry, {self._overlap}))"
        remainder_expr = f"array_join(sort_array(collect_list((start, {trimmed_text_expr} AS own))).own, '')"
        remainders_df = (
            joined_df.where("NOT in_step")
            .groupBy("serial", "doc_id")
            .agg(*alias_columns(start="min(start)", text=remainder_expr))
        )
        return spans_df.unionByName(remainders_df, allowMissingColumns=True)

    def _encode_spans(self, spans_df: DataFrame) -> DataFrame:
        tokenizer_cache = self._pairs

        def encode_batch(batch: pa.RecordBatch) -> list:
            pieces = [
                (
                    tokenizer_cache.get().split(text)
                    if bounds is None
                    else [text[start:end] for start, end in pairwise(bounds)]
                )
                for text, bounds in zip(
                    batch["text"].to_pylist(), batch["bounds"].to_pylist()
                )
            ]
            return [
                batch["serial"],
                batch["doc_id"],
                batch["start"],
                tokenizer_cache.get().encode(pieces).to_arrow(),
            ]

        encoded_df = map_texts(
            spans_df,
            encode_batch,
            "serial bigint, doc_id bigint, start bigint, ids array<int>",
        )
        ordered_ids_expr = "flatten(sort_array(collect_list((start, ids))).ids)"
        return encoded_df.groupBy("serial", "doc_id").agg(
            *alias_columns(ids=ordered_ids_expr)
        )


def _map_ids(
    encoded_df: DataFrame, postprocess: Callable[[RaggedArray], Sequence], schema: str
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for row_slice in slices(
                batch["ids"].value_lengths().fill_null(0).to_numpy() + 1, SLICE_BYTES
            ):
                yield [
                    batch["doc_id"][row_slice],
                    *postprocess(RaggedArray.from_arrow(batch["ids"][row_slice])),
                ]

    return map_batches(
        encoded_df.selectExpr("bigint(doc_id) AS doc_id", "ids"),
        process_batches,
        schema,
    )
