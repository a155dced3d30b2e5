"""Read and write a corpus as a single stream of token ids, stored in range-coded blocks.

Blocks are stored in Parquet, one per row, so Spark's output committer exposes only complete files on any
file system. Documents never span blocks. The columns are:

    shard, shard_start       the partition id, in `doc_id` order, and the block's token offset within the shard
    doc_ids, lengths         the block's document ids and token counts, including the end-of-document token
    block                    the token ids, encoded by `range_coder`
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.functions.columns import alias_columns
from starloom.llm.ragged import RaggedArray
from starloom.llm.range_coder import (
    CorruptBlockError,
    decode_block,
    encode_block,
    ids_checksum,
)
from starloom.llm.tasks import (
    WorkerCache,
    select_document_texts,
    map_batches,
    text_slices,
)
from starloom.llm.word_tokenizer import WordTokenizer
from starloom.sources.tables import read_complete_table

BLOCK_SCHEMA = "shard int, shard_start bigint, doc_ids array<bigint>, lengths array<bigint>, block binary"
MANIFEST_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
BLOCK_TEXT_BYTES = 6 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: bytes,
    end_id: int,
    block_text_bytes: int = BLOCK_TEXT_BYTES,
) -> None:
    """Tokenize each `text` with a serialized `tokenizers` tokenizer, append `end_id`, and write the token ids.

    Documents are sorted by ascending `doc_id` (nulls first), then by text, and are not deduplicated. Null or
    empty text produces only `end_id`, and very long text produces an oversized block. Other columns are
    ignored, and empty input produces files with no blocks. `path` must not already exist.
    """
    tokenizer_cache = WorkerCache(docs.sparkSession, WordTokenizer, tokenizer_json)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        shard = TaskContext.get().partitionId()
        token_offset = 0
        for documents in _rebatch(batches, block_text_bytes):
            tokens = tokenizer_cache.get().encode(documents["text"])
            ids = np.insert(tokens.values, tokens.offsets[1:], end_id)
            yield [
                [shard],
                [token_offset],
                [documents["doc_id"].to_pylist()],
                [tokens.sizes() + 1],
                [encode_block(ids)],
            ]
            token_offset += len(ids)

    sorted_docs = (
        select_document_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    map_batches(sorted_docs, encode_partition, BLOCK_SCHEMA).write.parquet(
        str(path), compression="none"
    )


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode all blocks to one row per document: `doc_id`, stream offset `start`, `n_tokens`, `ids_crc32` and `ids`.

    With `with_ids=False`, return a manifest that verifies the files are readable. A corrupt block fails the job.
    """
    blocks = read_complete_table(spark, path, StructType.fromDDL(BLOCK_SCHEMA))
    shard_sizes = sorted(
        blocks.groupBy("shard")
        .agg(*alias_columns(ids="sum(aggregate(lengths, 0L, (a, b) -> a + b))"))
        .collect()
    )
    shard_offsets = dict(
        zip(
            (shard for shard, _ in shard_sizes),
            accumulate((size for _, size in shard_sizes), initial=0),
        )
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for row_index in range(len(batch)):
                [block] = batch.slice(row_index, 1).to_pylist()
                documents = RaggedArray.of_sizes(
                    decode_block(block["block"]), block["lengths"]
                )
                if documents.offsets[-1] != len(documents.values):
                    raise CorruptBlockError(
                        "the lengths of the documents don't add up to the block"
                    )
                starts = (
                    shard_offsets[block["shard"]]
                    + block["shard_start"]
                    + documents.offsets[:-1]
                )
                columns = [
                    block["doc_ids"],
                    starts,
                    block["lengths"],
                    list(map(ids_checksum, documents.rows())),
                ]
                yield [*columns, documents.to_arrow()] if with_ids else columns

    return map_batches(
        blocks,
        decode_partition,
        f"{MANIFEST_SCHEMA}, ids array<int>" if with_ids else MANIFEST_SCHEMA,
    )


def _rebatch(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of roughly `target_bytes`."""
    buffer = []
    for batch in batches:
        for row_slice in text_slices(batch["text"], max(target_bytes // 8, 1)):
            buffer.append(batch[row_slice])
            if sum(chunk.nbytes for chunk in buffer) >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
