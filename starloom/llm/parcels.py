"""Packing of texts into compressed batches of bounded size, which Spark stores and shuffles as one row each."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tasks import ROW_OVERHEAD_BYTES, map_batches, text_slices

ZSTD_LEVEL = 3
# Number of slices per packed batch. A batch exceeds its target size by at most about one slice.
FILLING_STEPS = 16


def pack_batches(texts: DataFrame, target_bytes: int) -> DataFrame:
    """Pack each partition into batches of about `target_bytes` before compression, without splitting rows.

    Each output row holds a batch's compressed `content` and a unique `parcel` id.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for part in text_slices(batch["text"], target_bytes // FILLING_STEPS + 1):
                buffer.append(batch[part])
                buffered_bytes += (
                    buffer[-1].nbytes + ROW_OVERHEAD_BYTES * buffer[-1].num_rows
                )
                if buffered_bytes >= target_bytes:
                    yield [[_compress_batches(buffer)]]
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield [[_compress_batches(buffer)]]

    return map_batches(texts, pack_partition, "content binary").withColumn(
        "parcel", F.monotonically_increasing_id()
    )


def unpack_batch(packed_batch: pa.Table) -> pa.RecordBatch:
    """Decompress one row of `pack_batches` output into its original rows."""
    return pa.ipc.open_stream(packed_batch["content"][0].as_buffer()).read_next_batch()


def _compress_batches(batches: list[pa.RecordBatch]) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", ZSTD_LEVEL))
    with pa.ipc.new_stream(sink, batches[0].schema, options=options) as writer:
        writer.write_batch(pa.concat_batches(batches))
    return sink.getvalue().to_pybytes()
