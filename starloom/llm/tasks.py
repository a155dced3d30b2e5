"""Utilities for running vectorized text operations in Spark tasks on size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Value = TypeVar("Value")

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of very short texts are also bounded.
ROW_OVERHEAD_BYTES = 256
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name collisions. Null text becomes an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive rows into slices totalling roughly `target_size`, without splitting any row."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = np.flatnonzero(np.diff(starts // target_size, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*boundaries, len(sizes)]))


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return slices(pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES, target_bytes)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit unless it is already configured. Does not affect results.

    Spark's default allows 64 MB per batch, and several copies of a batch may be held off-heap.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Like `mapInArrow`, but `transform` yields lists of arrays, with one array per column in `schema_ddl`."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for arrays in transform(batches):
            yield pa.record_batch(list(arrays), schema=arrow_schema)
        # Workers are reused across tasks and would otherwise retain the freed memory while idle.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    set_default_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Sequence],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of input rows to zero or more output rows. The `text` column must not contain nulls."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], slice_bytes):
                yield transform(batch[row_slice])

    return map_batches(df, process_slices, schema_ddl)


def evaluated_once(function: Callable[..., Column]) -> Callable[..., Column]:
    """Stop Spark from inlining a UDF into downstream filters, which would start a second Python worker per task."""
    return function.asNondeterministic()


def apply_text_udf(
    transform: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `transform` to the `text` column as an Arrow UDF, treating nulls as empty strings."""

    @F.arrow_udf(return_type)
    def compute(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [transform(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    return evaluated_once(compute)(F.expr("coalesce(string(text), '')"))


def hash_to_uniform(*columns: str) -> Column:
    """Hash the given columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / (1 << 52)


def sampling_fraction(sample_size: int, row_count: int) -> float:
    """Return a sampling fraction that yields at least `sample_size` of `row_count` rows with high probability.

    Pre-filtering by this fraction avoids every task in a large job sending its own `sample_size` rows.
    """
    return (2 * sample_size + 100) / max(row_count, 1)


def bounded_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Sample at most `max_rows` rows by hash, independently of row order and partitioning."""
    candidates = df.where(
        hash_to_uniform(*df.columns) < sampling_fraction(max_rows, df.count())
    )
    return candidates.orderBy(hash_to_uniform(*df.columns)).limit(max_rows).toArrow()


class WorkerCache(Generic[Value]):
    """A value built lazily from broadcast data once per Python worker and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Value], *data: object
    ):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Value:
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["data"])
        return cache["built"]
