"""Helpers for reading a Parquet table as a stream and starting `foreachBatch` queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starloom.sources.mutable_table import MutableTable
from starloom.storage.folders import Folder, literal_path

# Enough to saturate a large cluster, while stopping partway through a large backlog loses only one batch of work.
FILES_PER_BATCH = 20_000


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an append-only Parquet directory, or a single file, as a stream."""
    # By default Spark ignores files more than a week older than the newest file.
    reader = spark.readStream.schema(schema).options(
        maxFileAge="36500d", maxFilesPerTrigger=files_per_batch
    )
    pattern = literal_path(path)
    if Folder(spark, path).is_file():
        # The streaming file source accepts only directories and globs, so wrap the file name in a brace glob.
        parent, separator, file_name = pattern.rpartition("/")
        pattern = f"{parent}{separator}{{{file_name}}}"
    return reader.parquet(pattern)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    Without an `interval`, such as '5 minutes', the query processes all available input and then stops.
    """

    checkpoint_path: str
    interval: str | None = None

    def for_new_rows(
        self, stream_df: DataFrame, batch_handler: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Call `batch_handler` with each micro-batch and a unique name that is stable across replays."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch_handler(batch_df, f"batch_{query_id}_{batch_id}")

        return self._start(stream_df, "append", process_batch)

    def for_summary(self, summary_df: DataFrame, table_path: str) -> StreamingQuery:
        """Maintain a running aggregation in the state store and overwrite a table with it after each batch.

        The number of state stores is fixed by the session's shuffle partition count when the query first starts.
        """
        table = MutableTable(summary_df.sparkSession, table_path, summary_df.schema)
        return self._start(
            summary_df,
            "complete",
            lambda batch_df, _: table.swap(table.files(), batch_df),
        )

    def _start(
        self,
        stream_df: DataFrame,
        output_mode: str,
        batch_handler: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", str(self.checkpoint_path)
        )
        return writer.trigger(**trigger_options).foreachBatch(batch_handler).start()
