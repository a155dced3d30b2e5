"""Collect row counts during a job with Spark's Observation API, avoiding an extra scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation

from starloom.functions.columns import ROW_BITS, alias_columns


class ObservedMetrics:
    """Aggregate metrics collected while an action runs on `rows`.

    Spark accumulates observed metrics across tasks, so a task rerun after executor loss is counted
    twice. Each task tags its first row with its partition ID, and a duplicate ID triggers a recount.
    """

    def __init__(self, source_df: DataFrame, aggregates: Sequence[Column]):
        self._source = source_df
        self._aggregates = aggregates
        self._observation = Observation()
        is_first_row = f"monotonically_increasing_id() % {1 << ROW_BITS} = 0"
        tagged_df = source_df.selectExpr(
            "*", f"if({is_first_row}, spark_partition_id(), NULL) AS _task"
        )
        retry_check = alias_columns(
            counted_twice="count(_task) > size(collect_set(_task))"
        )
        self.rows = tagged_df.observe(
            self._observation, *aggregates, *retry_check
        ).drop("_task")

    def observed(self) -> dict:
        """Return the exact metrics by name once the job has finished, recomputing them if double-counted."""
        metrics = dict(self._observation.get)
        return self.recounted() if metrics.pop("counted_twice") else metrics

    def recounted(self) -> dict:
        """Recompute the metrics with a separate pass over the source."""
        return self._source.agg(*self._aggregates).first().asDict()
